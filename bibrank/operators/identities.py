"""Which names mean the same person: forms of a name, and the evidence of each publication where forms are unclear.

A name is read as first word, middle words, surname and the four-digit number that some dumps give to
namesakes, with entities decoded and without case and full stops.  A form *fits* a fuller one when it
says the same or less: an initial for the first word, fewer or abbreviated middle words, no number.

* A form that fits no fuller one is a person.
* A form that fits exactly one person is that person.
* A form that fits several is decided for each publication, by who signs with it, its venue and its year.
  Without a common co-author or venue a written-out first name stays a person of its own, and an initial
  goes to the person with the most publications.

Fuller forms are found by an equality join on what each of them can shorten to, never by comparing all
names of a surname.  People whose written-out first words differ are never joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibrank.functions import xml as fx
from bibrank.functions.markup import decode_references
from bibrank.session import saved

# What a common co-author, the same venue and the same year weigh, divided by the number of candidates that share it.
WEIGHTS = {"name": 4.0, "venue": 1.0, "year": 0.1}
_SPACE = r"[\s\p{Z}]+"
# First word, middle words, and a surname with the small words in front of it ("van der Berg").
_PARTS = r"^(\S+)(?: (.*?))?(?: ((?:\p{Ll}\S* )*\S+))$"


def _initials(words: Column) -> Column:
    return F.regexp_replace(words, r"(\S)\S*", "$1")


def name_form(name: Column) -> Column:
    """``name`` as a struct of ``first``, ``middle``, ``last`` and ``number``, each ``""`` where it has none."""
    clean = F.trim(F.regexp_replace(F.replace(decode_references(name), F.lit("."), F.lit("")), _SPACE, " "))
    number = F.regexp_extract(clean, r" ([0-9]{4})$", 1)
    words = F.regexp_replace(clean, r" [0-9]{4}$", "")
    whole = words.rlike(_PARTS)
    first = F.lower(F.when(whole, F.regexp_extract(words, _PARTS, 1)).otherwise(words))
    letter = F.regexp_extract(first, r"\p{L}", 0)
    one_letter = F.length(F.regexp_replace(first, r"[^\p{L}]", "")) == 1
    return F.struct(
        F.when(one_letter, letter).otherwise(first).alias("first"),
        F.lower(F.regexp_extract(words, _PARTS, 2)).alias("middle"),
        F.lower(F.regexp_extract(words, _PARTS, 3)).alias("last"),
        number.alias("number"),
    )


def _shorter_forms(form: Column) -> Column:
    """Every form that fits ``form``, itself included."""
    firsts = F.array_distinct(F.array(form["first"], F.regexp_extract(form["first"], r"\p{L}", 0)))
    middles = F.array_distinct(F.array(form["middle"], _initials(form["middle"]), F.lit("")))
    numbers = F.array_distinct(F.array(form["number"], F.lit("")))

    def shortened(first, middle, number):
        return F.struct(first.alias("first"), middle.alias("middle"), form["last"].alias("last"), number.alias("number"))

    return F.flatten(F.flatten(F.transform(
        firsts, lambda a: F.transform(middles, lambda b: F.transform(numbers, lambda c: shortened(a, b, c)))
    )))


def _written_out(form: str) -> Column:
    return F.length(F.col(form)["first"]) > 1


def author_identities(records: DataFrame) -> DataFrame:
    """``(record_id, name, person)``: one row per record and distinct name, with a label shared by all names of a person.

    ``records`` has ``record_id`` and ``xml``.  Records of one key are one publication, in which equal
    names are one person; a record without a key is a publication of its own.
    """
    read = records.select(
        "record_id", F.coalesce(F.concat(F.lit("k"), fx.record_key("xml")), F.concat(F.lit("r"), F.col("record_id"))).alias("work"),
        F.array_distinct(fx.names("xml")).alias("names"), fx.venue("xml").alias("venue"), fx.publication_year("xml").alias("year"),
    )
    mentions = read.select("record_id", "work", "venue", "year", F.explode("names").alias("name"))
    mentions = saved(mentions.withColumn("form", name_form(F.col("name"))), "name-forms")
    works = mentions.groupBy("work").agg(
        F.collect_set("form").alias("forms"), F.collect_set("venue").alias("venues"), F.collect_set(F.col("year").cast("string")).alias("years")
    )
    works = saved(works, "signed-works")
    signed = works.select("work", F.explode("forms").alias("form"))
    forms = saved(signed.groupBy("form").agg(F.count("*").alias("works")), "forms")

    fuller = forms.select(F.explode(_shorter_forms(F.col("form"))).alias("short"), F.col("form").alias("person"), "works")
    fuller = saved(fuller.where("short <> person").join(forms.select(F.col("form").alias("short")), "short", "left_semi"), "fuller-forms")
    fits = fuller.join(fuller.select(F.col("short").alias("person")).distinct(), "person", "left_anti")
    choices = saved(fits.withColumn("choices", F.count("*").over(Window.partitionBy("short"))), "choices")
    clear = choices.where("choices = 1").select(F.col("short").alias("form"), "person")
    unclear = saved(choices.where("choices > 1").select(F.col("short").alias("form"), "person", "works"), "unclear-forms")

    asked = saved(signed.join(unclear.select("form").distinct(), "form", "left_semi"), "unclear-works")
    chosen = _by_evidence(asked, unclear, signed, works)
    most = unclear.groupBy("form").agg(F.min_by("person", F.struct(-F.col("works"), "person")).alias("usual"))
    usual = most.select("form", F.when(_written_out("form"), F.col("form")).otherwise(F.col("usual")).alias("usual"))
    decided = asked.join(chosen, ["work", "form"], "left").join(usual, "form").select(
        "work", "form", F.coalesce("chosen", "usual").alias("decided")
    )
    # Only the unclear forms, few among all, are looked up by publication.
    open_forms = unclear.select("form").distinct()
    plain = mentions.join(open_forms, "form", "left_anti").join(clear, "form", "left").select("record_id", "name", F.coalesce("person", "form").alias("person"))
    weighed = mentions.join(open_forms, "form", "left_semi").join(decided, ["work", "form"]).select("record_id", "name", F.col("decided").alias("person"))
    parts = F.array(*[F.col("person")[part] for part in ("first", "middle", "last", "number")])
    label = F.array_join(F.filter(parts, lambda part: part != ""), " ")
    return plain.unionByName(weighed).select("record_id", "name", label.alias("person"))


def _by_evidence(asked: DataFrame, unclear: DataFrame, signed: DataFrame, works: DataFrame) -> DataFrame:
    """``(work, form, chosen)``: for each unclear form of a work the candidate that shares most with it, if any shares a name or venue."""
    def sign(kind: str):
        return lambda value: F.struct(F.lit(kind).alias("kind"), (F.to_json(value) if kind == "name" else value).alias("value"))

    # A publication's signs stay one row until its unclear forms or candidates are found.
    signs = F.explode(F.concat(*[F.transform(f"{kind}s" if kind != "name" else "forms", sign(kind)) for kind in WEIGHTS])).alias("sign")
    # What is known of each candidate comes from the works that name it in full.
    named = signed.join(unclear.select(F.col("person").alias("form")).distinct(), "form", "left_semi")
    known = named.join(works, "work").select("form", signs).select("form", "sign.*").where((F.col("kind") != "name") | (F.col("value") != F.to_json("form")))
    known = known.select(F.col("form").alias("person"), "kind", "value").distinct()
    known = unclear.select("form", "person", "works").join(known, "person")
    told = known.withColumn("sharing", F.count("*").over(Window.partitionBy("form", "kind", "value")))
    weight = F.lit(0.0)
    for kind, value in WEIGHTS.items():
        weight = F.when(F.col("kind") == kind, F.lit(value)).otherwise(weight)
    scored = (
        asked.join(works, "work").select("work", "form", signs).select("work", "form", "sign.*").join(told, ["form", "kind", "value"])
        .groupBy("work", "form", "person", "works")
        .agg(F.sum(weight / F.col("sharing")).alias("score"), F.max(F.col("kind") != "year").alias("telling"))
        .where("telling")
    )
    best = F.struct(-F.round("score", 9), -F.col("works"), F.col("person"))
    return scored.groupBy("work", "form").agg(F.min_by("person", best).alias("chosen"))
