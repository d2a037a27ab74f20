"""Surrogates for personal data: the same person or number gets the same stand-in everywhere.

E-mail addresses, IP addresses, numbers written like telephone, card or social-security
numbers, and names after one or more titles are found by pattern.  Each distinct value gets one
surrogate, drawn from a hash of a secret key, the value and an attempt number:

* digits become digits in the same layout, a telephone number's country code stays, and the
  spellings of one number share its surrogate;
* letters of an address become letters of the same script and case, on a reserved domain;
* a title stays, given names after it get the ending of the gender it shows, if any, and a
  surname gets the same surrogate with or without a given name.

A surrogate that is itself a value of the corpus, or that two values would share, is drawn
again with the next attempt number, so different values stay different.  Only values and
places travel through these steps, not texts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibrank.llm.text import let
from bibrank.session import saved

# Groups that repeat have an upper bound: Java's matcher uses stack space for every repeat.
# Titles that show the gender of the name behind them.
MALE_TITLES = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Г-н", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа", "Госпожа")
NEUTRAL_TITLES = ("Dr", "Prof", "Professor", "Doctor", "Mx")
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,20}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# International numbers in any grouping, North American ones, cards of 15 and 16 digits, social-security numbers.
NUMBER = (
    r"(?<!\d)\+\d(?:[ ()./-]{0,2}\d){7,14}(?!\d)"
    r"|(?<![\d.,])[2-9]\d{2}[2-9]\d{6}(?![.,]?\d)|(?<!\d)3[47]\d{2}[ -]?\d{6}[ -]?\d{5}(?!\d)"
    r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<!\d)(?:\d{4}[ -]?){3}\d{4}(?!\d)|(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
)
TITLE = r"(?:(?:" + "|".join(MALE_TITLES + FEMALE_TITLES + NEUTRAL_TITLES) + r")\.? ){1,9}"
NAME = r"(?<![\p{L}-])" + TITLE + r"\p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?"
FOUND = f"{EMAIL}|{ADDRESS}|{NUMBER}|{NAME}"
SMALL_LATIN = "abcdefghijklmnopqrstuvwxyz"
SMALL_CYRILLIC = "абвгдежзийклмнопрстуфхцчшщъыьэюя"
# One syllable for each hexadecimal digit of a hash.
LATIN = ("ba", "ce", "di", "fo", "gu", "ha", "je", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu", "ve")
CYRILLIC = ("ба", "ве", "ги", "до", "жу", "за", "ке", "ли", "мо", "ну", "па", "ре", "си", "то", "фу", "ха")
ENDINGS = {"female": ("na", "на"), "male": ("n", "н"), "neutral": ("l", "ль"), "surname": ("ck", "в")}


def _parts(match: Column, place: Column, known: Column | None = None) -> Column:
    """A match as ``(place, part, lead, kind, value, written)`` parts: two for a full name, else one.

    A name without a title is one of those ``known`` from elsewhere in the text.
    """

    def part(number: int, lead: Column, kind: Column, value: Column, written: Column) -> Column:
        names = {"place": place, "part": F.lit(number), "lead": lead, "kind": kind, "value": value, "written": written}
        return F.struct(*[column.alias(name) for name, column in names.items()])

    digits = F.regexp_replace(match, r"\D", "")
    # A telephone number is known by its digits after the country code, unless they are too few to stay distinct.
    national = F.regexp_replace(F.regexp_replace(match, f"^{COUNTRY}", ""), r"\D", "")
    number = F.when(F.length(national) < 8, digits).otherwise(national)
    kind = F.when(match.contains("@"), "email").when(match.rlike(f"^{ADDRESS}$"), "address")
    if known is None:
        kind = kind.otherwise("number")
    else:
        same = F.filter(known, lambda name: name["written"] == match)
        kind = kind.when(match.rlike("[0-9]"), "number").otherwise(F.get(same, F.lit(0))["kind"])
    value = F.when(kind == "number", number).otherwise(F.lower(match))
    title = F.regexp_extract(match, f"^{TITLE}", 0)
    given, surname = F.split_part(F.substr(match, F.length(title) + 1), F.lit(" "), F.lit(1)), F.regexp_extract(match, r"[^ ]+$", 0)
    titles = F.split(title, r"\.? ")
    gender = (
        F.when(F.arrays_overlap(titles, F.array(*map(F.lit, FEMALE_TITLES))), "female")
        .when(F.arrays_overlap(titles, F.array(*map(F.lit, MALE_TITLES))), "male").otherwise("neutral")
    )
    full = F.length(title) + F.length(surname) < F.length(match)
    last = part(1, F.when(full, " ").otherwise(title), F.lit("surname"), F.lower(surname), surname)
    return (
        F.when(title == "", F.array(part(0, F.lit(""), kind, value, match)))
        .when(full, F.array(part(0, title, gender, F.lower(given), given), last))
        .otherwise(F.array(last))
    )


def _surrogate(key: str, attempt: int) -> Column:
    """The surrogate of ``(kind, value)`` at one attempt."""
    kind, value = F.col("kind"), F.col("value")
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, F.lit(str(attempt))), 512)

    def draw(hexes: Column, at: Column | int, below: int) -> Column:
        pair = F.substr(hexes, F.pmod(F.lit(2) * at, F.lit(126)).cast("int") + 1, F.lit(2))
        return F.pmod(F.conv(pair, 16, 10).cast("int"), F.lit(below))

    def letters(hexes: Column, text: Column) -> Column:
        def swap(char: Column, at: Column) -> Column:
            return (
                F.when(char.rlike("[0-9]"), draw(hexes, at, 10).cast("string"))
                .when(char.rlike(r"\p{IsCyrillic}"), F.substr(F.lit(SMALL_CYRILLIC), draw(hexes, at, 32) + 1, F.lit(1)))
                .when(char.rlike(r"\p{L}"), F.substr(F.lit(SMALL_LATIN), draw(hexes, at, 26) + 1, F.lit(1)))
                .otherwise(char)
            )

        return F.array_join(F.transform(F.split(text, ""), swap), "")

    def name(hexes: Column, ending: tuple[str, str]) -> Column:
        def spoken(syllables: tuple[str, ...], end: str) -> Column:
            table = F.array(*[F.lit(s) for s in syllables])
            chosen = F.transform(F.sequence(F.lit(0), F.lit(2 + attempt)), lambda i: F.get(table, draw(hexes, i, 16)))
            return F.concat(F.array_join(chosen, ""), F.lit(end))

        return F.when(value.rlike(r"\p{IsCyrillic}"), spoken(CYRILLIC, ending[1])).otherwise(spoken(LATIN, ending[0]))

    def of(hexes: Column) -> Column:
        local, domain = F.substring_index(value, "@", 1), F.split_part(F.substring_index(value, "@", -1), F.lit("."), F.lit(1))
        longer = F.lit("x" * max(0, attempt - 2))
        result = F.when(kind == "email", F.concat(letters(hexes, local), longer, F.lit("@"), letters(F.reverse(hexes), domain), F.lit(".example")))
        result = result.when(
            kind == "address", F.concat_ws(".", *[(draw(hexes, F.lit(i), 254) + 1).cast("string") for i in range(4)])
        ).when(kind == "number", letters(hexes, value))
        for who, ending in ENDINGS.items():
            result = result.when(kind == who, name(hexes, ending))
        return result

    return let(digest, of)


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``(kind, value, surrogate)`` for distinct ``(kind, value)`` rows, no surrogate twice per kind or itself a value."""
    values = saved(values.distinct(), "personal-values")
    taken = values.select("kind", F.col("value").alias("surrogate"))
    done, waiting = None, values
    for attempt in count():
        drawn = waiting.withColumn("surrogate", _surrogate(key, attempt)).join(taken, ["kind", "surrogate"], "left_anti")
        if done is not None:
            drawn = drawn.join(done.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        fresh = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate")
        done = saved(fresh if done is None else done.unionByName(fresh), "surrogates")
        waiting = values.join(done, ["kind", "value"], "left_anti")
        if waiting.isEmpty():
            return done


def _written_like(surrogate: Column, written: Column, kind: Column) -> Column:
    """The surrogate in the layout and case of the value as it was written."""
    slots = F.split(written, "[0-9]")
    own = F.size(slots) - 1 - F.length(surrogate)
    kept = F.substr(F.regexp_replace(written, r"\D", ""), F.lit(1), F.greatest(own, F.lit(0)))
    digits = F.split(F.concat(kept, surrogate), "")
    number = F.array_join(F.transform(slots, lambda slot, i: F.concat(slot, F.coalesce(F.get(digits, i), F.lit("")))), "")
    upper = (written == F.upper(written)) & (written != F.lower(written)) & (F.length(written) > 1)
    named = kind.isin(*ENDINGS)
    return (
        F.when(kind == "number", number).when(upper, F.upper(surrogate)).when(named, F.initcap(surrogate)).otherwise(surrogate)
    )


def _pattern(names: Column) -> Column:
    """What to look for in a text in which people are also called by the ``names`` alone; null for none."""
    return F.concat(F.lit(FOUND), F.coalesce(F.concat(F.lit(r"|(?<![\p{L}-])(?:"), names, F.lit(r")(?![\p{L}-])")), F.lit("")))


def _found(text: str) -> Column:
    """``(names, parts)`` of a text: names seen behind a title, joined, and the parts of all matches."""
    titled = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)), lambda m, i: _parts(m, i)))

    def with_names(parts: Column) -> Column:
        named = F.filter(parts, lambda part: part["kind"].isin(*ENDINGS))
        known = F.array_distinct(F.transform(named, lambda part: F.struct(part["written"].alias("written"), part["kind"].alias("kind"))))

        def again(known: Column) -> Column:
            names = F.array_join(F.array_distinct(F.transform(known, lambda name: name["written"])), "|")
            matches = F.regexp_extract_all(text, _pattern(names), F.lit(0))
            return F.struct(names.alias("names"), F.flatten(F.transform(matches, lambda m, i: _parts(m, i, known))).alias("parts"))

        return F.when(F.size(named) == 0, F.struct(F.lit(None).cast("string").alias("names"), parts.alias("parts"))).otherwise(let(known, again))

    return let(titled, with_names)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, replaced)``: every row's text with surrogates, and how many places were replaced.

    A name that stands behind a title once is replaced throughout its text.  The same ``key`` gives
    the same surrogates for the same corpus.  Anyone who knows it can try out who is behind a
    surrogate, so it must not be empty.  Null texts stay null.  Rows equal in id and text come
    out equal.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    found = keyed.select("id", "copy", _found("text").alias("found"))
    places = saved(
        found.select("id", "copy", "found.names", F.explode("found.parts").alias("part")).select("id", "copy", "names", "part.*"),
        "personal-places",
    )
    surrogates = assign_surrogates(places.select("kind", "value"), key)
    written = places.join(surrogates, ["kind", "value"]).select(
        "id", "copy", "names", "place",
        F.struct("part", F.concat("lead", _written_like(F.col("surrogate"), F.col("written"), F.col("kind"))).alias("new")).alias("part"),
    )
    whole = written.groupBy("id", "copy", "place").agg(F.sort_array(F.collect_set("part")).alias("parts"), F.any_value("names").alias("names"))
    whole = whole.select(
        F.col("id").alias("of"), F.col("copy").alias("of_copy"), "names",
        F.struct("place", F.array_join(F.transform("parts", lambda p: p["new"]), "").alias("new")).alias("place"),
    )
    replaced = whole.groupBy("of", "of_copy").agg(F.sort_array(F.collect_list("place")).alias("places"), F.any_value("names").alias("names"))
    joined = keyed.join(replaced, F.col("id").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("of_copy")), "left")
    between = F.split("text", _pattern(F.col("names")))
    new = F.transform(between, lambda text, i: F.concat(text, F.coalesce(F.get("places", i)["new"], F.lit(""))))
    return joined.select(
        "id",
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(new, "")).alias("text"),
        F.coalesce(F.size("places"), F.lit(0)).alias("replaced"),
    )
