"""Chat formatting: records of many layouts to canonical turns, and turns to one template.

A record's layout is told by its fingerprint, a hash of the nested field paths that hold a
value in it, such as ``messages[].role`` and ``messages[].content``.  Each known layout
declares its fields once; the fingerprints it can show follow from that, and select how the
record is read.  Reading many kinds of JSON files into one DataFrame gives records of this
form, with nulls in the fields that a record lacks.

The template is::

    <|im_start|>role
    text<|im_end|>

Inside a text, every ``<|`` gets a backslash between its two characters, and one more where
it has some already, so that no text can open or close a turn and reading back restores it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from bibrank.llm.text import let

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How records of one layout are read.

    Either ``listed`` names an array field and its elements' role and text fields, or
    ``said`` gives for each turn its role and the fields that make up its text.  Records
    may lack the ``optional`` paths.  ``roles`` renames roles.
    """

    name: str
    listed: tuple[str, str, str] | None = None
    said: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        if self.listed:
            field, role, text = self.listed
            return {f"{field}[].{role}", f"{field}[].{text}"}
        return {field for _, fields in self.said for field in fields}

    def path_sets(self) -> list[list[str]]:
        """Every set of paths that a record of this layout can show."""
        left_out = chain.from_iterable(combinations(self.optional, n) for n in range(len(self.optional) + 1))
        return [sorted(self.paths() - set(out)) for out in left_out]

    def turns(self, schema: StructType) -> Column:
        if self.listed:
            field, role, text = self.listed

            def turn(item: Column) -> Column:
                name = item[role].cast("string")
                for old, new in self.roles:
                    name = F.when(item[role] == old, new).otherwise(name)
                return F.struct(F.coalesce(name, F.lit("")).alias("role"), F.coalesce(item[text], F.lit("")).alias("text"))

            return F.transform(F.filter(field, lambda item: item.isNotNull()), turn)
        turns = []
        for role, fields in self.said:
            there = [F.col(f) for f in fields if f in schema.names]
            text = F.concat_ws("\n\n", *there)
            some = F.coalesce(*there).isNotNull() if there else F.lit(False)
            turns.append(F.when(some, F.struct(F.lit(role).alias("role"), text.alias("text"))))
        return F.array_compact(F.array(*turns))


LAYOUTS = (
    Layout("messages", listed=("messages", "role", "content"), optional=("messages[].content",)),
    Layout(
        "conversations",
        listed=("conversations", "from", "value"),
        optional=("conversations[].value",),
        roles=(("human", "user"), ("gpt", "assistant")),
    ),
    Layout(
        "instruction",
        said=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
        optional=("system", "input", "output"),
    ),
    Layout("completion", said=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("response", said=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("answer", said=(("user", ("question",)), ("assistant", ("answer",)))),
)


def _leaves(kind: DataType, path: str) -> Iterator[tuple[str, Callable[[Column], Column]]]:
    """Each leaf path below a field of type ``kind``, with the test for whether the field's value holds one."""

    def below(struct: StructType, start: str, reach: Callable) -> Iterator:
        for field in struct:
            for leaf, test in _leaves(field.dataType, f"{start}.{field.name}"):
                yield leaf, partial(reach, field.name, test)

    if isinstance(kind, StructType):
        yield from below(kind, path, lambda name, test, value: test(value[name]))
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
        yield from below(
            kind.elementType, f"{path}[]", lambda name, test, value: F.exists(value, lambda item: test(item[name]))
        )
    else:
        yield path, lambda value: value.isNotNull()


def fingerprint(schema: StructType, known: set[str]) -> Column:
    """A hash of the sorted nested paths, of those ``known``, that hold a value in a record."""
    found = {path: test(F.col(f.name)) for f in schema for path, test in _leaves(f.dataType, f.name) if path in known}
    paths = [F.when(there, F.lit(path)) for path, there in sorted(found.items())]
    return F.md5(F.concat_ws("\n", *paths))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` and ``turns``, an array of ``(role, text)``; existing columns of these names are replaced.

    Null texts are empty and null roles too.  Fields that no layout names don't count.  Records of an unknown layout, or without any turn, keep their
    row with both columns null.
    """
    readable = [x for x in layouts if any({p.split("[]")[0] for p in s} <= set(records.columns) for s in x.path_sets())]
    mark, name, turns = fingerprint(records.schema, set().union(*(x.paths() for x in layouts))), F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in readable:
        marks = [F.md5(F.lit("\n".join(paths))) for paths in layout.path_sets()]
        name = F.when(mark.isin(*marks), layout.name).otherwise(name)
        turns = F.when(F.col("layout") == layout.name, layout.turns(records.schema).cast(TURNS)).otherwise(turns)
    return records.withColumn("layout", name).withColumn("turns", turns)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def pieces(turns: str | Column) -> Column:
    """The formatted conversation as ``(text, loss)`` pieces: loss holds for assistant texts alone.

    A line break in a role becomes a blank.
    """

    def turn(item: Column) -> Column:
        head = F.concat(F.lit(START), escape(F.translate(item["role"], "\n", " ")), F.lit("\n"))
        parts = ((head, F.lit(False)), (escape(item["text"]), item["role"] == LEARNED_ROLE), (F.lit(END), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return F.flatten(F.transform(turns, turn))


def formatted(pieces: str | Column) -> Column:
    """The pieces' text in one string."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned_text(pieces: str | Column) -> Column:
    """All text under the loss mask as it was before escaping."""
    learned = F.filter(pieces, lambda p: p["loss"])
    return F.array_join(F.transform(learned, lambda p: unescape(p["text"])), "")


def read_turns(text: str | Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation, as they were before formatting."""

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(START) + 1))
        return let(F.substring_index(body, "\n", 1), lambda role: F.struct(
            unescape(role).alias("role"), unescape(F.substr(body, F.length(role) + 2)).alias("text")
        ))

    ended = F.split(text, END.replace("|", r"\|"))
    return F.transform(F.slice(ended, 1, F.size(ended) - 1), turn)


def records_from_rows(rows: DataFrame) -> DataFrame:
    """``(conv_id, messages)`` from one row per turn ``(conv_id, turn, role, text)``.

    Turns go by number, null first; equal numbers by role and text.
    """
    message = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("content"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
