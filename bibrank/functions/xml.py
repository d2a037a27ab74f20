"""Column expressions that read fields out of one bibliography record's XML text.

A record is the raw text of one element, start tag to end tag, one child element per
line.  Fields are found with regular expressions rather than an XML parser: records
are not validated, entities such as ``M&ouml;ller`` stay as written, and each
expression runs JVM-side inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven element names that hold a publication, in the order the dump format lists them.
PUBLICATION_TYPES = (
    "article",
    "inproceedings",
    "proceedings",
    "book",
    "incollection",
    "phdthesis",
    "mastersthesis",
)

# Child elements that name a person, and child elements that name the venue.
NAME_TAGS = ("author", "editor")
VENUE_TAGS = ("journal", "publisher", "school", "booktitle")


def name_pattern(tags=NAME_TAGS) -> str:
    """Greedy, single-line pattern whose group 1 is a person's name.

    Attributes on the element are allowed.  Because both ``.*`` are greedy and ``.``
    stops at a line break, two elements on one line yield only the later name and an
    element broken over two lines yields nothing.
    """
    alt = "|".join(tags)
    return f"<(?:{alt}).*>(.*)</(?:{alt})>"


def venue_pattern(tags=VENUE_TAGS) -> str:
    """Greedy, single-line pattern whose group 1 is a venue; elements with attributes never match."""
    alt = "|".join(tags)
    return f"<(?:{alt})>(.*)</(?:{alt})>"


NAME_PATTERN = name_pattern()
VENUE_PATTERN = venue_pattern()
# A cited key; the lazy group keeps two citations on one line apart.
CITE_PATTERN = "<cite>(.*?)</cite>"
# Placeholder the dump writes for a reference whose key is unknown.
UNKNOWN_CITATION = "..."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def names(xml="xml", pattern: str = NAME_PATTERN) -> Column:
    """All names of a record in document order, repeats kept, text exactly as written."""
    return F.regexp_extract_all(_col(xml), F.lit(pattern), 1)


def venue(xml="xml", pattern: str = VENUE_PATTERN) -> Column:
    """The first venue element in document order, ``""`` for an empty one, or null when none matches.

    ``regexp_extract`` alone returns ``""`` for "no match", which could not be told
    apart from an empty venue element, hence the guard.
    """
    x = _col(xml)
    return F.when(x.rlike(pattern), F.regexp_extract(x, pattern, 1))


def citations(xml="xml") -> Column:
    """Cited keys in document order, repeats kept, without the unknown-reference placeholder."""
    found = F.regexp_extract_all(_col(xml), F.lit(CITE_PATTERN), 1)
    return F.filter(found, lambda c: c != F.lit(UNKNOWN_CITATION))


def start_tag(xml="xml") -> Column:
    """The record's start tag: its text up to the first ``>``."""
    return F.substring_index(_col(xml), ">", 1)


def attribute(name: str, xml="xml") -> Column:
    """Value of a double-quoted attribute of the start tag, or null when the tag lacks it."""
    tag = start_tag(xml)
    pattern = rf'\s{name}="([^"]*)"'
    return F.when(tag.rlike(pattern), F.regexp_extract(tag, pattern, 1))


def record_key(xml="xml") -> Column:
    """The publication key: the ``key`` attribute of the start tag."""
    return attribute("key", xml)


def modified_date(xml="xml") -> Column:
    """The ``mdate`` attribute as a date; null when absent or not a ``yyyy-MM-dd`` date."""
    return F.try_to_date(attribute("mdate", xml), "yyyy-MM-dd")


def publication_year(xml="xml") -> Column:
    """The number in the first ``<year>`` element of four ASCII digits, or null."""
    return F.nullif(F.regexp_extract(_col(xml), "<year>([0-9]{4})</year>", 1), F.lit("")).cast("int")
