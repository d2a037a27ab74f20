"""Column-level building blocks shared by the operators."""

from bibrank.functions.text import double_text, name_normal_form, rank_line
from bibrank.functions.xml import (
    CITE_PATTERN,
    NAME_PATTERN,
    NAME_TAGS,
    PUBLICATION_TYPES,
    VENUE_PATTERN,
    VENUE_TAGS,
    attribute,
    citations,
    modified_date,
    name_pattern,
    names,
    record_key,
    start_tag,
    venue,
    venue_pattern,
)

__all__ = [
    "CITE_PATTERN",
    "NAME_PATTERN",
    "NAME_TAGS",
    "PUBLICATION_TYPES",
    "VENUE_PATTERN",
    "VENUE_TAGS",
    "attribute",
    "citations",
    "double_text",
    "modified_date",
    "name_normal_form",
    "name_pattern",
    "names",
    "rank_line",
    "record_key",
    "start_tag",
    "venue",
    "venue_pattern",
]
