"""Column expressions that turn marked-up text into plain text: character references, tags and white space."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character reference with its semicolon, a stretch without "&", or a lone "&".
_PIECES = r"(&#?[0-9A-Za-z]+;|[^&]+|&)"
_SPACE = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]+"
_REPLACEMENT = "�"


def _numbered(reference: Column) -> Column:
    """The character of ``&#233;`` or ``&#xE9;``; null for other text."""
    decimal = F.regexp_extract(reference, "^&#0*([0-9]{1,9});$", 1)
    hexadecimal = F.regexp_extract(reference, "^&#[xX]0*([0-9A-Fa-f]{1,7});$", 1)
    code = F.coalesce(F.nullif(decimal, F.lit("")), F.conv(F.nullif(hexadecimal, F.lit("")), 16, 10)).cast("long")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code)), 8, "0")), "UTF-32")
    # HTML reads the numbers 128 to 159 as the Windows characters of these bytes.
    windows = F.array(*[F.lit(bytes([i]).decode("cp1252", "ignore") or chr(i)) for i in range(128, 160)])
    return (
        F.when(code.between(128, 159), F.get(windows, (code - 128).cast("int")))
        .when(valid, character)
        .when(reference.rlike("^&#([0-9]+|[xX][0-9A-Fa-f]+);$"), F.lit(_REPLACEMENT))
    )


def decode_references(text: Column) -> Column:
    """``text`` with each HTML character reference that ends in ``;`` decoded once; unknown ones stay.

    So ``&amp;lt;`` gives ``&lt;``.  Text without ``&`` is passed through untouched.
    """
    names = {f"&{name}": character for name, character in html5.items() if name.endswith(";")}
    named = F.from_json(F.lit(json.dumps(names)), "map<string,string>")
    pieces = F.regexp_extract_all(text, F.lit(_PIECES), 1)
    decoded = F.transform(
        pieces,
        lambda piece: F.when(
            piece.startswith("&") & (F.length(piece) > 1), F.coalesce(F.try_element_at(named, piece), _numbered(piece), piece)
        ).otherwise(piece),
    )
    return F.when(text.contains("&"), F.array_join(decoded, "")).otherwise(text)


def plain_text(marked: Column) -> Column:
    """``marked`` without tags, then with its references decoded, then with single blanks and trimmed ends."""
    untagged = F.regexp_replace(marked, "<[^>]*>", "")
    return F.trim(F.regexp_replace(decode_references(untagged), _SPACE, " "))


def title(xml="xml") -> Column:
    """The text of a record's first title element as plain text; null without one."""
    column = F.col(xml) if isinstance(xml, str) else xml
    pattern = r"(?s)<title(?:\s[^>]*)?>(.*?)</title>"
    return F.when(column.rlike(pattern), plain_text(F.regexp_extract(column, pattern, 1)))
