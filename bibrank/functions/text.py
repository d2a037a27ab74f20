"""Text helpers: rendering ranks as report text and normalising names for fuzzy roster checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(value) -> Column:
    """A double as the shortest decimal text that reads back as the same value, never in exponent form.

    Spark's cast already produces the shortest round-tripping digits, such as ``1.0``
    or ``0.15000000000000002``, but switches to exponent form below 1e-3 and from 1e7
    on (``2.0E7``).  Those cases are rewritten positionally from the same digits, so
    no precision is lost and no rounding is introduced.
    """
    s = _col(value).cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    mantissa = F.substring_index(body, "E", 1)
    exponent = F.substring_index(body, "E", -1).cast("int")
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    n = F.length(digits)
    # exponent >= 0: the point moves right by `exponent` places.
    whole = exponent + 1
    large = F.when(
        n <= whole, F.concat(F.rpad(digits, whole, "0"), F.lit(".0"))
    ).otherwise(
        F.concat(
            F.substring(digits, F.lit(1), whole),
            F.lit("."),
            F.substring(digits, whole + 1, n),
        )
    )
    # exponent < 0: leading zeros after the point, trailing zeros of the digits dropped.
    significant = F.regexp_replace(digits, "0+$", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), significant)
    positional = F.when(exponent >= 0, large).otherwise(small)
    return F.when(body.contains("E"), F.concat(sign, positional)).otherwise(s)


def rank_line(node="node", rank="rank") -> Column:
    """One report line: the node exactly as stored, a tab, then the rank as :func:`double_text`."""
    return F.concat(_col(node), F.lit("\t"), double_text(rank))


def name_normal_form(name) -> Column:
    """Lower case (full Unicode mapping), full stops removed, whitespace runs collapsed, trimmed.

    Entities are left as written.  Two spellings with the same normal form differ only
    by case, full stops or spacing.
    """
    lowered = F.lower(_col(name))
    no_stops = F.replace(lowered, F.lit("."), F.lit(""))
    return F.trim(F.regexp_replace(no_stops, r"\s+", " "))
