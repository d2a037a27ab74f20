"""Join helpers that keep broadcasts behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is shipped whole to every executor.  Its size is measured as
# the bytes of all values written out as text plus a fixed share per value.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
VALUE_OVERHEAD = 16


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast join only after measuring it.

    Beyond ``max_bytes`` the frame is returned unmarked, so the planner falls back to a
    shuffled join (and AQE may still pick a broadcast from runtime sizes).
    """
    size = F.lit(VALUE_OVERHEAD * len(df.columns))
    for name in df.columns:
        size = size + F.coalesce(F.octet_length(df[name].cast("string")), F.lit(0))
    total = df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
