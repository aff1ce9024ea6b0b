"""Exact order statistics without sorting the whole table on one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, col: str, k: int, buckets: int = 4096) -> int | None:
    """The value at 0-based position ``k`` of ``col`` in ascending order (nulls skipped).

    Each pass counts the values per bucket of the current value range (a
    grouped aggregate with at most ``buckets`` groups, so only bucket counts
    reach the driver), keeps the bucket that holds position ``k``, and narrows
    the range to it.  Integer ranges shrink by a factor of ``buckets`` per
    pass, so a 64-bit range needs at most six passes.
    """
    values = df.select(F.col(col).cast("long").alias("v")).where(F.col("v").isNotNull())
    lo_hi = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n")).first()
    if lo_hi is None or lo_hi["n"] is None or k < 0 or k >= lo_hi["n"]:
        return None
    lo, hi, offset = int(lo_hi["lo"]), int(lo_hi["hi"]), 0
    while lo < hi:
        width = (hi - lo) // buckets + 1
        # Exact integral division: the offset may not fit a long, so it is a decimal.
        b = F.expr(f"(CAST(v AS DECIMAL(38,0)) - CAST({lo} AS DECIMAL(38,0))) div CAST({width} AS DECIMAL(38,0))")
        counts = (
            values.where((F.col("v") >= lo) & (F.col("v") <= hi))
            .groupBy(b.alias("b"))
            .count()
            .orderBy("b")
            .collect()
        )
        for row in counts:
            if offset + row["count"] > k:
                new_lo = lo + row["b"] * width
                hi = min(hi, new_lo + width - 1)
                lo = new_lo
                break
            offset += row["count"]
        if width == 1:
            return lo
    return lo
