"""Find the rows that may have one of many keys, without moving the rows.

The keys are marked by their digests in a bitmap of fixed size, which every task gets.  A row whose key is marked
has one of the keys, or merely shares a bit with one: under 6% of other rows do so with 15 million keys.  An exact
join afterwards then moves only the marked rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymend.sources.workspace import stored

BITS = 1 << 28  # 32 MB if all of them are in use
PIECE = 1 << 12  # bits in one row of the bitmap; pieces without a marked key have no row


def key_marks(digests: DataFrame) -> DataFrame:
    """The bitmap ``(__piece, __bits)`` of the digests (bigint) in the only column of ``digests``; nulls are skipped."""
    bit = F.pmod(F.col(digests.columns[0]), F.lit(BITS))
    bits = digests.select(bit.alias("bit")).where("bit is not null")
    placed = bits.select(F.floor(F.col("bit") / PIECE).alias("__piece"), (F.col("bit") % PIECE).alias("bit"))
    # Keys are moved by piece and not merged from a bitmap of each task, which would be far larger.
    pieces = placed.repartition("__piece").groupBy("__piece").agg(F.bitmap_construct_agg("bit").alias("__bits"))
    return stored(pieces.select("__piece", F.substring("__bits", 1, PIECE // 8).alias("__bits")), "key-marks")


def with_mark(rows: DataFrame, digest: Column, marks: DataFrame, name: str) -> DataFrame:
    """``rows`` with the column ``name``: whether ``digest`` may be one of those in ``marks``."""
    placed = rows.withColumn("__bit", F.pmod(digest, F.lit(BITS))).withColumn("__piece", F.floor(F.col("__bit") / PIECE))
    byte = F.expr(f"conv(hex(substring(__bits, cast(__bit % {PIECE} div 8 as int) + 1, 1)), 16, 10)").cast("int")
    marked = F.coalesce(F.getbit(byte, (F.col("__bit") % 8).cast("int")) == 1, F.lit(False))
    return placed.join(F.broadcast(marks), "__piece", "left").withColumn(name, marked).drop("__piece", "__bit", "__bits")
