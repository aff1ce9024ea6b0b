"""Joins that stay balanced when one key holds a large share of the rows.

Joining rows back to their per-key statistics shuffles every row by its key,
so a placeholder name on a third of the table would land in one task.
Spark's adaptive skew-join rule does not help here, because the statistics
side is an aggregate above its shuffle.  So the hot keys are handled
explicitly:

1. A key is *hot* when it holds more than one ``N``-th of the rows, so there are
   at most ``N`` hot keys and their list is safe to broadcast.
2. Each hot key gets so many salts that none holds more than about one
   ``N``-th of the rows.  A row of the large side takes one salt from a hash of
   its id, and the one-row-per-key side is repeated once per salt, which adds
   at most ``2 N`` rows.
3. The join runs on ``key + salt``, so a hot key's rows spread over that many
   tasks.  Cold keys have salt 0 and join exactly as before.

``N`` is the session setting ``keymend.skew.shares`` (default 2,000).  It should
be a few times the number of tasks that run at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__salt"
SALTS = "__salts"
NULL_SALTS = 1 << 20


def hot_keys(counts: DataFrame, on: list[str], count_col: str, total: Column | None = None) -> DataFrame:
    """The hot keys with their salt counts, from per-key row counts.

    ``total`` is the number of rows where the caller knows it; otherwise it is the sum of the counts.
    """
    shares = int(counts.sparkSession.conf.get("keymend.skew.shares", "2000"))
    counts = counts.where(reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in on))).select(*on, count_col)
    if total is None:
        total = counts.agg(F.sum(count_col)).scalar()
    share = F.col(count_col) * F.lit(shares) / total
    return counts.where(share > 1).select(*on, F.ceil(share).cast("int").alias(SALTS))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str,
    hot: DataFrame,
    spread_by: Column,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``on`` with the hot keys of ``hot`` spread over salts.

    ``small`` must be small per key (typically one row per key).  ``spread_by``
    is a column of ``big`` that varies within a key, usually the row id.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    marks = F.broadcast(hot)
    no_key = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in on))
    # Rows with a null key match nothing, so any salt is right and they spread over all tasks.
    salts = F.when(no_key, F.lit(NULL_SALTS)).otherwise(F.col(SALTS))
    b = big.join(marks, on, "left").withColumn(
        SALT, F.coalesce(F.pmod(F.xxhash64(spread_by), salts).cast("int"), F.lit(0))
    ).drop(SALTS)
    s = small.join(marks, on, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1))
    ).drop(SALTS)
    return b.join(s, [*on, SALT], how).drop(SALT)


def spread_join(big: DataFrame, small: DataFrame, on: list[str], how: str, spread_by: Column) -> DataFrame:
    """:func:`salted_join` with the hot keys counted in ``big`` itself, which is then read twice."""
    counts = big.groupBy(*on).agg(F.count(F.lit(1)).alias("__n"))
    return salted_join(big, small, on, how, hot_keys(counts, on, "__n"), spread_by)
