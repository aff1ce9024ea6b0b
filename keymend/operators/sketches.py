"""Fast estimates for very large mappings, before committing to the exact audit.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard error.  Heavy hitters use Spark's frequent-items summary
to find a bounded candidate list (at most ``1 / support`` keys per kind),
then count only those candidates exactly in one more pass, so the reported
shares are exact while no count of every group is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.keys import DEFAULT_KEYS, FN, FU, Fold, Keys, keyed_rows, lower_fold
from keymend.operators import audit, reconcile

RSD = 0.01


def approx_distinct_keys(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Estimated distinct folded names, uuids and (uuid, name) pairs, in one pass."""
    r = keyed_rows(m, keys, fold)
    pair = F.when(F.col(FU).isNotNull() & F.col(FN).isNotNull(), F.xxhash64(FU, FN))
    est = r.agg(
        F.approx_count_distinct(FN, RSD).alias("distinct_names"),
        F.approx_count_distinct(FU, RSD).alias("distinct_uuids"),
        F.approx_count_distinct(pair, RSD).alias("distinct_pairs"),
    )
    return est.select(
        F.expr(
            "stack(3, 'distinct_names', CAST(distinct_names AS DOUBLE),"
            " 'distinct_uuids', CAST(distinct_uuids AS DOUBLE),"
            " 'distinct_pairs', CAST(distinct_pairs AS DOUBLE)) AS (metric, value)"
        )
    )


def approx_hot_keys(
    m: DataFrame,
    keys: Keys = DEFAULT_KEYS,
    fold: Fold = lower_fold,
    min_share: float = 0.01,
    support: float = 0.0025,
) -> DataFrame:
    """Folded names and uuids holding at least ``min_share`` of the rows of their kind.

    ``share`` is rows with the key over rows with a non-null key of that kind.
    Candidates come from a frequent-items summary with ``support`` below
    ``min_share``, which never misses a key above the support; their counts
    are then exact.
    """
    r = keyed_rows(m, keys, fold)
    spark = m.sparkSession
    parts = []
    for kind, col in (("name", FN), ("uuid", FU)):
        present = r.where(F.col(col).isNotNull()).select(col)
        cands = present.stat.freqItems([col], support).first()[0]
        cands = [c for c in cands if c is not None]
        if not cands:
            continue
        total = present.count()
        parts.append(
            present.where(F.col(col).isin(cands))
            .groupBy(F.col(col).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("__n"))
            .select(
                F.lit(kind).alias("key_kind"),
                "key_value",
                (F.col("__n") / F.lit(float(total))).alias("share"),
            )
            .where(F.col("share") >= min_share)
        )
    if not parts:
        return spark.createDataFrame([], "key_kind string, key_value string, share double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_audit_summary(
    m: DataFrame, players: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold
) -> DataFrame:
    """The eight audit counts from aggregates only, as one job.

    Collision and dangling row counts are sums of group sizes (no join back
    to the rows), case pairs come from the distinct spellings, the plan size
    is exact, and the affected key counts are HyperLogLog estimates.  An
    empty finding is exactly zero.
    """
    r = keyed_rows(m, keys, fold)

    def rows_in_repeated(*cols: str) -> DataFrame:
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        g = r.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        return g.where(F.col("__n") > 1).agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("value"))

    name_groups = r.where(F.col(FN).isNotNull()).groupBy(FN).agg(F.count(F.lit(1)).alias("__n"))
    dangling = name_groups.join(audit.parent_names(players, fold=fold), FN, "left_anti").agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("value")
    )
    nc, uc = audit.name_collisions(m, keys, fold), audit.uuid_collisions(m, keys, fold)
    touched = nc.select("uuid", "name").unionByName(uc.select("uuid", "name"))
    affected = touched.agg(
        F.approx_count_distinct("uuid", RSD).alias("u"), F.approx_count_distinct("name", RSD).alias("n")
    )
    parts = {
        "duplicate_rows": rows_in_repeated(FU, FN),
        "name_collision_rows": rows_in_repeated(FN),
        "uuid_collision_rows": rows_in_repeated(FU),
        "dangling_rows": dangling,
        "case_mismatch_pairs": audit.case_mismatches(m, players, keys, fold).agg(
            F.count(F.lit(1)).alias("value")
        ),
        "planned_deletions": reconcile.deletion_plan(nc, uc).agg(F.count(F.lit(1)).alias("value")),
        "affected_uuids": affected.select(F.col("u").alias("value")),
        "affected_names": affected.select(F.col("n").alias("value")),
    }
    out = None
    for metric, df in parts.items():
        row = df.select(F.lit(metric).alias("metric"), F.col("value").cast("double").alias("value"))
        out = row if out is None else out.unionByName(row)
    return out
