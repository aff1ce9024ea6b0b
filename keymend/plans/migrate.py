"""The migration job: stage the repair, gate it, publish it, or leave everything as it was.

The repaired rows are written straight to the staging table (no copy-then-
delete) and every gate reads the staging data back, never the lineage that
produced it.  The live table is only touched by the final swap, so a failed
gate leaves it exactly as before and makes no backup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.functions.keys import DEFAULT_KEYS, Fold, Keys, lower_fold
from keymend.functions.schemas import GATE_SCHEMA
from keymend.operators import repair as rp
from keymend.operators.audit import id_violations
from keymend.plans.precheck import IdentityError, load_plan
from keymend.sources.catalog import PublishError, publish_swap, stage_copy

MIGRATION_GATES = ["unplanned", "not_removed", "unique_uuid", "unique_name"]


class PlanMissing(RuntimeError):
    """No valid plan was saved by a passing precheck."""


class GateFailed(RuntimeError):
    """A migration gate found violations; the live table was left unchanged."""

    def __init__(self, gates: list[tuple[str, int, bool]]):
        failed = ", ".join(f"{g}={v}" for g, v, ok in gates if not ok)
        super().__init__(f"migration gates failed: {failed}")
        self.gates = gates


@dataclass(frozen=True)
class TableNames:
    """Live, staging and backup table names; by default ``<prefix>uuid`` and friends."""

    live: str
    staging: str
    backup: str

    @staticmethod
    def with_prefix(prefix: str = "", base: str = "uuid") -> TableNames:
        return TableNames(f"{prefix}{base}", f"{prefix}{base}_new", f"{prefix}{base}_old")


def _check_identity(m: DataFrame, keys: Keys) -> None:
    if len(id_violations(m, keys).take(1)) > 0:
        raise IdentityError("mapping ids must be non-null and unique")


def stage_and_gate(
    spark: SparkSession,
    live: DataFrame,
    plan: DataFrame,
    staging: str,
    keys: Keys = DEFAULT_KEYS,
    fold: Fold = lower_fold,
) -> list[tuple[str, int, bool]]:
    """Write the repair of ``live`` to ``staging`` and evaluate the four gates on it.

    Returns ``(gate, violations, passed)`` for ``unplanned`` and ``not_removed``
    (plan against actual deletions) and ``unique_uuid`` and ``unique_name``
    (folded uniqueness of the staged rows), from one action.
    """
    staged = stage_copy(rp.repair(live, keys, fold), staging)
    removed = rp.removed_ids(live, staged, keys.id)
    diff = rp.plan_diff(plan.select("id"), removed)
    uv = rp.unique_violations(staged, keys, fold)
    counts = (
        diff.select(F.col("side").alias("gate"))
        .unionByName(uv.select(F.concat(F.lit("unique_"), F.col("key_kind")).alias("gate")))
        .groupBy("gate")
        .count()
        .collect()
    )
    found = {r["gate"]: int(r["count"]) for r in counts}
    return [(g, found.get(g, 0), found.get(g, 0) == 0) for g in MIGRATION_GATES]


def migrate_dry_run(
    spark: SparkSession,
    live: DataFrame,
    plan: DataFrame,
    staging: str,
    keys: Keys = DEFAULT_KEYS,
    fold: Fold = lower_fold,
) -> DataFrame:
    """Stage the repair and report the four migration gates; publish nothing."""
    _check_identity(live, keys)
    return spark.createDataFrame(stage_and_gate(spark, live, plan, staging, keys, fold), GATE_SCHEMA)


def migrate(
    spark: SparkSession,
    tables: TableNames,
    run_dir: str,
    keys: Keys = DEFAULT_KEYS,
    fold: Fold = lower_fold,
) -> DataFrame:
    """Repair the live table using the plan saved in ``run_dir`` and publish it.

    Raises :class:`PlanMissing` without a valid plan and :class:`GateFailed`
    when the staged repair deletes other rows than planned or leaves a folded
    key repeated; in both cases the live table is unchanged, no backup is
    made, and the staging table this run wrote is dropped again.  On success
    the former live table is kept as ``tables.backup`` and the new live table
    is returned.
    """
    plan = load_plan(spark, run_dir)
    if plan is None:
        raise PlanMissing(f"no valid plan in {run_dir}; run the precheck first")
    if spark.catalog.tableExists(tables.backup):
        raise PublishError(f"backup table {tables.backup} already exists; restore it or move it away first")
    live = spark.table(tables.live)
    _check_identity(live, keys)
    gates = stage_and_gate(spark, live, plan, tables.staging, keys, fold)
    if not all(ok for _, _, ok in gates):
        # The staging table was written by this run, so a refused run removes it.
        spark.sql(f"DROP TABLE IF EXISTS {tables.staging}")
        raise GateFailed(gates)
    return publish_swap(spark, tables.live, tables.staging, tables.backup)
