"""The precheck job: audit, reconcile, gate, and save the predicted deletions.

Every stage result is stored under the run folder and reused when complete,
so an interrupted precheck resumes without repeating finished scans or
lookups.  A run folder belongs to one input snapshot: the first run records
the mapping snapshot in it, and every later stage reads only that snapshot.

Six gates decide whether the repair may go ahead, in this order:

1. ``conflict_overlap`` - keys in a true name and a true uuid conflict at once;
2. ``ambiguous_names`` - names the authority holds more than one profile for;
3. ``dangling_with_profile`` - dangling rows the authority knows;
4. ``existence_mismatches`` - names breaking "no profile exactly when dangling";
5. ``uuid_survivors`` - uuid survivors the authority contradicts;
6. ``name_survivors`` - name survivors the authority contradicts.

The plan (the ids of ``deletion_plan``) is saved only when all six pass.  The
previous verdict is revoked before gating, so a failed run never leaves an
older plan usable.  All gate counts come back to the driver in one action;
no rows do.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keymend.functions.keys import DEFAULT_KEYS, Fold, Keys, lower_fold
from keymend.functions.schemas import GATE_SCHEMA, ID_SCHEMA
from keymend.operators import audit, reconcile
from keymend.sources.reports import bind_to_inputs, materialize_stage, read_report, write_report
from keymend.sources.snapshot import load_mapping_snapshot

GATES = [
    "conflict_overlap",
    "ambiguous_names",
    "dangling_with_profile",
    "existence_mismatches",
    "uuid_survivors",
    "name_survivors",
]

STAGES = [
    "snapshot",
    "sharing_rows",
    "name_collisions",
    "uuid_collisions",
    "duplicate_pairs",
    "affected_keys",
    "dangling_rows",
    "case_mismatches",
    "lookup_by_uuid",
    "lookup_by_name",
    "deletion_plan",
]

VERDICT_SCHEMA = T.StructType(
    [T.StructField("passed", T.BooleanType(), False), T.StructField("run", T.StringType(), False)]
)


class IdentityError(RuntimeError):
    """The mapping's id is not a valid row identity (null or repeated)."""


@dataclass
class PrecheckResult:
    """Gate rows, the stage folder, and which stages were reused from storage."""

    gates: DataFrame
    passed: bool
    reused: list[str] = field(default_factory=list)


def plan_paths(run_dir: str) -> tuple[str, str]:
    """Locations of the saved plan ids and of the verdict that validates them."""
    return f"{run_dir}/plan/ids", f"{run_dir}/plan/verdict"


def load_plan(spark: SparkSession, run_dir: str) -> DataFrame | None:
    """The saved plan of ``run_dir``, or ``None`` when no valid plan exists.

    A plan is valid only when its ids were written completely and the last
    precheck of the run folder passed every gate.  An empty plan is valid.
    """
    ids_path, verdict_path = plan_paths(run_dir)
    verdict = read_report(spark, verdict_path, VERDICT_SCHEMA)
    if verdict is None:
        return None
    row = verdict.first()
    if row is None or not row["passed"]:
        return None
    return read_report(spark, ids_path, ID_SCHEMA)


def _revoke_plan(spark: SparkSession, run_dir: str) -> None:
    _, verdict_path = plan_paths(run_dir)
    write_report(spark.createDataFrame([(False, "revoked")], VERDICT_SCHEMA), verdict_path)


def precheck(
    spark: SparkSession,
    mapping: DataFrame,
    players: DataFrame,
    profiles: DataFrame,
    run_dir: str,
    keys: Keys = DEFAULT_KEYS,
    fold: Fold = lower_fold,
    lookup_uuids: Callable[[DataFrame], DataFrame] | None = None,
    lookup_names: Callable[[DataFrame], DataFrame] | None = None,
    stop_after: str | None = None,
    lookup_inputs: dict[str, DataFrame] | None = None,
) -> PrecheckResult:
    """Run the precheck on ``mapping`` and store every stage under ``run_dir``.

    ``lookup_uuids`` and ``lookup_names`` answer affected keys (a
    ``key_kind, key_value`` DataFrame); by default they join the ``profiles``
    snapshot.  ``stop_after`` ends the run after the named stage, leaving the
    stored stages for a later resume.  A rerun first revokes the folder's earlier plan.
    A run folder is bound to its inputs and settings on its first run, and a
    rerun with others is refused.  ``lookup_inputs`` names the tables that the
    lookup functions read, so that they count as inputs too.  Inputs are never
    changed.
    """
    reused: list[str] = []

    def stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return materialize_stage(spark, f"{run_dir}/stages/{name}", build, lambda _: reused.append(name))

    _revoke_plan(spark, run_dir)
    named = [getattr(f, "__qualname__", type(f).__name__) for f in (fold, lookup_uuids, lookup_names)]
    inputs = {"mapping": mapping, "players": players, "profiles": profiles, **(lookup_inputs or {})}
    bind_to_inputs(spark, run_dir, inputs, f"{keys} {named}")
    snap = load_mapping_snapshot(spark, mapping, f"{run_dir}/stages/snapshot", keys)
    if len(snap.quarantine.take(1)) > 0:
        raise IdentityError("mapping ids must be non-null and unique; see the snapshot quarantine")
    m = snap.rows
    if stop_after == "snapshot":
        return PrecheckResult(_empty_gates(spark), False, reused)

    # Collisions are all among these, so the rest of the mapping isn't moved for them.
    sharing = stage("sharing_rows", lambda: audit.sharing_rows(m, keys, fold))

    # Independent stages are written concurrently: each is its own Spark job,
    # and the scheduler interleaves their tasks.
    first = _in_parallel(
        stage,
        {
            "name_collisions": lambda: audit.name_collisions(sharing.where("by_name"), fold=fold),
            "uuid_collisions": lambda: audit.uuid_collisions(sharing.where("by_uuid"), fold=fold),
            "duplicate_pairs": lambda: audit.duplicate_pairs(sharing.where("by_name and by_uuid"), fold=fold),
            "dangling_rows": lambda: audit.dangling_rows(m, players, keys, fold),
            "case_mismatches": lambda: audit.case_mismatches(m, players, keys, fold),
        },
    )
    name_coll, uuid_coll, dup = first["name_collisions"], first["uuid_collisions"], first["duplicate_pairs"]
    dangling, case = first["dangling_rows"], first["case_mismatches"]
    # Duplicate pairs are a subset of both collision kinds, so they add no keys.
    affected = stage("affected_keys", lambda: audit.affected_keys(name_coll, uuid_coll))
    if stop_after in STAGES[1:8]:
        return PrecheckResult(_empty_gates(spark), False, reused)

    answers = _in_parallel(
        stage,
        {
            "lookup_by_uuid": lambda: (lookup_uuids or (lambda k: reconcile.lookup_by_uuid(k, profiles)))(
                affected
            ),
            "lookup_by_name": lambda: (
                lookup_names or (lambda k: reconcile.lookup_by_name(k, profiles, fold))
            )(affected),
            "deletion_plan": lambda: reconcile.deletion_plan(name_coll, uuid_coll),
        },
    )
    by_uuid, by_name, plan = answers["lookup_by_uuid"], answers["lookup_by_name"], answers["deletion_plan"]
    if stop_after in ("lookup_by_uuid", "lookup_by_name", "deletion_plan"):
        return PrecheckResult(_empty_gates(spark), False, reused)

    findings = gate_findings(name_coll, uuid_coll, dangling, by_uuid, by_name, fold)
    summary = {
        "duplicate_rows": dup,
        "name_collision_rows": name_coll,
        "uuid_collision_rows": uuid_coll,
        "dangling_rows": dangling,
        "case_mismatch_pairs": case,
        "planned_deletions": plan,
        "affected_uuids": affected.where(F.col("key_kind") == "uuid"),
        "affected_names": affected.where(F.col("key_kind") == "name"),
    }
    counts = count_all({**{f"gate:{k}": v for k, v in findings.items()}, **summary}).collect()
    by_metric = {r["metric"]: int(r["value"]) for r in counts}

    write_report(
        spark.createDataFrame(
            [(k, by_metric[k]) for k in summary], "metric string, value bigint"
        ),
        f"{run_dir}/audit_summary",
    )
    gate_rows = [(g, by_metric[f"gate:{g}"], by_metric[f"gate:{g}"] == 0) for g in GATES]
    gates = spark.createDataFrame(gate_rows, GATE_SCHEMA)
    write_report(gates, f"{run_dir}/gates")
    passed = all(ok for _, _, ok in gate_rows)
    if passed:
        ids_path, verdict_path = plan_paths(run_dir)
        write_report(plan.select("id"), ids_path)
        write_report(spark.createDataFrame([(True, run_dir)], VERDICT_SCHEMA), verdict_path)
    return PrecheckResult(gates, passed, reused)


def gate_findings(
    name_coll: DataFrame, uuid_coll: DataFrame, dangling: DataFrame, by_uuid: DataFrame, by_name: DataFrame, fold: Fold = lower_fold
) -> dict[str, DataFrame]:
    """What each gate finds wrong; a gate passes when its rows are none."""
    u_surv, n_surv = reconcile.uuid_survivors(uuid_coll), reconcile.name_survivors(name_coll)
    return {
        "conflict_overlap": audit.conflict_overlap(name_coll, uuid_coll),
        "ambiguous_names": by_name.where(F.col("status") == reconcile.AMBIGUOUS),
        "dangling_with_profile": reconcile.dangling_with_profile(dangling, by_name),
        "existence_mismatches": reconcile.existence_mismatches(by_name, dangling),
        "uuid_survivors": reconcile.verify_uuid_survivors(u_surv, by_uuid, dangling, fold),
        "name_survivors": reconcile.verify_name_survivors(n_surv, by_name, dangling),
    }


def _in_parallel(stage, builders: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Materialize independent stages concurrently; returns them by name."""
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(stage, name, build) for name, build in builders.items()}
        return {name: f.result() for name, f in futures.items()}


def count_all(frames: dict[str, DataFrame]) -> DataFrame:
    """One DataFrame of ``metric, value`` row counts, evaluated by a single action."""
    parts = [df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(k).alias("metric"), "value")
             for k, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _empty_gates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], GATE_SCHEMA)
