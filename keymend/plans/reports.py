"""Entry points that run one audit, check or job over a folder of tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``uuid_mapping``, ``players``, ``profiles`` and ``api_responses`` as Parquet,
and returns a DataFrame.  Jobs that keep results (reports, stages, catalog
tables) work in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid as _uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.functions.keys import FN, FU, keyed_rows
from keymend.functions.schemas import API_RESPONSES_SCHEMA, MAPPING_SCHEMA, NAME_COLLISIONS_SCHEMA
from keymend.operators import audit, forms, graph, reconcile, remote, repair, sketches
from keymend.operators.selection import kth_smallest
from keymend.plans import fleet, intake, partial, settlement
from keymend.plans import migrate as mg
from keymend.plans import precheck as pc
from keymend.sources import catalog, lookup_log, reports, snapshot
from keymend.sources import tables as tbl
from keymend.sources.tables import LakeFolder, read_table
from keymend.sources.workspace import new_work_dir, stored
from keymend.streaming import incremental as inc


def _mapping(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "uuid_mapping")


def _players(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "players")


def _profiles(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "profiles")


def _api(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "api_responses")


# ---------------------------------------------------------------- audits


def duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose folded (uuid, name) pair repeats."""
    return audit.duplicate_pairs(_mapping(spark, tables_dir))


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose folded name repeats, with the distinct uuids claiming it."""
    return audit.name_collisions(_mapping(spark, tables_dir))


def uuid_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose folded uuid repeats, with the distinct names it carries."""
    return audit.uuid_collisions(_mapping(spark, tables_dir))


def dangling_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose name has no player."""
    return audit.dangling_rows(_mapping(spark, tables_dir), _players(spark, tables_dir))


def case_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings that parent and mapping write differently only in case."""
    return audit.case_mismatches(_mapping(spark, tables_dir), _players(spark, tables_dir))


def _collision_findings(m: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Name and uuid collisions from one stored pass over the mapping."""
    return audit.collisions_of(stored(audit.colliding_rows(m), "colliding-rows"))


def affected_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct exact uuids and names of duplicates and collisions."""
    # Duplicates are collisions of both kinds, so they add no keys.
    return _affected(_mapping(spark, tables_dir))


def conflict_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys in a true name conflict and a true uuid conflict at once."""
    return audit.conflict_overlap(*_collision_findings(_mapping(spark, tables_dir)))


def _counts(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """``metric, value`` rows from several aggregates of one frame; a missing sum is 0."""
    one = lambda k: F.struct(F.lit(k).alias("metric"), F.coalesce(F.col(k), F.lit(0)).cast("long").alias("value"))
    return df.agg(*(c.alias(k) for k, c in counts.items())).select(F.inline(F.array(*map(one, counts))))


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight headline counts of an audit.

    Groups are counted by their sizes, without a join back to the rows.  All else comes from the
    stored colliding rows.
    """
    m, p = _mapping(spark, tables_dir), _players(spark, tables_dir)
    rows = stored(audit.colliding_rows(m), "colliding-rows")
    nc, uc = audit.collisions_of(rows)
    sizes = lambda df, *on: df.dropna(subset=[*on]).groupBy(*on).agg(F.count(F.lit(1)).alias("n"))
    names = sizes(keyed_rows(m), FN).join(audit.parent_names(p), FN, "left_anti")
    is_kind = lambda kind: F.count_if(F.col("key_kind") == kind)
    parts = [
        _counts(rows, {"name_collision_rows": F.count("name_count"), "uuid_collision_rows": F.count("uuid_count")}),
        _counts(sizes(keyed_rows(rows), FU, FN).where("n > 1"), {"duplicate_rows": F.sum("n")}),
        _counts(names, {"dangling_rows": F.sum("n")}),
        _counts(audit.case_mismatches(m, p), {"case_mismatch_pairs": F.count(F.lit(1))}),
        _counts(reconcile.deletion_plan(nc, uc), {"planned_deletions": F.count(F.lit(1))}),
        _counts(audit.affected_keys(rows), {"affected_uuids": is_kind("uuid"), "affected_names": is_kind("name")}),
    ]
    return reduce(DataFrame.unionByName, parts)


def chain_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows caught in a name conflict and a uuid conflict at once."""
    return audit.chain_rows(_mapping(spark, tables_dir))


def collision_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per repeated folded name and uuid."""
    return audit.collision_groups(_mapping(spark, tables_dir))


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most repeated folded names and uuids."""
    return audit.hot_keys(_mapping(spark, tables_dir))


def case_variants_in_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names the mapping spells in several letter cases."""
    return audit.case_variants_in_mapping(_mapping(spark, tables_dir))


def unmapped_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players with no mapping row."""
    return audit.unmapped_players(_mapping(spark, tables_dir), _players(spark, tables_dir))


def parent_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose folded name is not unique in the parent table."""
    return audit.parent_name_conflicts(_players(spark, tables_dir))


def null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows lacking a uuid or a name."""
    return audit.null_key_rows(_mapping(spark, tables_dir))


def id_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated ids."""
    return audit.id_violations(_mapping(spark, tables_dir))


def uuid_format_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose uuid is not 32 lower-case hex digits."""
    return forms.uuid_format_violations(_mapping(spark, tables_dir))


def uuid_form_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uuids written in several forms of one identifier."""
    return forms.uuid_form_variants(_mapping(spark, tables_dir))


def name_whitespace_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names padded with white space, and whether the trimmed name clashes."""
    return forms.name_whitespace_variants(_mapping(spark, tables_dir))


def casefold_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name pairs equal under full case folding but not lower-casing."""
    return forms.casefold_collisions(_mapping(spark, tables_dir))


def audit_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collision rows whose group gained rows above the id at 90% of the table."""
    m = _mapping(spark, tables_dir)
    n = m.where(F.col("id").isNotNull()).count()
    w = kth_smallest(m, "id", (9 * n) // 10) if n else None
    if w is None:
        return audit.audit_new_rows(m.limit(0), 0)
    return audit.audit_new_rows(m, w)


# ------------------------------------------------------------ reconcile


def _affected(m: DataFrame) -> DataFrame:
    return audit.affected_keys(audit.colliding_rows(m))


def ambiguous_authority_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded names held by several authority profiles."""
    return reconcile.ambiguous_authority_names(_profiles(spark, tables_dir))


def lookup_by_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The authority's answer for each affected uuid."""
    return reconcile.lookup_by_uuid(_affected(_mapping(spark, tables_dir)), _profiles(spark, tables_dir))


def lookup_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The authority's answer for each affected name."""
    return reconcile.lookup_by_name(_affected(_mapping(spark, tables_dir)), _profiles(spark, tables_dir))


def _lookups(spark: SparkSession, d: str):
    m, p, prof = _mapping(spark, d), _players(spark, d), _profiles(spark, d)
    nc, uc = _collision_findings(m)
    aff = audit.affected_keys(nc, uc)
    return (
        nc,
        uc,
        audit.dangling_rows(m, p),
        reconcile.lookup_by_uuid(aff, prof),
        reconcile.lookup_by_name(aff, prof),
    )


def dangling_with_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dangling rows whose name the authority knows."""
    _, _, dangling, _, by_name = _lookups(spark, tables_dir)
    return reconcile.dangling_with_profile(dangling, by_name)


def existence_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Looked-up names breaking "no profile exactly when dangling"."""
    _, _, dangling, _, by_name = _lookups(spark, tables_dir)
    return reconcile.existence_mismatches(by_name, dangling)


def uuid_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest-id row per exact uuid among uuid collisions."""
    return reconcile.uuid_survivors(audit.uuid_collisions(_mapping(spark, tables_dir)))


def name_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest-id row per exact name among name collisions."""
    return reconcile.name_survivors(audit.name_collisions(_mapping(spark, tables_dir)))


def verify_uuid_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uuid survivors that the authority contradicts."""
    _, uc, dangling, by_uuid, _ = _lookups(spark, tables_dir)
    return reconcile.verify_uuid_survivors(reconcile.uuid_survivors(uc), by_uuid, dangling)


def verify_name_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name survivors that the authority contradicts."""
    nc, _, dangling, _, by_name = _lookups(spark, tables_dir)
    return reconcile.verify_name_survivors(reconcile.name_survivors(nc), by_name, dangling)


def deletion_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the precheck predicts the repair deletes."""
    return reconcile.deletion_plan(*_collision_findings(_mapping(spark, tables_dir)))


def authority_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose uuid the authority knows under another name."""
    return reconcile.authority_name_drift(_mapping(spark, tables_dir), _profiles(spark, tables_dir))


def reconcile_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row classified by the authority's view of its uuid and name."""
    return reconcile.reconcile_all_rows(_mapping(spark, tables_dir), _profiles(spark, tables_dir))


def reconcile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per authority status combination."""
    return reconcile.reconcile_summary(reconcile_all_rows(spark, tables_dir))


# --------------------------------------------------------------- repair


def duplicate_losers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the repair deletes as plain duplicates."""
    return repair.duplicate_losers(_mapping(spark, tables_dir))


def name_losers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the repair deletes for a name claimed by several uuids."""
    return repair.name_losers(_mapping(spark, tables_dir))


def uuid_losers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the repair deletes for a uuid carrying several names."""
    return repair.uuid_losers(_mapping(spark, tables_dir))


def apply_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired mapping."""
    return repair.repair(_mapping(spark, tables_dir))


def removed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the repair removes."""
    m = _mapping(spark, tables_dir)
    return repair.deleted_ids(m)


def plan_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against actual deletions."""
    m = _mapping(spark, tables_dir)
    planned = reconcile.deletion_plan(*_collision_findings(m))
    return repair.plan_diff(planned, stored(repair.deleted_ids(m), "deleted-ids"))


def unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded uuids and names occurring on several rows."""
    return repair.unique_violations(_mapping(spark, tables_dir))


def repair_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-by-row explanation of the repair and the plan."""
    m = _mapping(spark, tables_dir)
    return repair.repair_verdicts(m, reconcile.deletion_plan(*_collision_findings(m)))


def names_lost_by_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded names the repair leaves without any row."""
    m = _mapping(spark, tables_dir)
    return repair.names_lost_by_repair(m)


def uuids_lost_by_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded uuids the repair leaves without any row."""
    m = _mapping(spark, tables_dir)
    return repair.uuids_lost_by_repair(m)


def deleted_row_heirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept rows that hold the name and the uuid of each deleted row."""
    return repair.deleted_row_heirs(_mapping(spark, tables_dir))


def affected_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who lose a uuid in the repair."""
    return repair.affected_players(_mapping(spark, tables_dir), _players(spark, tables_dir))


def settle_by_authority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What becomes of each row in a conflict when the authority decides."""
    out = new_work_dir(spark, "settlement")
    inputs = _mapping(spark, tables_dir), _players(spark, tables_dir), _profiles(spark, tables_dir)
    return settlement.settle(*inputs, f"{out}/settled", f"{out}/review")


def fill_unmapped_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the authority adds for players whom the repair leaves without a row."""
    out = new_work_dir(spark, "completed")
    inputs = _mapping(spark, tables_dir), _players(spark, tables_dir), _profiles(spark, tables_dir)
    return settlement.complete(*inputs, f"{out}/mapping")


# ----------------------------------------------------------- lookup log


def stale_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged answers that the authority no longer gives."""
    answers = stored(lookup_log.load_lookup_log(_api(spark, tables_dir)), "answers")
    return lookup_log.stale_lookups(answers, _profiles(spark, tables_dir))


def fetch_profiles_remote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answers of a recorded authority service for all affected keys, asked again after failures."""
    asked = stored(_affected(_mapping(spark, tables_dir)), "affected-keys")
    recorded = read_table(spark, tables_dir, "service_answers")
    parts = [remote.replay_lookups(asked, kind, recorded).select(F.lit(kind).alias("key_kind"), "*") for kind in ("uuid", "name")]
    return parts[0].union(parts[1])


def load_lookup_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest usable logged answer per asked key."""
    return lookup_log.load_lookup_log(_api(spark, tables_dir))


def lookup_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged keys without any usable answer."""
    return lookup_log.lookup_failures(_api(spark, tables_dir))


def resume_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affected keys still to be looked up, given the log."""
    m = _mapping(spark, tables_dir)
    return lookup_log.resume_lookups(
        _affected(m),
        lookup_log.load_lookup_log(_api(spark, tables_dir)),
    )


def logged_lookup_by_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affected uuids answered from the lookup log, the rest from the snapshot."""
    m, prof = _mapping(spark, tables_dir), _profiles(spark, tables_dir)
    answers = lookup_log.load_lookup_log(_api(spark, tables_dir))
    return lookup_log.lookups_from_log(
        _affected(m), "uuid", answers, lambda rest: reconcile.lookup_by_uuid(rest, prof)
    )


def logged_lookup_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affected names answered from the lookup log, the rest from the snapshot."""
    m, prof = _mapping(spark, tables_dir), _profiles(spark, tables_dir)
    answers = lookup_log.load_lookup_log(_api(spark, tables_dir))
    return lookup_log.lookups_from_log(
        _affected(m), "name", answers, lambda rest: reconcile.lookup_by_name(rest, prof)
    )


# ------------------------------------------------------ sources and sinks


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mapping read by prefix and base name from a lake folder."""
    return tbl.table_scan(spark, LakeFolder(tables_dir), "uuid_mapping", prefix="")


def load_mapping_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frozen, identity-checked mapping snapshot."""
    work = new_work_dir(spark, "snapshot")
    snap = snapshot.load_mapping_snapshot(spark, _mapping(spark, tables_dir), work)
    return snap.rows


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name collisions saved as JSON and read back."""
    path = new_work_dir(spark, "report")
    reports.write_report(audit.name_collisions(_mapping(spark, tables_dir)), path)
    return spark.read.schema(NAME_COLLISIONS_SCHEMA).option("mode", "FAILFAST").json(path)


def read_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A saved name-collision report loaded with its declared schema."""
    path = new_work_dir(spark, "report")
    reports.write_report(audit.name_collisions(_mapping(spark, tables_dir)), path)
    return reports.read_report(spark, path, NAME_COLLISIONS_SCHEMA)


def materialize_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dangling rows stored as a stage and reused on the second call."""
    path = new_work_dir(spark, "stage")
    m, p = _mapping(spark, tables_dir), _players(spark, tables_dir)
    reports.materialize_stage(spark, path, lambda: audit.dangling_rows(m, p), inputs=[m, p])
    return reports.materialize_stage(spark, path, lambda: audit.dangling_rows(m, p), inputs=[m, p])


def _scratch_db(spark: SparkSession, label: str) -> str:
    work = new_work_dir(spark, label)
    name = f"keymend_{label}_{_uuid.uuid4().hex[:10]}"
    return catalog.create_database(spark, name, f"{work}/db")


def stage_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mapping copied to a staging table and read back."""
    db = _scratch_db(spark, "stage")
    return catalog.stage_copy(_mapping(spark, tables_dir), f"{db}.uuid_new")


def _published(spark: SparkSession, tables_dir: str, label: str) -> mg.TableNames:
    db = _scratch_db(spark, label)
    names = mg.TableNames.with_prefix(f"{db}.")
    live = catalog.stage_copy(_mapping(spark, tables_dir), names.live)
    catalog.stage_copy(repair.repair(live), names.staging)
    catalog.publish_swap(spark, names.live, names.staging, names.backup)
    return names


def publish_swap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live table after publishing the repaired mapping."""
    return spark.table(_published(spark, tables_dir, "publish").live)


def publish_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live view after it was switched from the mapping to its repaired version."""
    db = _scratch_db(spark, "versions")
    first = catalog.stage_copy(_mapping(spark, tables_dir), f"{db}.uuid_v1")
    catalog.publish_version(spark, f"{db}.uuid", f"{db}.uuid_v1", f"{db}.uuid_old")
    catalog.stage_copy(repair.repair(first), f"{db}.uuid_v2")
    return catalog.publish_version(spark, f"{db}.uuid", f"{db}.uuid_v2", f"{db}.uuid_old")


def restore_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live table after a publish is undone."""
    names = _published(spark, tables_dir, "restore")
    return catalog.restore_backup(spark, names.live, names.staging, names.backup)


# ----------------------------------------------------------------- jobs


def _run_precheck(spark: SparkSession, tables_dir: str, run_dir: str, **kw) -> pc.PrecheckResult:
    return pc.precheck(
        spark,
        _mapping(spark, tables_dir),
        _players(spark, tables_dir),
        _profiles(spark, tables_dir),
        run_dir,
        **kw,
    )


def precheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six precheck gates."""
    return _run_precheck(spark, tables_dir, new_work_dir(spark, "precheck")).gates


def precheck_with_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six precheck gates with lookups answered from the logged answers first."""
    prof = _profiles(spark, tables_dir)
    answers = lookup_log.load_lookup_log(_api(spark, tables_dir))
    return _run_precheck(
        spark,
        tables_dir,
        new_work_dir(spark, "precheck"),
        lookup_uuids=lambda k: lookup_log.lookups_from_log(
            k, "uuid", answers, lambda rest: reconcile.lookup_by_uuid(rest, prof)
        ),
        lookup_names=lambda k: lookup_log.lookups_from_log(
            k, "name", answers, lambda rest: reconcile.lookup_by_name(rest, prof)
        ),
        lookup_inputs={"answers": answers},
    ).gates


def precheck_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The precheck gates after a run stopped following its lookups is resumed."""
    run_dir = new_work_dir(spark, "precheck")
    _run_precheck(spark, tables_dir, run_dir, stop_after="lookup_by_uuid")
    return _run_precheck(spark, tables_dir, run_dir).gates


def migrate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live table after a precheck and a migration attempt."""
    db = _scratch_db(spark, "migrate")
    names = mg.TableNames.with_prefix(f"{db}.")
    live = catalog.stage_copy(_mapping(spark, tables_dir), names.live)
    run_dir = new_work_dir(spark, "precheck")
    pc.precheck(spark, live, _players(spark, tables_dir), _profiles(spark, tables_dir), run_dir)
    try:
        return mg.migrate(spark, names, run_dir)
    except (mg.PlanMissing, mg.GateFailed):
        return spark.table(names.live)


def migrate_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four migration gates for the deletion plan, with nothing published."""
    db = _scratch_db(spark, "dryrun")
    m = _mapping(spark, tables_dir)
    plan = reconcile.deletion_plan(*_collision_findings(m))
    return mg.migrate_dry_run(spark, m, plan, f"{db}.uuid_new")


def guard_new_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on each of the newest tenth of the rows, written to a live table that holds the repaired rest."""
    db = _scratch_db(spark, "intake")
    m = _mapping(spark, tables_dir)
    n = m.count()
    first_new = kth_smallest(m, "id", (9 * n) // 10) if n else 0
    catalog.stage_copy(repair.repair(m.where(F.col("id") < first_new)), f"{db}.uuid")
    return intake.take_writes(spark, f"{db}.uuid", m.where(F.col("id") >= first_new), f"{db}.uuid_refused")


def repair_safe_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a repair does with each row of a conflict cluster, cluster by cluster."""
    out = new_work_dir(spark, "safe-clusters")
    inputs = _mapping(spark, tables_dir), _players(spark, tables_dir), _profiles(spark, tables_dir)
    return partial.repair_safe_clusters(*inputs, f"{out}/repaired", f"{out}/review")


def migrate_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mappings of all sites after those that pass were repaired."""
    names = mg.TableNames.with_prefix(f"{_scratch_db(spark, 'fleet')}.")
    catalog.stage_copy(read_table(spark, tables_dir, "fleet_mapping"), names.live)
    players, profiles = (read_table(spark, tables_dir, t) for t in ("fleet_players", "fleet_profiles"))
    return fleet.migrate_fleet(spark, names, players, profiles, new_work_dir(spark, "fleet"))


# ---------------------------------------------------------------- graph


def conflict_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of rows linked by shared folded names or uuids."""
    return graph.conflict_clusters(_mapping(spark, tables_dir))


def greedy_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by the ascending-id greedy repair."""
    return graph.greedy_repair(_mapping(spark, tables_dir))


# ------------------------------------------------------------- sketches


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct folded names, uuids and pairs."""
    return sketches.approx_distinct_keys(_mapping(spark, tables_dir))


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded keys holding at least 1% of their kind's rows."""
    return sketches.approx_hot_keys(_mapping(spark, tables_dir))


def approx_audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight audit counts from aggregates and sketches."""
    return sketches.approx_audit_summary(_mapping(spark, tables_dir), _players(spark, tables_dir))


# ------------------------------------------------------------ streaming


def _table_stream(tables_dir: str, table: str, schema) -> inc.StreamSource:
    # As a pattern, the path may be one file as well as a folder of files.
    return inc.StreamSource(f"{tables_dir}/{table}.parque[t]", schema)


def _collision_stream(spark: SparkSession, tables_dir: str) -> inc.CollisionStream:
    job = inc.CollisionStream(
        spark, _table_stream(tables_dir, "uuid_mapping", MAPPING_SCHEMA), new_work_dir(spark, "stream")
    )
    job.start().awaitTermination()
    return job


def streaming_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name collisions kept current by a stream over the mapping."""
    return _collision_stream(spark, tables_dir).name_collisions()


def streaming_uuid_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uuid collisions kept current by a stream over the mapping."""
    return _collision_stream(spark, tables_dir).uuid_collisions()


def streaming_dangling_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dangling rows flagged by a stream over the mapping."""
    out = new_work_dir(spark, "stream")
    src = _table_stream(tables_dir, "uuid_mapping", MAPPING_SCHEMA)
    inc.start_dangling_rows(spark, src, _players(spark, tables_dir), out).awaitTermination()
    return inc.read_dangling_rows(spark, out)


def streaming_lookup_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest usable answers maintained by a stream over the lookup log."""
    job = inc.LookupLogStream(
        spark, _table_stream(tables_dir, "api_responses", API_RESPONSES_SCHEMA), new_work_dir(spark, "stream")
    )
    job.start().awaitTermination()
    return job.answers()
