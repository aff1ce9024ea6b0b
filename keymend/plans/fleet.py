"""Checks and repairs the mappings of many separate sites in one run.

Each site is judged as if it were alone, but no site gets a job of its own: its id is put before every key, and
then keys of two sites never match.  The audits, lookups and repair for one table so work for all sites at once,
and the rows of a large site are spread over tasks like any others.  A site whose gates all pass is published;
the others stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.functions.skew import spread_join
from keymend.operators import audit, reconcile, repair
from keymend.plans.migrate import TableNames
from keymend.plans.precheck import GATES, gate_findings
from keymend.sources.catalog import PublishError, publish_swap, stage_copy
from keymend.sources.reports import write_report
from keymend.sources.workspace import stored

SITE = "site_id"
STAGING_GATES = ["plan_diff", "unique_violations"]


def _of_site(key: str) -> Column:
    return F.concat(F.col(SITE).cast("string"), F.lit(":"), F.col(key)).alias(key)


def _site_of(key: str) -> Column:
    return F.substring_index(key, ":", 1).cast("long").alias(SITE)


def site_keys(table: DataFrame, *keys: str) -> DataFrame:
    """``table`` with the site's id before each of ``keys``; null keys stay null."""
    return table.select(*(c for c in table.columns if c not in keys), *map(_of_site, keys))


def _count_by_site(findings: dict[str, DataFrame]) -> DataFrame:
    """``site_id, gate, violations`` from the sites of all findings."""
    parts = [df.groupBy(SITE).agg(F.count(F.lit(1)).alias("violations")).withColumn("gate", F.lit(gate)) for gate, df in findings.items()]
    return reduce(DataFrame.unionByName, parts).select(SITE, "gate", "violations")


def check_sites(m: DataFrame, players: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Failed gates (``site_id, gate, violations``) and predicted deletions (``id, site_id``) of all sites.

    All three tables have ``site_id``, and their keys are those of :func:`site_keys`.
    """
    colliding = stored(audit.colliding_rows(m), "colliding-rows")
    name_coll, uuid_coll = audit.collisions_of(colliding)
    asked = stored(audit.affected_keys(colliding), "affected-keys")
    dangling = stored(audit.dangling_rows(m, players), "dangling-rows")
    by_uuid = stored(reconcile.lookup_by_uuid(asked, profiles), "uuid-lookups")
    by_name = stored(reconcile.lookup_by_name(asked, profiles), "name-lookups")
    found = gate_findings(name_coll, uuid_coll, dangling, by_uuid, by_name)
    key = {"conflict_overlap": "key_value", "ambiguous_names": "lookup_key", "uuid_survivors": "uuid"}
    failed = stored(_count_by_site({gate: found[gate].select(_site_of(key.get(gate, "name"))) for gate in GATES}), "site-gates")
    plan = reconcile.deletion_plan(name_coll, uuid_coll).join(m.select("id", SITE), "id")
    return failed, stored(plan, "site-plans")


def _rows_of(rows: DataFrame, sites: DataFrame, how: str) -> DataFrame:
    return spread_join(rows, sites, [SITE], how, F.col("id"))


def migrate_fleet(spark: SparkSession, tables: TableNames, players: DataFrame, profiles: DataFrame, run_dir: str) -> DataFrame:
    """Publish the repair of every site that passes, and return the live table afterwards.

    A site passes if the six gates of the precheck find nothing on its rows, and if its repaired rows, as read
    back from storage, lack exactly the predicted ids and hold no key twice.  Its gates are saved under
    ``run_dir`` as ``gates`` (all sites, those without violations too; the last two gates are only judged for
    sites that pass the others), and the predicted deletions of published sites as ``plans``.

    The live table (``id, site_id, uuid, name`` and any other columns) gets a column ``published``, true for
    rows of published sites.  Its former state is kept as ``tables.backup``, which must not exist yet.
    """
    if spark.catalog.tableExists(tables.backup):
        raise PublishError(f"backup table {tables.backup} already exists; restore it or move it away first")
    live = spark.table(tables.live).drop("published")
    m = stored(site_keys(live.select("id", SITE, "uuid", "name"), "uuid", "name"), "site-mapping")
    failed, plan = check_sites(m, site_keys(players.select(SITE, "name"), "name"), site_keys(profiles.select(SITE, "uuid", "name"), "uuid", "name"))
    sites = stored(m.select(SITE).distinct(), "sites")
    clean = stored(sites.join(failed, SITE, "left_anti"), "clean-sites")

    deleted = stored(repair.deleted_ids(m).join(m.select("id", SITE), "id"), "deleted-ids")

    def stage(published: DataFrame) -> DataFrame:
        marked = _rows_of(live, published.withColumn("published", F.lit(True)), "left")
        marked = marked.select(*live.columns, F.coalesce("published", F.lit(False)).alias("published"))
        return stage_copy(marked.join(_rows_of(deleted, published, "left_semi").select("id"), "id", "left_anti"), tables.staging)

    before = _rows_of(m, clean, "left_semi")
    staged = site_keys(stage(clean).where("published").select("id", SITE, "uuid", "name"), "uuid", "name")
    diff = repair.plan_diff(_rows_of(plan, clean, "left_semi"), repair.removed_ids(before, staged)).join(m.select("id", SITE), "id")
    twice = repair.unique_violations(staged).select(_site_of("key_value"))
    differing = stored(_count_by_site({"plan_diff": diff.select(SITE), "unique_violations": twice}), "staging-gates")
    passed = stored(clean.join(differing, SITE, "left_anti"), "passed-sites")
    if not differing.isEmpty():
        stage(passed)

    every = sites.withColumn("gate", F.explode(F.array(*map(F.lit, GATES + STAGING_GATES))))
    judged = every.join(failed.union(differing), [SITE, "gate"], "left").withColumn("violations", F.coalesce("violations", F.lit(0)))
    write_report(judged.withColumn("passed", F.col("violations") == 0), f"{run_dir}/gates")
    write_report(_rows_of(plan, passed, "left_semi").select(SITE, "id"), f"{run_dir}/plans")
    return publish_swap(spark, tables.live, tables.staging, tables.backup)
