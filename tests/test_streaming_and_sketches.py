"""Streaming jobs against their batch forms, and sketches against exact counts."""

import pytest
from pyspark.sql import functions as F

from keymend.functions.schemas import API_RESPONSES_SCHEMA, MAPPING_SCHEMA
from keymend.operators import audit, reconcile, sketches
from keymend.sources import lookup_log
from keymend.streaming import incremental as inc

from helpers import rows_of


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files in shuffled order, one file each."""
    shuffled = df.withColumn("__b", (F.rand(7) * parts).cast("int"))
    for b in range(parts):
        shuffled.where(F.col("__b") == b).drop("__b").coalesce(1).write.mode("append").parquet(folder)


def test_collision_stream_survives_restart(spark, sf001, work_dir):
    m = spark.read.schema(MAPPING_SCHEMA).parquet(f"{sf001}/uuid_mapping.parquet")
    src_dir = f"{work_dir}/incoming"
    first, second = m.randomSplit([0.6, 0.4], seed=3)
    _split_into_files(first, src_dir, 3)
    job = inc.CollisionStream(spark, inc.StreamSource(src_dir, MAPPING_SCHEMA, max_files_per_trigger=1), f"{work_dir}/state")
    job.start().awaitTermination()
    partial = job.name_collisions().count()
    assert job.compact() is not None
    assert job.name_collisions().count() == partial
    _split_into_files(second, src_dir, 2)
    # A new job object over the same state folder resumes from the checkpoint.
    job2 = inc.CollisionStream(spark, inc.StreamSource(src_dir, MAPPING_SCHEMA, max_files_per_trigger=2), f"{work_dir}/state")
    job2.start().awaitTermination()
    assert rows_of(job2.name_collisions()) == rows_of(audit.name_collisions(m))
    assert rows_of(job2.uuid_collisions()) == rows_of(audit.uuid_collisions(m))
    assert partial <= job2.name_collisions().count()
    # Compacting again folds the later batches into a new base with the same result.
    job2.compact()
    assert rows_of(job2.name_collisions()) == rows_of(audit.name_collisions(m))


def test_dangling_stream(spark, sf001, work_dir):
    m = spark.read.schema(MAPPING_SCHEMA).parquet(f"{sf001}/uuid_mapping.parquet")
    players = spark.read.parquet(f"{sf001}/players.parquet")
    src_dir = f"{work_dir}/incoming"
    _split_into_files(m, src_dir, 4)
    src = inc.StreamSource(src_dir, MAPPING_SCHEMA, max_files_per_trigger=1)
    inc.start_dangling_rows(spark, src, players, f"{work_dir}/out").awaitTermination()
    inc.start_dangling_rows(spark, src, players, f"{work_dir}/out").awaitTermination()
    assert rows_of(inc.read_dangling_rows(spark, f"{work_dir}/out")) == rows_of(audit.dangling_rows(m, players))


def test_lookup_log_stream_with_late_rows(spark, sf001, work_dir):
    api = spark.read.schema(API_RESPONSES_SCHEMA).parquet(f"{sf001}/api_responses.parquet")
    src_dir = f"{work_dir}/incoming"
    # Newest answers arrive first and the oldest last, so every late row is older.
    cut = api.agg(F.expr("percentile_approx(fetched_at, 0.5)")).first()[0]
    api.where(F.col("fetched_at") >= cut).coalesce(1).write.parquet(src_dir, mode="append")
    api.where(F.col("fetched_at") < cut).coalesce(1).write.parquet(src_dir, mode="append")
    job = inc.LookupLogStream(spark, inc.StreamSource(src_dir, API_RESPONSES_SCHEMA, max_files_per_trigger=1), f"{work_dir}/state")
    job.start().awaitTermination()
    assert rows_of(job.answers()) == rows_of(lookup_log.load_lookup_log(api))
    job.compact()
    assert rows_of(job.answers()) == rows_of(lookup_log.load_lookup_log(api))
    assert job.quarantine().count() == lookup_log.quarantined_answers(api).count()


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    m = spark.read.parquet(f"{sf001}/uuid_mapping.parquet")
    est = {r["metric"]: r["value"] for r in sketches.approx_distinct_keys(m).collect()}
    f = m.select(F.lower("uuid").alias("u"), F.lower("name").alias("n"))
    exact = {
        "distinct_names": f.where("n is not null").select("n").distinct().count(),
        "distinct_uuids": f.where("u is not null").select("u").distinct().count(),
        "distinct_pairs": f.where("u is not null and n is not null").distinct().count(),
    }
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_approx_hot_keys_thresholds(spark, sf001):
    m = spark.read.parquet(f"{sf001}/uuid_mapping.parquet")
    got = {(r["key_kind"], r["key_value"]): r["share"] for r in sketches.approx_hot_keys(m).collect()}
    for kind, col in (("name", "name"), ("uuid", "uuid")):
        f = m.select(F.lower(col).alias("k")).where("k is not null")
        total = f.count()
        for r in f.groupBy("k").count().collect():
            share = r["count"] / total
            if share >= 0.01:
                assert abs(got[(kind, r["k"])] - share) <= 0.1 * share
            if share < 0.005:
                assert (kind, r["k"]) not in got


def test_approx_audit_summary_close_to_exact(spark, sf001):
    m = spark.read.parquet(f"{sf001}/uuid_mapping.parquet")
    p = spark.read.parquet(f"{sf001}/players.parquet")
    est = {r["metric"]: r["value"] for r in sketches.approx_audit_summary(m, p).collect()}
    nc, uc = audit.name_collisions(m), audit.uuid_collisions(m)
    aff = audit.affected_keys(nc, uc)
    exact = {
        "duplicate_rows": audit.duplicate_pairs(m).count(),
        "name_collision_rows": nc.count(),
        "uuid_collision_rows": uc.count(),
        "dangling_rows": audit.dangling_rows(m, p).count(),
        "case_mismatch_pairs": audit.case_mismatches(m, p).count(),
        "planned_deletions": reconcile.deletion_plan(nc, uc).count(),
        "affected_uuids": aff.where("key_kind = 'uuid'").count(),
        "affected_names": aff.where("key_kind = 'name'").count(),
    }
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert (est[k] == 0) if v == 0 else abs(est[k] - v) <= 0.05 * v, k


@pytest.mark.parametrize("body,usable", [
    ('{"id": "abc", "name": "Ann"}', True),
    ('{"id": "abc", "name": "Ann", "properties": [{"name": "t", "value": "x"}]}', True),
    ('{"id": "abc", "name": ', False),
    ('{"id": 5, "name": "Ann"}', False),
    ('<html><body>500</body></html>', False),
])
def test_lookup_body_parsing(spark, body, usable):
    # Made-up log rows for the parser.
    api = spark.createDataFrame(
        [(1, "profile_by_uuid", "abc", 200, body, None, 1)], API_RESPONSES_SCHEMA
    )
    assert lookup_log.load_lookup_log(api).count() == (1 if usable else 0)
    assert lookup_log.quarantined_answers(api).count() == (0 if usable else 1)
