"""Lookups move the profiles that are asked for, and stored stages are compressed well."""

from pyspark.sql import functions as F

from keymend.operators import reconcile
from keymend.sources.reports import materialize_stage


def test_profiles_that_nobody_asks_for_are_not_moved(spark):
    profiles = spark.range(1000).select(F.col("id").cast("string").alias("uuid"), F.concat(F.lit("N"), "id").alias("name"))
    asked = spark.createDataFrame([("name", "n7"), ("uuid", "9"), ("name", "gone")], "key_kind string, key_value string")
    fold = lambda c: F.lower(c)
    left = reconcile._of_asked(profiles, fold(F.col("name")), asked, "name", fold(F.col("key_value")))
    assert [r["__k"] for r in left.collect()] == ["n7"]
    answers = {r["lookup_key"]: r["status"] for r in reconcile.lookup_by_name(asked, profiles).collect()}
    assert answers == {"n7": "found", "gone": "missing"}


def test_stored_stages_are_compressed_with_zstd(spark, work_dir):
    stage = materialize_stage(spark, f"{work_dir}/stage", lambda: spark.range(10))
    assert all(f.endswith(".zstd.parquet") for f in stage.inputFiles()) and stage.count() == 10
