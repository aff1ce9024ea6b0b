"""Streams read a table in the same way whether it is one file or a folder of files."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from keymend.plans import reports
from keymend.streaming import incremental

QUERIES = ["streaming_name_collisions", "streaming_uuid_collisions", "streaming_dangling_rows", "streaming_lookup_log"]


def test_folder_tables_give_the_same_rows(spark, sf001, work_dir):
    for table in ("uuid_mapping", "players", "api_responses"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{work_dir}/{table}.parquet")
    for name in QUERIES:
        rows = [sorted(map(str, getattr(reports, name)(spark, folder).collect())) for folder in (sf001, work_dir)]
        assert rows[0] and rows[0] == rows[1], name


def test_damaged_state_is_an_error(spark, work_dir):
    assert incremental._read_part(spark, work_dir, "none", "id long").isEmpty()
    spark.range(1).selectExpr("'x' AS value").write.text(f"{work_dir}/part/epoch=0")
    with pytest.raises((PySparkException, Py4JJavaError)):
        incremental._read_part(spark, work_dir, "part", "id long").collect()
