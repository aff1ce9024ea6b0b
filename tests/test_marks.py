"""Rows found by the marks of their keys, and what is moved for them."""

from pyspark.sql import functions as F

from helpers import small_mapping
from keymend.functions.marks import key_marks, with_mark
from keymend.operators import audit


def test_marks_find_every_key_and_hardly_any_other(spark):
    digest = F.xxhash64("id")
    marks = key_marks(spark.range(0, 20000, 2).select(digest).union(spark.sql("select cast(null as bigint)")))
    rows = spark.range(20000).union(spark.range(2))
    found = with_mark(rows, digest, marks, "known")
    assert found.columns == ["id", "known"] and found.count() == 20002
    assert found.where("id % 2 = 0 and known").count() == 10001
    assert found.where("id % 2 = 1 and known").count() < 20
    assert with_mark(rows, F.lit(None).cast("bigint"), marks, "known").where("known").count() == 0


def test_rows_that_share_a_key_are_found_where_they_are(spark):
    m = small_mapping(spark, [(1, "a", "x"), (2, "a", "y"), (3, "b", "z")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        rows = audit.sharing_rows(m)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan
        assert sorted(tuple(r) for r in rows.select("id", "by_name", "by_uuid").collect()) == [(1, False, True), (2, False, True)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
