"""With every key treated as hot, results are unchanged and no key stays in one task."""

import pytest
from pyspark.sql import functions as F

from keymend.functions.skew import hot_keys, salted_join
from keymend.operators import graph
from test_graph_and_properties import brute_clusters, brute_greedy

SALTED = [
    "duplicate_pairs", "name_collisions", "uuid_collisions", "dangling_rows", "chain_rows",
    "audit_new_rows", "reconcile_all_rows", "uuid_form_variants", "name_losers", "uuid_losers",
    "apply_deletions", "deletion_plan", "plan_diff",
]


def test_salted_graph_matches_brute_force(spark, sf001, everything_hot):
    m = spark.read.parquet(f"{sf001}/uuid_mapping.parquet")
    rows = [tuple(r) for r in m.select("id", "uuid", "name").collect()]
    assert {tuple(r) for r in graph.conflict_clusters(m).collect()} == brute_clusters(rows)
    assert {r["id"] for r in graph.greedy_repair(m).collect()} == brute_greedy(rows)


def test_hot_key_spreads_over_partitions(spark):
    # Made-up rows: one key on most rows, as a placeholder name would be.
    spark.conf.set("keymend.skew.shares", "20")
    # Keep the shuffled join and its partitions as planned, as on large data.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        big = spark.range(0, 2000, 1, 4).select("id", F.when(F.col("id") % 10 < 8, "guest").otherwise(F.col("id").cast("string")).alias("k"))
        counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
        hot = hot_keys(counts, ["k"], "n")
        assert [tuple(r) for r in hot.collect()] == [("guest", 16)]
        joined = salted_join(big, counts, ["k"], "inner", hot, F.col("id"))
        per_task = joined.where("k = 'guest'").groupBy(F.spark_partition_id()).count().collect()
        assert len(per_task) > 1
        assert joined.count() == 2000
    finally:
        for k in ("keymend.skew.shares", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled"):
            spark.conf.unset(k)
