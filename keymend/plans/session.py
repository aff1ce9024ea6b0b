"""Session settings for running the audits on a large cluster.

The audits are shuffle-heavy and their group sizes are unknown in advance,
so they rely on adaptive execution: partitions are coalesced to the advisory
size after each shuffle, small sides are broadcast only after their size is
measured, and skewed shuffle partitions are split.  Stage results and graph
rounds are written under ``spark.checkpoint.dir``, which must be a folder that
every executor and the driver share.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Start wide; adaptive execution merges what turns out small.
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str, checkpoint_dir: str, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above and a shared checkpoint folder."""
    builder = SparkSession.builder.appName(app_name)
    for k, v in {**CLUSTER_CONF, "spark.checkpoint.dir": checkpoint_dir, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
