"""Where jobs keep their intermediate results.

Work folders live under the cluster's shared checkpoint folder, the one named
by ``spark.checkpoint.dir``, so that every executor and a restarted driver see
them.  Only a local session without that setting gets a fresh temporary folder
(as in tests); a cluster session without it is refused rather than writing to
one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally if missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    root = tempfile.mkdtemp(prefix="keymend-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/keymend/{label}-{_uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a work folder and read back, for results that several later steps read."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
