"""Freeze the mapping once, with a checked row identity, for every later audit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.functions.keys import DEFAULT_KEYS, Keys
from keymend.sources.reports import materialize_stage


@dataclass
class Snapshot:
    """The frozen mapping and the rows kept out of it."""

    rows: DataFrame
    quarantine: DataFrame


def load_mapping_snapshot(
    spark: SparkSession, m: DataFrame, snapshot_dir: str, keys: Keys = DEFAULT_KEYS
) -> Snapshot:
    """Freeze ``m`` once under ``snapshot_dir``, valid rows and quarantine together.

    The rows are copied first, so the source is read once even if it changes meanwhile.
    A valid row has a non-null id that occurs once; rows with a null id, and every copy of a
    repeated id, are in quarantine.  The repeated ids are stored beside the copy, and both parts
    are views of it.  ``m`` should be read with its
    declared schema (see ``table_scan``); values are kept exactly as read.  If
    a complete snapshot already exists it is reused, so every job of one run
    audits the same rows.
    """
    source = materialize_stage(spark, f"{snapshot_dir}/source", lambda: m)
    ident = F.col(keys.id)
    with_id = source.where(ident.isNotNull())
    counts = with_id.groupBy(keys.id).agg(F.count(F.lit(1)).alias("__n"))
    repeated = materialize_stage(spark, f"{snapshot_dir}/repeated_ids", lambda: counts.where("__n > 1").select(keys.id))
    quarantine = source.where(ident.isNull()).unionByName(with_id.join(repeated, keys.id, "left_semi"))
    return Snapshot(rows=with_id.join(repeated, keys.id, "left_anti"), quarantine=quarantine)
