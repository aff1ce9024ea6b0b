"""Staging, publishing and restoring catalog tables.

Spark has no multi-table rename, and renaming onto an existing table fails,
so publishing is two renames with a preflight and a rollback: check that
staging exists and the backup does not, rename live to backup, rename staging
to live, and undo the first rename if the second one fails.  A backup is
never dropped or overwritten.

Between the two renames the live name is missing for a moment.  Readers that can't bear that read a
view instead: :func:`publish_version` switches it from one version of the table to the next by a single
catalog statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class PublishError(RuntimeError):
    """A publish or restore precondition failed; no table was changed."""


def stage_copy(df: DataFrame, staging: str, fmt: str = "parquet") -> DataFrame:
    """Replace the staging table with exactly the rows and columns of ``df``.

    Returns the staging table read back from the catalog.
    """
    df.write.mode("overwrite").format(fmt).saveAsTable(staging)
    return df.sparkSession.table(staging)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    spark.sql(f"ALTER TABLE {src} RENAME TO {dst}")


def _swap(spark: SparkSession, first: tuple[str, str], second: tuple[str, str]) -> None:
    _rename(spark, *first)
    try:
        _rename(spark, *second)
    except Exception:
        _rename(spark, first[1], first[0])
        raise


def publish_swap(spark: SparkSession, live: str, staging: str, backup: str) -> DataFrame:
    """Make staging the live table and keep the old live table as ``backup``.

    Fails without changing anything unless staging and live exist and backup
    does not.  Returns the live table afterwards.
    """
    cat = spark.catalog
    if not cat.tableExists(staging):
        raise PublishError(f"staging table {staging} does not exist")
    if not cat.tableExists(live):
        raise PublishError(f"live table {live} does not exist")
    if cat.tableExists(backup):
        raise PublishError(f"backup table {backup} already exists; it is never overwritten")
    _swap(spark, (live, backup), (staging, live))
    return spark.table(live)


def restore_backup(spark: SparkSession, live: str, staging: str, backup: str) -> DataFrame:
    """Undo a publish: the backup becomes live again, the repaired table goes back to staging.

    Fails without changing anything when no backup exists or the staging name
    is taken.  Returns the live table afterwards.
    """
    cat = spark.catalog
    if not cat.tableExists(backup):
        raise PublishError(f"backup table {backup} does not exist; nothing to restore")
    if cat.tableExists(staging):
        raise PublishError(f"staging table {staging} exists; move it away before restoring")
    if cat.tableExists(live):
        _swap(spark, (live, staging), (backup, live))
    else:
        _rename(spark, backup, live)
    return spark.table(live)


def _view_text(spark: SparkSession, view: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {view}").where("col_name = 'View Text'").take(1)
    if not rows:
        raise PublishError(f"{view} is a table and not a view over versions of it")
    return rows[0]["data_type"]


def publish_version(spark: SparkSession, live: str, version: str, backup: str) -> DataFrame:
    """Let the view ``live`` show the table ``version``, and keep what it showed before as the view ``backup``.

    ``live`` is there at all times: readers see the former rows or the new ones.  A missing ``live`` is created,
    without a backup.  Fails without changing anything if ``version`` doesn't exist, ``backup`` does, or
    ``live`` is a table.  No version is ever dropped or renamed.
    """
    if not spark.catalog.tableExists(version):
        raise PublishError(f"table {version} does not exist")
    if spark.catalog.tableExists(backup):
        raise PublishError(f"backup {backup} already exists; it is never overwritten")
    if spark.catalog.tableExists(live):
        spark.sql(f"CREATE VIEW {backup} AS {_view_text(spark, live)}")
        # CREATE OR REPLACE would drop the view first; ALTER changes it in place.
        spark.sql(f"ALTER VIEW {live} AS SELECT * FROM {version}")
    else:
        spark.sql(f"CREATE VIEW {live} AS SELECT * FROM {version}")
    return spark.table(live)


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """Create a catalog database whose tables are stored under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
