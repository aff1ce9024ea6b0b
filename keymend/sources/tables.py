"""Reading the input tables, by name prefix, from a lake folder, the catalog or JDBC.

Tables are always read with a declared schema.  A JDBC source is read in
parallel id ranges and then frozen once to Parquet, so every later audit sees
the same snapshot even if the database keeps changing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keymend.functions.schemas import TABLE_SCHEMAS


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LakeFolder:
    """Tables stored as ``<root>/<table>.parquet`` folders or files."""

    root: str


@dataclass(frozen=True)
class Catalog:
    """Tables registered in the session catalog, optionally in a database."""

    database: str | None = None


@dataclass(frozen=True)
class Jdbc:
    """A database table read over JDBC in ``partitions`` parallel id ranges."""

    url: str
    properties: dict = field(default_factory=dict)
    partition_column: str = "id"
    partitions: int = 8


def table_scan(
    spark: SparkSession,
    source: LakeFolder | Catalog | Jdbc,
    table: str,
    prefix: str = "",
    schema: T.StructType | None = None,
    freeze_to: str | None = None,
) -> DataFrame:
    """Read the table named ``prefix + table`` (no separator) from ``source``.

    A JDBC read first asks the database for the id bounds with a pushed-down
    aggregate, then reads ``partitions`` ranges in parallel.  The ranges are
    separate queries, so with ``freeze_to`` the rows are written once to that
    folder and the stored copy is returned: every later read sees one
    consistent snapshot even while the database changes.
    """
    df = _scan(spark, source, table, prefix, schema)
    if freeze_to is None:
        return df
    from keymend.sources.reports import materialize_stage

    return materialize_stage(spark, freeze_to, lambda: df)


def _scan(
    spark: SparkSession,
    source: LakeFolder | Catalog | Jdbc,
    table: str,
    prefix: str,
    schema: T.StructType | None,
) -> DataFrame:
    full = f"{prefix}{table}"
    if isinstance(source, LakeFolder):
        return read_table(spark, source.root, full, schema or TABLE_SCHEMAS.get(table))
    if isinstance(source, Catalog):
        qualified = f"{source.database}.{full}" if source.database else full
        df = spark.table(qualified)
        return _conform(df, schema) if schema is not None else df
    if isinstance(source, Jdbc):
        col = source.partition_column
        bounds = (
            spark.read.jdbc(
                source.url,
                f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {full}) bounds",
                properties=source.properties,
            )
            .first()
        )
        if bounds is None or bounds["lo"] is None:
            df = spark.read.jdbc(source.url, full, properties=source.properties)
        else:
            df = spark.read.jdbc(
                source.url,
                full,
                column=col,
                lowerBound=int(bounds["lo"]),
                upperBound=int(bounds["hi"]) + 1,
                numPartitions=source.partitions,
                properties=source.properties,
            )
        return _conform(df, schema) if schema is not None else df
    raise TypeError(f"unknown table source {source!r}")


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns to their declared types; other columns pass through."""
    declared = {f.name: f.dataType for f in schema.fields}
    return df.select(
        *[F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c) for c in df.columns]
    )
