"""Saved findings and reusable stage results.

A report is a UTF-8 JSON dataset.  A write replaces earlier contents and ends
with a ``_SUCCESS`` marker, so a reader can tell three cases apart: never
written (or cut off mid-write) is *missing*, a completed write of zero rows is
*empty*, and a malformed file is *corrupt* and raises instead of dropping rows.

Stage results are Parquet datasets with the same completion marker; a job
that stops part-way reuses its complete stages and rebuilds the rest.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS_MARKER = "_SUCCESS"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a dataset whose write completed.

    Uses only the public reader: listing the marker file fails analysis when
    it does not exist, on any file system Spark can read.
    """
    try:
        spark.read.format("text").load(f"{path.rstrip('/')}/{SUCCESS_MARKER}")
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def write_report(df: DataFrame, path: str) -> None:
    """Save ``df`` as a UTF-8 JSON dataset, replacing anything at ``path``."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Load a saved report with its declared schema.

    Returns ``None`` when the report is missing or its write did not complete,
    an empty DataFrame with ``schema`` when it completed with zero rows, and
    raises (on the first action) when a record does not parse.
    """
    if not is_complete(spark, path):
        return None
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .json(path)
    )


class StaleStageError(RuntimeError):
    """A stored stage belongs to other input data or settings than those given now."""


def input_fingerprint(df: DataFrame) -> str:
    """A fingerprint of what ``df`` reads, for noticing changed inputs.

    For files it is made of their paths, sizes and change times, so no row is read.  Two frames over the same
    files look alike, whatever they select.  Databases and in-memory data have no files; there it is one
    aggregate over all rows, in whatever order they come.
    """
    names, columns = ",".join(df.columns), [F.col(f"`{c}`") for c in df.columns]
    if files := df.inputFiles():
        # Characters that a path pattern would give a meaning stand for themselves here.
        paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(f)) for f in files]
        df = df.sparkSession.read.format("binaryFile").load(paths)
        columns = [F.col("path"), F.col("length"), F.col("modificationTime")]
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("h")).first()
    return f"{names}:{row['n']}:{row['h']}"


FINGERPRINT_SCHEMA = T.StructType([T.StructField("fingerprint", T.StringType())])


def _stored_fingerprint(spark: SparkSession, path: str) -> str | None:
    stored = read_report(spark, path, FINGERPRINT_SCHEMA)
    row = stored.first() if stored is not None else None
    return None if row is None else row["fingerprint"]


def materialize_stage(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    on_reuse: Callable[[str], None] | None = None,
    inputs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the stored stage at ``path`` if complete, else build, store and return it.

    With ``inputs``, the stage is also built again when they differ from those it was stored for
    (:func:`input_fingerprint`).  A complete stage is read back without calling ``build``.  A partial stage (no completion
    marker) is overwritten.  The returned DataFrame always reads the stored copy, which cuts the
    lineage: later stages and retries never recompute this one.
    """
    of = " ".join(map(input_fingerprint, inputs))
    if is_complete(spark, path) and (not inputs or _stored_fingerprint(spark, f"{path}_inputs") == of):
        if on_reuse is not None:
            on_reuse(path)
        return spark.read.parquet(path)
    build().write.mode("overwrite").parquet(path, compression="zstd")  # halves uuids written as hex digits
    if inputs:
        write_report(spark.createDataFrame([(of,)], FINGERPRINT_SCHEMA), f"{path}_inputs")
    return spark.read.parquet(path)


def bind_to_inputs(spark: SparkSession, run_dir: str, inputs: dict[str, DataFrame], settings: str) -> None:
    """Record the inputs and settings of a run folder, or check them on a rerun.

    Raises :class:`StaleStageError` when the folder was started on others, so stages of two
    snapshots are never mixed.
    """
    now = " ".join([settings, *(f"{name}={input_fingerprint(df)}" for name, df in sorted(inputs.items()))])
    path = f"{run_dir}/inputs"
    before = _stored_fingerprint(spark, path)
    if before is None:
        write_report(spark.createDataFrame([(now,)], FINGERPRINT_SCHEMA), path)
    elif before != now:
        raise StaleStageError(f"{run_dir} holds stages of other inputs or settings; use a new run folder")
