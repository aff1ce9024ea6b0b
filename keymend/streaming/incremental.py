"""Audits kept current while writers keep appending rows.

Each job reads its table as a Structured Streaming file source, in any batch
sizes and order, and keeps its progress in a checkpoint folder, so a stopped
job resumes where it left off.  State lives in a folder of its own:

* every micro-batch writes its rows and its partial aggregates under
  ``<state>/<part>/epoch=<id>``.  A batch that is replayed after a failure
  has the same epoch id and overwrites its own output, so no row is lost or
  counted twice;
* the current findings are computed from the stored partials, which are
  already aggregated per batch, merged with one more grouped aggregate;
* ``compact()`` folds the stored batches into one merged base, so reads stay
  proportional to the distinct keys instead of the number of batches.

Late rows need no watermark: the merge keeps every partial, and a "latest
answer" is a maximum over ``(fetched_at, request_id)``, so an older answer
that arrives late never replaces a newer one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keymend.functions.keys import DEFAULT_KEYS, FN, FU, Fold, Keys, lower_fold, with_folded
from keymend.functions.schemas import API_RESPONSES_SCHEMA, MAPPING_SCHEMA
from keymend.functions.skew import hot_keys, salted_join
from keymend.operators.audit import parent_names
from keymend.sources import lookup_log
from keymend.sources.reports import materialize_stage, read_report, write_report


@dataclass(frozen=True)
class StreamSource:
    """A folder that receives Parquet files, optionally filtered by file name."""

    path: str
    schema: T.StructType
    file_glob: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.path)


def _epoch_path(state_dir: str, part: str, epoch: int) -> str:
    return f"{state_dir}/{part}/epoch={epoch}"


def _raise_unless_missing(error: AnalysisException) -> None:
    """State that isn't there yet is empty; any other fault means that state was lost."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def _read_part(
    spark: SparkSession, state_dir: str, part: str, schema: str | T.StructType
) -> DataFrame:
    """All stored epochs of one state part; empty before the first batch."""
    try:
        return spark.read.parquet(f"{state_dir}/{part}").drop("epoch")
    except AnalysisException as error:
        _raise_unless_missing(error)
        return spark.createDataFrame([], schema)


_UPTO_SCHEMA = T.StructType([T.StructField("upto", T.LongType(), False)])


def _compacted_upto(spark: SparkSession, state_dir: str, part: str) -> int | None:
    """The last epoch folded into the compacted base of a part, if any."""
    done = read_report(spark, f"{state_dir}/{part}_compacted_upto", _UPTO_SCHEMA)
    row = done.first() if done is not None else None
    return None if row is None else int(row["upto"])


def _current(spark: SparkSession, state_dir: str, part: str, schema: str | T.StructType) -> DataFrame:
    """The compacted base of a part plus every epoch written after it.

    Epochs are partition folders, so the epochs already in the base are
    pruned from the listing, not read and filtered.
    """
    upto = _compacted_upto(spark, state_dir, part)
    if upto is None:
        return _read_part(spark, state_dir, part, schema)
    base = spark.read.parquet(f"{state_dir}/{part}_compacted/upto={upto}")
    try:
        newer = spark.read.parquet(f"{state_dir}/{part}").where(F.col("epoch") > upto).drop("epoch")
    except AnalysisException as error:
        _raise_unless_missing(error)
        return base
    return base.unionByName(newer)


def _compact(spark: SparkSession, state_dir: str, part: str, merge) -> int | None:
    """Fold every stored epoch of a part into one merged base; returns its last epoch.

    ``merge`` reduces the base and the newer partials to one row per key, so
    later reads touch one merged dataset plus the epochs written since.
    Nothing is deleted: the epochs stay, and the pointer moves to the new
    base only after it is completely written.
    """
    try:
        top = spark.read.parquet(f"{state_dir}/{part}").agg(F.max("epoch")).first()[0]
    except AnalysisException as error:
        _raise_unless_missing(error)
        return None
    upto = _compacted_upto(spark, state_dir, part)
    if top is None or (upto is not None and top <= upto):
        return upto
    if upto is None:
        current = spark.read.parquet(f"{state_dir}/{part}").where(F.col("epoch") <= top).drop("epoch")
    else:
        base = spark.read.parquet(f"{state_dir}/{part}_compacted/upto={upto}")
        newer = (
            spark.read.parquet(f"{state_dir}/{part}")
            .where((F.col("epoch") > upto) & (F.col("epoch") <= top))
            .drop("epoch")
        )
        current = base.unionByName(newer)
    materialize_stage(spark, f"{state_dir}/{part}_compacted/upto={top}", lambda: merge(current))
    write_report(
        spark.createDataFrame([(int(top),)], _UPTO_SCHEMA), f"{state_dir}/{part}_compacted_upto"
    )
    return int(top)


def _run(stream: DataFrame, checkpoint_dir: str, handle, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------ collisions


class CollisionStream:
    """Incremental name and uuid collisions of an appended mapping table.

    Per batch it stores the rows (``id, uuid, name`` and their folds) and the
    batch's pair counts per folded ``(name, uuid)``.  Group statistics merge
    the pair counts, so each merge reads one row per distinct pair and batch,
    not one per mapping row.
    """

    ROWS_SCHEMA = f"id bigint, uuid string, name string, {FN} string, {FU} string"
    PAIRS_SCHEMA = f"{FN} string, {FU} string, n bigint"

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        state_dir: str,
        keys: Keys = DEFAULT_KEYS,
        fold: Fold = lower_fold,
    ):
        self.spark, self.source, self.state_dir = spark, source, state_dir
        self.keys, self.fold = keys, fold

    def _handle(self, batch: DataFrame, epoch: int) -> None:
        k = self.keys
        rows = with_folded(
            batch.select(
                F.col(k.id).alias("id"), F.col(k.uuid).alias("uuid"), F.col(k.name).alias("name")
            ),
            fold=self.fold,
        )
        rows.write.mode("overwrite").parquet(_epoch_path(self.state_dir, "rows", epoch))
        rows.groupBy(FN, FU).agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            _epoch_path(self.state_dir, "pairs", epoch)
        )

    def start(self, available_now: bool = True) -> StreamingQuery:
        """Start (or resume) consuming the source."""
        return _run(
            self.source.read(self.spark), f"{self.state_dir}/checkpoint", self._handle, available_now
        )

    def _groups(self, by: str) -> DataFrame:
        group_col, other_col = (FN, FU) if by == "name" else (FU, FN)
        pairs = _current(self.spark, self.state_dir, "pairs", self.PAIRS_SCHEMA)
        merged = (
            pairs.where(F.col(group_col).isNotNull())
            .groupBy(group_col, other_col)
            .agg(F.sum("n").alias("n"))
        )
        return (
            merged.groupBy(group_col)
            .agg(F.sum("n").alias("count"), F.count(other_col).alias("unique_count"))
            .where(F.col("count") > 1)
        )

    def compact(self) -> int | None:
        """Merge the stored pair counts into one base (see module notes); returns its last epoch.

        Run it between triggers or while the stream is stopped, for example on
        a schedule, so that reading the findings stays proportional to the
        distinct pairs rather than to the number of batches.
        """
        return _compact(
            self.spark,
            self.state_dir,
            "pairs",
            lambda df: df.groupBy(FN, FU).agg(F.sum("n").alias("n")),
        )

    def name_collisions(self) -> DataFrame:
        """Current rows of ``name_collisions`` over every row read so far."""
        rows = _read_part(self.spark, self.state_dir, "rows", self.ROWS_SCHEMA)
        g = self._groups("name")
        return salted_join(rows, g, [FN], "inner", hot_keys(g, [FN], "count"), F.col("id")).select(
            "id", "name", "uuid", F.col("count").cast("long"), F.col("unique_count").cast("long")
        )

    def uuid_collisions(self) -> DataFrame:
        """Current rows of ``uuid_collisions`` over every row read so far."""
        rows = _read_part(self.spark, self.state_dir, "rows", self.ROWS_SCHEMA)
        g = self._groups("uuid")
        return salted_join(rows, g, [FU], "inner", hot_keys(g, [FU], "count"), F.col("id")).select(
            "id", "uuid", "name", F.col("count").cast("long"), F.col("unique_count").cast("long")
        )


# -------------------------------------------------------------- dangling


def start_dangling_rows(
    spark: SparkSession,
    source: StreamSource,
    players: DataFrame,
    out_dir: str,
    keys: Keys = DEFAULT_KEYS,
    fold: Fold = lower_fold,
    available_now: bool = True,
) -> StreamingQuery:
    """Flag arriving mapping rows whose name has no player, into a Parquet sink.

    A stream-static join against the distinct folded parent names; the file
    sink's own commit log makes the output exactly once across restarts.
    """
    k = keys
    rows = source.read(spark).select(
        F.col(k.id).alias("id"), F.col(k.uuid).alias("uuid"), F.col(k.name).alias("name")
    ).withColumn(FN, fold(F.col("name"))).where(F.col(FN).isNotNull())
    known = parent_names(players, fold=fold).withColumn("__known", F.lit(True))
    dangling = rows.join(known, FN, "left").where(F.col("__known").isNull()).select("id", "uuid", "name")
    writer = (
        dangling.writeStream.format("parquet")
        .option("path", f"{out_dir}/rows")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_dangling_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The dangling rows flagged so far."""
    return spark.read.schema(MAPPING_SCHEMA).parquet(f"{out_dir}/rows")


# ------------------------------------------------------------ lookup log


class LookupLogStream:
    """The latest usable authority answer per key, as answers keep arriving."""

    ANSWER_SCHEMA = (
        "endpoint string, request_key string, fetched_at timestamp, request_id bigint, "
        "status string, profile_uuid string, profile_name string"
    )

    def __init__(self, spark: SparkSession, source: StreamSource, state_dir: str):
        self.spark, self.source, self.state_dir = spark, source, state_dir

    def _handle(self, batch: DataFrame, epoch: int) -> None:
        c = lookup_log.classify(batch)
        best = (
            c.where(F.col("__usable"))
            .groupBy("endpoint", "request_key")
            .agg(
                F.max(
                    F.struct("fetched_at", "request_id", "status", "profile_uuid", "profile_name")
                ).alias("__p")
            )
            .select("endpoint", "request_key", "__p.*")
        )
        best.write.mode("overwrite").parquet(_epoch_path(self.state_dir, "answers", epoch))
        c.where(F.col("__quarantine")).select(*batch.columns).write.mode("overwrite").parquet(
            _epoch_path(self.state_dir, "quarantine", epoch)
        )

    def start(self, available_now: bool = True) -> StreamingQuery:
        return _run(
            self.source.read(self.spark), f"{self.state_dir}/checkpoint", self._handle, available_now
        )

    def compact(self) -> int | None:
        """Keep only the latest answer per key in one merged base; returns its last epoch."""

        def latest(df: DataFrame) -> DataFrame:
            return (
                df.groupBy("endpoint", "request_key")
                .agg(
                    F.max(
                        F.struct("fetched_at", "request_id", "status", "profile_uuid", "profile_name")
                    ).alias("__p")
                )
                .select("endpoint", "request_key", "__p.*")
            )

        return _compact(self.spark, self.state_dir, "answers", latest)

    def answers(self) -> DataFrame:
        """Current lookup results, as ``load_lookup_log`` returns them."""
        parts = _current(self.spark, self.state_dir, "answers", self.ANSWER_SCHEMA)
        return lookup_log.latest_answers(parts.withColumn("__usable", F.lit(True))).select(
            *lookup_log.LOOKUP_LOG_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """200 answers whose body did not parse."""
        return _read_part(self.spark, self.state_dir, "quarantine", API_RESPONSES_SCHEMA)
