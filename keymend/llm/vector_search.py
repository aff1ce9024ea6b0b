"""Exact nearest vectors by integer inner product, for many queries at once.

Vectors are held in columns, one row of memory per dimension.  Scores build up over blocks of
dimensions.  After each block, what the rest can still add is at most the product of the
remaining lengths of query and vector, so vectors that can't reach any query's k-th best score
are dropped and the others moved together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keymend.llm.batches import read, stored
from keymend.sources.workspace import new_work_dir

SCALE = 64
BLOCK = 16  # dimensions
TOGETHER = 128  # queries that share one set of surviving vectors
CHUNK = 4096  # vectors
QUERY_BLOCK = 8192  # queries on the driver and in a broadcast at a time, on average


def usable(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, v): whole-number vectors.  Null vectors and those with null or non-finite parts are left out."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    v = F.col(vector_column).cast("array<double>")
    return (
        vectors.select(F.col(id_column).alias("id"), v.alias("v"))
        .where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", odd))
        .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"))
    )


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as columns; ends that are missing count as 0 and parts beyond ``width`` as nothing."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((width, len(sizes)))
    flat, row = vectors.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[at[at < width], row[at < width]] = flat[at < width]
    return out


class Best:
    """The k best vectors of each query so far; equal scores go to smaller ids."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        order = np.argsort(-(queries**2).sum(axis=1), kind="stable")  # heavy dimensions first
        self.ids, self.order, self.queries, self.k = ids, order, queries[order], k
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.rest = self.remaining(self.queries)

    @staticmethod
    def remaining(columns: np.ndarray) -> np.ndarray:
        """The length of each column from each block on."""
        squares = np.add.reduceat(columns**2, np.arange(0, len(columns), BLOCK), axis=0)
        return np.sqrt(np.vstack([squares[::-1].cumsum(axis=0)[::-1], np.zeros(columns.shape[1])]))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with up to ``CHUNK`` vectors."""
        by_id = np.argsort(ids, kind="stable")
        ids, vectors = ids[by_id], vectors[self.order][:, by_id]
        rest = self.remaining(vectors)
        for start in range(0, len(self.ids), TOGETHER):
            some = slice(start, start + TOGETHER)
            self.compare(some, ids, vectors, rest)

    def compare(self, some: slice, ids: np.ndarray, vectors: np.ndarray, rest: np.ndarray) -> None:
        """Branch and bound for a few queries."""
        queries, least = self.queries[:, some], self.score[some, -1:]
        alive = np.arange(len(ids))
        score = np.zeros((queries.shape[1], len(ids)))
        for block in range(len(rest) - 1):
            rows = slice(block * BLOCK, (block + 1) * BLOCK)
            score += queries[rows].T @ (vectors[rows] if len(alive) == len(ids) else vectors[rows][:, alive])
            most = score + self.rest[block + 1, some][:, None] * rest[block + 1, alive]
            stay = (most * (1 + 1e-12) + 1e-6 >= least).any(axis=0)
            if stay.mean() < 0.8:
                alive, score = alive[stay], score[:, stay]
            if not len(alive):
                return
        score[ids[alive] == self.ids[some][:, None]] = -np.inf  # a query's own row
        if score.shape[1] > self.k:  # ids ascend, so earlier columns win ties
            top = np.argpartition(-(score * CHUNK - np.arange(len(alive))), self.k - 1, axis=1)[:, : self.k]
            score, new = np.take_along_axis(score, top, axis=1), ids[alive][top]
        else:
            new = np.broadcast_to(ids[alive], score.shape)
        score, new = np.hstack([self.score[some], score]), np.hstack([self.found[some], new])
        order = np.lexsort((new, -score), axis=1)[:, : self.k]
        self.score[some], self.found[some] = np.take_along_axis(score, order, axis=1), np.take_along_axis(new, order, axis=1)


def nearest(vectors: DataFrame, is_query, k: int, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the highest scores for each query row.

    ``is_query`` is a condition on ``id``.  A row isn't compared with rows of its own id.  Vectors of
    different lengths are compared as if the shorter one went on with zeros.  Where several rows share an
    id, the greatest vector is the query, and each row can be found.  Without queries, the result is empty.

    Queries are taken in blocks of bounded size.  Each block passes over all vectors once, and its result
    is written before the next one starts, so that only one block is held at a time.
    """
    table = stored(usable(vectors, id_column, vector_column, scale), "vectors")
    queries = table.where(is_query).groupBy("id").agg(F.max("v").alias("v")).withColumn("width", F.size("v"))
    count, width = queries.agg(F.count(F.lit(1)), F.max("width")).first()
    blocks, spark = -(-count // QUERY_BLOCK), table.sparkSession
    kind = table.schema["id"].dataType.simpleString()
    schema = f"query_id {kind}, id {kind}, score bigint"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    columns = ["query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score"]
    result = f"query_id {kind}, rank int, `{id_column}` {kind}, score bigint"
    if not count:
        return spark.createDataFrame([], result)
    folder = new_work_dir(spark, "nearest")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "v").toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        batch = rows.to_batches()[0]
        shared = spark.sparkContext.broadcast((batch["id"].to_numpy(), matrix(batch["v"], max(width, 1))))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = Best(*shared.value, k)
            for batch in batches:
                for start in range(0, batch.num_rows, CHUNK):
                    part = batch.slice(start, CHUNK)
                    best.add(part["id"].to_numpy(), matrix(part["v"], len(best.queries)))
            real = np.isfinite(best.score)
            query = np.broadcast_to(best.ids[:, None], real.shape)[real]
            columns = [query, best.found[real], best.score[real].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

        ranked = table.mapInArrow(search, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select(*columns).write.mode("append").parquet(folder)
        shared.destroy()
    return spark.read.schema(result).parquet(folder)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0, 20)
