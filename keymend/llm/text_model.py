"""A quality classifier: how surprising a text is to a model of trusted text.

The model is an interpolated, modified Kneser-Ney model of byte sequences, learnt from all trusted
text.  Documents are dealt into two halves, and each half is judged by what the other one taught, so
no text is judged by a model that has seen it.  Documents more surprising than nearly all trusted text
of their language are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.llm.batches import read, slices, stored

ORDER = 5  # bytes in a sequence
QUANTILE = 0.995
SLACK = 1.05  # times the quantile, so that it rejects nothing like trusted text
STEADY_BYTES = 200  # weight of the average text in the surprise of a document


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sequence that ends at each byte, packed into an integer, and the number of each text's."""
    parts = [t or b"" for t in texts.to_pylist()]
    sizes = np.array([len(t) for t in parts], np.int64)
    pad = bytes(ORDER - 1)
    data = np.frombuffer(pad.join([b"", *parts]), np.uint8).astype(np.int64)
    code = np.zeros(len(data), np.int64)
    for back in range(ORDER):
        code[back:] |= data[: len(data) - back] << (8 * back)
    text = np.ones(len(data), bool)
    starts = np.cumsum(sizes + ORDER - 1) - sizes - (ORDER - 1)
    text[(starts[:, None] + np.arange(ORDER - 1)).ravel()] = False
    return code[text], sizes


def count_sequences(texts: DataFrame) -> DataFrame:
    """(half, code, n) over the ``text`` of each ``half``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            code, sizes = sequences(rows["text"])
            place, distinct = pd.factorize(code | np.repeat(rows["half"].to_numpy(), sizes) << 8 * ORDER)
            half, code = distinct >> 8 * ORDER, distinct & (1 << 8 * ORDER) - 1
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (half, code, np.bincount(place))], ["half", "code", "n"])

    counted = texts.select("half", "text").mapInArrow(count, "half bigint, code bigint, n bigint")
    return counted.groupBy("half", "code").agg(F.sum("n").alias("n"))


class KneserNey:
    """Sorted count tables for each order: what is left of each count, and what each context gives up."""

    def __init__(self, code: np.ndarray, n: np.ndarray):
        self.tables = []
        for order in range(ORDER, 0, -1):
            self.tables.insert(0, self.discounted(code, n))
            # A shorter sequence counts the different bytes seen before it.
            code, n = np.unique(code & (1 << 8 * (order - 1)) - 1, return_counts=True)

    @staticmethod
    def discounted(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(code)
        code, n = code[order], n[order]
        times = np.array([max(1, (n == k).sum()) for k in range(1, 5)], float)
        y = times[0] / (times[0] + 2 * times[1])
        taken = np.clip([k - (k + 1) * y * times[k] / times[k - 1] for k in (1, 2, 3)], 0.1, [0.9, 1.8, 2.7])
        less = taken[np.minimum(n, 3) - 1]
        context, at = np.unique(code >> 8, return_inverse=True)
        total = np.bincount(at, n, len(context))
        return code, ((n - less) / total[at]).astype(np.float32), context, (np.bincount(at, less, len(context)) / total).astype(np.float32)

    @staticmethod
    def join(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
        if not len(keys):
            return np.full(len(wanted), default)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], default)

    def surprise(self, code: np.ndarray) -> np.ndarray:
        """-log2 of the probability of the last byte of each sequence."""
        chance = np.full(len(code), 1 / 256)
        for order, (seen, share, context, rest) in enumerate(self.tables, 1):
            short = code & (1 << 8 * order) - 1
            chance = self.join(seen, share, short, 0.0) + self.join(context, rest, short >> 8, 1.0) * chance
        return -np.log2(chance)


def surprise(documents: DataFrame, model, name: str) -> DataFrame:
    """``documents`` with the bits and the bytes of each ``text`` behind ``name``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            code, sizes = sequences(rows["text"])
            place, distinct = pd.factorize(code)
            bits = np.concatenate([[0], np.cumsum(model.value.surprise(distinct)[place])])
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [*(rows[c] for c in rows.schema.names), pa.array(bits[ends] - bits[ends - sizes]), pa.array(sizes)],
                [*rows.schema.names, f"{name}_bits", f"{name}_bytes"],
            )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(score, f"{kinds}, `{name}_bits` double, `{name}_bytes` bigint")


def by_language(values: dict[str, float], default: float) -> Column:
    """The value of each row's ``lang``; rows without one count as a language of their own, ""."""
    if not values:
        return F.lit(default)
    pairs = F.create_map(*(F.lit(x) for pair in values.items() for x in pair))
    return F.coalesce(F.try_element_at(pairs, F.coalesce("lang", F.lit(""))), F.lit(default))


def trusted_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents labelled as good and not toxic."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0))
    # Never broadcast, as the labels grow with the documents; hashed, as sorting would move the texts once more.
    return documents.join(good.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")


def limits_of(rates: DataFrame) -> tuple[dict[str, float], float]:
    """The highest perplexity that each ``lang`` may have, and that of all together, from the ``rate`` of each trusted text."""
    # Rounded, so that the exact quantile has few different values to count.
    nearly_all = F.percentile(F.round("rate", 4), F.lit(QUANTILE))
    found = rates.rollup("lang").agg(F.pow(F.lit(2.0), (SLACK + 1 / F.count("rate")) * nearly_all).alias("most")).collect()
    limits = {r["lang"]: r["most"] for r in found if r["most"] is not None}
    return limits, limits.pop(None, float("inf"))


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(row, perplexity, max_perplexity, kept) for each document; ``row`` has all its columns.

    Trusted are all documents labelled as good and not toxic.  A language's limit comes from its own trusted text,
    with a wider margin where there is little.  The perplexity is that of a byte, with ``STEADY_BYTES`` of average text added so
    that short texts aren't judged by a few bytes.  A null text is empty and average.  A language
    without trusted text has the limit of all trusted text together; without any, all rows are kept.
    """
    spark = documents.sparkSession
    text = F.col("text").cast("binary").alias("text")
    own_half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).alias("half")
    counts = stored(count_sequences(trusted_texts(documents.select("doc_id", own_half, text), labels)), "sequences")
    models = []
    for half in (0, 1):
        taught = counts.where(F.col("half") == half).select("code", "n").toArrow()
        models.append(spark.sparkContext.broadcast(KneserNey(taught["code"].to_numpy(), taught["n"].to_numpy())))

    def judged(rows: DataFrame) -> DataFrame:
        # One half at a time, so that a task holds one model.
        halves = [surprise(rows.where(F.col("half") == half).drop("half"), models[1 - half], "text") for half in (0, 1)]
        return halves[0].union(halves[1])

    lang = F.coalesce("lang", F.lit("")).alias("lang")
    scores = stored(judged(documents.select("doc_id", lang, text, own_half)).drop("text"), "surprises")
    trusted = stored(trusted_texts(scores.where("text_bytes > 0"), labels), "trusted-surprises")
    average = trusted.agg(F.coalesce(F.sum("text_bits") / F.sum("text_bytes"), F.lit(0.0))).first()[0]
    rate = (F.col("text_bits") + STEADY_BYTES * average) / (F.col("text_bytes") + STEADY_BYTES)
    limits, every = limits_of(trusted.select("lang", rate.alias("rate")))

    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), text, "lang", own_half)
    return judged(rows).select("row", F.pow(F.lit(2.0), rate).alias("perplexity"), by_language(limits, every).alias("max_perplexity")).withColumn(
        "kept", F.col("perplexity") <= F.col("max_perplexity")
    )


def keep_trustworthy(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    return classify(documents, labels).where("kept").select("row.*")


def document_perplexities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of each document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    judged = classify(documents, read(spark, tables_dir, "labels"))
    return judged.select("row.doc_id", "row.lang", "perplexity", "max_perplexity", "kept")
