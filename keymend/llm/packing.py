"""Packing documents into token sequences of one length, with little padding.

Each document is cut into full windows and a rest.  Only the number of rests of each length
matters for the plan, so it is made on the driver from a histogram whose size is the window's.
The plan says how often to repeat each combination of lengths; documents take their places by
their rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keymend.llm.batches import read, slices, stored
from keymend.llm.trie_encoding import WORDS, ByteVocabulary, TrieEncoder, vocabulary_definition

WINDOW = 1024
END = 0  # the id after each document
ROUNDS = 300  # of the least-squares fit
PIECES = "doc_id {kind}, doc_tokens bigint, start bigint, length bigint, ids_crc32 bigint, part bigint, nth bigint"


class FastEncoder:
    """Token ids of whole texts by a compiled library that takes the same vocabulary."""

    def __init__(self, definition: str):
        import tiktoken

        self.vocabulary = ByteVocabulary(definition)
        self.fast = tiktoken.Encoding(
            "own", pat_str=WORDS, mergeable_ranks=self.vocabulary.ids, special_tokens=self.vocabulary.special
        )
        self.slow = None

    def encode(self, text: str) -> np.ndarray:
        """The ids; texts that exceed the library's stack, such as endless white space, go the slower way."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self.slow = self.slow or TrieEncoder(self.vocabulary)
            return self.slow.encode([text])[0]


def cut(documents: DataFrame, definition: str, window: int = WINDOW) -> DataFrame:
    """The pieces of each document, with their place among the task's pieces of the same length."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = FastEncoder(definition), TaskContext.get().partitionId(), Counter()
        for rows in slices(batches, "text"):
            out, owner = [], []
            for i, text in enumerate(rows["text"].to_pylist()):
                ids = np.append(encoder.encode(text or ""), END).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    owner.append(i)
                    out.append((len(ids), start, len(piece), zlib.crc32(piece.tobytes()), part, seen[len(piece)]))
                    seen[len(piece)] += 1
            columns = [pa.array(c, pa.int64()) for c in np.array(out, np.int64).T.copy()]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].take(pa.array(owner)), *columns], ["doc_id", "doc_tokens", "start", "length", "ids_crc32", "part", "nth"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(pieces, PIECES.format(kind=kind))


def combinations(window: int) -> np.ndarray:
    """All ways to fill a window with one, two or three lengths; 0 stands for none."""
    a, b = np.meshgrid(np.arange(window // 3 + 1), np.arange(window // 2 + 1), indexing="ij")
    c = window - a - b
    keep = (a <= b) & (b <= c)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each combination, so that the lengths they
    use come near the histogram.  Multiplicative steps keep the solution non-negative.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    gather = lambda v: v[combos].sum(axis=1)
    x = gather(wanted) / len(combos) + 1e-9
    for _ in range(ROUNDS):
        used = np.bincount(combos.ravel(), np.repeat(x, 3), len(wanted))
        used[0] = 0
        x *= gather(wanted) / np.maximum(gather(used), 1e-12)
    return x


def plan(histogram: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """(repeats, {length: pieces in each sequence}) that use up the histogram exactly.

    Repeats of the fitted combinations are rounded down.  What is left is packed greedily, longest
    first; each greedy step uses up one length at least, so there are few.
    """
    left, steps, window = histogram.copy(), [], len(histogram) - 1

    def use(lengths: list[int], most: float) -> int:
        counts = Counter(int(n) for n in lengths if n)
        repeats = int(min(most, *(left[n] // k for n, k in counts.items())))
        if repeats:
            steps.append((repeats, dict(counts)))
            for n, k in counts.items():
                left[n] -= repeats * k
        return repeats

    combos = combinations(window)
    fitted = repeat_counts(histogram, combos)
    for i in np.argsort(-fitted, kind="stable"):
        if fitted[i] < 1:
            break
        use(combos[i], np.floor(fitted[i]))
    while left[1:].any():
        room, lengths, spare = window, [], left.copy()
        while (fits := np.flatnonzero(spare[1 : room + 1])).size:
            n = int(fits[-1]) + 1
            k = int(min(spare[n], room // n))
            lengths += [n] * k
            spare[n] -= k
            room -= n * k
        use(lengths, np.inf)
    return steps


def places(steps: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, pieces in each sequence, offset), sorted."""
    rank, rows, sequence = Counter(), [], 0
    for repeats, counts in steps:
        offset = 0
        for n, k in sorted(counts.items(), reverse=True):
            rows.append((n, rank[n], sequence, k, offset))
            rank[n] += repeats * k
            offset += n * k
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(documents: DataFrame, definition: str, window: int = WINDOW) -> DataFrame:
    """Each piece with its sequence and its offset there.

    Null and empty texts are one piece that holds the end id.  Repeated rows are packed as often as
    they occur.  An empty table gives no pieces; columns other than doc_id and text are ignored.
    """
    pieces = stored(cut(documents, definition, window), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = stored(counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    histogram = np.zeros(window + 1, np.int64)
    for length, n in first.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        histogram[length] = n
    table = places(plan(histogram))
    key = table[:, 0] << 48 | table[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            length, rank = rows["length"].to_numpy(), rows.pop("rank").to_numpy()
            _, start, sequence, k, offset = table[np.searchsorted(key, length << 48 | rank, "right") - 1].T
            yield rows.assign(sequence_id=sequence + (rank - start) // k, offset=offset + (rank - start) % k * length)

    ranked = pieces.join(first.drop("n"), ["length", "part"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("first") + F.col("nth")).alias("rank")
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInPandas(place, f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read(spark, tables_dir, "documents"), vocabulary_definition())
