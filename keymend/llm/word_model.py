"""Scores texts with a log-bilinear neural model of their words.

The model names the next word in up to three choices, each normalised, so that its probabilities sum to 1
over all words, unseen ones included:

* one of the most frequent words, the end of the text or "another word", after the two words before it;
* for another word its group, after the last frequent word before it.  Words that follow the same
  frequent words are grouped, so a group tends to be of one language and subject;
* the word within its group, after the same frequent word.

Each choice has vectors of its own, trained by telling the counted words of the whole training text from
noise.  Groups are of bounded size and trained side by side, so the vocabulary and the training grow with
the corpus.  Words too rare for a vector form one group, in which their share follows their counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.llm.batches import read, slices, stored

END = b"\n"  # stands for the end of a text; no word has white space
CLASSES = 127  # frequent words, the end included
OTHER = CLASSES  # the class of all other words
START = CLASSES + 1  # stands before the first word
WIDTH = CLASSES + 2
SHARED_WORDS = 300_000  # whose counts and vectors every task holds; others are joined with their counts
SHARED_BYTES = 64  # longest word among them
KEPT = 400_000  # distinct words that a task counts before it passes them on

MIN_COUNT = 5  # occurrences of a word with a vector
GROUP = 1024  # words
GATHERED = 1 << 21  # words that a task holds before it counts them
TOGETHER = 1 << 16  # words whose vectors a task looks up at a time
READ_BYTES = 1 << 20  # text that a task splits into words at a time, one document at least

DIMENSIONS = 16
NOISE = 12  # noise words for each observed one
PRIOR = 4.0  # pulls vectors to 0, so that few observations say little
STEPS = 120
SEED = 7


def words_of(texts: pa.Array) -> list[list[bytes]]:
    """The words of each text in bytes, A-Z in lower case, with the end of the text."""
    return [[*(t or b"").lower().split(), END] for t in texts.to_pylist()]


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        out = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for rows in slices(batches, "text", READ_BYTES):
            for words in words_of(rows["text"]):
                seen.update(words)
            if len(seen) > KEPT:
                yield out()
                seen.clear()
        yield out()

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon:
    """The counts that every task holds; the first ``CLASSES`` words are classes, the next ones have vectors."""

    def __init__(self, words: list[bytes], counts: list[int]):
        self.index = {w: i for i, w in enumerate(words)}
        self.log_count = np.log10(np.append(np.array(counts, float), 0) + 1)  # the last: words to look up
        self.known = np.append(np.array(counts) > 0, False)
        self.vectors = max(CLASSES, int((np.array(counts[1:]) >= MIN_COUNT).sum()) + 1)  # words before this place

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For all words in a row: their place here (-1: none), class, context of two classes, last frequent word."""
        find, sizes = self.index.get, np.array([len(t) for t in texts])
        place = np.fromiter((find(w, -1) for t in texts for w in t), np.int64, sizes.sum())
        kind = np.where((place < 0) | (place >= CLASSES), OTHER, place)
        first = np.cumsum(sizes) - sizes
        before = np.concatenate([[START], kind[:-1]])
        before[first] = START
        earlier = np.concatenate([[START], before[:-1]])
        earlier[first] = START
        last = before[np.maximum.accumulate(np.where(before != OTHER, np.arange(len(before)), 0))]
        return place, kind, earlier * WIDTH + before, last

    def ranked(self, place: np.ndarray) -> np.ndarray:
        """The places of words with vectors, and ``self.vectors`` for all rarer ones."""
        return np.where((place < 0) | (place >= self.vectors), self.vectors, place)


def count_contexts(texts: DataFrame, lexicon) -> DataFrame:
    """(code, n): how often each class follows two others, and each other word a last frequent word.

    Codes below WIDTH ** 3 are of classes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda code, n: pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["code", "n"])
        words, total, held = lexicon.value, np.zeros(WIDTH**3, np.int64), []
        for rows in slices(batches, "text", READ_BYTES):
            place, kind, context, last = words.read(words_of(rows["text"]))
            total += np.bincount(context * WIDTH + kind, minlength=len(total))
            other = kind == OTHER
            held.append(len(total) + last[other] * (words.vectors + 1) + words.ranked(place[other]))
            if sum(map(len, held)) > GATHERED:
                yield out(*np.unique(np.concatenate(held), return_counts=True))
                held = []
        if held:
            yield out(*np.unique(np.concatenate(held), return_counts=True))
        code = np.flatnonzero(total)
        yield out(code, total[code])

    return texts.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def train(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of contexts and of words, whose products are log10 probabilities.

    ``counts`` has an axis for each of two words before, and one for the next word.  Each step weighs all
    counted words against the noise that is expected beside them.
    """
    rng, (far, near, size) = np.random.default_rng(SEED), counts.shape
    counts = counts.reshape(-1, size).astype(np.float32)
    seen = counts.sum(axis=0, dtype=np.float64) + 0.5
    noise = seen / seen.sum()
    every = counts + (NOISE * counts.sum(axis=1, keepdims=True) * noise).astype(np.float32)
    odds_of_noise = np.log(NOISE * noise)
    parts = [rng.normal(0, 0.1, (n, DIMENSIONS)) for n in (far, near, size)] + [np.log(noise)]
    parts = [p.astype(np.float32) for p in parts]
    slopes, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    contexts = lambda: (parts[0][:, None] + parts[1][None]).reshape(-1, DIMENSIONS)
    for step in range(1, STEPS + 1):
        context = contexts()
        odds = context @ parts[2].T + (parts[3] - odds_of_noise).astype(np.float32)
        error = every / (1 + np.exp(-np.clip(odds, -30, 30))) - counts
        back = (error @ parts[2]).reshape(far, near, DIMENSIONS)
        steps = [back.sum(axis=1), back.sum(axis=0), error.T @ context]
        steps = [g + PRIOR * p for g, p in zip(steps, parts)] + [error.sum(axis=0)]
        rate = 0.05 * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for p, g, m, v in zip(parts, steps, slopes, squares):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    context = contexts().astype(np.float64)
    score = context @ parts[2].T + parts[3]
    most = score.max(axis=1, keepdims=True)
    total = most + np.log(np.exp(score - most).sum(axis=1, keepdims=True))
    ones = lambda x: np.ones((len(x), 1))
    return np.hstack([context, ones(context), -total]) / np.log(10), np.hstack([parts[2], parts[3][:, None], ones(parts[2])])


class Model:
    """The trained vectors and tables of all choices."""

    def __init__(self, classes: np.ndarray, group: np.ndarray, groups: np.ndarray, contexts: np.ndarray, words: np.ndarray):
        self.classes, self.group, self.groups = classes, group, groups  # group: of each ranked place, the last for rare words
        self.contexts, self.words = contexts, words

    def log_probability(self, ranked, kind, context, last) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each word, and whether it is rare: then its share among rare words is to be added."""
        score, at = self.classes[context, kind].astype(np.float64), np.flatnonzero(kind == OTHER)
        ranked, last = ranked[at], last[at]
        group, rare = self.group[ranked], np.zeros(len(kind), bool)
        score[at] += self.groups[last, group]
        rare[at] = ranked == len(self.group) - 1
        own = np.flatnonzero(~rare[at])
        for start in range(0, len(own), TOGETHER):
            some = own[start : start + TOGETHER]
            score[at[some]] += np.einsum("td,td->t", self.contexts[group[some], last[some]], self.words[ranked[some]])
        return score, rare


def train_all(counted: DataFrame, vectors: int) -> Model:
    """The model of the counts of :func:`count_contexts`; words before place ``vectors`` get vectors."""
    spark, codes = counted.sparkSession, WIDTH**3
    top = counted.where(F.col("code") < codes).toArrow()
    classes = np.zeros(codes)
    classes[top["code"].to_numpy()] = top["n"].to_numpy()
    before, after = train(classes.reshape(WIDTH, WIDTH, WIDTH)[:, :, : CLASSES + 1])

    # Each word joins others that mostly follow the same frequent word.
    pair = F.col("code") - codes
    pairs = counted.where(pair >= 0).select(
        F.floor(pair / (vectors + 1)).cast("int").alias("last"), (pair % (vectors + 1)).cast("int").alias("place"), "n"
    )
    often = np.ones(WIDTH)
    for row in pairs.groupBy("last").agg(F.sum("n").alias("n")).collect():  # WIDTH rows at most
        often[row["last"]] = row["n"]
    weight = F.col("n") / F.sqrt(F.element_at(F.lit([float(x) for x in often]), F.col("last") + 1))
    typical = pairs.where(F.col("place") < vectors).groupBy("place").agg(F.max_by("last", F.struct(weight, "last")).alias("typical")).toArrow()
    place, typical = typical["place"].to_numpy(), typical["typical"].to_numpy()
    order = np.lexsort((place, typical))
    place, typical = place[order], typical[order]
    starts = np.flatnonzero(np.append(True, typical[1:] != typical[:-1])) if len(place) else np.zeros(0, int)
    nth = np.arange(len(place)) - np.repeat(starts, np.diff(np.append(starts, len(place))))
    new = np.cumsum(nth % GROUP == 0)
    number = int(new[-1]) if len(new) else 0
    group = np.full(vectors + 1, number)
    group[place] = new - 1
    shared = spark.sparkContext.broadcast(group)

    def with_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shared.value[batch["place"].to_numpy()]), *batch.columns], ["group", *batch.schema.names])

    grouped = stored(pairs.mapInArrow(with_group, "group bigint, last int, place int, n bigint"), "word-contexts")

    def train_group(rows: pd.DataFrame) -> pd.DataFrame:
        places, column = np.unique(rows["place"], return_inverse=True)
        counts = np.zeros((1, WIDTH, len(places)))
        counts[0, rows["last"], column] = rows["n"]
        contexts, words = (x.astype(np.float32).tobytes() for x in train(counts))
        return pd.DataFrame({"group": [rows["group"].iloc[0]], "places": [places], "contexts": [contexts], "words": [words]})

    # Which group follows which frequent word; the last group is that of rare words.
    choice = np.zeros((1, WIDTH, number + 1))
    for row in grouped.groupBy("last", "group").agg(F.sum("n").alias("n")).toArrow().to_pylist():
        choice[0, row["last"], row["group"]] = row["n"]
    last, following = train(choice)
    wide = DIMENSIONS + 2
    contexts, words = np.zeros((number + 1, WIDTH, wide), np.float32), np.zeros((vectors + 1, wide), np.float32)
    trained = grouped.where(F.col("group") < number).groupBy("group")
    trained = stored(trained.applyInPandas(train_group, "group bigint, places array<int>, contexts binary, words binary"), "word-vectors")
    for row in trained.toLocalIterator():  # SHARED_WORDS vectors at most
        contexts[row["group"]] = np.frombuffer(row["contexts"], np.float32).reshape(WIDTH, wide)
        words[row["places"]] = np.frombuffer(row["words"], np.float32).reshape(-1, wide)
    return Model((before @ after.T).astype(np.float32), group, (last @ following.T).astype(np.float32), contexts, words)


def score_texts(documents: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row.

    Rows for which ``held_out`` is true are scored but not learned from.  A null text is empty and has
    one token, its end.  Repeated rows count as often as they occur.  Without any training text, all
    classes are equally likely.  An empty table gives an empty result, and further columns are left out.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), held_out.alias("held_out"), F.col(text_column).cast("binary").alias("text"))
    training = rows.where(~F.col("held_out"))
    counts = stored(count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    ends = counts.where(F.col("word") == END).first()
    top = counts.where((F.length("word") <= SHARED_BYTES) & (F.col("word") != END)).orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toArrow()
    words, numbers = [END, *top["word"].to_pylist()], [ends["n"] if ends else 0, *top["n"].to_pylist()]
    shared = Lexicon(words, numbers)
    lexicon = spark.sparkContext.broadcast(shared)
    rest = total - sum(numbers[: shared.vectors]) + max(0, distinct - shared.vectors) + 1  # counts among rare words
    model = spark.sparkContext.broadcast(train_all(stored(count_contexts(training, lexicon), "context-counts"), shared.vectors))

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, nth = lexicon.value, TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", READ_BYTES):
            texts = words_of(batch["text"])
            place, kind, context, last = known.read(texts)
            score, rare = model.value.log_probability(known.ranked(place), kind, context, last)
            sizes = np.array([len(t) for t in texts])
            sums = lambda x: np.add.reduceat(x, np.cumsum(sizes) - sizes)
            logs = known.log_count[place]
            flat, missing = [w for t in texts for w in t], np.flatnonzero(place < 0)
            per_text = np.bincount(np.repeat(np.arange(len(texts)), sizes)[missing], minlength=len(texts))
            offsets = pa.array(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32))
            columns = {
                "id": batch["id"],
                "held_out": batch["held_out"],
                "row": pa.array((part << 40) + nth + np.arange(len(texts))),
                "n_tokens": pa.array(sizes),
                "n_known": pa.array(sums(known.known[place].astype(np.int64))),
                "logs": pa.array(sums(logs)),
                "rare_logs": pa.array(sums(np.where(rare, logs, 0))),
                "n_rare": pa.array(sums(rare.astype(np.int64))),
                "model": pa.array(sums(score)),
                "missing": pa.ListArray.from_arrays(offsets, pa.array([flat[i] for i in missing], pa.binary())),
            }
            nth += len(texts)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = rows.schema["id"].dataType.simpleString()
    scored = stored(
        rows.mapInArrow(
            read_texts,
            f"id {kind}, held_out boolean, row bigint, n_tokens bigint, n_known bigint, logs double, rare_logs double, "
            "n_rare bigint, model double, missing array<binary>",
        ),
        "scores",
    )
    # Rare words are looked up in the full table of counts.
    looked_up = (
        scored.select("row", F.explode("missing").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("found"))
    )
    more, found = (F.coalesce(F.col(c), F.lit(0)) for c in ("more", "found"))
    base = F.col("logs") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    score = F.col("model") + F.col("rare_logs") + more - F.col("n_rare") * float(np.log10(max(rest, 1)))
    return scored.drop("missing").join(looked_up, "row", "left").select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        (F.col("n_known") + found).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        score.alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(read(spark, tables_dir, "documents"), held_out)
