"""Groups of spelling variants: words that differ by one letter added, left out or changed.

The longer word of such a pair is cut into two chunks.  One edit touches only one of them, so the other one
stands unchanged in the other word, at the same place or shifted by one.  Words are therefore joined on each
chunk of the one and the pieces of the other at the places where that chunk can be, and then compared.

A chunk that many words share would give many pairs to compare.  As the edit lies in the rest of the word,
that rest is cut in two again, until the words that agree in all but the last rest are few, or the rest is a
single letter.  No group is left out, and none is compared pair by pair while it is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.llm.batches import slices, stored
from keymend.llm.word_runs import chunks, joined, runs

SMALL_GROUP = 24
UPPER = bytes(range(65, 91))
LOWER = UPPER.lower()
LETTERS = np.isin(np.arange(256), list(UPPER + LOWER))
#: First UTF-8 byte of U+00C0 to U+00FF and of nothing else.
LATIN_BYTE = 0xC3


def count_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n): every run of the letters A-Z, a-z and U+00C0 to U+00FF in all texts; A-Z count as a-z.

    Null and empty texts have no words.  Repeated rows count each time; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = bytes.maketrans(UPPER, LOWER)
        for rows in slices(batches, "text"):
            for chunk in chunks(joined(rows["text"], b"\n"), b"\n"):
                data = np.frombuffer(chunk.translate(lower), np.uint8)
                first = data == LATIN_BYTE
                inside = LETTERS[data] | first
                inside[1:] |= first[:-1]
                words, _ = runs(data, inside)
                found = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(found.astype(np.int64))], ["word", "n"])

    texts = documents.select(F.col(text_column).alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _cut(rows: DataFrame) -> DataFrame:
    """Each row twice: matched in the first or the second half of its rest, with the other half as new rest.

    ``size`` is the length of the longer word's rest; that of the shorter word lacks one letter.
    """
    first = F.floor(F.col("size") / 2).cast("int")
    second = F.col("size") - first
    length = F.length("rest")
    halves = F.array(
        F.struct(F.xxhash64("key", F.lit(0), F.left("rest", first)).alias("key"), F.substr("rest", first + 1).alias("rest"), second.alias("size")),
        F.struct(F.xxhash64("key", F.lit(1), F.right("rest", second)).alias("key"), F.left("rest", length - second).alias("rest"), first.alias("size")),
    )
    return rows.select("word", "n", "shorter", F.inline(halves))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of different words (word, n) at one edit from each other, once: (a, a_n, b, b_n)."""
    length = F.length("word")
    places = F.array(F.struct(length.alias("size"), F.lit(False).alias("shorter")), F.struct((length + 1).alias("size"), F.lit(True).alias("shorter")))
    rows = words.where(length > 0).select("word", "n", F.col("word").alias("rest"), F.inline(places))
    rows = stored(_cut(rows.withColumn("key", F.col("size").cast("long"))), "word-chunks")
    few = []
    while True:
        crowded = rows.groupBy("key", "size").count().where((F.col("count") > SMALL_GROUP) & (F.col("size") > 1))
        crowded = stored(crowded.select("key").distinct(), "shared-chunks")
        few.append(rows.join(crowded, "key", "left_anti"))
        if crowded.isEmpty():
            break
        rows = stored(_cut(rows.join(crowded, "key", "left_semi")), "word-chunks")
    pairs = []
    for part in few:
        a = part.where("not shorter").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
        b = part.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"), "shorter")
        pairs.append(a.join(b, "key").where((F.col("shorter") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)))
    found = pairs[0]
    for more in pairs[1:]:
        found = found.union(more)
    return found.select("a", "a_n", "b", "b_n").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word reached from form to form."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root", "left")
        further = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual form of each word of ``words`` (word, n), which must hold each word once.

    A word's form is its most frequent near word (of equal ones the first in code-point order), if that
    occurs at least ``times`` (2 or more) as often as the word.  ``root`` follows forms to the last one, and
    is the word itself if it has none.  Columns ``word, form, root, n, n_near, form_n``.

    Null and empty words are near to none.  Other columns are ignored.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = stored(near_words(words), "near-words")
    links = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(pairs.select("b", "a", "a_n"))
    best = links.groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best")["col1"]).alias("form_n"))
    usual = F.col("form_n") >= times * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")
    )
    judged = stored(judged, "forms")
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(documents: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """:func:`group_spellings` for the words of all texts that are long and frequent enough."""
    return group_spellings(count_words(documents).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))
