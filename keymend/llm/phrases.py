"""Frequent phrases that say more than their words: exact counts by sampling first.

A phrase can only be frequent if the phrase without its first and that without its last word are.  So phrases
are counted in three steps:

1. A sample of the texts proposes phrases, by a threshold below its share, so that few are missed.
2. A pass over all texts counts the proposed phrases and their border: the smallest phrases that weren't
   proposed.  Here phrases are 64-bit hashes, as most of the border isn't frequent and needs no name.
3. Another pass counts by name what was frequent.  Where that is a phrase of the border, it also counts every
   phrase with it inside whose parts are all frequent or new themselves.  Both parts of a frequent phrase are
   frequent, so by then it has been counted: no border is left that could fail again.

Tasks know the proposed phrases from a bit table of fixed size.  Two phrases may share a bit or a hash; then
more phrases are counted than need be, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keymend.llm.batches import read, slices, stored
from keymend.llm.shingles import STEP, mix
from keymend.llm.word_runs import chunks, joined, runs

#: Bits that tell which phrases were proposed: 16 MB at any size of the corpus.
FILTER_BITS = 1 << 27
ROW_BITS = 1 << 15  # of one row of Spark's bitmap functions
SAMPLE_SHARE = 1 / 16
#: Part of the threshold's share that a phrase needs in the sample.
SAMPLE_MARGIN = 0.45

BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(BREAKS))
DEALT = "share int, hashes array<bigint>, counts array<bigint>, names array<string>"
#: Parts into which hashes are dealt for the shuffle, at any size: more than tasks run at once.
SHARES = 1 << 13
#: Phrases that a task gathers before it passes on their counts.
HELD_PHRASES = 1_000_000


def _holds(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return (bits[numbers >> np.uint64(3)] >> (numbers & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def phrase_counts(text: bytes, lang: str, longest: int, proposed: np.ndarray | None, before: np.ndarray | None) -> Iterator[tuple]:
    """(hashes, counts, phrases) of one length each, up to ``longest``; ``phrases`` is None for hashes alone.

    ``text`` has ``.`` between pieces.  Without ``proposed``, all phrases count.  With it, proposed ones and their
    border do.  With ``before``, the phrases proposed to the pass before, those proposed now count by name, and so
    do those that were neither proposed nor in the border then.
    """
    data = np.frombuffer(text, np.uint8)
    breaks = data == ord(".")
    words, starts = runs(data, ~breaks & (data != ord(" ")))
    if not len(words):
        return
    piece = np.cumsum(breaks, dtype=np.int32)[starts]
    code, names = words.indices.to_numpy().astype(np.int64), words.dictionary
    word_hash = np.fromiter(map(xxh64_intdigest, names.to_pylist()), np.uint64, len(names))
    seed = np.uint64(xxh64_intdigest(lang))
    if before is not None:
        yield np.zeros(1, np.uint64), np.array([len(code)]), pa.array([""])
    at = np.arange(len(code))  # where phrases of this length start
    group = np.zeros(len(code), np.int64)  # number of the phrase without its last word, by start
    hashes = np.zeros(1, np.uint64)  # of those phrases
    grows = grew = np.zeros(0, bool)  # whether longer phrases may start here, now and in the earlier pass
    for length in range(1, longest + 1):
        if length > 1:
            at = at[(at + length - 1 < len(code)) & grows[at]]
            at = at[grows[at + 1] & (piece[at] == piece[at + length - 1])]
        if not len(at):
            return
        _, first, number, count = np.unique(group[at] * len(names) + code[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
        example = at[first]
        hashes = hashes[group[example]] * np.uint64(STEP) + word_hash[code[example + length - 1]]
        ids = mix(hashes ^ seed)
        known = np.ones(len(ids), bool) if proposed is None else _holds(proposed, ids % np.uint64(FILTER_BITS))
        if before is not None:
            counted = grew[example] & grew[example + 1] if length > 1 else np.ones(len(ids), bool)
            known = known | ~counted
            grew = np.zeros(len(code), bool)
            grew[at] = (counted & _holds(before, ids % np.uint64(FILTER_BITS)))[number]
            if len(picked := np.flatnonzero(known)):
                parts = [names.take(pa.array(code[example[picked] + i])) for i in range(length)]
                yield ids[picked], count[picked], pc.binary_join_element_wise(*parts, " ")
        else:
            yield ids, count, None
        grows = np.zeros(len(code), bool)
        grows[at] = known[number]
        group[at] = number


def _dealt(found: list[tuple[np.ndarray, np.ndarray, pa.Array | None]]) -> pa.RecordBatch:
    """All phrases of one share of the hashes in one row, which takes half the room of a row for each."""
    hashes, counts = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    names = None
    if found[0][2] is not None:
        each = pa.table({"hash": hashes, "n": counts, "name": pa.chunked_array([f[2] for f in found])})
        sums = each.group_by(["hash", "name"]).aggregate([("n", "sum")]).combine_chunks()
        hashes, counts, names = sums["hash"].to_numpy(), sums["n_sum"].to_numpy(), sums["name"].combine_chunks()
    share = (hashes % np.uint64(SHARES)).astype(np.int32)
    order = np.argsort(share, kind="stable")
    share = share[order]
    starts = np.flatnonzero(np.diff(share, prepend=-1))
    listed = lambda values: pa.ListArray.from_arrays(pa.array([*starts, len(order)], pa.int32()), values)
    named = pa.nulls(len(starts), pa.list_(pa.string())) if names is None else listed(names.take(pa.array(order)))
    columns = [pa.array(share[starts]), listed(pa.array(hashes[order].view(np.int64))), listed(pa.array(counts[order].astype(np.int64))), named]
    return pa.RecordBatch.from_arrays(columns, ["share", "hashes", "counts", "names"])


def _counted(texts: DataFrame, longest: int, proposed: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """(hash, name, n) of all that :func:`phrase_counts` finds; the name is language, line end and phrase, or null."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows in slices(batches, "text"):
            for lang in rows["lang"].unique().to_pylist():
                for chunk in chunks(joined(rows["text"].filter(pc.equal(rows["lang"], lang)), b".").translate(PLAIN), b"."):
                    for ids, counts, phrases in phrase_counts(chunk, lang, longest, proposed, before):
                        yield ids, counts, None if phrases is None else pc.binary_join_element_wise(lang, phrases, "\n")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for part in found(batches):
            held.append(part)
            if sum(len(p[0]) for p in held) > HELD_PHRASES:
                yield _dealt(held)
                held.clear()
        if held:
            yield _dealt(held)

    dealt = texts.mapInArrow(count, DEALT).repartition("share")
    each = dealt.select("share", "names", "counts", F.posexplode("hashes").alias("i", "hash"))
    each = each.select("share", "hash", F.get("names", "i").alias("name"), F.get("counts", "i").alias("n"))
    return each.groupBy("share", "hash", "name").agg(F.sum("n").alias("n")).drop("share")


def _bits_of(hashes: DataFrame) -> np.ndarray:
    """The bit table of ``hashes``; at most FILTER_BITS / ROW_BITS rows of 4 KB reach the driver."""
    bit = F.col("hash").bitwiseAND(FILTER_BITS - 1) + 1
    rows = hashes.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row, found in rows.toLocalIterator():
        table[row - 1] = np.frombuffer(bytes(found), np.uint8)
    return table.reshape(-1)


def frequent_phrases(
    documents: DataFrame, min_count: int = 100, longest: int = 5, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """(lang, phrase, n): every phrase of up to ``longest`` words that occurs ``min_count`` times in its language.

    Letters A-Z count as a-z.  Phrases don't reach over ``.,;:!?`` or line ends; words end at spaces and
    tabs.  The empty phrase gives the number of words.  A null language is ``und``; null and empty texts
    have no words.  Repeated rows count each time; other columns are ignored.
    """
    texts = documents.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    in_sample = max(2, round(min_count * SAMPLE_SHARE * SAMPLE_MARGIN))
    likely = _counted(texts.sample(SAMPLE_SHARE, seed=1), longest).where(F.col("n") >= in_sample)
    proposed = _bits_of(likely)
    often = stored(_counted(texts, longest, proposed).where(F.col("n") >= min_count), "phrase-hashes")
    frequent = _bits_of(often)
    found = stored(_counted(texts, longest, frequent, proposed).where(F.col("n") >= min_count), "phrase-counts")
    phrase = F.substring_index("name", "\n", -1)
    return found.select(F.left("name", F.length("name") - F.length(phrase) - 1).alias("lang"), phrase.alias("phrase"), "n")


def collocations(counts: DataFrame, top: int = 2000, same_share: int = 100) -> DataFrame:
    """The ``top`` phrases of each language whose parts meet more often than by chance.

    ``counts`` comes from :func:`frequent_phrases`.  A phrase that occurs ``a`` times is cut
    into two parts that occur ``l`` and ``r`` times; its score is 1000 * a * n / (l * r), rounded down, at the
    cut where that is lowest (of equal ones the first).  Phrases that stand within a longer one at least
    ``same_share`` percent of the time are left out.  Ranked by score, then ``a``, then phrase.
    """
    words = counts.where("phrase = ''").select("lang", "n")
    phrases = counts.where("instr(phrase, ' ') > 0").withColumn("w", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    longer = phrases.where(F.size("w") > 2).select(
        "lang", F.col("n").alias("longer_n"), F.explode(F.array(part(F.lit(1), F.size("w") - 1), part(F.lit(2), F.size("w") - 1))).alias("phrase")
    )
    within = longer.groupBy("lang", "phrase").agg(F.max("longer_n").alias("longer_n"))
    own = phrases.join(within, ["lang", "phrase"], "left").where(F.col("longer_n").isNull() | (100 * F.col("longer_n") < same_share * F.col("n")))
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w")).alias("right"))
    of = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(words, "lang")
    # Products pass 64 bits; these decimals are exact for counts below 10 to the 16th.
    score = F.expr("(1000 * cast(a as decimal(16,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    )
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`collocations` of all documents, with ``rank`` as a long."""
    return collocations(frequent_phrases(read(spark, tables_dir, "documents"))).withColumn("rank", F.col("rank").cast("long"))
