"""An exact Jaccard join of texts by their word shingles.

The Jaccard distance is a metric, which the join uses in three steps:

* Shingles are put in one order for all texts, common ones last.  Two texts that are near enough share
  one of the first shingles of each.  The texts that have such a shingle make up its region.
* In a large region each text is compared with a few pivots.  Texts near the same pivot are then in
  one component, and pairs among them need no comparison.  This repeats with new pivots for the
  texts outside the largest component as long as it brings texts together.
* Of what is left, those pairs are compared whose sketches allow it.  A sketch is a bitmap of a whole set, and
  two sets differ at least as much as their sketches do.  Distances to pivots aren't kept, so the triangle
  inequality doesn't narrow this step.

Texts with equal sets of shingles count as one text throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.llm.batches import read, slices, stored
from keymend.llm.components import components
from keymend.llm.shingles import mix, shingle_sets

NEAR, OF = 4, 5  # texts link when their sets share 4/5 or more
COMMON = 1_000_000  # most common shingles, which go last in the order
TEXT_BYTES = 1 << 20  # texts that a task splits into words at a time
AT_ONCE = 2_000_000  # shingles that a task holds while it looks for common ones
SMALL = 64  # texts in a region that are compared pair by pair at once
ORDERS = 16  # orders by which pivots are chosen in each later turn
SKETCH = 16  # 64-bit words in a sketch
MARKS = 1 << 22  # bits that tell which texts are worth sending


def sets_of(rows: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """The shingle sets of a batch, and one number for each that equal sets share."""
    sets = shingle_sets(rows["text"])
    return sets, np.array([int(mix(s).sum(dtype=np.uint64)) ^ len(s) for s in sets], np.uint64).view(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in which each shingle flips one bit, so what two sets share cancels out between their sketches."""
    flips = np.bincount((shingles & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH)
    return np.packbits(flips & 1).view(np.int64)


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of several texts of one task, the most common ones, sorted, and the place of each by its count.

    Any order of shingles gives the same result; this one makes it fast.
    """

    def count(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate([np.zeros(0, np.uint64), *sets.values()])
        every.sort()
        shingle, n = np.unique(every[2:][every[2:] == every[:-2]], return_counts=True)  # in three texts or more
        return pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(n + 2)], ["shingle", "n"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        size = 0
        for rows in slices(batches, "text", TEXT_BYTES):
            sets, text = sets_of(rows)
            held.update(zip(text.tolist(), sets))
            size += sum(map(len, sets))
            if size > AT_ONCE:
                yield count(held)
                held, size = {}, 0
        yield count(held)

    counts = texts.select("text").mapInArrow(repeated, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toArrow()
    shingles = top["shingle"].to_numpy().view(np.uint64)
    by_value = np.argsort(shingles)
    return shingles[by_value], (len(shingles) - by_value).astype(np.int32)  # the most common one comes last


def first_shingles(texts: DataFrame) -> DataFrame:
    """(row, n, text_set, first, end, sketch): ``first`` has so many shingles that texts near each other share one,
    and ``end`` is the place of its last one in the order.
    """
    common = texts.sparkSession.sparkContext.broadcast(common_shingles(texts))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late, place = common.value
        for rows in slices(batches, "text", TEXT_BYTES):
            sets, text = sets_of(rows)
            out, ends = [], []
            for s in sets:
                at = np.minimum(np.searchsorted(late, s), len(late) - 1)
                places = np.where(late[at] == s, place[at], 0) if len(late) else np.zeros(len(s), np.int32)
                keep = len(s) - -(-NEAR * len(s) // OF) + 1 if len(s) else 0
                chosen = np.argsort(places, kind="stable")[:keep]
                out.append(s[chosen])
                ends.append((int(places[chosen[-1]]), int(s[chosen[-1]]) - (1 << 63)) if keep else (0, 0))
            offsets = pa.array(np.cumsum([0, *map(len, out)]).astype(np.int32))
            flat = np.concatenate([np.zeros(0, np.uint64), *out]).view(np.int64)
            columns = [rows["row"], pa.array([len(s) for s in sets], pa.int64()), pa.array(text), pa.ListArray.from_arrays(offsets, pa.array(flat))]
            end = pa.StructArray.from_arrays([pa.array([e[i] for e in ends], pa.int64()) for i in (0, 1)], ["place", "shingle"])
            words = np.concatenate([np.zeros(0, np.int64), *map(sketch, sets)])
            sketches = pa.ListArray.from_arrays(pa.array(np.arange(0, len(words) + 1, SKETCH, np.int32)), pa.array(words))
            yield pa.RecordBatch.from_arrays([*columns, end, sketches], ["row", "n", "text_set", "first", "end", "sketch"])

    kind = texts.schema["row"].dataType.simpleString()
    end = "end struct<place bigint, shingle bigint>"
    return texts.mapInArrow(first, f"row {kind}, n bigint, text_set bigint, first array<bigint>, {end}, sketch array<bigint>")


def send_sets(texts: DataFrame, firsts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, shingles) for the nodes in ``wanted``, each from one text.  A bitmap of their rows keeps most
    other texts from being read.
    """
    mark = lambda row: F.pmod(F.xxhash64(row), F.lit(MARKS))
    chosen = firsts.join(wanted, F.col("text_set") == F.col("node")).groupBy("node").agg(F.min("row").alias("row"))
    marks = np.zeros(MARKS, bool)
    marks[chosen.select(mark("row").alias("m")).distinct().toArrow()["m"].to_numpy()] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(shared.value).astype(bool)
        some = (rows.filter(pa.array(marked[rows["mark"].to_numpy()])) for rows in batches)
        for rows in slices(some, "text", TEXT_BYTES):
            sets, text = sets_of(rows)
            offsets = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
            flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(text), pa.ListArray.from_arrays(offsets, pa.array(flat))], ["node", "shingles"])

    sent = texts.select(mark("row").alias("mark"), "text").mapInArrow(send, "node bigint, shingles array<bigint>")
    return sent.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("shingles").alias("shingles"))


def near_pairs(texts: DataFrame, firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are near enough, by comparing them in full."""
    pairs = stored(pairs, "pairs")
    sets = stored(send_sets(texts, firsts, pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()), "sets")
    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
    either = F.size("set_a") + F.size("set_b") - F.col("shared")
    return stored(both.where(OF * F.col("shared") >= NEAR * either).select("a", "b"), "near-pairs")


def of_earlier(value: str, a: str, b: str) -> Column:
    """``value`` of the text whose first shingles end earlier in the order."""
    end, other = F.col(f"{a}end"), F.col(f"{b}end")
    return F.when(end < other, F.col(f"{a}{value}")).when(end > other, F.col(f"{b}{value}")).otherwise(F.least(f"{a}{value}", f"{b}{value}"))


def may_link(a: str, b: str) -> Column:
    """Whether two texts can be near enough, by their sizes ``n`` and what others can share with them.

    The text whose first shingles end earlier in the order finds all that it shares of them among the other's
    first ones.  Those of its first shingles that no other text has there are its own: it shares ``most`` at best.
    """
    n, m = F.col(f"{a}n"), F.col(f"{b}n")
    return (NEAR * F.greatest(n, m) <= OF * F.least(n, m)) & ((NEAR + OF) * of_earlier("most", a, b) >= NEAR * (n + m))


def small_region_pairs(regions: DataFrame) -> DataFrame:
    """Pairs in regions of up to ``SMALL`` texts.  The number of first shingles that two texts share
    bounds how many they share in all; those in large regions count as shared.
    """
    large = regions.where(F.col("size") > SMALL).groupBy("node").agg(F.count(F.lit(1)).alias("large"))
    small = regions.where(F.col("size") <= SMALL).join(large, "node", "left").fillna(0, ["large"])
    one = lambda c: small.select("region", F.struct("node", "n", "most", "end", "large").alias(c))
    both = one("x").join(one("y"), "region").where((F.col("x.node") < F.col("y.node")) & may_link("x.", "y."))
    shared = both.groupBy("x", "y").agg(F.count(F.lit(1)).alias("shared"))
    needed = F.ceil(F.lit(NEAR) * (F.col("x.n") + F.col("y.n")) / (NEAR + OF))
    # One text's first shingles end earlier in the order, so all its matches for them are among the other's.
    later = F.ceil(F.lit(NEAR) * F.greatest("x.n", "y.n") / OF) - 1
    most = F.col("shared") + F.least("x.large", "y.large") + later
    return shared.where(most >= needed).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def sketches_allow(a: str, b: str) -> Column:
    """Whether two texts can be near enough, as each bit in which their sketches differ is a shingle of only one."""
    differ = (F.bit_count(F.col(f"{a}sketch")[i].bitwiseXOR(F.col(f"{b}sketch")[i])) for i in range(SKETCH))
    return (NEAR + OF) * reduce(Column.__add__, differ) <= (OF - NEAR) * (F.col(f"{a}n") + F.col(f"{b}n"))


def large_region_pairs(left: DataFrame, regions: DataFrame, firsts: DataFrame) -> DataFrame:
    """Pairs of texts outside the largest component of a large region with texts of other components.

    Their sketches must allow a link.  The first shingles that both have are counted, too.  With all that may come
    later in the order, they must be enough.  ``left`` lacks the large regions that have one component; no such
    pair is in them.
    """
    nodes = stored(left.groupBy("node").agg(F.first("component").alias("component"), F.max("outside").alias("outside")), "open-texts")
    sketches = firsts.join(nodes, F.col("text_set") == F.col("node"), "left_semi").groupBy(F.col("text_set").alias("node")).agg(F.first("sketch").alias("sketch"))
    nodes = stored(nodes.join(sketches, "node"), "sketches")
    text = F.struct("node", "n", "most", "end", "spare").alias("text")
    every = left.drop("outside", "component").unionByName(regions.where(F.col("size") <= SMALL))
    placed = stored(every.join(nodes, "node").select("region", "outside", "component", text, F.struct("n", "sketch").alias("whole")), "open-regions")
    one = placed.where("outside").select("region", F.col("component").alias("from"), F.col("text").alias("x"), F.col("whole").alias("u"))
    both = one.join(placed.withColumnsRenamed({"text": "y", "whole": "v"}), "region")
    both = both.where((F.col("from") != F.col("component")) & may_link("x.", "y.") & sketches_allow("u.", "v."))
    shared = both.groupBy("x", "y").agg(F.count(F.lit(1)).alias("shared"))
    enough = (NEAR + OF) * (F.col("shared") + of_earlier("spare", "x.", "y.")) >= NEAR * (F.col("x.n") + F.col("y.n"))
    return shared.where(enough).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def pivot_pairs(regions: DataFrame, turn: int) -> DataFrame:
    """Texts outside the largest component of a region, each with a few pivots of other components.

    Pivots are the first texts in an order that regions share, so that regions with the same texts have the same
    pivot.  At first there is one order, and a text is compared with the pivot that most of its regions have.
    Later there are ``ORDERS`` new ones in each turn, as a text may be near many others but not that pivot.
    """
    orders = F.lit(0) if turn == 0 else F.pmod("region", F.lit(ORDERS))
    first = F.struct(F.xxhash64("node", orders, F.lit(turn)).alias("h"), "node", "n", "most", "end", "component")
    pivots = stored(regions.groupBy("region").agg(F.min(first).alias("pivot")), "pivots")
    others = regions.where("outside").join(pivots, "region").where((F.col("component") != F.col("pivot.component")) & may_link("", "pivot."))
    shared = others.groupBy("node", "pivot").agg(F.count(F.lit(1)).alias("shared"))
    if turn == 0:
        shared = shared.groupBy("node").agg(F.max(F.struct("shared", "pivot")).alias("top")).select("node", "top.pivot")
    return shared.select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()


def outside_largest(regions: DataFrame, links: DataFrame) -> DataFrame:
    """Regions that aren't in one component, each text marked if it is outside the largest one there."""
    labels = components(links)
    placed = regions.drop("outside", "component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stored(placed, "placed")
    sizes = placed.groupBy("region", "component").agg(F.count(F.lit(1)).alias("k"))
    largest = sizes.groupBy("region").agg(F.max(F.struct("k", "component")).alias("top"), F.count(F.lit(1)).alias("parts"))
    largest = stored(largest.where("parts > 1").select("region", F.col("top.component").alias("top")), "largest")
    return stored(placed.join(largest, "region").withColumn("outside", F.col("component") != F.col("top")).drop("top"), "regions")


def links_between(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Links (a, b) between different sets of shingles that connect all texts that are connected."""
    members = firsts.where("n > 0").select(F.explode("first").alias("region"), F.col("text_set").alias("node"))
    several = members.groupBy("region").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("region")
    shared = stored(members.join(several, "region").distinct(), "shared-shingles")
    sizes = stored(shared.groupBy("region").agg(F.count(F.lit(1)).alias("size")), "region-sizes")
    about = firsts.where("n > 0").select(F.col("text_set").alias("node"), "n", "end", F.size("first").alias("firsts")).distinct()
    about = about.join(shared.groupBy("node").agg(F.count(F.lit(1)).alias("met")), "node")
    about = about.select("node", "n", "end", (F.col("n") - F.col("firsts")).alias("spare"), (F.col("n") - F.col("firsts") + F.col("met")).alias("most"))
    regions = stored(shared.join(sizes, "region").join(about, "node"), "regions")

    links = near_pairs(texts, firsts, small_region_pairs(regions))
    large = outside_largest(regions.where(F.col("size") > SMALL), links)
    turn, before = 0, 0
    while (left := large.where("outside").count()) and (turn < 2 or left < 0.7 * before):
        links = links.union(near_pairs(texts, firsts, pivot_pairs(large, turn)))
        large, turn, before = outside_largest(large, links), turn + 1, left
    if left:
        links = links.union(near_pairs(texts, firsts, large_region_pairs(large, regions, firsts)))
    return links


def similar_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for each row: the smallest id that links lead to.

    Null and empty texts have no shingles and are alone.  Repeated texts are linked; rows that repeat an
    id stay separate rows.  A null id is reached only from other null ids.
    """
    texts = documents.select(F.col(id_column).alias("row"), F.col(text_column).alias("text"))
    firsts = stored(first_shingles(texts), "first-shingles")
    labels = components(links_between(texts, firsts))
    placed = firsts.select("row", "n", "text_set").join(labels.withColumnRenamed("node", "text_set"), "text_set", "left")
    placed = stored(placed.select("row", "n", F.coalesce("component", "text_set").alias("group")), "groups")
    lowest = stored(placed.where("n > 0").groupBy("group").agg(F.min("row").alias("lowest"), F.count(F.lit(1)).alias("k")).where("k > 1"), "lowest")
    own = F.when(F.col("n") > 0, F.col("lowest"))
    return placed.join(lowest, "group", "left").select(
        F.col("row").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce(own, F.col("row")).alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` without those that link to one with a smaller id, all columns kept.

    Rows that repeat an id stand or fall together.
    """
    groups = similar_groups(documents, id_column, text_column)
    copies = stored(groups.where(F.col("component_id") < F.col(id_column)).select(id_column).distinct(), "copies")
    return documents.join(copies, id_column, "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of each document."""
    return similar_groups(read(spark, tables_dir, "documents"))
