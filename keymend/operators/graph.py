"""Operators over the conflict graph: rows linked by a shared folded name or uuid.

Both jobs work in rounds of grouped aggregates (partial on the map side, so a hot
key shrinks before the shuffle) joined back to the rows.  Each round is stored, so
the lineage stays one round long, and the driver only sees one count per round.

Rounds are many where conflicts form long chains.  So what is left is settled in
one pass as soon as it is small: all of it in one task, or each small cluster
within a task.  ``keymend.graph.task_rows`` (default 500,000) says how many rows
one task takes at most; larger clusters stay with the rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.keys import DEFAULT_KEYS, FN, FU, Fold, Keys, keyed_rows, lower_fold
from keymend.functions.skew import hot_keys, salted_join
from keymend.operators.audit import sharing_rows
from keymend.sources.workspace import stored


def _task_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("keymend.graph.task_rows", "500000"))


def _hot(df: DataFrame, key: str) -> DataFrame:
    return hot_keys(df.groupBy(key).agg(F.count(F.lit(1)).alias("__c")), [key], "__c")


def lowest_reached(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes 0, 1, ... the lowest one that it reaches over the edges ``a[i], b[i]``."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        nearer = root.copy()
        np.minimum.at(nearer, root[a], low)
        np.minimum.at(nearer, root[b], low)
        while not np.array_equal(shorter := nearer[nearer], nearer):
            nearer = shorter
        if np.array_equal(nearer, root):
            return root
        root = nearer


def _label_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labels pairs (pid, name, uuid), all in this task, with the lowest pid of their cluster."""
    batches = list(batches)
    if not batches:
        return
    pairs = pa.Table.from_batches(batches).sort_by("pid")
    rows = len(pairs)
    edges = []
    for key in (FN, FU):
        codes = pairs[key].combine_chunks().dictionary_encode()
        known = np.flatnonzero(codes.indices.is_valid().to_numpy(zero_copy_only=False))
        code = codes.indices.drop_null().to_numpy()
        first = np.zeros(len(codes.dictionary), np.int64)
        first[code[::-1]] = known[::-1]  # the first pair with each key
        edges.append((known, first[code]))
    root = lowest_reached(*(np.concatenate(side) for side in zip(*edges)), rows)
    labels = pairs["pid"].take(pa.array(root))
    yield from pairs.select([FN, FU, "n"]).append_column("lab", labels).to_batches()


def _label_in_rounds(pairs: DataFrame) -> DataFrame:
    """The same labels for pairs of any number.

    Labels spread across shared keys, and each round lets a label jump to the label of the pair that it
    names, so labels travel ever longer hops along a chain.  The rounds end when no label changes.  They
    know a key by the lowest pair that has it, so no key itself is moved in them.
    """
    hot_names, hot_uuids = stored(_hot(pairs, "__ng"), "hot-names"), stored(_hot(pairs, "__ug"), "hot-uuids")
    nodes = pairs.select("pid", "__ng", "__ug", F.least("pid", "__ng", "__ug").alias("lab"))
    while True:
        lowest = lambda key, out: nodes.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("lab").alias(out))
        step = salted_join(nodes, lowest("__ng", "__nl"), ["__ng"], "left", hot_names, F.col("pid"))
        step = salted_join(step, lowest("__ug", "__ul"), ["__ug"], "left", hot_uuids, F.col("pid"))
        step = stored(step.select("pid", "__ng", "__ug", "lab", F.least("lab", "__nl", "__ul").alias("__new")), "near-labels")
        targets = step.select(F.col("pid").alias("__new"), F.col("__new").alias("__jump"))
        jumped = salted_join(step, targets, ["__new"], "left", _hot(step, "__new"), F.col("pid"))
        best = F.least("__new", "__jump")
        step = stored(jumped.select("pid", "__ng", "__ug", best.alias("lab"), (best < F.col("lab")).alias("__moved")), "labels")
        nodes = step.drop("__moved")
        if step.where("__moved").isEmpty():
            return pairs.select(FN, FU, "n", "pid").join(nodes.select("pid", "lab"), "pid")


def conflict_clusters(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Connected clusters of rows linked by a shared non-null folded name or uuid.

    One row per mapping row whose cluster has two or more rows: ``id``,
    ``cluster_id`` (the lowest id in the cluster) and ``cluster_size``.

    The graph is contracted to its distinct ``(name, uuid)`` pairs first, so
    exact copies cost nothing, and pairs that share no key with another pair
    are finished clusters at once.  Only the rest needs labels.
    """
    return clusters_of_sharing(stored(sharing_rows(m, keys, fold), "sharing-rows"), fold)


def clusters_of_sharing(rows: DataFrame, fold: Fold = lower_fold) -> DataFrame:
    """:func:`conflict_clusters` from stored :func:`~keymend.operators.audit.sharing_rows`."""
    r = keyed_rows(rows, fold=fold).where(F.col(FN).isNotNull() | F.col(FU).isNotNull())
    # ``pid`` names each pair by its own lowest id, so a label points at the pair it came from.
    pairs = stored(r.groupBy(FN, FU).agg(F.min("id").alias("pid"), F.count(F.lit(1)).alias("n")), "pairs")
    lowest = lambda out: (F.count(F.lit(1)).alias("__c"), F.min("pid").alias(out))
    repeated = lambda key, out: pairs.where(F.col(key).isNotNull()).groupBy(key).agg(*lowest(out)).where("__c > 1")
    names, uuids = repeated(FN, "__ng"), repeated(FU, "__ug")
    marked = salted_join(pairs, names.drop("__c"), [FN], "left", hot_keys(names, [FN], "__c"), F.col("pid"))
    marked = salted_join(marked, uuids.drop("__c"), [FU], "left", hot_keys(uuids, [FU], "__c"), F.col("pid"))
    is_linked = F.col("__ng").isNotNull() | F.col("__ug").isNotNull()
    marked = stored(marked.select(FN, FU, "pid", "n", "__ng", "__ug", is_linked.alias("__linked")), "linked-pairs")
    linked = marked.where("__linked").drop("__linked")
    if linked.count() <= _task_rows(rows):
        kind = rows.schema["id"].dataType.simpleString()
        in_task = linked.select(FN, FU, "pid", "n").coalesce(1)
        labelled = in_task.mapInArrow(_label_in_task, f"{FN} string, {FU} string, n bigint, lab {kind}")
    else:
        labelled = _label_in_rounds(linked)
    alone = marked.where("not __linked and n > 1").select(FN, FU, "n", F.col("pid").alias("lab"))
    labelled = stored(labelled.select(FN, FU, "n", "lab").unionByName(alone), "clusters")
    sizes = labelled.groupBy("lab").agg(F.sum("n").alias("cluster_size"), F.count(F.lit(1)).alias("__c"))
    spread = F.xxhash64(FN, FU)
    labelled = salted_join(labelled, sizes.drop("__c"), ["lab"], "inner", hot_keys(sizes, ["lab"], "__c"), spread)
    # Null keys of a pair match each other here, so they become values of their own.
    pair = {"__n": F.coalesce(FN, F.lit("")), "__no_n": F.isnull(FN), "__u": F.coalesce(FU, F.lit("")), "__no_u": F.isnull(FU)}
    labelled = labelled.withColumns(pair).select(*pair, F.col("lab").cast("long").alias("cluster_id"), F.col("cluster_size").cast("long"), "n")
    rows = r.withColumns(pair).select("id", *pair)
    joined = salted_join(rows, labelled.drop("n"), [*pair], "inner", hot_keys(labelled, [*pair], "n"), F.col("id"))
    return joined.select("id", "cluster_id", "cluster_size")


def _first_free(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of the rows whose keys are free at their turn; a cluster's rows follow each other by id."""
    cluster, taken = None, set()
    for batch in batches:
        kept = []
        for row_cluster, row_id, name, uuid in zip(*(batch[c].to_pylist() for c in ("cluster_id", "id", FN, FU))):
            if row_cluster != cluster:
                cluster, taken = row_cluster, set()
            own = {(kind, key) for kind, key in ((FN, name), (FU, uuid)) if key is not None}
            if own.isdisjoint(taken):
                taken |= own
                kept.append(row_id)
        yield pa.RecordBatch.from_arrays([pa.array(kept, batch["id"].type)], ["id"])


def _one_round(undecided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with the lowest id of each of their keys, and those that share no key with such a row."""
    first = lambda key, out: undecided.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("id").alias(out))
    hot_names, hot_uuids = stored(_hot(undecided, FN), "hot-names"), stored(_hot(undecided, FU), "hot-uuids")
    step = salted_join(undecided, first(FN, "__nm"), [FN], "left", hot_names, F.col("id"))
    step = salted_join(step, first(FU, "__um"), [FU], "left", hot_uuids, F.col("id"))
    lowest = (F.coalesce("__nm", "id") == F.col("id")) & (F.coalesce("__um", "id") == F.col("id"))
    chosen = stored(step.where(lowest).select("id", FN, FU), "chosen-rows")
    rest = salted_join(undecided, chosen.where(F.col(FN).isNotNull()).select(FN), [FN], "left_anti", hot_names, F.col("id"))
    rest = salted_join(rest, chosen.where(F.col(FU).isNotNull()).select(FU), [FU], "left_anti", hot_uuids, F.col("id"))
    return chosen.select("id"), stored(rest, "undecided-rows")


def first_claims(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Ids of the rows that get both their keys when rows claim them by ascending id.

    A row gets them unless an earlier row that got its own has the same folded name or uuid.  Rows that
    fail claim nothing.

    In a round, every undecided row with the lowest id of its name and of its uuid is kept, and every row
    that shares a key with it fails.  Such a row precedes all that it makes fail, so this equals the
    sequential pass.  One round decides hot keys and all rows without conflicts.  Of what is left, each
    small cluster is then settled in order within a task, and only large ones go to another round.
    """
    r = keyed_rows(m, keys, fold).select("id", FN, FU)
    free = F.col(FN).isNull() & F.col(FU).isNull()
    kept = r.where(free).select("id")
    undecided = r.where(~free)
    limit, kind = _task_rows(m), f"id {m.schema[keys.id].dataType.simpleString()}"
    while True:
        chosen, undecided = _one_round(undecided)
        kept = kept.union(chosen)
        if undecided.count() <= limit:
            last = undecided.withColumn("cluster_id", F.lit(0)).coalesce(1).sortWithinPartitions("id")
            return kept.union(stored(last.mapInArrow(_first_free, kind), "settled-rows"))
        as_mapping = undecided.select("id", F.col(FU).alias("uuid"), F.col(FN).alias("name"))
        clusters = stored(conflict_clusters(as_mapping, fold=lambda key: key), "undecided-clusters")
        placed = stored(undecided.join(clusters, "id", "left"), "placed-rows")
        small = placed.where(F.col("cluster_size") <= limit).repartition("cluster_id").sortWithinPartitions("cluster_id", "id")
        settled = stored(small.select("cluster_id", "id", FN, FU).mapInArrow(_first_free, kind), "settled-rows")
        kept = kept.union(placed.where("cluster_id is null").select("id")).union(settled)
        undecided = placed.where(F.col("cluster_size") > limit).select("id", FN, FU)


def greedy_repair(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Keep rows by ascending id unless an earlier kept row shares a folded key (:func:`first_claims`).

    Unlike the one-pass repair, a row that loses to a dropped row is not
    dropped, so chains keep more names.  Returns ``id, uuid, name`` as stored.
    """
    return keyed_rows(m, keys, fold).select("id", "uuid", "name").join(first_claims(m, keys, fold), "id", "left_semi")
