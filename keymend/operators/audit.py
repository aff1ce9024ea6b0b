"""Audits of a mapping table: who collides with whom, and what is dangling.

Every audit is aggregate-then-join: the group statistics are computed with a
partial (map-side) aggregation, so a hot key such as a placeholder name that
sits on a third of all rows shrinks to one row per task before the shuffle.
Statistics are joined back to the rows with the hot keys spread over many
tasks (:mod:`keymend.functions.skew`); no audit sends a whole group to one task
through a window.

Null keys never match: they neither form nor join a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keymend.functions.keys import (
    DEFAULT_KEYS,
    FN,
    FU,
    Fold,
    Keys,
    key_triple,
    keyed_rows,
    lower_fold,
)
from keymend.functions.marks import key_marks, with_mark
from keymend.functions.skew import hot_keys as _hot_keys
from keymend.functions.skew import salted_join, spread_join
from keymend.sources.workspace import stored


def duplicate_pairs(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Rows whose folded ``(uuid, name)`` pair occurs on two or more rows.

    Columns ``id, uuid, name, count``; ``count`` is the size of the pair group,
    and the group's lowest id is included.
    """
    r = keyed_rows(m, keys, fold).where(F.col(FU).isNotNull() & F.col(FN).isNotNull())
    groups = r.groupBy(FU, FN).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
    hot = _hot_keys(groups, [FU, FN], "count")
    return salted_join(r, groups, [FU, FN], "inner", hot, F.col("id")).select("id", "uuid", "name", "count")


def _collisions(m: DataFrame, by: str, keys: Keys, fold: Fold) -> DataFrame:
    """Rows whose folded ``by`` key repeats, with group size and spread of the other key."""
    group_col, other_col = (FN, FU) if by == "name" else (FU, FN)
    r = keyed_rows(m, keys, fold).where(F.col(group_col).isNotNull())
    groups = (
        r.groupBy(group_col)
        .agg(F.count(F.lit(1)).alias("count"), F.countDistinct(other_col).alias("unique_count"))
        .where(F.col("count") > 1)
    )
    hot = _hot_keys(groups, [group_col], "count")
    return salted_join(r, groups, [group_col], "inner", hot, F.col("id"))


def name_collisions(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Rows whose folded name occurs on two or more rows.

    Columns ``id, name, uuid, count, unique_count``: ``count`` is the number of
    rows with that name and ``unique_count`` the number of distinct folded
    uuids claiming it (1 for plain duplicates, more for a true conflict).
    """
    return _collisions(m, "name", keys, fold).select("id", "name", "uuid", "count", "unique_count")


def uuid_collisions(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Rows whose folded uuid occurs on two or more rows.

    Columns ``id, uuid, name, count, unique_count``; ``unique_count`` is the
    number of distinct folded names the uuid carries.
    """
    return _collisions(m, "uuid", keys, fold).select("id", "uuid", "name", "count", "unique_count")


def _with_repeats(m: DataFrame, keys: Keys, fold: Fold) -> DataFrame:
    """``m`` with ``by_name`` and ``by_uuid``: whether another row may have the same folded name, or uuid.

    Only digests of the keys are moved, and no rows (:mod:`keymend.functions.marks`).
    """
    digest = lambda key: F.when(F.col(key).isNotNull(), F.xxhash64(F.lit(key), fold(F.col(key))))
    digests = m.select(F.explode(F.array(digest(keys.name), digest(keys.uuid))).alias("__h")).where("__h is not null")
    repeated = key_marks(digests.groupBy("__h").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__h"))
    return with_mark(with_mark(m, digest(keys.name), repeated, "by_name"), digest(keys.uuid), repeated, "by_uuid")


def with_sharing(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """``m`` with ``__shares``, true for each row that shares a folded key with another row, and for few others.

    Whatever depends only on rows that share a key can be computed from these, without moving the whole table.
    Exact keys still have to be compared afterwards.
    """
    own = [F.col(f"`{c}`") for c in m.columns]
    rows = m.select(F.struct(*own).alias("__row"), F.col(keys.name).alias("name"), F.col(keys.uuid).alias("uuid"))
    return _with_repeats(rows, DEFAULT_KEYS, fold).select("__row.*", (F.col("by_name") | F.col("by_uuid")).alias("__shares"))


def sharing_rows(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """``id, uuid, name`` of the rows that :func:`with_sharing` marks, and which key may be shared: ``by_name, by_uuid``."""
    return _with_repeats(key_triple(m, keys), DEFAULT_KEYS, fold).where("by_name or by_uuid")


def colliding_rows(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Every row of either kind of collision once, with the statistics of both of its groups.

    Columns ``id, uuid, name, name_count, name_uuids, uuid_count, uuid_names``; those of a group are null
    where the key is null or not repeated.  Stored once, this answers for both kinds of collision.
    """
    r = keyed_rows(m, keys, fold)

    def groups(key: str, other: str, count: str, others: str) -> DataFrame:
        stats = r.where(F.col(key).isNotNull()).groupBy(key)
        return stats.agg(F.count(F.lit(1)).alias(count), F.countDistinct(other).alias(others)).where(F.col(count) > 1)

    by_name, by_uuid = groups(FN, FU, "name_count", "name_uuids"), groups(FU, FN, "uuid_count", "uuid_names")
    out = salted_join(r, by_name, [FN], "left", _hot_keys(by_name, [FN], "name_count"), F.col("id"))
    out = salted_join(out, by_uuid, [FU], "left", _hot_keys(by_uuid, [FU], "uuid_count"), F.col("id"))
    return out.where(F.col("name_count").isNotNull() | F.col("uuid_count").isNotNull()).drop(FN, FU)


def collisions_of(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`name_collisions` and :func:`uuid_collisions` from stored :func:`colliding_rows`."""
    stats = lambda count, others: (F.col(count).alias("count"), F.col(others).alias("unique_count"))
    return (
        rows.where(F.col("name_count").isNotNull()).select("id", "name", "uuid", *stats("name_count", "name_uuids")),
        rows.where(F.col("uuid_count").isNotNull()).select("id", "uuid", "name", *stats("uuid_count", "uuid_names")),
    )


def parent_names(players: DataFrame, name_col: str = "name", fold: Fold = lower_fold) -> DataFrame:
    """Distinct non-null folded names of the parent table, as column ``__fn``."""
    return players.select(fold(F.col(name_col)).alias(FN)).where(F.col(FN).isNotNull()).distinct()


def dangling_rows(
    m: DataFrame,
    players: DataFrame,
    keys: Keys = DEFAULT_KEYS,
    fold: Fold = lower_fold,
    parent_name_col: str = "name",
) -> DataFrame:
    """Rows whose non-null name has no parent row with the same folded name.

    Null names on either side are ignored: a null parent name hides nothing.
    """
    r = keyed_rows(m, keys, fold).where(F.col(FN).isNotNull())
    unknown = stored(r.select(FN).distinct().join(parent_names(players, parent_name_col, fold), FN, "left_anti"), "unknown-names")
    # Most rows have a known name and stay where they are.
    rows = with_mark(r, F.xxhash64(FN), key_marks(unknown.select(F.xxhash64(FN))), "__marked").where("__marked")
    return spread_join(rows, unknown, [FN], "left_semi", F.col("id")).select("id", "uuid", "name")


def case_mismatches(
    m: DataFrame,
    players: DataFrame,
    keys: Keys = DEFAULT_KEYS,
    fold: Fold = lower_fold,
    parent_name_col: str = "name",
) -> DataFrame:
    """Distinct spelling pairs ``(name1, name2)`` equal after folding but not as written.

    ``name1`` is the parent's spelling and ``name2`` the mapping's.  Each side is
    reduced to the distinct spellings of each name first, so repeated rows give one pair.
    """

    def spellings(names: DataFrame, name: str, out: str) -> DataFrame:
        named = names.select(F.col(name).alias(out)).where(F.col(out).isNotNull())
        return named.groupBy(fold(F.col(out)).alias(FN)).agg(F.collect_set(out).alias(out))

    both = spellings(players, parent_name_col, "name1").join(spellings(m, keys.name, "name2"), FN)
    pairs = both.select(F.explode("name1").alias("name1"), "name2").select("name1", F.explode("name2").alias("name2"))
    return pairs.where(F.col("name1") != F.col("name2"))


def key_values(df: DataFrame, uuid_col: str = "uuid", name_col: str = "name") -> DataFrame:
    """Unpivot the uuid and name of each row to ``key_kind, key_value`` rows."""
    return df.select(
        F.expr(f"stack(2, 'uuid', `{uuid_col}`, 'name', `{name_col}`) AS (key_kind, key_value)")
    )


def affected_keys(*findings: DataFrame) -> DataFrame:
    """Exact distinct non-null uuids and names over any number of findings.

    Each finding needs ``uuid`` and ``name`` columns.  Case variants stay
    separate keys: these are the values to look up at the authority as written.
    """
    parts = [key_values(f.select("uuid", "name")) for f in findings]
    union = reduce(DataFrame.unionByName, parts)
    return union.where(F.col("key_value").isNotNull()).distinct()


def conflict_overlap(name_coll: DataFrame, uuid_coll: DataFrame) -> DataFrame:
    """Exact uuids and names that occur among the true conflicts of both kinds.

    A true conflict is a collision row with ``unique_count > 1``.  Any row here
    means a conflict chain that the one-pass repair would cut through.
    """
    a = key_values(name_coll.where(F.col("unique_count") > 1))
    b = key_values(uuid_coll.where(F.col("unique_count") > 1))
    return a.where(F.col("key_value").isNotNull()).intersect(b)


def chain_rows(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Rows in a true name conflict and a true uuid conflict at the same time.

    The row's folded-name group has two or more distinct folded uuids and its
    folded-uuid group two or more distinct folded names.  The spread is tested
    as ``min != max``, which needs one shuffle instead of a distinct count's two.
    """
    r = keyed_rows(m, keys, fold).where(F.col(FN).isNotNull() & F.col(FU).isNotNull())
    all_rows = keyed_rows(m, keys, fold)

    def spread(key: str, other: str) -> DataFrame:
        return (
            all_rows.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(other).alias("__lo"), F.max(other).alias("__hi"), F.count(F.lit(1)).alias("__n"))
            .where(F.col("__lo") != F.col("__hi"))
            .select(key, "__n")
        )

    by_name, by_uuid = spread(FN, FU), spread(FU, FN)
    out = salted_join(r, by_name.select(FN), [FN], "left_semi", _hot_keys(by_name, [FN], "__n"), F.col("id"))
    out = salted_join(out, by_uuid.select(FU), [FU], "left_semi", _hot_keys(by_uuid, [FU], "__n"), F.col("id"))
    return out.select("id", "uuid", "name")


def collision_groups(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """One row per repeated folded name and per repeated folded uuid.

    Columns ``key_kind, key_value, rows, distinct_others, min_id``: the group
    size, the distinct non-null folds of the other key in it, and its lowest id.
    """
    r = keyed_rows(m, keys, fold)

    def groups(kind: str, key: str, other: str) -> DataFrame:
        return (
            r.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct(other).alias("distinct_others"),
                F.min("id").alias("min_id"),
            )
            .where(F.col("rows") > 1)
            .select(F.lit(kind).alias("key_kind"), "key_value", "rows", "distinct_others", "min_id")
        )

    return groups("name", FN, FU).unionByName(groups("uuid", FU, FN))


def hot_keys(
    m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold, top: int = 10
) -> DataFrame:
    """The ``top`` most repeated folded names and uuids, to size skew before a repair.

    Ranked by rows descending, ties by key value ascending.  Each kind is a
    global top-k (per-partition top-k, then a merge of the small remainders),
    so no partition ever holds more than ``top`` candidates per task.
    """
    r = keyed_rows(m, keys, fold)

    def top_of(kind: str, key: str) -> DataFrame:
        counts = (
            r.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        return counts.orderBy(F.col("rows").desc(), F.col("key_value").asc()).limit(top).select(
            F.lit(kind).alias("key_kind"), "key_value", "rows"
        )

    both = top_of("name", FN).unionByName(top_of("uuid", FU))
    w = Window.partitionBy("key_kind").orderBy(F.col("rows").desc(), F.col("key_value").asc())
    return both.withColumn("rank", F.row_number().over(w).cast("int"))


def case_variants_in_mapping(
    m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold
) -> DataFrame:
    """Folded names that the mapping spells in two or more exact ways.

    Columns ``name_folded, spellings, rows``.
    """
    r = keyed_rows(m, keys, fold).where(F.col(FN).isNotNull())
    return (
        r.groupBy(F.col(FN).alias("name_folded"))
        .agg(F.countDistinct("name").alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("spellings") > 1)
    )


def unmapped_players(
    m: DataFrame,
    players: DataFrame,
    keys: Keys = DEFAULT_KEYS,
    fold: Fold = lower_fold,
    pid_col: str = "pid",
    parent_name_col: str = "name",
) -> DataFrame:
    """Parent rows with a non-null name that no mapping row carries, ignoring case."""
    mapped = m.select(fold(F.col(keys.name)).alias(FN)).where(F.col(FN).isNotNull()).distinct()
    p = players.select(
        F.col(pid_col).alias("pid"), F.col(parent_name_col).alias("name")
    ).where(F.col("name").isNotNull()).withColumn(FN, fold(F.col("name")))
    return spread_join(p, mapped, [FN], "left_anti", F.col("pid")).select("pid", "name")


def parent_name_conflicts(
    players: DataFrame, fold: Fold = lower_fold, pid_col: str = "pid", name_col: str = "name"
) -> DataFrame:
    """Parent rows whose folded name occurs on two or more parent rows."""
    p = players.select(F.col(pid_col).alias("pid"), F.col(name_col).alias("name")).withColumn(
        FN, fold(F.col("name"))
    ).where(F.col(FN).isNotNull())
    counts = p.groupBy(FN).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
    return salted_join(p, counts, [FN], "inner", _hot_keys(counts, [FN], "count"), F.col("pid")).select("pid", "name", "count")


def null_key_rows(m: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Rows lacking a uuid or a name; ``missing`` is ``uuid``, ``name`` or ``both``."""
    u, n = F.col(keys.uuid), F.col(keys.name)
    return m.where(u.isNull() | n.isNull()).select(
        F.col(keys.id).alias("id"),
        u.alias("uuid"),
        n.alias("name"),
        F.when(u.isNull() & n.isNull(), "both").when(u.isNull(), "uuid").otherwise("name").alias(
            "missing"
        ),
    )


def id_violations(m: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Id values that are null or occur on two or more rows, with their row counts.

    An empty result means ``id`` is a valid row identity.
    """
    return (
        m.groupBy(F.col(keys.id).alias("id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("id").isNull() | (F.col("rows") > 1))
    )


def audit_new_rows(
    m: DataFrame, watermark: int, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold
) -> DataFrame:
    """Collision rows whose group gained a row with an id above ``watermark``.

    Rows of ``name_collisions`` whose folded name group holds an id above the
    watermark, together with rows of ``uuid_collisions`` whose folded uuid
    group does; each row once.  Both group flags are aggregates joined back,
    so the rows are read once per kind and never grouped by id.
    """
    r = keyed_rows(m, keys, fold)

    def touched(key: str, flag: str) -> DataFrame:
        return (
            r.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("__n"), F.max("id").alias("__max"))
            .where((F.col("__n") > 1) & (F.col("__max") > F.lit(watermark)))
            .select(key, "__n", F.lit(True).alias(flag))
        )

    by_name, by_uuid = touched(FN, "__by_name"), touched(FU, "__by_uuid")
    out = salted_join(r, by_name.drop("__n"), [FN], "left", _hot_keys(by_name, [FN], "__n"), F.col("id"))
    out = salted_join(out, by_uuid.drop("__n"), [FU], "left", _hot_keys(by_uuid, [FU], "__n"), F.col("id"))
    return out.where(F.col("__by_name") | F.col("__by_uuid")).select("id", "uuid", "name")
