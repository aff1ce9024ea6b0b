"""The one-pass repair and the checks that gate its publication.

The three loser rules all read the same unmodified table, and the deletion
happens once afterwards.  With non-null keys a row therefore stays exactly when
it has the lowest id of both its folded name group and its folded uuid group.
Neither ``dropDuplicates`` nor two dedups in sequence is equivalent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.keys import DEFAULT_KEYS, FN, FU, Fold, Keys, key_triple, keyed_rows, lower_fold
from keymend.functions.skew import hot_keys, salted_join, spread_join
from keymend.sources.workspace import stored


def duplicate_losers(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """All but the lowest id of each repeated folded ``(uuid, name)`` pair.

    Every row with both keys is a member of its pair group, so the losers are
    those rows minus each group's minimum: an anti-join on the unique id, which
    no hot key can skew.
    """
    r = keyed_rows(m, keys, fold).where(F.col(FU).isNotNull() & F.col(FN).isNotNull())
    winners = r.groupBy(FU, FN).agg(F.min("id").alias("id")).select("id")
    return r.select("id").join(winners, "id", "left_anti")


def _spread_losers(m: DataFrame, by: str, keys: Keys, fold: Fold) -> DataFrame:
    group_col, other_col = (FN, FU) if by == "name" else (FU, FN)
    r = keyed_rows(m, keys, fold).where(F.col(group_col).isNotNull())
    # Two or more distinct non-null values of the other key is min != max,
    # one shuffle instead of a distinct count's two.
    groups = (
        r.groupBy(group_col)
        .agg(
            F.min("id").alias("__min"),
            F.min(other_col).alias("__lo"),
            F.max(other_col).alias("__hi"),
            F.count(F.lit(1)).alias("__n"),
        )
        .where(F.col("__lo") != F.col("__hi"))
        .select(group_col, "__min", "__n")
    )
    hot = hot_keys(groups, [group_col], "__n")
    joined = salted_join(r, groups.drop("__n"), [group_col], "inner", hot, F.col("id"))
    return joined.where(F.col("id") != F.col("__min")).select("id")


def name_losers(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """All but the lowest id of each folded name held by two or more folded uuids.

    Rows with a null uuid still belong to their name's group.
    """
    return _spread_losers(m, "name", keys, fold)


def uuid_losers(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """All but the lowest id of each folded uuid carrying two or more folded names."""
    return _spread_losers(m, "uuid", keys, fold)


def with_verdicts(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """``m`` with ``__name_loser``, ``__uuid_loser`` and ``__kept``, each row judged by its two groups.

    A duplicate that neither other rule deletes has a name with one uuid, so it loses exactly when an
    earlier row of that name has a uuid as well.  The pairs themselves need no grouping.
    """
    r = m.withColumn(FU, fold(F.col(keys.uuid))).withColumn(FN, fold(F.col(keys.name)))
    row_id = F.col(keys.id)

    def groups(key: str, other: str, p: str) -> DataFrame:
        stats = r.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("__n"),
            F.min(row_id).alias(f"{p}first"),
            F.min(F.when(F.col(other).isNotNull(), row_id)).alias(f"{p}first_full"),
            (F.min(other) != F.max(other)).alias(f"{p}spread"),
        )
        return stats.where(F.col("__n") > 1)

    by_name, by_uuid = groups(FN, FU, "__name_"), groups(FU, FN, "__uuid_").drop("__uuid_first_full")
    j = salted_join(r, by_name.drop("__n"), [FN], "left", hot_keys(by_name, [FN], "__n"), row_id)
    j = salted_join(j, by_uuid.drop("__n"), [FU], "left", hot_keys(by_uuid, [FU], "__n"), row_id)
    loses = lambda p: F.coalesce(F.col(f"{p}spread") & (row_id != F.col(f"{p}first")), F.lit(False))
    spread = F.coalesce(F.col("__name_spread"), F.lit(False))
    repeats = F.coalesce(F.col(FU).isNotNull() & ~spread & (row_id != F.col("__name_first_full")), F.lit(False))
    name_loser, uuid_loser = loses("__name_"), loses("__uuid_")
    return j.select(
        *(F.col(f"`{c}`") for c in m.columns),
        FN,
        FU,
        name_loser.alias("__name_loser"),
        uuid_loser.alias("__uuid_loser"),
        (~(name_loser | uuid_loser | repeats)).alias("__kept"),
    )


def apply_deletions(m: DataFrame, *losers: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """The table without every row named by any loser set; all columns are kept."""
    ids = reduce(DataFrame.unionByName, [x.select(F.col("id").alias(keys.id)) for x in losers])
    return m.join(ids, keys.id, "left_anti")


def repair(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """The repaired table: every row that none of the three loser rules names, with all its columns."""
    return with_verdicts(m, keys, fold).where("__kept").select(*(F.col(f"`{c}`") for c in m.columns))


def deleted_ids(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Ids of the rows that :func:`repair` leaves out."""
    return with_verdicts(m, keys, fold).where("not __kept").select(F.col(keys.id).alias("id"))


def removed_ids(before: DataFrame, after: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids of ``before`` that ``after`` no longer holds."""
    return (
        before.select(F.col(id_col).alias("id"))
        .join(after.select(F.col(id_col).alias("id")), "id", "left_anti")
    )


def plan_diff(planned: DataFrame, removed: DataFrame) -> DataFrame:
    """Differences between predicted and actual deletions, as multisets of ids.

    ``side`` is ``unplanned`` (removed, not planned) or ``not_removed`` (planned,
    not removed); a surplus id repeats as often as its surplus.  Any row blocks
    publishing.
    """
    p = planned.select("id")
    r = removed.select("id")
    return (
        r.exceptAll(p)
        .withColumn("side", F.lit("unplanned"))
        .unionByName(p.exceptAll(r).withColumn("side", F.lit("not_removed")))
    )


def unique_violations(df: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Folded uuids and names that occur on two or more rows; nulls never collide.

    ``key_value`` is the folded form.  Any row blocks publishing.
    """
    kv = df.select(
        F.expr(
            f"stack(2, 'uuid', `{keys.uuid}`, 'name', `{keys.name}`) AS (key_kind, __raw)"
        )
    ).select("key_kind", fold(F.col("__raw")).alias("key_value"))
    return (
        kv.where(F.col("key_value").isNotNull())
        .groupBy("key_kind", "key_value")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def repair_verdicts(
    m: DataFrame, planned: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold
) -> DataFrame:
    """Explain the repair row by row.

    ``duplicate_loser``, ``name_loser`` and ``uuid_loser`` say which rules delete
    the row, ``kept`` that none does, and ``planned`` that the plan predicted a
    deletion.  The first row of each pair and the plan are joined by the unique id.
    """
    r = keyed_rows(m, keys, fold).where(F.col(FU).isNotNull() & F.col(FN).isNotNull())
    firsts = r.groupBy(FU, FN).agg(F.min("id").alias("id")).select("id", F.lit(True).alias("__first"))
    plan = planned.select("id").distinct().withColumn("__planned", F.lit(True))
    judged = with_verdicts(key_triple(m, keys), fold=fold).join(firsts, "id", "left").join(plan, "id", "left")
    return judged.select(
        "id",
        F.col("__kept").alias("kept"),
        (F.col(FU).isNotNull() & F.col(FN).isNotNull() & F.col("__first").isNull()).alias("duplicate_loser"),
        F.col("__name_loser").alias("name_loser"),
        F.col("__uuid_loser").alias("uuid_loser"),
        F.col("__planned").isNotNull().alias("planned"),
    )


def _lost_keys(m: DataFrame, key: str, out: str, keys: Keys, fold: Fold) -> DataFrame:
    groups = with_verdicts(m, keys, fold).where(F.col(key).isNotNull()).groupBy(F.col(key).alias(out))
    return groups.agg(F.count(F.lit(1)).alias("rows_before"), F.bool_or("__kept").alias("__left")).where("not __left").drop("__left")


def names_lost_by_repair(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Folded names that the repair leaves with no row at all, with their rows before."""
    return _lost_keys(m, FN, "name_folded", keys, fold)


def uuids_lost_by_repair(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Folded uuids that the repair leaves with no row at all, with their rows before."""
    return _lost_keys(m, FU, "uuid_folded", keys, fold)


def deleted_row_heirs(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """For each row that the repair deletes, the first kept row with its name and the first with its uuid.

    Columns ``id, name_heir_id, uuid_heir_id``; an heir is null if the deleted row's key is null or the repair
    leaves no row with it.  References to deleted ids can so be moved to rows that stay.
    """
    judged = stored(with_verdicts(key_triple(m, keys), fold=fold).select("id", FN, FU, "__kept"), "verdicts")
    out = judged.where("not __kept")
    for key, heir in ((FN, "name_heir_id"), (FU, "uuid_heir_id")):
        first = judged.where(F.col("__kept") & F.col(key).isNotNull()).groupBy(key).agg(F.min("id").alias(heir))
        out = spread_join(out, first, [key], "left", F.col("id"))
    return out.select("id", "name_heir_id", "uuid_heir_id")


def affected_players(m: DataFrame, players: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Players with a uuid that no row of their name has after the repair.

    Columns ``pid, uid, name`` as stored, ``uuids_lost`` (distinct folded uuids) and ``uuid_after``, the uuid that
    the player still has, as written, or null.
    """
    judged = with_verdicts(key_triple(m, keys), fold=fold).where(F.col(FN).isNotNull() & F.col(FU).isNotNull())
    pairs = judged.groupBy(FN, FU).agg(F.max(F.when(F.col("__kept"), F.col("uuid"))).alias("left"))
    losses = pairs.groupBy(FN).agg(F.count_if(F.isnull("left")).alias("uuids_lost"), F.max("left").alias("uuid_after"))
    named = players.select("pid", "uid", "name", fold(F.col("name")).alias(FN))
    losers = stored(losses.where("uuids_lost > 0"), "losses")
    return spread_join(named, losers, [FN], "inner", F.col("pid")).select("pid", "uid", "name", "uuids_lost", "uuid_after")
