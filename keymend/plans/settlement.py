"""Lets the authority decide where the mapping contradicts itself, and fill what the repair leaves open."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.keys import DEFAULT_KEYS, FN, FU, Fold, Keys, key_triple, keyed_rows, lower_fold, with_folded
from keymend.functions.skew import spread_join
from keymend.operators import audit, repair
from keymend.sources.workspace import stored

KEEP, DELETE, REVIEW = "keep", "delete", "review"


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """Non-null values of ``key`` on two or more rows."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(key)


def _marked(rows: DataFrame, values: DataFrame, key: str, mark: str) -> DataFrame:
    """``rows`` with a boolean ``mark``: whether ``values`` has the row's ``key``."""
    marked = spread_join(rows, values.distinct().withColumn(mark, F.lit(True)), [key], "left", F.col("id"))
    return marked.withColumn(mark, F.coalesce(mark, F.lit(False)))


def judge_by_authority(m: DataFrame, players: DataFrame, profiles: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """``id, confirmed, action`` for each row that shares its folded name or uuid with another one.

    A profile decides if a player has its name and no other profile has its name or uuid.  It confirms the first row
    with exactly its uuid and its name in any letter case.  Confirmed rows stay and their rivals go, as do copies
    of a pair of keys.  Of what is left, rows that still share a key are for review.  Rows that share no key change
    nothing, so ``m`` may come without them.
    """
    prof = with_folded(profiles.select("uuid", "name"), fold=fold)
    sole = reduce(lambda p, key: p.join(_repeated(prof, key), key, "left_anti"), (FN, FU), prof)
    deciding = sole.join(audit.parent_names(players, fold=fold), FN, "left_semi").select("uuid", FN)
    rows = keyed_rows(m, keys, fold)
    confirmed = spread_join(rows, deciding, ["uuid", FN], "inner", F.col("id")).groupBy("uuid", FN).agg(F.min("id").alias("id"))
    winners = stored(confirmed.select("id", FN, fold(F.col("uuid")).alias(FU)), "confirmed-rows")
    judged = rows.join(winners.select("id", F.lit(True).alias("__won")), "id", "left").withColumn("confirmed", F.coalesce("__won", F.lit(False)))
    for key, shared, rival in ((FN, "__shares_name", "__rival_name"), (FU, "__shares_uuid", "__rival_uuid")):
        judged = _marked(_marked(judged, _repeated(rows, key), key, shared), winners.select(key), key, rival)
    judged = stored(judged.where("__shares_name or __shares_uuid").drop("__won"), "conflicting-rows")
    open_rows = judged.where("not (__rival_name or __rival_uuid)")
    whole = F.col(FN).isNotNull() & F.col(FU).isNotNull()
    firsts = open_rows.where(whole).groupBy(FN, FU).agg(F.min("id").alias("id")).select("id")
    left = stored(open_rows.where(~whole).select("id", FN, FU).union(open_rows.join(firsts, "id", "left_semi").select("id", FN, FU)), "open-rows")
    left = _marked(_marked(left, _repeated(left, FN), FN, "__by_name"), _repeated(left, FU), FU, "__by_uuid")
    left = left.select("id", F.when(F.col("__by_name") | F.col("__by_uuid"), REVIEW).otherwise(KEEP).alias("__left"))
    action = F.when(F.col("confirmed"), KEEP).otherwise(F.coalesce("__left", F.lit(DELETE)))
    return judged.join(left, "id", "left").select("id", "confirmed", action.alias("action"))


def settle(
    m: DataFrame, players: DataFrame, profiles: DataFrame, settled_path: str, review_path: str, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold
) -> DataFrame:
    """Write the settled mapping (all rows but the deleted ones) and the rows for review; return the actions."""
    marked = stored(audit.with_sharing(m, keys, fold), "marked-rows")
    sharing, alone = (marked.where(which).drop("__shares") for which in ("__shares", "not __shares"))
    actions = stored(judge_by_authority(sharing, players, profiles, keys, fold), "settled-actions")
    ids = lambda action: actions.where(F.col("action") == action).select(F.col("id").alias(keys.id))
    sharing.join(ids(DELETE), keys.id, "left_anti").unionByName(alone).write.parquet(settled_path)
    sharing.join(ids(REVIEW), keys.id, "left_semi").write.parquet(review_path)
    return actions


def complete(m: DataFrame, players: DataFrame, profiles: DataFrame, mapping_path: str, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Write the repaired mapping with a new row for each player it lacks and the authority knows.

    Returns one row per folded player name without a row: ``name_folded``, ``status`` and the profile as written.  The
    status is ``missing`` or ``ambiguous`` for names with no or several profiles, ``taken`` if the profile's
    uuid is on a row or on another profile already, else ``added``.  New ids follow the highest one.
    """
    kept = stored(repair.repair(m, keys, fold), "repaired-rows")
    folded = with_folded(key_triple(kept, keys), fold=fold)
    prof = stored(with_folded(profiles.select("uuid", "name"), fold=fold), "folded-profiles")
    by_name = prof.where(F.col(FN).isNotNull()).groupBy(FN).agg(F.count(F.lit(1)).alias("__n"), *(F.min(c).alias(c) for c in ("uuid", "name", FU)))
    used = folded.select(FU).union(_repeated(prof, FU)).where(F.col(FU).isNotNull()).distinct().withColumn("__used", F.lit(True))
    unmapped = audit.parent_names(players, fold=fold).join(folded.where(F.col(FN).isNotNull()).select(FN), FN, "left_anti")
    found = unmapped.join(by_name, FN, "left").join(used, FU, "left")
    status = F.when(F.col("__n").isNull(), "missing").when(F.col("__n") > 1, "ambiguous").when(F.col("__used"), "taken").otherwise("added")
    one = lambda c: F.when(F.col("__n") == 1, F.col(c)).alias(f"profile_{c}")
    result = stored(found.select(F.col(FN).alias("name_folded"), status.alias("status"), one("uuid"), one("name")), "unmapped-names")
    last = m.agg(F.coalesce(F.max(keys.id), F.lit(0))).first()[0]
    new_id = (F.monotonically_increasing_id() + last + 1).cast(m.schema[keys.id].dataType)
    new = result.where("status = 'added'").select(new_id.alias(keys.id), F.col("profile_uuid").alias(keys.uuid), F.col("profile_name").alias(keys.name))
    kept.unionByName(new, allowMissingColumns=True).write.parquet(mapping_path)
    return result
