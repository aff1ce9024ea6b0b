"""Repairs the part of a table that is safe to repair, and sets the rest aside for review.

A precheck passes or fails a table as a whole.  Rows only bear on rows that they share a key with, directly or
over others, so a fault in one cluster of conflicts says nothing about the next.  Here each cluster passes the
gates by itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.keys import DEFAULT_KEYS, FN, FU, Fold, Keys, key_triple, lower_fold
from keymend.functions.skew import hot_keys, salted_join, spread_join
from keymend.operators import audit, reconcile, repair
from keymend.operators.graph import clusters_of_sharing
from keymend.plans.precheck import gate_findings
from keymend.sources.workspace import stored

KEEP, DELETE, REVIEW = "keep", "delete", "review"


def judge_clusters(m: DataFrame, players: DataFrame, profiles: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """``id, cluster_id, action`` for each row that shares a key with another one.

    Every row of a cluster gets the action ``review`` if any of its rows or keys fails a gate of the precheck,
    if the predicted deletions of its rows differ from the repair's, or if the repair would leave one of its keys
    on two rows.  In all other clusters the repair decides between ``keep`` and ``delete``.  Rows that share no key
    change nothing, so ``m`` may come without them.
    """
    judged = stored(repair.with_verdicts(key_triple(m, keys), fold=fold).select("id", "uuid", "name", FN, FU, "__kept"), "verdicts")
    colliding = stored(audit.colliding_rows(judged, fold=fold), "colliding-rows")
    name_coll, uuid_coll = audit.collisions_of(colliding)
    asked = stored(audit.affected_keys(colliding), "affected-keys")
    dangling = stored(audit.dangling_rows(judged, players, fold=fold), "dangling-rows")
    by_uuid = stored(reconcile.lookup_by_uuid(asked, profiles), "uuid-lookups")
    by_name = stored(reconcile.lookup_by_name(asked, profiles, fold), "name-lookups")
    found = gate_findings(name_coll, uuid_coll, dangling, by_uuid, by_name, fold)
    plan = reconcile.deletion_plan(name_coll, uuid_coll)
    found["plan_diff"] = repair.plan_diff(plan, judged.where("not __kept"))

    kept_twice = repair.unique_violations(judged.where("__kept"), fold=fold)
    of_kind = lambda frame, kind: frame.where(F.col("key_kind") == kind).select("key_value")
    faults = {
        "id": [found[g].select("id") for g in ("dangling_with_profile", "uuid_survivors", "name_survivors", "plan_diff")],
        "name": [found["existence_mismatches"].select("name"), found["ambiguous_names"].select("lookup_key"), of_kind(found["conflict_overlap"], "name")],
        "uuid": [of_kind(found["conflict_overlap"], "uuid")],
        FN: [of_kind(kept_twice, "name")],
        FU: [of_kind(kept_twice, "uuid")],
    }
    members = stored(judged.join(clusters_of_sharing(judged, fold), "id"), "cluster-rows")
    blocked = []
    for key, frames in faults.items():
        values = stored(reduce(DataFrame.union, frames).toDF(key).distinct(), "faulty-keys")
        hits = members.join(values, "id", "left_semi") if key == "id" else spread_join(members, values, [key], "left_semi", F.col("id"))
        blocked.append(hits.select("cluster_id"))
    blocked = stored(reduce(DataFrame.union, blocked).distinct().withColumn("__blocked", F.lit(True)), "blocked-clusters")
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("__n"))
    out = salted_join(members, blocked, ["cluster_id"], "left", hot_keys(sizes, ["cluster_id"], "__n"), F.col("id"))
    action = F.when(F.col("__blocked"), REVIEW).when(F.col("__kept"), KEEP).otherwise(DELETE)
    return out.select("id", "cluster_id", action.alias("action"))


def repair_safe_clusters(
    m: DataFrame, players: DataFrame, profiles: DataFrame, repaired_path: str, review_path: str, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold
) -> DataFrame:
    """Write the repaired mapping and the rows for review, and return the actions of :func:`judge_clusters`.

    The repaired mapping has all rows but the deleted ones, with all their columns; rows for review are in both.
    Neither path may exist yet.
    """
    marked = stored(audit.with_sharing(m, keys, fold), "marked-rows")
    sharing, alone = (marked.where(which).drop("__shares") for which in ("__shares", "not __shares"))
    actions = stored(judge_clusters(sharing, players, profiles, keys, fold), "cluster-actions")
    ids = lambda action: actions.where(F.col("action") == action).select(F.col("id").alias(keys.id), "cluster_id")
    sharing.join(ids(DELETE), keys.id, "left_anti").unionByName(alone).write.parquet(repaired_path)
    sharing.join(ids(REVIEW), keys.id).write.parquet(review_path)
    return actions
