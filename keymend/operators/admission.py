"""Uniqueness for rows that arrive later: a write gets in only if both its keys are free.

Spark tables have no unique indexes, so the rule is applied to each batch of writes.  Writes count in
ascending id, and a refused one takes no key: whether a write gets in depends on earlier *admitted* writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.keys import DEFAULT_KEYS, FN, FU, Fold, Keys, keyed_rows, lower_fold
from keymend.functions.skew import spread_join
from keymend.operators.graph import first_claims
from keymend.sources.workspace import stored


def judge_writes(live: DataFrame, writes: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Each write with ``uuid_taken`` and ``name_taken`` (a live row had that folded key at its turn) and ``admitted``.

    ``live`` holds the rows from before; all writes come after them.  Null keys match nothing.  Columns
    ``id, uuid, name, uuid_taken, name_taken, admitted``.
    """
    rows = stored(keyed_rows(writes, keys, fold), "writes")
    before = keyed_rows(live, keys, fold)
    held = {key: stored(before.where(F.col(key).isNotNull()).select(key).distinct(), "held-keys") for key in (FN, FU)}
    open_rows = rows
    for key, taken in held.items():
        open_rows = spread_join(open_rows, taken, [key], "left_anti", F.col("id"))
    open_rows = stored(open_rows.select("id", F.col(FU).alias("uuid"), F.col(FN).alias("name")), "open-writes")
    admitted = stored(first_claims(open_rows, fold=lambda key: key), "admitted-ids")
    winners = rows.join(admitted, "id", "left_semi")
    out = rows
    for key, taken in held.items():
        # A key has one owner: a row from before, or the one write that got it.
        owners = taken.withColumn("__since", F.lit(None).cast("long")).union(winners.where(F.col(key).isNotNull()).select(key, F.col("id").cast("long")))
        owners = owners.withColumn("__owned", F.lit(True))
        out = spread_join(out, owners, [key], "left", F.col("id"))
        is_taken = F.col("__owned") & (F.col("__since").isNull() | (F.col("__since") < F.col("id")))
        out = out.withColumn(f"__taken{key}", F.coalesce(is_taken, F.lit(False))).drop("__since", "__owned")
    uuid_taken, name_taken = F.col(f"__taken{FU}"), F.col(f"__taken{FN}")
    return out.select(
        "id", "uuid", "name", uuid_taken.alias("uuid_taken"), name_taken.alias("name_taken"), (~(uuid_taken | name_taken)).alias("admitted")
    )
