"""Adds new rows to a live mapping and keeps it one-to-one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keymend.functions.keys import DEFAULT_KEYS, Fold, Keys, lower_fold
from keymend.operators.admission import judge_writes
from keymend.sources.workspace import stored


def take_writes(
    spark: SparkSession, live: str, writes: DataFrame, quarantine: str, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold
) -> DataFrame:
    """Append the admitted ones of ``writes`` to the table ``live`` and the others to ``quarantine``.

    Writes keep all their columns; those in quarantine also say which of their keys was taken.  Returns the
    decisions (:func:`keymend.operators.admission.judge_writes`), which are stored before any table changes.
    One job at a time may add to a table, since each decides by what the table held when it began.
    """
    judged = stored(judge_writes(spark.table(live), writes, keys, fold), "judged-writes")
    verdict = judged.select(judged["id"].alias(keys.id), "uuid_taken", "name_taken", "admitted")
    rows = stored(writes.join(verdict, keys.id), "writes-with-verdicts")
    refused = rows.where("not admitted").drop("admitted")
    refused.write.mode("append").saveAsTable(quarantine)
    rows.where("admitted").select(*spark.table(live).columns).write.mode("append").insertInto(live)
    return judged
