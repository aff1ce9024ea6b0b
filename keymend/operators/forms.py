"""Audits of how keys are written: uuid forms, padded names, case folding.

These find rows that exact comparisons treat as different keys although
people (or another database's collation) would call them the same.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keymend.functions.skew import hot_keys, salted_join, spread_join
from keymend.functions.keys import (
    DEFAULT_KEYS,
    FN,
    UUID_DASHED_PATTERN,
    UUID_HEX32_PATTERN,
    UUID_PLAIN_PATTERN,
    Fold,
    Keys,
    canonical_uuid,
    has_edge_whitespace,
    lower_fold,
    strip_whitespace,
)


def uuid_format_violations(m: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Rows whose non-null uuid is not 32 lower-case hex digits.

    ``form`` is ``dashed`` (8-4-4-4-12 hex groups, either case), ``upper`` (32 hex
    digits with an upper-case letter) or ``other``.
    """
    u = F.col(keys.uuid)
    return m.where(u.isNotNull() & ~u.rlike(UUID_PLAIN_PATTERN)).select(
        F.col(keys.id).alias("id"),
        u.alias("uuid"),
        F.when(u.rlike(UUID_DASHED_PATTERN), "dashed")
        .when(u.rlike(UUID_HEX32_PATTERN), "upper")
        .otherwise("other")
        .alias("form"),
    )


def uuid_form_variants(m: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Rows whose uuid shares its canonical form with a differently written uuid.

    ``canonical`` is the uuid without hyphens, lower-cased.  A group needs two
    or more distinct exact spellings; the test is ``min != max`` per group.
    """
    r = m.select(F.col(keys.id).alias("id"), F.col(keys.uuid).alias("uuid")).where(
        F.col("uuid").isNotNull()
    ).withColumn("canonical", canonical_uuid(F.col("uuid")))
    groups = (
        r.groupBy("canonical")
        .agg(F.min("uuid").alias("__lo"), F.max("uuid").alias("__hi"), F.count(F.lit(1)).alias("__n"))
        .where(F.col("__lo") != F.col("__hi"))
        .select("canonical", "__n")
    )
    hot = hot_keys(groups, ["canonical"], "__n")
    return salted_join(r, groups.select("canonical"), ["canonical"], "left_semi", hot, F.col("id")).select(
        "id", "uuid", "canonical"
    )


def name_whitespace_variants(
    m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold
) -> DataFrame:
    """Rows whose name starts or ends with white space, and whether the trimmed
    name clashes with another row's name after folding.

    A database that compares padded strings treats such a name as equal to
    its trimmed form, so ``clash`` marks a hidden collision.
    """
    padded = m.select(F.col(keys.id).alias("id"), F.col(keys.name).alias("name")).where(
        F.col("name").isNotNull() & has_edge_whitespace(F.col("name"))
    ).withColumn("trimmed", strip_whitespace(F.col("name")))
    names = m.select(fold(F.col(keys.name)).alias(FN)).where(F.col(FN).isNotNull()).distinct()
    names = names.withColumn("__hit", F.lit(True))
    padded = padded.withColumn(FN, fold(F.col("trimmed")))
    return spread_join(padded, names, [FN], "left", F.col("id")).select(
        "id", "name", "trimmed", F.coalesce(F.col("__hit"), F.lit(False)).alias("clash")
    )


@F.pandas_udf(T.StringType())
def full_casefold(names: pd.Series) -> pd.Series:
    """Unicode full case folding (statuses C and F), e.g. ``ß`` to ``ss``."""
    return names.map(lambda s: s.casefold() if isinstance(s, str) else None)


def casefold_collisions(m: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Pairs of distinct names equal under full case folding but not under lower-casing.

    ``name1 < name2`` in code-point order.  Only distinct spellings reach the
    Python fold.  Pairs are formed class by class: first the pairs of
    different lower-case classes within one fold key, then their spellings, so
    no pair outside the output (two spellings of one class) is ever built.
    """
    names = (
        m.select(F.col(keys.name).alias("name")).where(F.col("name").isNotNull()).distinct()
        .withColumn("__full", full_casefold(F.col("name")))
        .withColumn("__lower", F.lower(F.col("name")))
    )
    classes = names.select("__full", "__lower").distinct()
    class_pairs = (
        classes.select("__full", F.col("__lower").alias("__l1"))
        .join(classes.select("__full", F.col("__lower").alias("__l2")), "__full")
        .where(F.col("__l1") < F.col("__l2"))
    )
    a = names.select("__full", F.col("__lower").alias("__l1"), F.col("name").alias("__a"))
    b = names.select("__full", F.col("__lower").alias("__l2"), F.col("name").alias("__b"))
    pairs = class_pairs.join(a, ["__full", "__l1"]).join(b, ["__full", "__l2"])
    # Spark orders strings by UTF-8 bytes, which is code-point order.
    return pairs.select(
        F.least("__a", "__b").alias("name1"), F.greatest("__a", "__b").alias("name2")
    )
