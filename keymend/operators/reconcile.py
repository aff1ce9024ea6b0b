"""Reconciliation of the mapping with an authority, and the predicted deletions.

The authority is the service that owns profiles ``(uuid, name)``.  Instead of
one request per key, a lookup here is a distributed join of the affected keys
against an authority snapshot (or a fetch function run on the executors, see
:mod:`keymend.operators.remote`).  Both return one row per asked key:

``lookup_key, status, profile_uuid, profile_name`` with ``status`` one of
``found``, ``missing`` or ``ambiguous``; the profile columns are null unless
the status is ``found``.

The survivor checks are asymmetric on purpose: a uuid survivor's name must
match the authority ignoring case, a name survivor's uuid must match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymend.functions.keys import DEFAULT_KEYS, FN, Fold, Keys, lower_fold
from keymend.functions.marks import key_marks, with_mark
from keymend.functions.skew import hot_keys, salted_join, spread_join

FOUND, MISSING, AMBIGUOUS = "found", "missing", "ambiguous"


def _status(matches: Column) -> Column:
    return (
        F.when(matches.isNull() | (matches == 0), F.lit(MISSING))
        .when(matches == 1, F.lit(FOUND))
        .otherwise(F.lit(AMBIGUOUS))
    )


def _of_asked(profiles: DataFrame, key: Column, keys_df: DataFrame, kind: str, asked_key: Column) -> DataFrame:
    """``profiles`` with ``key`` as ``__k``, without most of those that nobody asks for."""
    marks = key_marks(keys_df.where(F.col("key_kind") == kind).select(F.xxhash64(asked_key)))
    keyed = profiles.withColumn("__k", key).where(F.col("__k").isNotNull())
    return with_mark(keyed, F.xxhash64("__k"), marks, "__asked").where("__asked")


def _answer(asked: DataFrame, profiles_by_key: DataFrame) -> DataFrame:
    """Join asked keys ``(lookup_key, __k)`` to per-key profile stats ``(__k, __n, __u, __nm)``."""
    j = asked.join(profiles_by_key, "__k", "left")
    status = _status(F.col("__n"))
    return j.select(
        "lookup_key",
        status.alias("status"),
        F.when(status == FOUND, F.col("__u")).alias("profile_uuid"),
        F.when(status == FOUND, F.col("__nm")).alias("profile_name"),
    )


def lookup_by_uuid(
    keys_df: DataFrame, profiles: DataFrame, uuid_col: str = "uuid", name_col: str = "name"
) -> DataFrame:
    """Answer each affected uuid from an authority snapshot, comparing exactly.

    ``keys_df`` holds ``key_kind, key_value`` rows (as from ``affected_keys``);
    only ``key_kind = 'uuid'`` rows are asked.  A dashed or upper-case spelling
    is a different key.
    """
    asked = (
        keys_df.where(F.col("key_kind") == "uuid")
        .select(F.col("key_value").alias("lookup_key"))
        .distinct()
        .withColumn("__k", F.col("lookup_key"))
    )
    stats = (
        _of_asked(profiles, F.col(uuid_col), keys_df, "uuid", F.col("key_value"))
        .groupBy("__k")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.min(uuid_col).alias("__u"),
            F.min(name_col).alias("__nm"),
        )
    )
    return _answer(asked, stats)


def lookup_by_name(
    keys_df: DataFrame,
    profiles: DataFrame,
    fold: Fold = lower_fold,
    uuid_col: str = "uuid",
    name_col: str = "name",
) -> DataFrame:
    """Answer each affected name from an authority snapshot, ignoring case.

    No profile with the folded name is ``missing``, one is ``found`` and more
    are ``ambiguous``.  Case variants of a name are separate rows with the same
    answer.
    """
    asked = (
        keys_df.where(F.col("key_kind") == "name")
        .select(F.col("key_value").alias("lookup_key"))
        .distinct()
        .withColumn("__k", fold(F.col("lookup_key")))
    )
    stats = (
        _of_asked(profiles, fold(F.col(name_col)), keys_df, "name", fold(F.col("key_value")))
        .groupBy("__k")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.min(uuid_col).alias("__u"),
            F.min(name_col).alias("__nm"),
        )
    )
    return _answer(asked, stats)


def _dangling_names(dangling: DataFrame) -> DataFrame:
    return (
        dangling.select(F.col("name").alias("__dname"))
        .where(F.col("__dname").isNotNull())
        .distinct()
        .withColumn("is_dangling", F.lit(True))
    )


def dangling_with_profile(dangling: DataFrame, by_name: DataFrame) -> DataFrame:
    """Dangling rows whose exact name the authority knows (a ``found`` lookup).

    Names never looked up pass, and ambiguous answers are left to their own gate.
    """
    found = by_name.where(F.col("status") == FOUND).select(
        F.col("lookup_key").alias("name"), "profile_uuid"
    )
    rows = dangling.select("id", "name")
    return spread_join(rows, found, ["name"], "inner", F.col("id")).select("id", "name", "profile_uuid")


def existence_mismatches(by_name: DataFrame, dangling: DataFrame) -> DataFrame:
    """Looked-up names breaking "no profile exactly when dangling".

    Only ``found`` and ``missing`` answers are judged; ``is_dangling`` is an exact
    match of the name against a dangling row's name.
    """
    judged = by_name.where(F.col("status").isin(FOUND, MISSING))
    j = judged.join(_dangling_names(dangling), F.col("lookup_key") == F.col("__dname"), "left")
    is_dangling = F.coalesce(F.col("is_dangling"), F.lit(False))
    has_profile = F.col("status") == FOUND
    return j.select(
        F.col("lookup_key").alias("name"),
        is_dangling.alias("is_dangling"),
        has_profile.alias("has_profile"),
    ).where(F.col("is_dangling") == F.col("has_profile"))


def _survivors(collisions: DataFrame, by: str) -> DataFrame:
    """Lowest-id row per exact ``by`` value among collision rows.

    The minimum id per key is an aggregate (partial on the map side), and the
    winning rows are picked by a semi-join on the unique id, so a hot key never
    lands whole in one task.
    """
    rows = collisions.select("id", "uuid", "name").where(F.col(by).isNotNull())
    winners = rows.groupBy(by).agg(F.min("id").alias("id")).select("id")
    return rows.join(winners, "id", "left_semi")


def uuid_survivors(uuid_coll: DataFrame) -> DataFrame:
    """The lowest-id row per exact uuid among uuid collisions, which the plan keeps."""
    return _survivors(uuid_coll, "uuid")


def name_survivors(name_coll: DataFrame) -> DataFrame:
    """The lowest-id row per exact name among name collisions, which the plan keeps."""
    return _survivors(name_coll, "name")


def verify_uuid_survivors(
    survivors: DataFrame, by_uuid: DataFrame, dangling: DataFrame, fold: Fold = lower_fold
) -> DataFrame:
    """Check each uuid survivor against the authority's answer for its uuid.

    A survivor whose name is dangling must have no profile (else ``unexpected``);
    any other needs one (else ``missing``) whose name matches ignoring case
    (else ``mismatch``).  Passing survivors give no row.
    """
    look = by_uuid.select(
        F.col("lookup_key").alias("uuid"), F.col("status").alias("__st"), "profile_name"
    )
    # A uuid has one survivor for each of its spellings, but many survivors may share a name.
    named = _dangling_names(dangling).withColumnRenamed("__dname", "name")
    j = spread_join(survivors, named, ["name"], "left", F.col("id")).join(look, "uuid", "left")
    found = F.coalesce(F.col("__st") == FOUND, F.lit(False))
    actual = F.when(found, F.col("profile_name"))
    reason = (
        F.when(F.col("is_dangling").isNotNull(), F.when(found, F.lit("unexpected")))
        .when(~found, F.lit("missing"))
        .when(~fold(actual).eqNullSafe(fold(F.col("name"))), F.lit("mismatch"))
    )
    return j.select(
        "id", "uuid", F.col("name").alias("expected"), actual.alias("actual"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def verify_name_survivors(
    survivors: DataFrame, by_name: DataFrame, dangling: DataFrame
) -> DataFrame:
    """Check each name survivor against the authority's answer for its name.

    Ambiguous answers are skipped.  A dangling name must have no profile (else
    ``unexpected``); any other needs one (else ``missing``) with exactly the
    survivor's uuid (else ``mismatch``).
    """
    look = by_name.select(
        F.col("lookup_key").alias("name"), F.col("status").alias("__st"), "profile_uuid"
    )
    j = (
        survivors.join(look, "name", "left")
        .where(F.col("__st").isNull() | (F.col("__st") != AMBIGUOUS))
        .join(_dangling_names(dangling), F.col("name") == F.col("__dname"), "left")
    )
    found = F.coalesce(F.col("__st") == FOUND, F.lit(False))
    actual = F.when(found, F.col("profile_uuid"))
    reason = (
        F.when(F.col("is_dangling").isNotNull(), F.when(found, F.lit("unexpected")))
        .when(~found, F.lit("missing"))
        .when(~actual.eqNullSafe(F.col("uuid")), F.lit("mismatch"))
    )
    return j.select(
        "id", "name", F.col("uuid").alias("expected"), actual.alias("actual"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def deletion_plan(name_coll: DataFrame, uuid_coll: DataFrame) -> DataFrame:
    """Predicted deletions: every colliding id except the survivors of either kind.

    A row that wins either group is spared, even if it loses the other.  This is
    computed independently of the repair rules; comparing the two is the
    safety check before publishing.
    """
    ids = name_coll.select("id").unionByName(uuid_coll.select("id")).distinct()
    spared = uuid_survivors(uuid_coll).select("id").unionByName(name_survivors(name_coll).select("id"))
    return ids.join(spared, "id", "left_anti")


def ambiguous_authority_names(
    profiles: DataFrame, fold: Fold = lower_fold, name_col: str = "name"
) -> DataFrame:
    """Folded names held by two or more authority profiles; such lookups cannot succeed."""
    return (
        profiles.select(fold(F.col(name_col)).alias("name_folded"))
        .where(F.col("name_folded").isNotNull())
        .groupBy("name_folded")
        .agg(F.count(F.lit(1)).alias("profiles"))
        .where(F.col("profiles") > 1)
    )


def authority_name_drift(
    m: DataFrame,
    profiles: DataFrame,
    keys: Keys = DEFAULT_KEYS,
    fold: Fold = lower_fold,
) -> DataFrame:
    """Rows whose uuid the authority knows under another name, ignoring case.

    Every row with a non-null uuid is checked, not only affected keys; a null
    stored name always differs.
    """
    rows = m.select(
        F.col(keys.id).alias("id"), F.col(keys.uuid).alias("uuid"), F.col(keys.name).alias("name")
    ).where(F.col("uuid").isNotNull())
    prof = profiles.select(F.col("uuid"), F.col("name").alias("profile_name")).where(
        F.col("uuid").isNotNull()
    )
    return (
        spread_join(rows, prof, ["uuid"], "inner", F.col("id"))
        .where(~fold(F.col("profile_name")).eqNullSafe(fold(F.col("name"))))
        .select("id", "uuid", "name", "profile_name")
    )


def reconcile_all_rows(
    m: DataFrame,
    profiles: DataFrame,
    keys: Keys = DEFAULT_KEYS,
    fold: Fold = lower_fold,
) -> DataFrame:
    """Classify every mapping row by the authority's view of its uuid and its name.

    ``uuid_status`` is ``none``, ``found`` or ``missing`` (exact uuid);
    ``name_status`` is ``none``, ``missing``, ``found`` or ``ambiguous`` (folded
    name).  ``agrees`` holds when both are found and each profile points back at
    the row: the name's profile has the row's exact uuid and the uuid's profile
    has the row's folded name.
    """
    rows = m.select(
        F.col(keys.id).alias("id"), F.col(keys.uuid).alias("uuid"), F.col(keys.name).alias("name")
    ).withColumn(FN, fold(F.col("name")))
    by_uuid = (
        profiles.where(F.col("uuid").isNotNull())
        .groupBy("uuid")
        .agg(F.count(F.lit(1)).alias("__un"), F.min("name").alias("__uname"))
    )
    by_name = (
        profiles.withColumn(FN, fold(F.col("name")))
        .where(F.col(FN).isNotNull())
        .groupBy(FN)
        .agg(F.count(F.lit(1)).alias("__nn"), F.min("uuid").alias("__nuuid"))
    )
    count = lambda key: rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    j = salted_join(rows, by_uuid, ["uuid"], "left", hot_keys(count("uuid"), ["uuid"], "__n"), F.col("id"))
    j = salted_join(j, by_name, [FN], "left", hot_keys(count(FN), [FN], "__n"), F.col("id"))
    uuid_status = (
        F.when(F.col("uuid").isNull(), F.lit("none"))
        .when(F.col("__un").isNotNull(), F.lit(FOUND))
        .otherwise(F.lit(MISSING))
    )
    name_status = F.when(F.col("name").isNull(), F.lit("none")).otherwise(_status(F.col("__nn")))
    agrees = (
        (uuid_status == FOUND)
        & (name_status == FOUND)
        & F.coalesce(F.col("__nuuid") == F.col("uuid"), F.lit(False))
        & F.coalesce(fold(F.col("__uname")) == F.col(FN), F.lit(False))
    )
    return j.select(
        "id", uuid_status.alias("uuid_status"), name_status.alias("name_status"), agrees.alias("agrees")
    )


def reconcile_summary(all_rows: DataFrame) -> DataFrame:
    """Row counts per ``(uuid_status, name_status, agrees)`` combination."""
    return all_rows.groupBy("uuid_status", "name_status", "agrees").agg(
        F.count(F.lit(1)).alias("rows")
    )
