"""The raw log of authority answers, turned into lookup results.

Each log row is one request attempt.  A row is *usable* when the authority
answered: 204 from ``profile_by_uuid`` (no such profile), or 200 with a body
of the expected JSON shape (an object with string ``id`` and ``name`` by
uuid, an array of such objects by name).  Other 200 rows are *quarantined*:
their body is garbled or truncated.  Any other status, or none, is a
transport failure that says nothing about the profile and is never read as
"missing".

Each body is parsed once, to a variant value, inside the JVM.  What is not one complete
JSON document parses to null or is told apart by its shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymend.functions.keys import Fold, lower_fold
from keymend.operators import reconcile

BY_UUID = "profile_by_uuid"
BY_NAME = "profiles_by_name"

LOOKUP_LOG_COLUMNS = [
    "endpoint",
    "request_key",
    "status",
    "profile_uuid",
    "profile_name",
    "fetched_at",
]


def _part(value: Column, path: str) -> Column:
    """The part of a parsed JSON value at ``path``; null if there is none."""
    return F.try_variant_get(value, path, "variant")


def _is_profile(value: Column) -> Column:
    """Whether a JSON value is an object whose id and name are strings."""
    text = lambda path: F.coalesce(F.schema_of_variant(_part(value, path)) == "STRING", F.lit(False))
    return text("$.id") & text("$.name")


def _profile(value: Column) -> Column:
    return F.struct(*(F.try_variant_get(value, f"$.{c}", "string").alias(c) for c in ("id", "name")))


def classify(api: DataFrame) -> DataFrame:
    """Add ``__usable``, ``__quarantine`` and the parsed answer to each log row.

    Adds ``status`` (``found``, ``missing``, ``ambiguous``), ``profile_uuid`` and
    ``profile_name`` for usable rows.  A body is parsed once, as the only element of an
    array, so that text after the JSON document makes it unusable.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    api = api.withColumn("__body", F.when(F.col("status_code") == 200, parsed))
    one = F.when(_part(F.col("__body"), "$[1]").isNull(), _part(F.col("__body"), "$[0]"))
    api = api.withColumn("__body", one)
    api = api.withColumn("__list", F.try_variant_get("__body", "$", "array<variant>"))
    by_uuid = F.col("endpoint") == BY_UUID
    by_name = F.col("endpoint") == BY_NAME
    ok = F.col("status_code") == 200
    obj = _profile(F.col("__body"))
    arr = F.transform("__list", _profile)

    parsed_uuid = ok & by_uuid & F.coalesce(_is_profile(F.col("__body")), F.lit(False))
    parsed_name = ok & by_name & F.coalesce(F.forall("__list", _is_profile), F.lit(False))
    no_profile = by_uuid & (F.col("status_code") == 204)
    usable = parsed_uuid | parsed_name | F.coalesce(no_profile, F.lit(False))
    quarantine = F.coalesce(ok, F.lit(False)) & ~usable

    n = F.when(parsed_name, F.size(arr))
    status = (
        F.when(no_profile, F.lit("missing"))
        .when(parsed_uuid, F.lit("found"))
        .when(parsed_name & (n == 0), F.lit("missing"))
        .when(parsed_name & (n == 1), F.lit("found"))
        .when(parsed_name, F.lit("ambiguous"))
    )
    profile_uuid = F.when(parsed_uuid, obj["id"]).when(parsed_name & (n == 1), arr[0]["id"])
    profile_name = F.when(parsed_uuid, obj["name"]).when(parsed_name & (n == 1), arr[0]["name"])
    return api.select(
        "*",
        F.coalesce(usable, F.lit(False)).alias("__usable"),
        quarantine.alias("__quarantine"),
        status.alias("status"),
        profile_uuid.alias("profile_uuid"),
        profile_name.alias("profile_name"),
    ).drop("__body", "__list")


def latest_answers(classified: DataFrame) -> DataFrame:
    """The latest usable answer per ``(endpoint, request_key)``.

    Latest is by ``fetched_at``, then by the highest ``request_id``; replayed
    copies of a row are equal and so pick the same answer.  The pick is a
    ``max`` over a struct, a grouped aggregate with a map-side partial step.
    """
    pick = F.max(
        F.struct("fetched_at", "request_id", "status", "profile_uuid", "profile_name")
    ).alias("__p")
    return (
        classified.where(F.col("__usable"))
        .groupBy("endpoint", "request_key")
        .agg(pick)
        .select(
            "endpoint",
            "request_key",
            F.col("__p.status").alias("status"),
            F.col("__p.profile_uuid").alias("profile_uuid"),
            F.col("__p.profile_name").alias("profile_name"),
            F.col("__p.fetched_at").alias("fetched_at"),
        )
    )


def load_lookup_log(api: DataFrame) -> DataFrame:
    """One lookup result per asked key, from the usable rows of the log."""
    return latest_answers(classify(api))


def quarantined_answers(api: DataFrame) -> DataFrame:
    """200 answers whose body does not parse to the expected shape."""
    return classify(api).where(F.col("__quarantine")).select(*api.columns)


def lookup_failures(api: DataFrame) -> DataFrame:
    """Asked keys that have log rows but no usable answer.

    ``attempts`` counts distinct request ids, so replayed rows count once;
    ``last_status`` is the status of the latest attempt (possibly null).
    """
    c = classify(api)
    return (
        c.groupBy("endpoint", "request_key")
        .agg(
            F.max(F.col("__usable").cast("int")).alias("__any"),
            F.countDistinct("request_id").alias("attempts"),
            F.max(F.struct("fetched_at", "request_id", "status_code")).alias("__last"),
        )
        .where(F.col("__any") == 0)
        .select(
            "endpoint",
            "request_key",
            "attempts",
            F.col("__last.status_code").alias("last_status"),
        )
    )


def resume_lookups(affected: DataFrame, answers: DataFrame) -> DataFrame:
    """Affected keys with no usable logged answer yet; these still need a lookup.

    ``affected`` has ``key_kind, key_value``; ``answers`` is a lookup log
    result.  Keys with failed attempts only are not answered.
    """
    answered = answers.select(
        F.when(F.col("endpoint") == BY_UUID, F.lit("uuid"))
        .when(F.col("endpoint") == BY_NAME, F.lit("name"))
        .alias("key_kind"),
        F.col("request_key").alias("key_value"),
    ).where(F.col("key_kind").isNotNull())
    return affected.select("key_kind", "key_value").join(
        answered, ["key_kind", "key_value"], "left_anti"
    )


def lookups_from_log(
    keys_df: DataFrame,
    kind: str,
    answers: DataFrame,
    fallback,
) -> DataFrame:
    """Answer affected keys from logged answers, and only the rest with ``fallback``.

    ``answers`` is a lookup log result (see :func:`load_lookup_log`);
    ``fallback`` maps the unanswered ``key_kind, key_value`` rows to lookup
    rows, for example a snapshot join or an executor-side fetch.  Keys are
    matched exactly, so a rerun never asks the authority again for a key whose
    usable answer is already logged.
    """
    endpoint = BY_UUID if kind == "uuid" else BY_NAME
    asked = keys_df.where(F.col("key_kind") == kind).select("key_kind", "key_value").distinct()
    logged = answers.where(F.col("endpoint") == endpoint).select(
        F.col("request_key").alias("key_value"), "status", "profile_uuid", "profile_name"
    )
    known = asked.join(logged, "key_value").select(
        F.col("key_value").alias("lookup_key"), "status", "profile_uuid", "profile_name"
    )
    rest = asked.join(logged.select("key_value"), "key_value", "left_anti")
    return known.unionByName(fallback(rest))


def stale_lookups(answers: DataFrame, profiles: DataFrame, fold: Fold = lower_fold) -> DataFrame:
    """Saved answers (:func:`load_lookup_log`) that the authority no longer gives.

    An answer is stale if its status changed, or if the profile found has another uuid, or another name than in
    letter case.  Columns ``endpoint, request_key`` and status, uuid and name, ``saved_`` and ``current_``.
    """
    kind = F.when(F.col("endpoint") == BY_UUID, "uuid").otherwise("name")
    asked = answers.select(kind.alias("key_kind"), F.col("request_key").alias("key_value"))
    now = reconcile.lookup_by_uuid(asked, profiles).withColumn("endpoint", F.lit(BY_UUID))
    now = now.unionByName(reconcile.lookup_by_name(asked, profiles, fold).withColumn("endpoint", F.lit(BY_NAME)))
    parts = {"status": "status", "profile_uuid": "uuid", "profile_name": "name"}
    now = now.select("endpoint", F.col("lookup_key").alias("request_key"), *(F.col(c).alias(f"current_{n}") for c, n in parts.items()))
    saved = answers.select("endpoint", "request_key", *(F.col(c).alias(f"saved_{n}") for c, n in parts.items()))
    same_name = fold(F.col("saved_name")).eqNullSafe(fold(F.col("current_name")))
    same = (F.col("saved_status") == F.col("current_status")) & F.col("saved_uuid").eqNullSafe(F.col("current_uuid")) & same_name
    return saved.join(now, ["endpoint", "request_key"]).where(~same)
