"""Declared schemas of the input tables and of the findings that get saved.

Inputs are always read with these schemas, never inferred, so a column whose
type drifts fails the read instead of silently changing every comparison.
"""

from __future__ import annotations

from pyspark.sql import types as T

MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("uuid", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)

PLAYERS_SCHEMA = T.StructType(
    [
        T.StructField("pid", T.LongType(), True),
        T.StructField("uid", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("tid_skin", T.LongType(), True),
        T.StructField("tid_cape", T.LongType(), True),
        T.StructField("last_modified", T.TimestampType(), True),
    ]
)

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)

API_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("endpoint", T.StringType(), True),
        T.StructField("request_key", T.StringType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("attempt", T.IntegerType(), True),
    ]
)

SERVICE_ANSWERS_SCHEMA = T.StructType([f for f in API_RESPONSES_SCHEMA if f.name not in ("fetched_at", "attempt")])

SITE_FIELD = T.StructField("site_id", T.LongType(), True)
FLEET_MAPPING_SCHEMA = T.StructType([MAPPING_SCHEMA["id"], SITE_FIELD, *MAPPING_SCHEMA.fields[1:]])
FLEET_PLAYERS_SCHEMA = T.StructType([PLAYERS_SCHEMA["pid"], SITE_FIELD, PLAYERS_SCHEMA["name"]])
FLEET_PROFILES_SCHEMA = T.StructType([T.StructField("profile_id", T.LongType(), True), SITE_FIELD, *PROFILES_SCHEMA.fields])

TABLE_SCHEMAS = {
    "uuid_mapping": MAPPING_SCHEMA,
    "players": PLAYERS_SCHEMA,
    "profiles": PROFILES_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "service_answers": SERVICE_ANSWERS_SCHEMA,
    "fleet_mapping": FLEET_MAPPING_SCHEMA,
    "fleet_players": FLEET_PLAYERS_SCHEMA,
    "fleet_profiles": FLEET_PROFILES_SCHEMA,
}

ID_SCHEMA = T.StructType([T.StructField("id", T.LongType(), True)])

NAME_COLLISIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("uuid", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
        T.StructField("unique_count", T.LongType(), True),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("lookup_key", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("profile_uuid", T.StringType(), True),
        T.StructField("profile_name", T.StringType(), True),
    ]
)

GATE_SCHEMA = T.StructType(
    [
        T.StructField("gate", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)
