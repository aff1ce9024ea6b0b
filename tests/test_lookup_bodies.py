"""Which answer bodies count as usable.  All bodies are made up for the tests."""

import pytest

from keymend.functions.schemas import API_RESPONSES_SCHEMA
from keymend.sources import lookup_log

CASES = [
    ("profile_by_uuid", '{"id": "a", "name": "b"}', "found"),
    ("profile_by_uuid", '{"id": "a", "name": "b", "properties": [{"id": 1}]}\n', "found"),
    ("profile_by_uuid", '{"id": 1, "name": "b", "properties": {"id": "x"}}', None),
    ("profile_by_uuid", '{"id": "a"}', None),
    ("profile_by_uuid", '{"id": "a", "name": "b"}, {"id": "c", "name": "d"}', None),
    ("profile_by_uuid", '{"id": "a", "name": "b"} {"id": "c", "name": "d"}', None),
    ("profile_by_uuid", '{"id": "a", "na', None),
    ("profile_by_uuid", '[{"id": "a", "name": "b"}]', None),
    ("profiles_by_name", "[]", "missing"),
    ("profiles_by_name", '[{"id": "a", "name": "b"}]\r\n', "found"),
    ("profiles_by_name", '[{"id": "a", "name": "b"}, {"id": "c", "name": "B"}]', "ambiguous"),
    ("profiles_by_name", '[{"id": 1, "name": "b"}]', None),
    ("profiles_by_name", '[{"id": {"x": "y"}, "name": "b"}]', None),
    ("profiles_by_name", '[{"id": "a", "name": "b"}, null]', None),
    ("profiles_by_name", '[], []', None),
    ("profiles_by_name", '{"id": "a", "name": "b"}', None),
    ("profiles_by_name", "<html>", None),
    ("profiles_by_name", None, None),
]


def test_bodies(spark):
    rows = [(i, endpoint, str(i), 200, body, None, 1) for i, (endpoint, body, _) in enumerate(CASES)]
    columns = API_RESPONSES_SCHEMA.names
    order = ["request_id", "endpoint", "request_key", "status_code", "body", "fetched_at", "attempt"]
    api = spark.createDataFrame([tuple(dict(zip(order, r))[c] for c in columns) for r in rows], API_RESPONSES_SCHEMA.simpleString())
    got = {r["request_id"]: r["status"] if r["__usable"] else None for r in lookup_log.classify(api).collect()}
    assert [got[i] for i in range(len(CASES))] == [c[2] for c in CASES]


@pytest.mark.parametrize("uuid, form", [("a" * 32 + "\n", False), ("a" * 32, True)])
def test_line_break_after_uuid_is_no_uuid(spark, uuid, form):
    from pyspark.sql import functions as F

    from keymend.functions.keys import UUID_PLAIN_PATTERN

    assert spark.range(1).select(F.lit(uuid).rlike(UUID_PLAIN_PATTERN)).first()[0] is form
