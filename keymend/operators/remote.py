"""Looking up affected keys at the live authority, from the executors.

The keys are spread over ``partitions`` tasks and each task calls the
authority for its batch of keys, so the load on the service is capped by the
partition count, not by the size of the key set.  The answers have the same
columns as the snapshot lookups and must be stored at once (see
``materialize_stage``): a task retry or a second action would ask again, so
the fetch function must be idempotent.

A transport failure raises and fails the task; it never becomes ``missing``.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.schemas import LOOKUP_SCHEMA
from keymend.sources.lookup_log import BY_NAME, BY_UUID

# A fetch function answers a list of keys of one kind with
# ``(lookup_key, status, profile_uuid, profile_name)`` tuples, one per key.
Fetch = Callable[[str, list[str]], list[tuple[str, str, str | None, str | None]]]


def fetch_lookups(keys_df: DataFrame, kind: str, fetch: Fetch, partitions: int = 8) -> DataFrame:
    """Answer the affected keys of ``kind`` (``uuid`` or ``name``) with ``fetch`` on the executors."""
    asked = (
        keys_df.where(F.col("key_kind") == kind)
        .select(F.col("key_value").alias("lookup_key"))
        .where(F.col("lookup_key").isNotNull())
        .distinct()
        .repartition(partitions, "lookup_key")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["lookup_key"].tolist()
            answers = fetch(kind, keys) if keys else []
            if len(answers) != len(keys):
                raise RuntimeError(f"fetch answered {len(answers)} of {len(keys)} keys")
            yield pd.DataFrame(answers, columns=["lookup_key", "status", "profile_uuid", "profile_name"])

    return asked.mapInPandas(run, LOOKUP_SCHEMA)


class AuthorityError(RuntimeError):
    """The authority could not be reached or answered with an error."""


def read_answer(kind: str, key: str, status: int, body: bytes | str) -> tuple[str, str, str | None, str | None]:
    """The lookup result in one answer of the service; raises ``ValueError`` if its body is cut off or garbled."""
    if kind == "uuid" and status == 204:
        return (key, "missing", None, None)
    found = json.loads(body)
    try:
        profiles = [(p["id"], p["name"]) for p in ([found] if kind == "uuid" else found)]
    except (KeyError, TypeError) as error:
        raise ValueError(f"no profiles in the answer for {key}") from error
    if len(profiles) == 1:
        return (key, "found", *profiles[0])
    return (key, "ambiguous" if profiles else "missing", None, None)


def ask(send: Callable[[str, str], tuple[int | None, bytes | str]], kind: str, key: str, retries: int, backoff: float):
    """Ask for one key by ``send``, which gives a status (None: no answer came) and a body.

    No answer, 429, 5xx and unreadable bodies are asked again with back-off; then, and for any other status, this
    raises :class:`AuthorityError`.  A failure is never read as a missing profile.
    """
    for attempt in range(retries + 1):
        status, body = send(kind, key)
        if status in (200, 204):
            try:
                return read_answer(kind, key, status, body)
            except ValueError as error:
                problem = str(error)
        elif status is None or status == 429 or status >= 500:
            problem = f"HTTP {status}"
        else:
            raise AuthorityError(f"{key}: HTTP {status}")
        if attempt < retries:
            time.sleep(backoff * 2**attempt)
    raise AuthorityError(f"{key}: {problem}")


@dataclass(frozen=True)
class HttpAuthority:
    """Client for a profile service with the usual game-account endpoints.

    By uuid: ``GET {root}/sessionserver/session/minecraft/profile/<uuid>``,
    where 204 means no profile and 200 carries ``{"id", "name"}``.  By name:
    ``POST {root}/api/profiles/minecraft`` with a JSON array of names, which
    answers an array of ``{"id", "name"}`` profiles.  Failures are retried as
    :func:`ask` says.
    """

    root: str
    timeout: float = 10.0
    retries: int = 3
    backoff: float = 1.0

    def send(self, kind: str, key: str) -> tuple[int | None, bytes]:
        if kind == "uuid":
            request = urllib.request.Request(f"{self.root}/sessionserver/session/minecraft/profile/{urllib.parse.quote(key)}?unsigned=true")
        else:
            body, headers = json.dumps([key]).encode("utf-8"), {"Content-Type": "application/json"}
            request = urllib.request.Request(f"{self.root}/api/profiles/minecraft", data=body, headers=headers, method="POST")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as error:
            return error.code, b""
        except (urllib.error.URLError, TimeoutError):
            return None, b""

    def __call__(self, kind: str, keys: list[str]) -> list[tuple[str, str, str | None, str | None]]:
        return [ask(self.send, kind, key, self.retries, self.backoff) for key in keys]


def replay_lookups(keys_df: DataFrame, kind: str, recorded: DataFrame, retries: int = 3) -> DataFrame:
    """Ask a recorded service for the affected keys of ``kind``, as :class:`HttpAuthority` asks a live one.

    ``recorded`` has one row per request (``request_id, endpoint, request_key, status_code, body``).  Requests for a
    key get its recorded answers in their order, and no answer after the last one.  A key without a usable answer
    gets the status ``failed``, so that one of them doesn't stop the others.
    """
    asked = keys_df.where(F.col("key_kind") == kind).select(F.col("key_value").alias("lookup_key")).dropna().distinct()
    answer = F.struct("request_id", "status_code", "body")
    of_kind = recorded.where(F.col("endpoint") == {"uuid": BY_UUID, "name": BY_NAME}[kind])
    tape = of_kind.groupBy(F.col("request_key").alias("lookup_key")).agg(F.sort_array(F.collect_list(answer)).alias("answers"))
    tape = asked.join(tape, "lookup_key", "left").select("lookup_key", F.slice("answers", 1, retries + 1).alias("answers"))

    def replay(key: str, answers: list[dict]) -> tuple[str, str, str | None, str | None]:
        left = iter(answers)
        try:
            return ask(lambda *_: next(((a["status_code"], a["body"] or "") for a in left), (None, "")), kind, key, retries, backoff=0)
        except AuthorityError:
            return (key, "failed", None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [replay(row["lookup_key"], row["answers"] or []) for row in batch.to_pylist()]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], LOOKUP_SCHEMA.names)

    return tape.mapInArrow(run, LOOKUP_SCHEMA)


def fetch_lookups_resumable(
    keys_df: DataFrame,
    kind: str,
    fetch: Fetch,
    store_dir: str,
    buckets: int = 16,
    partitions: int = 8,
) -> DataFrame:
    """Like :func:`fetch_lookups`, but stored bucket by bucket under ``store_dir``.

    Keys are split into ``buckets`` by a hash of the key.  Each bucket's answers
    are written as a complete stage before the next bucket starts, so a run
    that stops part-way repeats no lookup whose answers are stored: a rerun
    reads the finished buckets back and fetches only the rest.
    """
    from keymend.sources.reports import materialize_stage

    spark = keys_df.sparkSession
    asked = keys_df.where(F.col("key_kind") == kind).withColumn(
        "__bucket", F.pmod(F.xxhash64("key_value"), F.lit(buckets))
    )
    parts = []
    for b in range(buckets):
        part = asked.where(F.col("__bucket") == b).drop("__bucket")
        parts.append(
            materialize_stage(
                spark, f"{store_dir}/bucket={b}", lambda part=part: fetch_lookups(part, kind, fetch, partitions)
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
