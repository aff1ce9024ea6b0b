"""Web archives and vector search.  All pages and vectors are made up for the tests."""

import base64
import gzip
import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from keymend.llm import vector_search, web_archives


def test_pages_survive_a_round_trip(spark, work_dir):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, None), (3, "http://c", "<p>é</p>"), (4, "http://d", ""), (5, "e", "x" * 200_000)]
    web_archives.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), work_dir + "/w")
    got = {r["record_id"]: r for r in web_archives.read_archives(spark, work_dir + "/w").collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        "urn:page:1": ("revisit", "urn:page:3"),
        "urn:page:2": ("revisit", "urn:page:4"),
        "urn:page:3": ("response", None),
        "urn:page:4": ("response", None),
        "urn:page:5": ("response", None),
    }
    assert bytes(got["urn:page:3"]["payload"]).decode() == "<p>é</p>" and got["urn:page:1"]["payload_bytes"] == 9
    assert got["urn:page:1"]["target_uri"] == "http://a/%20b" and len(got["urn:page:5"]["payload"]) == 200_000
    assert all(r["digest_ok"] in (True, None) for r in got.values())


def test_damaged_archives_are_noticed():
    record = web_archives.build_record("urn:a", "u", b"payload", None, "2020-01-01T00:00:00Z")
    assert gzip.decompress(record + b"\0").startswith(b"WARC/1.1")
    with pytest.raises(ValueError):
        list(web_archives.read_records(io.BytesIO(record[:-12])))
    changed = gzip.compress(gzip.decompress(record).replace(b"payload\r\n\r\n", b"pAyload\r\n\r\n"))
    assert [r[6] for r in web_archives.read_records(io.BytesIO(record + changed))] == [True, False]


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(0, 0.2, (400, 40)), 1)
    vectors[100:200] = vectors[100]  # many equal scores
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (420, [None] * 40), (440, [float("nan")] * 40)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit(0)).repartition(3)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.nearest(frame, F.col("id") % 20 == 0, 5).collect()}
    whole = np.floor(64 * vectors)
    want = {}
    for q in range(0, 400, 20):
        score = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-score[i], i))[:5]
        want |= {(q, k + 1): (i, int(score[i])) for k, i in enumerate(best)}
    assert got == want
    assert vector_search.nearest(frame.limit(0), F.col("id") % 20 == 0, 5).count() == 0


def test_repeated_ids_are_one_query_and_many_results(spark):
    frame = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [0.5])], "vec_id long, embedding array<double>")
    got = vector_search.nearest(frame, F.col("id") == 0, 3).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got] == [(0, 1, 1, 8192), (0, 2, 1, 8192), (0, 3, 2, 2048)]


def test_archived_pages_match_plain_digests(spark, work_dir):
    # Repeated payloads, an empty one and a null one, and a column that archives have too.
    html = ["<p>é</p>", None, "<p>é</p>", "", "plain", "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, record_type string")
    pages.write.parquet(work_dir + "/pages.parquet")
    got = {r["page_id"]: r for r in web_archives.archived_pages(spark, work_dir).collect()}
    payloads = [(h or "").encode() for h in html]
    for i, payload in enumerate(payloads):
        last = max(j for j, other in enumerate(payloads) if other == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), digest)
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if i == last else ("revisit", last))
    pages.limit(0).write.parquet(work_dir + "/none/pages.parquet")
    assert web_archives.archived_pages(spark, work_dir + "/none").count() == 0
