"""Iterative operators against brute force, and repair laws as properties."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from keymend.operators import audit, graph, repair

from helpers import small_mapping


def brute_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for i, u, n in rows:
        if u is not None:
            by_key[("u", u.lower())].append(i)
        if n is not None:
            by_key[("n", n.lower())].append(i)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for i, _, _ in rows:
        comp[find(i)].append(i)
    out = set()
    for members in comp.values():
        if len(members) > 1:
            for i in members:
                out.add((i, min(members), len(members)))
    return out


def brute_greedy(rows):
    names, uuids, kept = set(), set(), set()
    for i, u, n in sorted(rows):
        fu = u.lower() if u is not None else None
        fn = n.lower() if n is not None else None
        if (fu is not None and fu in uuids) or (fn is not None and fn in names):
            continue
        kept.add(i)
        if fu is not None:
            uuids.add(fu)
        if fn is not None:
            names.add(fn)
    return kept


def rows_of(m):
    return [tuple(r) for r in m.select("id", "uuid", "name").collect()]


def test_clusters_and_greedy_on_table(spark, sf001):
    m = spark.read.parquet(f"{sf001}/uuid_mapping.parquet")
    rows = rows_of(m)
    got = {tuple(r) for r in graph.conflict_clusters(m).collect()}
    assert got == brute_clusters(rows)
    kept = {r["id"] for r in graph.greedy_repair(m).collect()}
    assert kept == brute_greedy(rows)


keys = st.sampled_from(["a", "A", "b", "c", "C", "d", None])
uuids = st.sampled_from(["u1", "U1", "u2", "u3", "u4", None])
mappings = st.lists(st.tuples(uuids, keys), max_size=14).map(
    lambda xs: [(i * 3 + 1, u, n) for i, (u, n) in enumerate(xs)]
)


@settings(max_examples=12, deadline=None)
@given(mappings)
def test_repair_laws(spark, rows):
    m = small_mapping(spark, rows)
    fixed = repair.repair(m)
    kept = {r["id"] for r in fixed.collect()}
    removed = {r["id"] for r in repair.removed_ids(m, fixed).collect()}
    assert kept | removed == {r[0] for r in rows} and not (kept & removed)
    assert {r["id"] for r in repair.repair(fixed).collect()} == kept or any(
        u is None or n is None for _, u, n in rows
    )
    full = [r for r in rows if r[1] is not None and r[2] is not None]
    if len(full) == len(rows):
        assert repair.unique_violations(fixed).count() == 0
        name_min, uuid_min = {}, {}
        for i, u, n in rows:
            name_min[n.lower()] = min(i, name_min.get(n.lower(), i))
            uuid_min[u.lower()] = min(i, uuid_min.get(u.lower(), i))
        law = {i for i, u, n in rows if name_min[n.lower()] == i and uuid_min[u.lower()] == i}
        assert kept == law
        assert law <= brute_greedy(rows)


@settings(max_examples=8, deadline=None)
@given(mappings)
def test_graph_matches_brute_force(spark, rows):
    m = small_mapping(spark, rows)
    assert {tuple(r) for r in graph.conflict_clusters(m).collect()} == brute_clusters(rows)
    assert {r["id"] for r in graph.greedy_repair(m).collect()} == brute_greedy(rows)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    m = spark.read.parquet(f"{sf001}/uuid_mapping.parquet")
    a = sorted(r["id"] for r in repair.repair(m).collect())
    b = sorted(r["id"] for r in repair.repair(m.repartition(13)).collect())
    assert a == b


def test_long_chain_clusters(spark):
    # Made-up chain: name i is held by uuids i and i + 1, so every row links the next.
    rows = []
    for i in range(60):
        rows.append((2 * i + 1, f"u{i}", f"n{i}"))
        rows.append((2 * i + 2, f"u{i + 1}", f"n{i}"))
    rows.append((1000, "lonely", "solo"))
    m = small_mapping(spark, rows)
    got = {tuple(r) for r in graph.conflict_clusters(m).collect()}
    assert got == brute_clusters(rows)
    assert {r[2] for r in got} == {120}
    assert {r["id"] for r in graph.greedy_repair(m).collect()} == brute_greedy(rows)


def test_rounds_match_brute_force_where_nothing_fits_a_task(spark):
    """Chains and a large star (made up), with clusters of more than 9 rows left to the rounds."""
    rows = [(i, f"u{(i + 1) // 2}", f"n{i // 2}") for i in range(1, 13)]
    rows += [(100 + i, f"s{i % 25}", "guest") for i in range(30)]
    rows += [(200 + 5 * c + i, f"c{c}u{(i + 1) // 2}", f"c{c}n{i // 2}") for c in range(4) for i in range(5)]
    rows += [(300, None, None), (301, None, "guest"), (302, "s1", None)]
    m = small_mapping(spark, rows)
    spark.conf.set("keymend.graph.task_rows", "9")
    try:
        assert {tuple(r) for r in graph.conflict_clusters(m).collect()} == brute_clusters(rows)
        assert {r["id"] for r in graph.greedy_repair(m).collect()} == brute_greedy(rows)
    finally:
        spark.conf.unset("keymend.graph.task_rows")


def test_rows_that_share_a_key_are_told_from_the_rest(spark):
    rows = [(1, "A", "x"), (2, "a", "y"), (3, "b", "Y"), (4, "c", "z"), (5, None, None), (6, None, None), (7, "z", "c"), (7, "z", "c")]
    marked = audit.with_sharing(small_mapping(spark, rows).withColumn("note", F.lit("own")))
    assert marked.columns == ["id", "uuid", "name", "note", "__shares"]
    assert sorted((r["id"], r["__shares"]) for r in marked.collect()) == [
        (1, True), (2, True), (3, True), (4, False), (5, False), (6, False), (7, True), (7, True)
    ]


def test_rounds_label_chains_by_their_lowest_row(spark):
    rows = [(i, f"{(i + 1) // 2:032}", f"{i // 2:09}") for i in range(1, 40) if i % 13]
    spark.conf.set("keymend.graph.task_rows", "0")
    try:
        found = {r["id"]: r["cluster_id"] for r in graph.conflict_clusters(small_mapping(spark, rows)).collect()}
    finally:
        spark.conf.unset("keymend.graph.task_rows")
    assert found == {i: i - i % 13 + 1 for i, _, _ in rows}
