"""Small hand-checked cases for the audits, the plan and the repair."""

import pytest

from keymend.operators import audit, reconcile, repair

from helpers import small_mapping

HAPPY = [
    (1, "u1", "Ash"), (2, "u2", "Birch"), (3, "u2", "Birch"), (4, "u3", "Cedar"),
    (5, "u4", "Cedar"), (6, "u5", "Elm"), (7, "u5", "Fir"), (8, "u6", "Gum"),
    (9, "u7", "hazel"), (10, "u8", "Ivy"), (11, "u8", "Ivy"),
]
PLAYERS = ["Ash", "Birch", "Cedar", "ELM", "Hazel"]
PROFILES = [("u1", "Ash"), ("u2", "Birch"), ("u3", "Cedar"), ("u5", "ELM"), ("u7", "Hazel")]


def ids(df):
    return sorted(r["id"] for r in df.collect())


@pytest.fixture()
def happy(spark):
    m = small_mapping(spark, HAPPY)
    p = spark.createDataFrame([(n,) for n in PLAYERS], "name string")
    prof = spark.createDataFrame(PROFILES, "uuid string, name string")
    return m, p, prof


def test_happy_audits(happy):
    m, p, _ = happy
    assert ids(audit.duplicate_pairs(m)) == [2, 3, 10, 11]
    assert ids(audit.name_collisions(m)) == [2, 3, 4, 5, 10, 11]
    assert ids(audit.uuid_collisions(m)) == [2, 3, 6, 7, 10, 11]
    assert ids(audit.dangling_rows(m, p)) == [7, 8, 10, 11]
    pairs = sorted(tuple(r) for r in audit.case_mismatches(m, p).collect())
    assert pairs == [("ELM", "Elm"), ("Hazel", "hazel")]


def test_happy_keys_and_plan(happy):
    m, _, _ = happy
    nc, uc = audit.name_collisions(m), audit.uuid_collisions(m)
    keys = sorted(tuple(r) for r in audit.affected_keys(nc, uc).collect())
    assert keys == sorted(
        [("uuid", u) for u in ["u2", "u3", "u4", "u5", "u8"]]
        + [("name", n) for n in ["Birch", "Cedar", "Elm", "Fir", "Ivy"]]
    )
    assert ids(reconcile.uuid_survivors(uc)) == [2, 6, 10]
    assert ids(reconcile.name_survivors(nc)) == [2, 4, 10]
    assert ids(reconcile.deletion_plan(nc, uc)) == [3, 5, 7, 11]
    assert audit.conflict_overlap(nc, uc).count() == 0


def test_happy_repair(happy):
    m, _, _ = happy
    assert ids(repair.duplicate_losers(m)) == [3, 11]
    assert ids(repair.name_losers(m)) == [5]
    assert ids(repair.uuid_losers(m)) == [7]
    fixed = repair.repair(m)
    assert ids(fixed) == [1, 2, 4, 6, 8, 9, 10]
    assert ids(repair.removed_ids(m, fixed)) == [3, 5, 7, 11]
    assert repair.unique_violations(fixed).count() == 0


def test_happy_gates_pass(happy):
    m, p, prof = happy
    nc, uc = audit.name_collisions(m), audit.uuid_collisions(m)
    aff = audit.affected_keys(nc, uc)
    by_uuid, by_name = reconcile.lookup_by_uuid(aff, prof), reconcile.lookup_by_name(aff, prof)
    dangling = audit.dangling_rows(m, p)
    assert reconcile.dangling_with_profile(dangling, by_name).count() == 0
    assert reconcile.existence_mismatches(by_name, dangling).count() == 0
    assert reconcile.verify_uuid_survivors(reconcile.uuid_survivors(uc), by_uuid, dangling).count() == 0
    assert reconcile.verify_name_survivors(reconcile.name_survivors(nc), by_name, dangling).count() == 0


EDGE = {
    # case: rows, overlap keys, plan, removed
    "chain": ([(1, "u1", "a"), (2, "u2", "a"), (3, "u2", "b")], {("uuid", "u2"), ("name", "a")}, [3], [2, 3]),
    "nested": ([(1, "u1", "a"), (2, "u2", "a"), (3, "u2", "a")], set(), [3], [2, 3]),
    "case": ([(1, "u1", "Oak"), (2, "u1", "oak")], set(), [], [2]),
    "null_uuid": ([(1, None, "a"), (2, "u1", "a")], set(), [2], []),
    "null_names": ([(1, "u1", None), (2, "u2", None)], set(), [], []),
    "id_order": ([(10, "u1", "a"), (9, "u1", "a"), (100, "u1", "a")], set(), [10, 100], [10, 100]),
}


@pytest.mark.parametrize("case", sorted(EDGE))
def test_edge_cases(spark, case):
    rows, overlap, plan, removed = EDGE[case]
    m = small_mapping(spark, rows)
    nc, uc = audit.name_collisions(m), audit.uuid_collisions(m)
    assert {tuple(r) for r in audit.conflict_overlap(nc, uc).collect()} == overlap
    assert ids(reconcile.deletion_plan(nc, uc)) == plan
    assert ids(repair.removed_ids(m, repair.repair(m))) == removed


def test_plan_diff_sides(spark):
    m = small_mapping(spark, EDGE["nested"][0])
    nc, uc = audit.name_collisions(m), audit.uuid_collisions(m)
    diff = repair.plan_diff(reconcile.deletion_plan(nc, uc), repair.removed_ids(m, repair.repair(m)))
    assert sorted(tuple(r) for r in diff.collect()) == [(2, "unplanned")]
    m = small_mapping(spark, EDGE["null_uuid"][0])
    nc, uc = audit.name_collisions(m), audit.uuid_collisions(m)
    diff = repair.plan_diff(reconcile.deletion_plan(nc, uc), repair.removed_ids(m, repair.repair(m)))
    assert sorted(tuple(r) for r in diff.collect()) == [(2, "not_removed")]


def test_plan_diff_respects_repeats(spark):
    planned = spark.createDataFrame([(1,), (1,), (2,)], "id bigint")
    removed = spark.createDataFrame([(1,), (3,)], "id bigint")
    got = sorted(tuple(r) for r in repair.plan_diff(planned, removed).collect())
    assert got == [(1, "not_removed"), (2, "not_removed"), (3, "unplanned")]


def test_null_parent_name_hides_nothing(spark):
    m = small_mapping(spark, [(1, "u1", "a"), (2, "u2", "b")])
    p = spark.createDataFrame([("a",), (None,)], "name string")
    assert ids(audit.dangling_rows(m, p)) == [2]


def test_several_spellings_each_side(spark):
    m = small_mapping(spark, [(1, "u1", "Oak"), (2, "u2", "OAK"), (3, "u3", "oak")])
    p = spark.createDataFrame([("oak",), ("Oak",), ("oAk",)], "name string")
    got = sorted(tuple(r) for r in audit.case_mismatches(m, p).collect())
    assert got == sorted(
        [("oak", "Oak"), ("oak", "OAK"), ("Oak", "OAK"), ("Oak", "oak"), ("oAk", "Oak"), ("oAk", "OAK"), ("oAk", "oak")]
    )


def test_payload_columns_survive_repair(spark):
    m = spark.createDataFrame(
        [(1, "u1", "a", 1.5), (2, "u1", "a", 2.5), (3, "u2", "b", None)],
        "id bigint, uuid string, name string, score double",
    )
    fixed = repair.repair(m)
    assert fixed.columns == ["id", "uuid", "name", "score"]
    assert sorted(tuple(r) for r in fixed.collect()) == [(1, "u1", "a", 1.5), (3, "u2", "b", None)]


def test_empty_mapping(spark):
    m = small_mapping(spark, [])
    assert audit.name_collisions(m).count() == 0
    assert repair.repair(m).count() == 0
    assert reconcile.deletion_plan(audit.name_collisions(m), audit.uuid_collisions(m)).count() == 0


def test_unicode_fold_groups(spark):
    # Made-up names in several scripts; the fold is the Unicode default lower case.
    rows = [(1, "u1", "ΣΟΛΌΣ1"), (2, "u2", "Σολός1"), (3, "u3", "İlvar"), (4, "u4", "İLVAR"), (5, "u5", "ilvar")]
    m = small_mapping(spark, rows)
    groups = {r["id"]: r["count"] for r in audit.name_collisions(m).collect()}
    assert groups == {1: 2, 2: 2, 3: 2, 4: 2}


def test_verify_reasons(spark):
    m = small_mapping(
        spark,
        [(1, "u1", "a"), (2, "u1", "b"), (3, "u2", "c"), (4, "u2", "d"), (5, "u3", "e"), (6, "u3", "f")],
    )
    p = spark.createDataFrame([("a",), ("c",), ("e",)], "name string")
    # Made-up authority snapshot: u1 is right, u2 is unknown, u3 carries another name.
    prof = spark.createDataFrame([("u1", "A"), ("u3", "z")], "uuid string, name string")
    uc, nc = audit.uuid_collisions(m), audit.name_collisions(m)
    aff = audit.affected_keys(uc, nc)
    got = {
        r["id"]: r["reason"]
        for r in reconcile.verify_uuid_survivors(
            reconcile.uuid_survivors(uc), reconcile.lookup_by_uuid(aff, prof), audit.dangling_rows(m, p)
        ).collect()
    }
    assert got == {3: "missing", 5: "mismatch"}


def test_casefold_collisions_against_python(spark, sf001):
    from keymend.operators import forms

    m = spark.read.parquet(f"{sf001}/uuid_mapping.parquet")
    names = sorted({r["name"] for r in m.select("name").distinct().collect() if r["name"] is not None})
    by_fold = {}
    for n in names:
        by_fold.setdefault(n.casefold(), []).append(n)
    expected = sorted(
        (a, b)
        for group in by_fold.values()
        for a in group
        for b in group
        if a < b and a.lower() != b.lower()
    )
    got = sorted(tuple(r) for r in forms.casefold_collisions(m).collect())
    assert got == expected and expected


def test_casefold_collisions_small(spark):
    # Made-up names: sharp s against double s, final sigma against sigma.
    m = small_mapping(spark, [(1, "u1", "Straße"), (2, "u2", "STRASSE"), (3, "u3", "σολός"), (4, "u4", "σολόσ"), (5, "u5", "Oak"), (6, "u6", "oak")])
    from keymend.operators import forms

    got = sorted(tuple(r) for r in forms.casefold_collisions(m).collect())
    assert got == [("STRASSE", "Straße"), ("σολός", "σολόσ")]


def test_only_affected_keys_are_looked_up(spark):
    # A dangling row with no collision is never asked about.
    m = small_mapping(spark, [(1, "u1", "a"), (2, "u1", "a"), (3, "u9", "lonely")])
    p = spark.createDataFrame([("a",)], "name string")
    keys = {tuple(r) for r in audit.affected_keys(audit.name_collisions(m), audit.uuid_collisions(m)).collect()}
    assert keys == {("uuid", "u1"), ("name", "a")}
    assert {r["id"] for r in audit.dangling_rows(m, p).collect()} == {3}


def test_survivor_checks_are_asymmetric(spark):
    # Made-up authority: it spells the name in another case and the uuid in upper case.
    m = small_mapping(spark, [(1, "u1", "Oak"), (2, "u1", "Oak"), (3, "u2", "Elm"), (4, "u2", "Elm")])
    p = spark.createDataFrame([("Oak",), ("Elm",)], "name string")
    prof = spark.createDataFrame([("u1", "OAK"), ("U2", "Elm")], "uuid string, name string")
    nc, uc = audit.name_collisions(m), audit.uuid_collisions(m)
    aff = audit.affected_keys(nc, uc)
    dangling = audit.dangling_rows(m, p)
    by_uuid, by_name = reconcile.lookup_by_uuid(aff, prof), reconcile.lookup_by_name(aff, prof)
    u = {r["id"]: r["reason"] for r in reconcile.verify_uuid_survivors(reconcile.uuid_survivors(uc), by_uuid, dangling).collect()}
    n = {r["id"]: r["reason"] for r in reconcile.verify_name_survivors(reconcile.name_survivors(nc), by_name, dangling).collect()}
    assert u == {3: "missing"}
    assert n == {3: "mismatch"}
