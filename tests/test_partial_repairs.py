"""New writes, safe clusters and fleets of sites against plain versions that take one row or site at a time."""

from collections import Counter, defaultdict

import pytest

from keymend.operators.admission import judge_writes
from keymend.plans import reports

from helpers import small_mapping
from test_graph_and_properties import brute_clusters


def fold(key):
    return None if key is None else key.lower()


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        if fold(row[key]) is not None:
            groups[fold(row[key])].append(row)
    return groups


def plain_repair(rows):
    """Ids that the one-pass repair keeps; rows are (id, uuid, name)."""
    pairs, lost = defaultdict(list), set()
    for i, u, n in rows:
        if u is not None and n is not None:
            pairs[fold(u), fold(n)].append(i)
    for ids in pairs.values():
        lost |= set(ids) - {min(ids)}
    for key, other in ((1, 2), (2, 1)):
        for group in grouped(rows, key).values():
            if len({fold(r[other]) for r in group} - {None}) > 1:
                lost |= {r[0] for r in group} - {min(r[0] for r in group)}
    return {r[0] for r in rows} - lost


def kept_twice(rows):
    kept = plain_repair(rows)
    return {(key, k) for key in (1, 2) for k, g in grouped([r for r in rows if r[0] in kept], key).items() if len(g) > 1}


def plain_faults(rows, players, profiles):
    """Ids, exact names and exact uuids that fail each gate; profiles are (uuid, name)."""
    known = {fold(n) for n in players} - {None}
    by_name, by_uuid = defaultdict(list), dict(profiles)
    for u, n in profiles:
        by_name[fold(n)].append((u, n))
    colliding = {key: [r for g in grouped(rows, key).values() if len(g) > 1 for r in g] for key in (1, 2)}
    spread = {key: {k for k, g in grouped(rows, key).items() if len({fold(r[3 - key]) for r in g} - {None}) > 1} for key in (1, 2)}
    true = {key: [r for r in colliding[key] if fold(r[key]) in spread[key]] for key in (1, 2)}
    overlap = {(k, r[k]) for r in true[1] for k in (1, 2)} & {(k, r[k]) for r in true[2] for k in (1, 2)}
    asked = {r[2] for r in colliding[1] + colliding[2]} - {None}
    dangling = [r for r in rows if r[2] is not None and fold(r[2]) not in known]
    loose = {r[2] for r in dangling}
    answers = {n: by_name.get(fold(n), []) for n in asked}

    def survivors(key):
        first = {}
        for r in sorted(colliding[key]):
            if r[key] is not None:
                first.setdefault(r[key], r)
        return list(first.values())

    uuid_bad = []
    for i, u, n in survivors(1):
        found = by_uuid.get(u)
        if (found is not None) if n in loose else (found is None or fold(found) != fold(n)):
            uuid_bad.append(i)
    name_bad = []
    for i, u, n in survivors(2):
        if len(answers[n]) < 2 and (bool(answers[n]) if n in loose else answers[n][:1] == [] or answers[n][0][0] != u):
            name_bad.append(i)
    spared = {r[0] for key in (1, 2) for r in survivors(key)}
    planned = {r[0] for key in (1, 2) for r in colliding[key]} - spared
    return {
        "conflict_overlap": {x for x in overlap if x[1] is not None},
        "ambiguous_names": {n for n, a in answers.items() if len(a) > 1},
        "dangling_with_profile": {r[0] for r in dangling if len(answers.get(r[2], [])) == 1},
        "existence_mismatches": {n for n, a in answers.items() if len(a) < 2 and (n in loose) == bool(a)},
        "uuid_survivors": set(uuid_bad),
        "name_survivors": set(name_bad),
        "plan_diff": planned ^ ({r[0] for r in rows} - plain_repair(rows)),
    }


def table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def plain_admission(live, writes):
    taken = {(k, fold(r[k])) for r in live for k in (1, 2) if r[k] is not None}
    out = set()
    for row in sorted(writes):
        own = {(k, fold(row[k])) for k in (1, 2) if row[k] is not None}
        hit = {k for k, _ in own & taken}
        out.add((*row, 1 in hit, 2 in hit, not hit))
        taken |= set() if hit else own
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_guarded_writes_match_row_by_row_admission(spark, data_root, folder):
    rows = sorted(table(spark, f"{data_root}/{folder}", "uuid_mapping", "id", "uuid", "name"))
    old, new = rows[: 9 * len(rows) // 10], rows[9 * len(rows) // 10 :]
    kept = plain_repair(old)
    got = [tuple(r) for r in reports.guard_new_writes(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(new) and set(got) == plain_admission([r for r in old if r[0] in kept], new)


def test_a_refused_write_blocks_nobody(spark):
    # A made-up chain in which each write shares a key with the one before.
    live = [(1, "u0", "n0")]
    writes = [(i + 1, f"u{i // 2}", f"n{(i + 1) // 2}") for i in range(1, 3000)] + [(9000, None, None), (9001, "U0", None), (9002, None, "new")]
    got = judge_writes(small_mapping(spark, live), small_mapping(spark, writes)).collect()
    assert {tuple(r) for r in got} == plain_admission(live, writes)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_safe_clusters_match_a_plain_version(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = table(spark, d, "uuid_mapping", "id", "uuid", "name")
    found = plain_faults(rows, [p[0] for p in table(spark, d, "players", "name")], table(spark, d, "profiles", "uuid", "name"))
    bad_ids = set().union(*(found[g] for g in ("dangling_with_profile", "uuid_survivors", "name_survivors", "plan_diff")))
    bad_names, twice, kept = found["existence_mismatches"] | found["ambiguous_names"], kept_twice(rows), plain_repair(rows)
    cluster_of = {i: c for i, c, _ in brute_clusters(rows)}
    blocked = set()
    for i, u, n in rows:
        keys = {(1, fold(u)), (2, fold(n))}
        if i in bad_ids or n in bad_names or {(1, u), (2, n)} & found["conflict_overlap"] or keys & twice:
            blocked.add(cluster_of.get(i))
    want = {(i, c, "review" if c in blocked else "keep" if i in kept else "delete") for i, c in cluster_of.items()}
    got = {tuple(r) for r in reports.repair_safe_clusters(spark, d).collect()}
    assert got == want and {a for _, _, a in want} == {"keep", "delete", "review"}
    # The law: after the deletions, only rows for review share a key with another row.
    gone = {i for i, _, a in got if a == "delete"}
    rest, review = [r for r in rows if r[0] not in gone], {i for i, _, a in got if a == "review"}
    assert all(r[0] in review for key in (1, 2) for g in grouped(rest, key).values() if len(g) > 1 for r in g)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fleet_matches_each_site_alone(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    sites = defaultdict(lambda: ([], [], []))
    for place, name, columns in ((0, "fleet_mapping", ["id", "uuid", "name"]), (1, "fleet_players", ["name"]), (2, "fleet_profiles", ["uuid", "name"])):
        for site, *row in table(spark, d, name, "site_id", *columns):
            sites[site][place].append(tuple(row))
    want = Counter()
    for site, (rows, players, profiles) in sites.items():
        passed = not any(plain_faults(rows, [p[0] for p in players], profiles).values()) and not kept_twice(rows)
        kept = plain_repair(rows) if passed else {r[0] for r in rows}
        want.update((i, site, u, n, passed) for i, u, n in rows if i in kept)
    got = Counter(tuple(r) for r in reports.migrate_fleet(spark, d).select("id", "site_id", "uuid", "name", "published").collect())
    assert got == want and len({r[4] for r in want}) == 2
