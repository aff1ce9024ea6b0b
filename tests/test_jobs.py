"""Reports, stages, catalog swaps and the precheck and migrate jobs."""

import os
import uuid as _uuid

import pytest

from keymend.functions.schemas import ID_SCHEMA, NAME_COLLISIONS_SCHEMA
from keymend.operators import audit, reconcile, remote, repair
from keymend.plans import migrate as mg
from keymend.plans import precheck as pc
from keymend.sources import catalog, reports, snapshot
from keymend.sources.tables import LakeFolder, table_scan

from helpers import small_mapping
from test_golden import HAPPY, PLAYERS, PROFILES


def test_report_round_trip_missing_empty_corrupt(spark, work_dir):
    m = small_mapping(spark, [(1, "u1", "Straße"), (2, "u2", "straße"), (3, "u3", "Σολός")])
    nc = audit.name_collisions(m)
    path = f"{work_dir}/report"
    assert reports.read_report(spark, path, NAME_COLLISIONS_SCHEMA) is None
    reports.write_report(nc, path)
    back = reports.read_report(spark, path, NAME_COLLISIONS_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, nc.collect()))
    reports.write_report(nc.limit(0), path)
    empty = reports.read_report(spark, path, NAME_COLLISIONS_SCHEMA)
    assert empty is not None and empty.count() == 0 and empty.schema == NAME_COLLISIONS_SCHEMA
    partial = f"{work_dir}/partial"
    os.makedirs(partial)
    with open(f"{partial}/part-0.json", "w") as f:
        f.write('{"id": 1}\n')
    assert reports.read_report(spark, partial, NAME_COLLISIONS_SCHEMA) is None
    corrupt = f"{work_dir}/corrupt"
    os.makedirs(corrupt)
    with open(f"{corrupt}/part-0.json", "w") as f:
        f.write('{"id": 1, "name": "a"}\n{"id": "x", "name": \n')
    open(f"{corrupt}/_SUCCESS", "w").close()
    with pytest.raises(Exception):
        reports.read_report(spark, corrupt, NAME_COLLISIONS_SCHEMA).collect()


def test_materialize_stage_reuses_complete_and_rebuilds_partial(spark, work_dir):
    calls = []
    path = f"{work_dir}/stage"

    def build():
        calls.append(1)
        return spark.range(5).withColumnRenamed("id", "id")

    assert reports.materialize_stage(spark, path, build).count() == 5
    assert reports.materialize_stage(spark, path, build).count() == 5
    assert len(calls) == 1
    os.remove(f"{path}/_SUCCESS")
    assert reports.materialize_stage(spark, path, build).count() == 5
    assert len(calls) == 2
    empty = f"{work_dir}/empty"
    reports.materialize_stage(spark, empty, lambda: spark.range(0))
    assert reports.materialize_stage(spark, empty, build).count() == 0


def test_snapshot_quarantines_bad_ids(spark, work_dir):
    m = spark.createDataFrame(
        [(1, "u1", "a"), (2, "u2", "b"), (2, "u3", "c"), (None, "u4", "d")], "id bigint, uuid string, name string"
    )
    snap = snapshot.load_mapping_snapshot(spark, m, f"{work_dir}/snap")
    assert sorted(r["id"] for r in snap.rows.collect()) == [1]
    assert snap.quarantine.count() == 3
    assert sorted(map(tuple, audit.id_violations(m).collect()), key=repr) == sorted([(2, 2), (None, 1)], key=repr)


def test_table_scan_prefix(spark, work_dir):
    small_mapping(spark, [(1, "u1", "a")]).write.parquet(f"{work_dir}/mc_uuid_mapping.parquet")
    df = table_scan(spark, LakeFolder(work_dir), "uuid_mapping", prefix="mc_")
    assert [tuple(r) for r in df.collect()] == [(1, "u1", "a")]


def _db(spark, work_dir):
    name = f"t_{_uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, name, f"{work_dir}/db")
    return name


def test_publish_swap_and_restore(spark, work_dir):
    db = _db(spark, work_dir)
    names = mg.TableNames.with_prefix(f"{db}.")
    m = small_mapping(spark, HAPPY)
    catalog.stage_copy(m, names.live)
    catalog.stage_copy(repair.repair(m), names.staging)
    live = catalog.publish_swap(spark, names.live, names.staging, names.backup)
    assert sorted(r["id"] for r in live.collect()) == [1, 2, 4, 6, 8, 9, 10]
    assert spark.table(names.backup).count() == len(HAPPY)
    catalog.stage_copy(m, names.staging)
    with pytest.raises(catalog.PublishError):
        catalog.publish_swap(spark, names.live, names.staging, names.backup)
    spark.sql(f"DROP TABLE {names.staging}")
    restored = catalog.restore_backup(spark, names.live, names.staging, names.backup)
    assert restored.count() == len(HAPPY)
    assert spark.table(names.staging).count() == 7
    with pytest.raises(catalog.PublishError):
        catalog.restore_backup(spark, names.live, names.staging, names.backup)


def test_publish_rolls_back_when_second_rename_fails(spark, work_dir, monkeypatch):
    db = _db(spark, work_dir)
    names = mg.TableNames.with_prefix(f"{db}.")
    m = small_mapping(spark, HAPPY)
    catalog.stage_copy(m, names.live)
    catalog.stage_copy(repair.repair(m), names.staging)
    real = catalog._rename

    def flaky(session, src, dst):
        if src == names.staging:
            raise RuntimeError("made-up failure of the second rename")
        real(session, src, dst)

    monkeypatch.setattr(catalog, "_rename", flaky)
    with pytest.raises(RuntimeError):
        catalog.publish_swap(spark, names.live, names.staging, names.backup)
    monkeypatch.setattr(catalog, "_rename", real)
    assert spark.table(names.live).count() == len(HAPPY)
    assert not spark.catalog.tableExists(names.backup)


def _inputs(spark):
    p = spark.createDataFrame([(i, n) for i, n in enumerate(PLAYERS)], "pid bigint, name string")
    prof = spark.createDataFrame(PROFILES, "uuid string, name string")
    return p, prof


def test_precheck_and_migrate_happy(spark, work_dir):
    db = _db(spark, work_dir)
    names = mg.TableNames.with_prefix(f"{db}.")
    live = catalog.stage_copy(small_mapping(spark, HAPPY), names.live)
    p, prof = _inputs(spark)
    run = f"{work_dir}/run"
    with pytest.raises(mg.PlanMissing):
        mg.migrate(spark, names, run)
    res = pc.precheck(spark, live, p, prof, run)
    assert res.passed
    assert [r["gate"] for r in res.gates.collect()] == pc.GATES
    assert sorted(r["id"] for r in pc.load_plan(spark, run).collect()) == [3, 5, 7, 11]
    again = pc.precheck(spark, live, p, prof, run)
    assert "lookup_by_name" in again.reused and "name_collisions" in again.reused
    out = mg.migrate(spark, names, run)
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 4, 6, 8, 9, 10]
    assert spark.table(names.backup).count() == len(HAPPY)


def test_failed_precheck_revokes_earlier_plan(spark, work_dir):
    p, prof = _inputs(spark)
    run = f"{work_dir}/run"
    happy = small_mapping(spark, HAPPY)
    assert pc.precheck(spark, happy, p, prof, run).passed
    assert pc.load_plan(spark, run) is not None
    chain = small_mapping(spark, [(1, "u1", "a"), (2, "u2", "a"), (3, "u2", "b")])
    res = pc.precheck(spark, chain, p, prof, f"{work_dir}/run2")
    assert not res.passed
    assert pc.load_plan(spark, f"{work_dir}/run2") is None


def _changed_inputs(spark):
    """One changed input at a time: mapping, players, profiles, and what the lookups read."""
    p, prof = _inputs(spark)
    happy = small_mapping(spark, HAPPY)
    yield small_mapping(spark, HAPPY[:-1]), p, prof, {}
    yield happy, p.limit(1), prof, {}
    yield happy, p, prof.limit(0), {}
    yield happy, p, prof, {"lookup_inputs": {"answers": prof}}


@pytest.mark.parametrize("case", range(4))
def test_rerun_on_changed_inputs_is_refused_and_revokes_the_plan(spark, work_dir, case):
    p, prof = _inputs(spark)
    run = f"{work_dir}/run"
    assert pc.precheck(spark, small_mapping(spark, HAPPY), p, prof, run).passed
    assert pc.load_plan(spark, run) is not None
    m, players, profiles, more = list(_changed_inputs(spark))[case]
    with pytest.raises(reports.StaleStageError):
        pc.precheck(spark, m, players, profiles, run, **more)
    assert pc.load_plan(spark, run) is None


def test_stage_is_built_again_for_other_inputs(spark, work_dir):
    stage = lambda df: reports.materialize_stage(spark, f"{work_dir}/s", lambda: df, inputs=[df]).count()
    assert [stage(spark.range(3)), stage(spark.range(3)), stage(spark.range(4))] == [3, 3, 4]


def test_migration_with_a_backup_is_refused_before_staging(spark, work_dir):
    names = mg.TableNames.with_prefix(f"{_db(spark, work_dir)}.")
    live = catalog.stage_copy(small_mapping(spark, HAPPY), names.live)
    p, prof = _inputs(spark)
    assert pc.precheck(spark, live, p, prof, f"{work_dir}/run").passed
    catalog.stage_copy(live, names.backup)
    with pytest.raises(catalog.PublishError):
        mg.migrate(spark, names, f"{work_dir}/run")
    assert not spark.catalog.tableExists(names.staging)
    assert catalog.restore_backup(spark, names.live, names.staging, names.backup).count() == len(HAPPY)


def test_migrate_refuses_when_plan_differs(spark, work_dir):
    db = _db(spark, work_dir)
    names = mg.TableNames.with_prefix(f"{db}.")
    rows = [(1, "u1", "a"), (2, "u2", "a"), (3, "u2", "a")]
    live = catalog.stage_copy(small_mapping(spark, rows), names.live)
    run = f"{work_dir}/run"
    ids_path, verdict_path = pc.plan_paths(run)
    plan = reconcile.deletion_plan(audit.name_collisions(live), audit.uuid_collisions(live))
    reports.write_report(plan, ids_path)
    reports.write_report(spark.createDataFrame([(True, run)], pc.VERDICT_SCHEMA), verdict_path)
    with pytest.raises(mg.GateFailed) as err:
        mg.migrate(spark, names, run)
    assert dict((g, v) for g, v, _ in err.value.gates)["unplanned"] == 1
    assert sorted(r["id"] for r in spark.table(names.live).collect()) == [1, 2, 3]
    assert not spark.catalog.tableExists(names.backup)


def test_empty_plan_is_valid(spark, work_dir):
    db = _db(spark, work_dir)
    names = mg.TableNames.with_prefix(f"{db}.")
    catalog.stage_copy(small_mapping(spark, [(1, "u1", "a"), (2, "u2", "b")]), names.live)
    run = f"{work_dir}/run"
    ids_path, verdict_path = pc.plan_paths(run)
    reports.write_report(spark.createDataFrame([], ID_SCHEMA), ids_path)
    reports.write_report(spark.createDataFrame([(True, run)], pc.VERDICT_SCHEMA), verdict_path)
    assert mg.migrate(spark, names, run).count() == 2


def test_dry_run_reports_four_gates(spark, work_dir):
    db = _db(spark, work_dir)
    m = small_mapping(spark, [(1, "u1", "Oak"), (2, "u1", "oak"), (3, None, "x"), (4, "u9", "X")])
    plan = spark.createDataFrame([], ID_SCHEMA)
    gates = {r["gate"]: r["violations"] for r in mg.migrate_dry_run(spark, m, plan, f"{db}.uuid_new").collect()}
    assert gates == {"unplanned": 1, "not_removed": 0, "unique_uuid": 0, "unique_name": 1}


def test_remote_fetch_matches_snapshot(spark):
    m = small_mapping(spark, HAPPY)
    prof_rows = dict(PROFILES)
    aff = audit.affected_keys(audit.name_collisions(m), audit.uuid_collisions(m))

    def fake_service(kind, keys):
        # Made-up stand-in for the authority, answering from a small dict.
        out = []
        for k in keys:
            if kind == "uuid":
                out.append((k, "found", k, prof_rows[k]) if k in prof_rows else (k, "missing", None, None))
            else:
                hits = [(u, n) for u, n in PROFILES if n.lower() == k.lower()]
                out.append((k, "found", *hits[0]) if len(hits) == 1 else (k, "missing" if not hits else "ambiguous", None, None))
        return out

    prof = spark.createDataFrame(PROFILES, "uuid string, name string")
    for kind, snap in (("uuid", reconcile.lookup_by_uuid(aff, prof)), ("name", reconcile.lookup_by_name(aff, prof))):
        got = remote.fetch_lookups(aff, kind, fake_service, partitions=3)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, snap.collect()), key=repr)


def test_remote_fetch_error_raises(spark):
    aff = spark.createDataFrame([("uuid", "u1")], "key_kind string, key_value string")

    def broken(kind, keys):
        raise remote.AuthorityError("made-up transport failure")

    with pytest.raises(Exception):
        remote.fetch_lookups(aff, "uuid", broken).collect()


def test_resumable_fetch_repeats_no_stored_lookup(spark, work_dir):
    keys = spark.createDataFrame([("uuid", f"u{i}") for i in range(40)], "key_kind string, key_value string")
    log = f"{work_dir}/asked.txt"

    def service(kind, ks):
        # Made-up stand-in for the authority: every even key has a profile.
        # It runs on the executors, so it records what it was asked in a file.
        with open(log, "a") as f:
            f.writelines(k + "\n" for k in ks)
        return [(k, "found", k, "n" + k) if int(k[1:]) % 2 == 0 else (k, "missing", None, None) for k in ks]

    def asked():
        with open(log) as f:
            return f.read().split()

    store = f"{work_dir}/lookups"
    first = remote.fetch_lookups_resumable(keys, "uuid", service, store, buckets=4, partitions=2)
    first_rows = sorted(map(tuple, first.collect()))
    assert len(first_rows) == 40 and sorted(asked()) == sorted(f"u{i}" for i in range(40))
    calls = len(asked())
    os.remove(f"{store}/bucket=2/_SUCCESS")
    again = remote.fetch_lookups_resumable(keys, "uuid", service, store, buckets=4, partitions=2)
    assert sorted(map(tuple, again.collect())) == first_rows
    assert 0 < len(asked()) - calls < 40


def test_run_folder_is_bound_to_its_input(spark, work_dir):
    p, prof = _inputs(spark)
    src = f"{work_dir}/m.parquet"
    small_mapping(spark, HAPPY).write.parquet(src)
    run = f"{work_dir}/run"
    assert pc.precheck(spark, spark.read.parquet(src), p, prof, run).passed
    small_mapping(spark, HAPPY[:5]).write.mode("overwrite").parquet(src)
    with pytest.raises(reports.StaleStageError):
        pc.precheck(spark, spark.read.parquet(src), p, prof, run)


def test_table_scan_freezes_a_snapshot(spark, work_dir):
    small_mapping(spark, [(1, "u1", "a")]).write.parquet(f"{work_dir}/uuid_mapping.parquet")
    frozen = table_scan(spark, LakeFolder(work_dir), "uuid_mapping", freeze_to=f"{work_dir}/frozen")
    small_mapping(spark, [(2, "u2", "b")]).write.mode("append").parquet(f"{work_dir}/uuid_mapping.parquet")
    assert [r["id"] for r in frozen.collect()] == [1]


def test_command_line_jobs(spark, work_dir, capsys):
    from keymend.__main__ import main

    tables = f"{work_dir}/tables"
    small_mapping(spark, HAPPY).write.parquet(f"{tables}/uuid_mapping.parquet")
    p, prof = _inputs(spark)
    p.write.parquet(f"{tables}/players.parquet")
    prof.write.parquet(f"{tables}/profiles.parquet")
    db = _db(spark, work_dir)
    catalog.stage_copy(small_mapping(spark, HAPPY), f"{db}.mc_uuid")
    run = f"{work_dir}/run"
    assert main(["precheck", "--tables", tables, "--run-dir", run], spark) == 0
    assert "conflict_overlap\t0\tpass" in capsys.readouterr().out
    assert main(["migrate", "--run-dir", run, "--database", db, "--prefix", "mc_"], spark) == 0
    assert spark.table(f"{db}.mc_uuid").count() == 7
    assert main(["migrate", "--run-dir", run, "--database", db, "--prefix", "mc_"], spark) == 1
    assert main(["restore", "--database", db, "--prefix", "mc_"], spark) == 0
    assert spark.table(f"{db}.mc_uuid").count() == len(HAPPY)


def test_command_line_precheck_from_log(spark, sf001, work_dir, capsys):
    from keymend.__main__ import main

    code = main(["precheck", "--tables", sf001, "--run-dir", f"{work_dir}/run", "--use-log"], spark)
    out = capsys.readouterr().out
    assert code == 1 and len(out.strip().splitlines()) == 6


def test_precheck_with_log_uses_logged_answers(spark, sf001):
    from keymend.plans import reports as rp

    with_log = {r["gate"]: r["violations"] for r in rp.precheck_with_log(spark, sf001).collect()}
    plain = {r["gate"]: r["violations"] for r in rp.precheck(spark, sf001).collect()}
    assert list(with_log) == pc.GATES
    assert with_log["conflict_overlap"] == plain["conflict_overlap"]
    assert with_log != plain  # some logged answers are older than the snapshot


def _unreadable_but_unchanged(path):
    """Overwrite the Parquet files under ``path`` with zeros, and keep their sizes and change times.

    The damage is deliberate: any later read of a row fails.
    """
    for folder, _, files in os.walk(path):
        for file in (f"{folder}/{f}" for f in files if f.endswith(".parquet")):
            before = os.stat(file)
            with open(file, "r+b") as out:
                out.write(bytes(before.st_size))
            os.utime(file, ns=(before.st_atime_ns, before.st_mtime_ns))


def test_reruns_read_no_input_rows(spark, work_dir):
    p, prof = _inputs(spark)
    tables = {"mapping": small_mapping(spark, HAPPY), "players": p, "profiles": prof}
    for name, df in tables.items():
        df.write.parquet(f"{work_dir}/in [{name}] é")
    m, players, profiles = (spark.read.schema(df.schema).parquet(f"{work_dir}/in ?{name}? é") for name, df in tables.items())
    stage = lambda: reports.materialize_stage(spark, f"{work_dir}/stage", lambda: audit.dangling_rows(m, players), inputs=[m, players])
    first, run = sorted(map(tuple, stage().collect())), f"{work_dir}/run"
    gates = sorted(map(tuple, pc.precheck(spark, m, players, profiles, run).gates.collect()))
    for name in tables:
        _unreadable_but_unchanged(f"{work_dir}/in [{name}] é")
    assert sorted(map(tuple, stage().collect())) == first and first
    again = pc.precheck(spark, m, players, profiles, run)
    assert sorted(map(tuple, again.gates.collect())) == gates and again.passed
    # A file more is another input: the stage is built again, which has to read the damaged files.
    small_mapping(spark, HAPPY[:1]).write.mode("append").parquet(f"{work_dir}/in [mapping] é")
    m = spark.read.schema(m.schema).parquet(f"{work_dir}/in ?mapping? é")
    with pytest.raises(Exception):
        stage().collect()


def test_publish_version_switches_a_view(spark):
    db = f"versions_{_uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    for n in (1, 2, 3):
        catalog.stage_copy(spark.range(n), f"{db}.v{n}")
    assert catalog.publish_version(spark, f"{db}.live", f"{db}.v1", f"{db}.old").count() == 1
    assert catalog.publish_version(spark, f"{db}.live", f"{db}.v2", f"{db}.old").count() == 2
    assert spark.table(f"{db}.old").count() == 1
    for version, backup in ((f"{db}.v3", f"{db}.old"), (f"{db}.none", f"{db}.older")):
        with pytest.raises(catalog.PublishError):
            catalog.publish_version(spark, f"{db}.live", version, backup)
    with pytest.raises(catalog.PublishError):
        catalog.publish_version(spark, f"{db}.v1", f"{db}.v3", f"{db}.older")
    assert spark.table(f"{db}.live").count() == 2 and not spark.catalog.tableExists(f"{db}.older")


def test_recorded_service_is_asked_again_after_failures(spark):
    # Made-up answers: a failure, a cut-off body and a profile; failures alone; another answer later.
    found = '{"id": "u1", "name": "Ann"}'
    rows = [
        (5, "profile_by_uuid", "u1", 200, found), (1, "profile_by_uuid", "u1", 500, "<html>"), (3, "profile_by_uuid", "u1", 200, found[:9]),
        (2, "profile_by_uuid", "u2", None, None), (6, "profile_by_uuid", "u3", 204, None), (7, "profile_by_uuid", "u3", 200, found),
        (8, "profiles_by_name", "ann", 200, f"[{found}, {found}]"), (9, "profiles_by_name", "zed", 200, "[]"),
    ]
    recorded = spark.createDataFrame(rows, "request_id long, endpoint string, request_key string, status_code int, body string")
    asked = [("uuid", "u1"), ("uuid", "u2"), ("uuid", "u3"), ("uuid", "u4"), ("name", "ann"), ("name", "zed"), ("name", None)]
    keys = spark.createDataFrame(asked, "key_kind string, key_value string")
    replay = lambda kind, **kw: {r[0]: tuple(r)[1:] for r in remote.replay_lookups(keys, kind, recorded, **kw).collect()}
    none = (None, None)
    assert replay("uuid") == {"u1": ("found", "u1", "Ann"), "u2": ("failed", *none), "u3": ("missing", *none), "u4": ("failed", *none)}
    assert replay("uuid", retries=1)["u1"] == ("failed", *none)
    assert replay("name") == {"ann": ("ambiguous", *none), "zed": ("missing", *none)}
