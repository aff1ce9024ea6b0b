"""Plan shapes: no pair-producing joins, pruned scans and pushed filters."""

import inspect

import pytest

from keymend.plans import reports

QUERY_FUNCTIONS = [
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == reports.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
]
# Queries whose result is read back from storage after the job ran.
STORED = {
    "write_report", "read_report", "materialize_stage", "stage_copy", "publish_swap", "restore_backup",
    "migrate", "precheck", "precheck_restart", "migrate_dry_run", "load_mapping_snapshot",
    "streaming_name_collisions", "streaming_uuid_collisions", "streaming_dangling_rows", "streaming_lookup_log",
    "conflict_clusters", "greedy_repair",
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(QUERY_FUNCTIONS) - STORED))
def test_no_cross_or_nested_loop_joins(spark, data_root, name):
    plan = plan_text(getattr(reports, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    d = f"{data_root}/sf0.001"
    plan = plan_text(reports.unmapped_players(spark, d))
    assert "ReadSchema: struct<pid:bigint,name:string>" in plan or "struct<pid:bigint,name:string>" in plan
    assert "tid_skin" not in plan
    plan = plan_text(reports.dangling_rows(spark, d))
    assert "PushedFilters: [IsNotNull(name)]" in plan
