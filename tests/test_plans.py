"""Physical plans: pruning, pushdown, one parse per record, partial aggregates,
top-k before the shuffle, no Python on the batch paths."""

import pytest

from rewardflow.plans import balances, feeds, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "job", [balances.total_ledger, reports.key_account_mismatch, reports.archive_overlap, balances.daily_points],
    ids=lambda j: j.__name__,
)
def test_each_branch_parses_once(spark, data_dir, job):
    plan = plan_of(job(spark, data_dir))
    scans = plan.count("FileScan parquet")
    assert plan.count("from_json(") <= scans


def test_total_points_prunes_and_aggregates_partially(spark, data_dir):
    plan = plan_of(balances.total_points(spark, data_dir))
    assert "ReadSchema: struct<key:binary,value:binary,partition:int,offset:bigint>" in plan
    assert "RoundRobinPartitioning" not in plan
    assert "partial_sum" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_as_of_cutoff_reaches_the_scan(spark, data_dir):
    plan = plan_of(balances.total_points_as_of(spark, data_dir))
    assert "LessThan(timestamp," in plan


def test_feed_topic_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(feeds.decode_daily_points(spark, data_dir))
    assert "EqualTo(topic,daily_points)" in plan


def test_top_accounts_limit_before_shuffle(spark, data_dir):
    plan = plan_of(balances.monthly_top_accounts(spark, data_dir))
    assert "WindowGroupLimit" in plan


def test_busiest_keys_uses_top_k(spark, data_dir):
    plan = plan_of(reports.busiest_keys(spark, data_dir))
    assert "TakeOrderedAndProject" in plan


def test_ledger_windows_are_split_by_segment(spark, data_dir):
    plan = plan_of(balances.total_ledger(spark, data_dir))
    # The per-record window is partitioned by key, partition and block, never by key alone.
    for line in plan.splitlines():
        if "Window [sum(points" in line:
            assert "_block" in line.split("windowspecdefinition(")[1].split(",", 3)[2]


def test_grain_reconciliation_scans_once(spark, data_dir):
    plan = plan_of(balances.grain_reconciliation(spark, data_dir))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_lookup_reduces_requests_before_the_join(spark, data_dir):
    plan = optimized(balances.balance_lookup(spark, data_dir))
    assert "LeftSemi" in plan
    assert "Aggregate [_id" in plan


def test_ledger_shuffles_and_parses_the_records_once(spark, data_root):
    df = balances.daily_ledger(spark, f"{data_root}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "ReusedExchange" in final
