"""Plan checks: no Python UDFs, pruned scans, pushed filters."""

import pytest

from stakelens.plans import history as H
from stakelens.plans import miners as M
from stakelens.plans import panel_metrics as PM
from stakelens.plans import validators as V


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [V.daily_concentration, V.entity_history, M.miner_snapshots,
                                 H.daily_miner_panel, H.subnet_concentration_daily, PM.incentive_share])
def test_no_python_udfs(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(H.last_price_per_day(spark, small_dir))
    assert "alpha_in_pool" not in plan and "tao_in_pool" not in plan


def test_sample_window_filter_reaches_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 100_000)
    plan = _plan(H.sample_window_rows(spark, small_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters: ["):plan.index("ReadSchema")]
    assert pushed.count("GreaterThanOrEqual(timestamp") == len(M.PanelParams().dates)


def test_entity_history_needs_no_join(spark, small_dir):
    plan = _plan(V.entity_history(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "SortMergeJoin" not in plan
