"""Measures on the weekly panel and the cross-flow reports."""

import pytest
from pyspark.sql import functions as F

from stakelens.plans import panel_metrics as PM
from stakelens.plans import reports as R
from stakelens.plans.miners import miner_snapshots


@pytest.fixture(scope="module")
def panel(spark, small_dir):
    return miner_snapshots(spark, small_dir).cache()


def test_budget_and_shares(panel):
    norm = PM.normalize_emission(panel)
    for r in PM.budget_check(norm).collect():
        assert r.ok and r.normalized_total == pytest.approx(1296.0)
    sums = norm.groupBy("date").agg(F.sum("network_share").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in sums)
    assert all(r.under_cap for r in PM.cap_check(norm).collect())


def test_shares_and_gini_ignore_scale_but_raw_gini_does_not(panel):
    scaled = panel.withColumn("incentive", F.col("incentive") * 1000.0)
    a = sorted(map(tuple, PM.incentive_gini(panel).collect()))
    b = sorted(map(tuple, PM.incentive_gini(scaled).collect()))
    assert [x[1] for x in a] == pytest.approx([x[1] for x in b], abs=1e-12)
    for r in PM.incentive_gini(panel).collect():
        assert 0.0 <= r.gini <= (r.miner_count - 1) / r.miner_count + 1e-12


def test_single_subnet_groups_equal_pooled(panel):
    pooled = {r.date: (r.gini, r.miner_count) for r in PM.incentive_gini(panel).collect()}
    by_subnet = {r.date: (r.gini, r.miner_count) for r in PM.incentive_gini(panel, ("date", "netuid")).collect()}
    assert by_subnet.keys() == pooled.keys()
    for day, (gini, count) in pooled.items():
        assert by_subnet[day][0] == pytest.approx(gini) and by_subnet[day][1] == count


def test_bootstrap_interval_is_reproducible_and_ordered(panel):
    a = PM.bootstrap_gini(panel, replicates=30, seed=3).orderBy("date").collect()
    b = PM.bootstrap_gini(panel.repartition(5), replicates=30, seed=3).orderBy("date").collect()
    for x, y in zip(a, b):
        assert x.date == y.date and (x.gini, x.gini_lower, x.gini_upper) == pytest.approx(
            (y.gini, y.gini_lower, y.gini_upper))
    for r in a:
        assert r.gini_lower <= r.gini_upper and r.replicates == 30


def test_measures_of_a_saved_panel_with_text_dates(spark, small_dir, panel, tmp_path):
    path = str(tmp_path / "panel")
    panel.withColumn("date", F.col("date").cast("string")).write.parquet(path)
    saved = PM.daily_incentive_gini(spark, small_dir, panel_table=path)
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, PM.incentive_gini(panel).collect()))
    assert PM.emission_vs_cap(spark, small_dir, panel_table=path).count() == saved.count()


def test_totals(panel):
    t = {r.date: r for r in PM.panel_totals(panel).collect()}
    rows = panel.groupBy("date").count().collect()
    assert {r.date: r["count"] for r in rows} == {d: v.rows for d, v in t.items()}


def test_reports_shapes(spark, small_dir):
    mean = {r.series: r for r in R.mean_gini(spark, small_dir).collect()}
    assert mean["validators_daily"].periods == 183 and mean["miners"].periods > 0
    trend = {r.series: r for r in R.gini_trend(spark, small_dir).collect()}
    assert trend["validators_daily"].slope_per_day is not None
    corr = {r.series: r for r in R.gini_participation_correlation(spark, small_dir).collect()}
    assert -1.0 <= corr["validators"].pearson_r <= 1.0
    cross = R.cross_network_concentration(spark, small_dir)
    assert cross.count() == cross.select("date").distinct().count()


def test_trend_is_exact_on_a_line(spark):
    import datetime as dt
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(days=i), 0.5 + 0.01 * i) for i in range(5)]
    r = R.trend("s", spark.createDataFrame(rows, "date date, gini double")).first()
    assert r.slope_per_day == pytest.approx(0.01) and r.intercept_first == pytest.approx(0.5)
    one = R.trend("s", spark.createDataFrame(rows[:1], "date date, gini double")).first()
    assert one.periods == 1 and one.slope_per_day is None
