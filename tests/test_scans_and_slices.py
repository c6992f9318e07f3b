"""Columns and days that scans read; slices that resume and replace."""

import datetime as dt

from pyspark.sql import types as T

from stakelens.operators.temporal import assign_sample_window
from stakelens.plans import history, incremental, miners, profile
from stakelens.sources.tables import read_table

SLICES = T.StructType([T.StructField("date", T.DateType()), T.StructField("netuid", T.LongType()), T.StructField("value", T.LongType())])


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_panels_read_only_needed_columns_and_days(spark, small_dir):
    for panel in (history.daily_miner_panel(spark, small_dir), history.miner_snapshots_from_history(spark, small_dir)):
        plan = plan_of(panel)
        assert "axon" not in plan and "coldkey" not in plan and "dividends" not in plan
    assert plan_of(history.sample_window_rows(spark, small_dir)).count("2025-02-20") >= 1


def test_column_types_are_those_of_the_file(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "netuid int, extra string").write.parquet(str(tmp_path / "metagraph_history.parquet"))
    rows = [tuple(row) for row in profile.column_types(spark, str(tmp_path)).collect()]
    assert len(rows) == 2 and "netuid" in rows[0] and "extra" in rows[1]


def test_resume_covers_all_subnets_when_none_is_named(spark, small_dir, tmp_path):
    params = miners.PanelParams(subnets=None)
    pages = read_table(spark, small_dir, "api_pages")
    whole, _ = miners.build_miner_panel(pages, params)
    first = whole.select("date", "netuid").orderBy("date", "netuid").first()
    table = str(tmp_path / "panel")
    whole.where((whole.date == first[0]) & (whole.netuid == first[1])).write.parquet(table)
    assert incremental.resume_miner_panel(spark, pages, table, params).count() == whole.count() > 0


def test_many_sample_windows_hold_the_same_rows(spark):
    times = spark.range(2000).selectExpr("timestamp_seconds(1500000000 + id * 100003) as at")
    for step, seconds in ((7, 86_400), (3, 3600), (1, 86_400)):
        start, end = dt.date(2017, 9, 1), dt.date(2023, 2, 3)
        got = assign_sample_window(times, "at", start, end, step, seconds, "day").collect()
        want = []
        for i in range(2000):
            at = dt.datetime.fromtimestamp(1_500_000_000 + i * 100_003, dt.timezone.utc)
            day = start + dt.timedelta(days=(at.date() - start).days // step * step)
            midnight = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
            if start <= day < end and (at - midnight).total_seconds() < seconds:
                want.append((at.timestamp(), day))
        assert sorted((row.at.timestamp(), row.day) for row in got) == want and len(want) > 20
