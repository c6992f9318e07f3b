"""Measures from saved tables whatever the type of their dates and the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plain import gini, nakamoto, rows_by
from stakelens.functions.time import unix_seconds_of_date
from stakelens.plans import history, reports
from stakelens.plans.miners import PanelParams
from stakelens.sources.tables import MINER_PANEL

DAY, NEXT = dt.date(2025, 2, 13), dt.date(2025, 2, 20)
KINDS = {"date": lambda c: c, "text": lambda c: c.cast("string"), "timestamp": lambda c: F.timestamp_seconds(unix_seconds_of_date(c))}


@pytest.fixture
def time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda name: spark.conf.set("spark.sql.session.timeZone", name)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_dates_of_any_type_in_any_time_zone(spark, tmp_path, time_zone):
    nan = float("nan")
    incentives = {(DAY, 1): [0.5, 0.1, 0.0, nan], (DAY, 2): [0.2], (NEXT, 1): [0.3, 0.3, 0.3, None]}
    panel = spark.createDataFrame([(day, i, netuid, i, "h", 1.0, 1.0, x, 0.1, 0.0, 1.0, True) for (day, netuid), values in incentives.items()
                                   for i, x in enumerate(values)], MINER_PANEL)
    weeks = spark.createDataFrame([("a", 8, DAY), ("b", 1, DAY), ("c", 3, DAY), ("a", 2, NEXT)], "entity_id string, validator_count long, week date")
    lists = {("miners", DAY): [0.5 / 0.8, 0.1 / 0.8, 0.2 / 0.8], ("miners", NEXT): [1 / 3] * 3, ("validators", DAY): [8, 1, 3], ("validators", NEXT): [2]}
    for kind, change in KINDS.items():
        places = [str(tmp_path / f"{kind}-{name}") for name in ("panel", "weeks", "out")]
        panel.withColumn("date", change(F.col("date"))).write.parquet(places[0])
        weeks.withColumn("week", change(F.col("week"))).write.parquet(places[1])
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            time_zone(zone)
            found = rows_by(reports.saved_table_measures(spark, *places), "series", "date")
            assert {key: (round(row["gini"], 9), row["participants"], row["nakamoto_33"]) for key, row in found.items()} == {
                key: (round(gini(x), 9), len(x), nakamoto(x)) for key, x in lists.items()}
            budget = spark.read.parquet(places[2]).groupBy("date").agg(F.round(F.sum("normalized_emission"), 6)).collect()
            assert sorted(map(tuple, budget)) == [(DAY, 1296.0), (NEXT, 1296.0)]


def test_an_empty_panel_leaves_the_table_as_it_is(spark, small_dir, tmp_path):
    table = str(tmp_path / "panel")
    written = history.miner_snapshots_from_history(spark, small_dir, output=table).count()
    nothing = history.miner_snapshots_from_history(spark, small_dir, PanelParams(subnets=(-1,)), output=table)
    assert nothing.count() == 0 and spark.read.parquet(table).count() == written > 0
