"""Distinct miner hotkeys per week and month from stored daily summaries.

A summary holds a sketch of one subnet's hotkeys on one day.  Sketches merge,
so any longer period, and the whole network, follows from them without reading
the history again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.time import utc_date
from stakelens.plans import history as H
from stakelens.session import scratch_path

#: Sketches have 2 to this power registers: a standard error of about 0.8 percent, in 16 kB at most.
PRECISION = 14
#: Weeks begin on this day and every seven days before and after it.
WEEK_START = dt.date(2025, 2, 13)


def hotkey_summaries(mh: DataFrame) -> DataFrame:
    """One mergeable sketch of hotkeys per day and subnet: ``day, netuid, sketch``."""
    return mh.where("hotkey is not null").groupBy(utc_date(F.col("timestamp")).alias("day"), "netuid").agg(
        F.hll_sketch_agg("hotkey", PRECISION).alias("sketch"))


def store_summaries(mh: DataFrame, table: str, day: dt.date | None = None) -> None:
    """Write the summaries of one day, or of all days, replacing those of the same days.

    For one day only its rows are read.  Run it again for a day that got late rows.
    """
    if day is not None:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        mh = mh.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + dt.timedelta(days=1))))
    (hotkey_summaries(mh).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema("netuid long, sketch binary, day date").parquet(table)


def week_of(day: Column, first: dt.date = WEEK_START) -> Column:
    """The first date of a day's week."""
    return F.date_sub(day, F.pmod(F.date_diff(day, F.lit(first)), F.lit(7)))


def roll_up(summaries: DataFrame) -> DataFrame:
    """Distinct hotkeys per subnet and for the whole network, by week and month."""
    periods = F.array(F.struct(F.lit("week").alias("period"), week_of(F.col("day")).alias("period_start")),
                      F.struct(F.lit("month").alias("period"), F.trunc("day", "month").alias("period_start")))
    subnets = summaries.select("netuid", "sketch", F.inline(periods)).groupBy("period", "period_start", "netuid").agg(
        F.hll_union_agg("sketch").alias("sketch"), F.count("*").alias("days"))
    network = subnets.groupBy("period", "period_start").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("network_hotkeys"))
    return subnets.join(network, ["period", "period_start"]).select(
        "period", "period_start", "netuid", F.hll_sketch_estimate("sketch").alias("hotkeys"), "network_hotkeys", "days")


def hotkey_rollup(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Distinct hotkeys per week and month, within a few percent.

    With ``summaries``, a table kept by ``store_summaries``, only that is read;
    otherwise all days are summarized into the session's shared folder first.
    """
    if summaries is None:
        summaries = scratch_path(spark, "hotkey-summaries")
        store_summaries(H.read_metagraph(spark, tables_dir).select("timestamp", "netuid", "hotkey"), summaries)
    return roll_up(read_summaries(spark, summaries))
