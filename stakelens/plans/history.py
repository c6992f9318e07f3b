"""Miner panels and concentration from the typed metagraph and pool histories.

``metagraph_history`` holds one row per observation of a miner slot
(subnet, uid) at a block; ``pool_history`` one row per price point of a
subnet's pool.  Both arrive dirty: exact repeats, conflicting re-reports,
late rows, nulls and amounts as text.  These jobs resolve them with explicit
winner rules (never arrival order) and build daily priced panels and the
concentration series on top.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.functions.numeric import BLOCKS_PER_DAY, daily_emission, decimal_or_null, stake_value
from stakelens.functions.time import utc_date
from stakelens.operators.concentration import GINI_EPSILON, concentration, herfindahl, positive
from stakelens.operators.dedup import duplicate_keys, join_on_keys, latest_by
from stakelens.operators.periods import best_so_far
from stakelens.operators.segments import level_cuts
from stakelens.operators.temporal import assign_sample_window
from stakelens.plans.miners import PanelParams
from stakelens.session import checkpointed, ship_package
from stakelens.sources.sinks import write_parquet
from stakelens.sources.tables import METAGRAPH_HISTORY, MINER_PANEL, PANEL_COLUMNS, read_table

FALLBACK_PRICE = 1.0
NAKAMOTO_33 = 0.33
#: From this day on, panels count as collected after the event.
EVENT = dt.date(2025, 5, 15)

LATEST_COLUMNS = ["day", "netuid", "uid", "block_number", "hotkey", "coldkey", "stake", "emission",
                  "incentive", "trust", "active", "ingested_at"]


def read_metagraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metagraph_history")


def read_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pool_history")


# ------------------------------------------------------------ winner rules

def _observation_rank() -> list[Column]:
    """Highest block, then latest landing, then larger incentive, then larger stake text."""
    return [F.col("block_number"), F.col("ingested_at"), F.col("incentive"), F.col("stake")]


def slot_day_winners(mh: DataFrame) -> DataFrame:
    """Latest observation per (day, netuid, uid), all columns kept.

    Null blocks lose to any non-null block (nulls rank lowest).  Exact
    repeats are interchangeable, so they need no separate distinct.
    """
    return best_observation(mh.withColumn("day", utc_date(F.col("timestamp"))))


def best_observation(observed: DataFrame) -> DataFrame:
    """The winner per (day, netuid, uid) of rows that already have their ``day``."""
    return latest_by(observed, ["day", "netuid", "uid"], _observation_rank())


def latest_miner_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest observation of each miner slot on each UTC day."""
    mh = read_metagraph(spark, tables_dir).select("timestamp", *[c for c in LATEST_COLUMNS if c not in ("day", "timestamp")])
    return slot_day_winners(mh).select(*LATEST_COLUMNS)


def usable_prices(pool: DataFrame) -> DataFrame:
    """Pool rows with a decimal price, with ``day`` and ``price_value``."""
    return (pool.withColumn("price_value", decimal_or_null(F.col("price")))
            .where(F.col("price_value").isNotNull())
            .withColumn("day", utc_date(F.col("timestamp"))))


def last_points(pool: DataFrame) -> DataFrame:
    """Per (day, netuid): the latest usable point (``_last``) and the usable row count.

    Ties on the timestamp go to the latest landing, then the larger price.
    """
    last = F.max(F.struct("timestamp", "ingested_at", "price_value"))
    return usable_prices(pool).groupBy("day", "netuid").agg(last.alias("_last"), F.count(F.lit(1)).alias("observations"))


def daily_prices(pool: DataFrame) -> DataFrame:
    """Price of each subnet's latest usable point per day, with the usable row count."""
    return last_points(pool).select("day", "netuid", F.col("_last.price_value").alias("price"), "observations")


def last_price_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known pool price of each subnet on each UTC day."""
    return daily_prices(read_pool(spark, tables_dir))


# ------------------------------------------------------------------- panel

def complete_winners(winners: DataFrame) -> DataFrame:
    """Slot winners without a missing or malformed part, with ``_stake`` and ``_emission`` as numbers."""
    w = winners.withColumns({"_stake": decimal_or_null(F.col("stake")),
                             "_emission": decimal_or_null(F.col("emission"))})
    return w.where(F.col("_stake").isNotNull() & F.col("_emission").isNotNull()
                   & F.col("incentive").isNotNull() & F.col("consensus").isNotNull()
                   & F.col("hotkey").isNotNull())


def priced_panel(winners: DataFrame, prices: DataFrame, day: str = "day") -> DataFrame:
    """Coerce and price slot winners into the miner panel schema.

    A winner is dropped when stake, emission, incentive or consensus is null
    or not a decimal number, or its hotkey is null; null trust becomes 0.
    Subnet-days without a price use 1.0.
    """
    priced = join_on_keys(complete_winners(winners), prices.select(day, "netuid", F.col("price").alias("_price")), [day, "netuid"],
                          "left")
    price = F.coalesce(F.col("_price"), F.lit(FALLBACK_PRICE))
    return priced.select(
        F.col(day).alias("date"), F.col("block_number").alias("block"), "netuid", "uid", "hotkey",
        stake_value(F.col("_stake"), price).alias("stake_tao_value"),
        daily_emission(F.col("_emission"), price).alias("emission_daily_tao"),
        "incentive", "consensus", F.coalesce(F.col("trust"), F.lit(0.0)).alias("trust"),
        price.alias("alpha_price"), "active").select(*PANEL_COLUMNS)


#: What the panel needs of an observation; the scan reads and the shuffle carries nothing else.
PANEL_INPUTS = ["timestamp", "netuid", "uid", "block_number", "ingested_at", "hotkey", "stake", "emission",
                "incentive", "consensus", "trust", "active"]


def build_daily_panel(mh: DataFrame, pool: DataFrame) -> DataFrame:
    return priced_panel(slot_day_winners(mh.select(*PANEL_INPUTS)), daily_prices(pool))


def daily_miner_panel(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Priced, deduplicated panel for every UTC day and every subnet.

    With ``output``, the panel is written there partitioned by date
    (overwriting) and the written table is returned.
    """
    panel = build_daily_panel(read_metagraph(spark, tables_dir), read_pool(spark, tables_dir))
    if output is None:
        return panel
    write_daily_panel(panel, output)
    return spark.read.schema(MINER_PANEL).parquet(output).select(*PANEL_COLUMNS)


def write_daily_panel(panel: DataFrame, path: str) -> None:
    """Write the daily panel partitioned by date, overwriting."""
    panel.write.mode("overwrite").partitionBy("date").parquet(path)


def sample_window_rows(spark: SparkSession, tables_dir: str, params: PanelParams | None = None) -> DataFrame:
    """Every observation inside a 24-hour sample window, tagged with its sample date."""
    params = params or PanelParams()
    mh = read_metagraph(spark, tables_dir)
    tagged = assign_sample_window(mh, "timestamp", params.start, params.end, params.step_days, 86_400)
    return tagged.select("sample_date", *METAGRAPH_HISTORY.fieldNames())


def build_panel_from_history(mh: DataFrame, pool: DataFrame, params: PanelParams) -> DataFrame:
    """Weekly sample panel from the typed histories by 24-hour sample windows."""
    mh = mh.where(params.subnet_filter()).select(*PANEL_INPUTS)
    obs = assign_sample_window(mh, "timestamp", params.start, params.end, params.step_days, 86_400, "day")
    pts = assign_sample_window(pool.where(params.subnet_filter()), "timestamp", params.start, params.end,
                               params.step_days, 86_400, "_window")
    prices = (pts.withColumn("price_value", decimal_or_null(F.col("price")))
              .where(F.col("price_value").isNotNull())
              .groupBy(F.col("_window").alias("day"), "netuid")
              .agg(F.max(F.struct("timestamp", "ingested_at", "price_value")).alias("_last"))
              .select("day", "netuid", F.col("_last.price_value").alias("price")))
    winners = latest_by(obs, ["day", "netuid", "uid"], _observation_rank())
    return priced_panel(winners, prices)


def miner_snapshots_from_history(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                                 output: str | None = None) -> DataFrame:
    """The weekly priced miner panel built from the typed histories.

    With ``output``, the panel is written there (overwriting) and the written
    table is returned.  An empty panel is not written and leaves ``output`` as it is.
    """
    panel = build_panel_from_history(read_metagraph(spark, tables_dir), read_pool(spark, tables_dir),
                                     params or PanelParams())
    if output is None:
        return panel
    if not write_parquet(panel, output, skip_empty=True):
        return panel.limit(0)
    return spark.read.schema(MINER_PANEL).parquet(output)


# ------------------------------------------------------------- clean table

def clean_metagraph(mh: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): one row per (netuid, uid, block_number).

    Rows without a block are quarantined.  Among differing rows of one key
    the latest landing wins, then the larger incentive, then the larger
    stake text; exact repeats collapse.
    """
    quarantined = mh.where(F.col("block_number").isNull())
    rank = [F.col("ingested_at"), F.col("incentive"), F.col("stake")]
    clean = latest_by(mh.where(F.col("block_number").isNotNull()), ["netuid", "uid", "block_number"], rank)
    return clean.select(*METAGRAPH_HISTORY.fieldNames()), quarantined


def metagraph_clean(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The miner history deduplicated to one row per slot and block.

    With ``output``, the clean table is written to ``output/metagraph_clean``
    and the rows without a block to ``output/metagraph_quarantine``
    (both overwriting); the written clean table is returned.
    """
    clean, quarantined = clean_metagraph(read_metagraph(spark, tables_dir))
    if output is None:
        return clean
    base = output.rstrip("/")
    write_parquet(quarantined, f"{base}/metagraph_quarantine")
    write_parquet(clean, f"{base}/metagraph_clean")
    return spark.read.schema(METAGRAPH_HISTORY).parquet(f"{base}/metagraph_clean")


def metagraph_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot-block keys seen more than once: re-deliveries versus conflicting re-reports."""
    mh = read_metagraph(spark, tables_dir).where(F.col("block_number").isNotNull())
    d = duplicate_keys(mh, ["netuid", "uid", "block_number"])
    return d.select("netuid", "uid", "block_number", "rows", "versions",
                    (F.col("versions") > 1).alias("conflicting"))


def slot_hotkey_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hotkeys, hand-overs and first/last sighting per miner slot.

    Rows follow each other by block, then time.  Changes are counted in two
    levels so no slot's whole history is ordered on one task: within a range of
    blocks (about a day) a window compares each hotkey with the previous one and
    keeps the range's first and last hotkey; across ranges the last hotkey of
    one is compared with the first of the next.
    """
    mh = read_metagraph(spark, tables_dir)
    seen = mh.groupBy("netuid", "uid").agg(F.count_distinct("hotkey").alias("hotkeys"),
                                           F.min("timestamp").alias("first_seen"),
                                           F.max("timestamp").alias("last_seen"))
    keyed = (mh.where(F.col("hotkey").isNotNull() & F.col("block_number").isNotNull())
             .select("netuid", "uid", "block_number", "timestamp", "hotkey",
                     F.floor(F.col("block_number") / BLOCKS_PER_DAY).alias("_range")))
    in_range = Window.partitionBy("netuid", "uid", "_range").orderBy("block_number", "timestamp", "hotkey")
    whole = in_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per_row = keyed.select(
        "netuid", "uid", "_range",
        F.when(F.lag("hotkey").over(in_range) != F.col("hotkey"), 1).otherwise(0).alias("_chg"),
        F.first("hotkey").over(whole).alias("_first"), F.last("hotkey").over(whole).alias("_last"))
    ranges = per_row.groupBy("netuid", "uid", "_range").agg(
        F.sum("_chg").alias("_inside"), F.first("_first").alias("_first"), F.first("_last").alias("_last"))
    slot = Window.partitionBy("netuid", "uid").orderBy("_range")
    across = ranges.select("netuid", "uid", "_inside",
                         F.when(F.lag("_last").over(slot) != F.col("_first"), 1).otherwise(0).alias("_edge"))
    changes = across.groupBy("netuid", "uid").agg((F.sum("_inside") + F.sum("_edge")).alias("changes"))
    out = seen.join(changes, ["netuid", "uid"], "left")
    return out.select("netuid", "uid", "hotkeys", F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
                      "first_seen", "last_seen")


# ----------------------------------------------------------- concentration

def daily_incentives(mh: DataFrame) -> DataFrame:
    """Incentive of every miner that the daily panel keeps: ``date, netuid, incentive``; prices play no part."""
    return complete_winners(slot_day_winners(mh.select(*PANEL_INPUTS))).select(F.col("day").alias("date"), "netuid", "incentive")


def subnet_concentration(panel: DataFrame) -> DataFrame:
    paying = panel.where(positive("incentive"))
    c = concentration(paying, ["date", "netuid"], "incentive", epsilon=GINI_EPSILON,
                      nakamoto={"nakamoto_33": NAKAMOTO_33}, as_shares=True)
    return c.select("date", "netuid", "gini", "nakamoto_33", F.col("n").alias("miner_count"))


def subnet_concentration_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and subnet: Gini and 33% Nakamoto of incentive shares, paying miners."""
    return subnet_concentration(checkpointed(daily_incentives(read_metagraph(spark, tables_dir))))


def revisions(mh: DataFrame, waits: Sequence[int]) -> DataFrame:
    """Incentive concentration of each day and subnet as known some days after it, beside the final figures.

    An observation counts from the first wait (in days) by whose end it had
    landed.  Each slot's best observation so far is carried from wait to wait,
    so the history is read once.
    """
    late = F.ceil(F.greatest((F.unix_micros("ingested_at") + 1) / F.lit(86_400_000_000) - F.unix_date("day") - 1, F.lit(0)))
    since = F.size(F.filter(F.array(*map(F.lit, waits)), lambda wait: wait < late))  # the last index stands for all rows
    seen = mh.select(*PANEL_INPUTS).withColumn("day", utc_date(F.col("timestamp"))).withColumn("_from", since)
    known = best_so_far(seen, ["day", "netuid", "uid"], "_from", _observation_rank(), len(waits) + 1)
    paying = complete_winners(known).where(positive("incentive"))
    stages = checkpointed(paying.select(F.col("day").alias("date"), "netuid", "incentive", F.explode(F.sequence("first", "last")).alias("stage")))
    found = checkpointed(concentration(stages, ["date", "netuid", "stage"], "incentive", epsilon=GINI_EPSILON, as_shares=True)
                         .select("date", "netuid", "stage", "gini", F.col("n").alias("miner_count")))
    final = found.where(F.col("stage") == len(waits)).select("date", "netuid", F.col("gini").alias("final_gini"), F.col("miner_count").alias("final_miner_count"))
    rows = final.select("*", F.posexplode(F.array(*map(F.lit, waits))).alias("stage", "wait_days"))
    return rows.join(found, ["date", "netuid", "stage"], "left").select(
        "date", "netuid", "wait_days", "gini", F.coalesce("miner_count", F.lit(0)).alias("miner_count"), "final_gini", "final_miner_count")


def concentration_revisions(spark: SparkSession, tables_dir: str, waits: Sequence[int] = (0, 1, 3, 7, 14)) -> DataFrame:
    """How each day's incentive concentration changes as late rows land, to tell when it is safe to publish."""
    return revisions(read_metagraph(spark, tables_dir), waits)


def herfindahl_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and subnet: Herfindahl-Hirschman index of incentive shares over paying miners.

    ``effective_miners`` is the number of equal miners with the same index.
    """
    winners = slot_day_winners(read_metagraph(spark, tables_dir).select(*PANEL_INPUTS))
    paying = complete_winners(winners).where(positive("incentive")).withColumnRenamed("day", "date")
    return herfindahl(paying, ["date", "netuid"], "incentive").select(
        "date", "netuid", "hhi", F.col("effective").alias("effective_miners"), F.col("n").alias("miner_count"))


def compare_around(concentration_rows: DataFrame, event: dt.date) -> DataFrame:
    """Mean Gini and miner count of each subnet before ``event`` and from it on, with Welch's t of the Gini.

    The means of a side without days are null; ``t_value`` needs two days on each
    side and some variation.
    """
    after = F.col("date") >= F.lit(event)
    sides = {"before": ~after, "after": after}
    sums = [measure.alias(f"{name}_{side}") for side, here in sides.items() for name, measure in {
        "days": F.count_if(here), "gini": F.avg(F.when(here, F.col("gini"))),
        "_variance": F.var_samp(F.when(here, F.col("gini"))), "miners": F.avg(F.when(here, F.col("miner_count")))}.items()]
    change = F.col("gini_after") - F.col("gini_before")
    error = F.sqrt(F.col("_variance_before") / F.col("days_before") + F.col("_variance_after") / F.col("days_after"))
    enough = (F.col("days_before") > 1) & (F.col("days_after") > 1)
    return concentration_rows.groupBy("netuid").agg(*sums).select(
        "netuid", "days_before", "days_after", "gini_before", "gini_after", change.alias("gini_change"),
        F.when(enough, F.try_divide(change, error)).alias("t_value"), "miners_before", "miners_after")


def event_comparison(spark: SparkSession, tables_dir: str, event: dt.date = EVENT) -> DataFrame:
    """How each subnet's incentive concentration and participation changed around an event date."""
    return compare_around(subnet_concentration_daily(spark, tables_dir), event)


def find_levels(concentration_rows: DataFrame) -> DataFrame:
    """Cut each subnet's Gini series into stretches of one level; see ``level_cuts``.

    A series has one value a day, so it fits one task whatever the network's size.
    """
    ship_package(concentration_rows.sparkSession)

    def stretches(series):
        series = series.sort_values("date")
        values = series["gini"].round(9).to_numpy()
        begin = level_cuts(values)
        end = [*begin[1:], len(values)]
        means = pd.Series([values[low:high].mean() for low, high in zip(begin, end)])
        return pd.DataFrame({"netuid": series["netuid"].iloc[0], "segment": range(1, len(begin) + 1), "first_date": series["date"].iloc[begin].to_numpy(),
                             "last_date": series["date"].iloc[[high - 1 for high in end]].to_numpy(),
                             "days": [high - low for low, high in zip(begin, end)], "mean_gini": means, "change": means.diff()})

    found = concentration_rows.select("netuid", "date", "gini").groupBy("netuid").applyInPandas(
        stretches, "netuid long, segment int, first_date date, last_date date, days long, mean_gini double, change double")
    return found.withColumn("change", F.nanvl("change", F.lit(None).cast("double")))


def concentration_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a subnet's incentive concentration moved to a new level."""
    return find_levels(subnet_concentration_daily(spark, tables_dir))


def stake_concentration_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, subnets pooled: Gini and 33% Nakamoto of priced stake, holders, total."""
    panel = checkpointed(daily_miner_panel(spark, tables_dir).select("date", "stake_tao_value")).where(positive("stake_tao_value"))
    c = concentration(panel, ["date"], "stake_tao_value", epsilon=GINI_EPSILON,
                      nakamoto={"nakamoto_33": NAKAMOTO_33})
    return c.select("date", "gini", "nakamoto_33", F.col("n").alias("holders"),
                    F.col("total").alias("total_stake"))


def owner_incentive_gini(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily Gini of incentive shares after rolling slots up to their owner wallet."""
    latest = checkpointed(latest_miner_per_day(spark, tables_dir).select("day", "coldkey", "incentive"))
    paying = latest.where(positive("incentive") & F.col("coldkey").isNotNull())
    owners = paying.groupBy("day", "coldkey").agg(F.sum("incentive").alias("owner_incentive"))
    c = concentration(owners, ["day"], "owner_incentive", epsilon=GINI_EPSILON, as_shares=True)
    return c.select("day", "gini", F.col("n").alias("owner_count"), F.col("top").alias("top_owner_share"))


def subnet_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per observed subnet: registered name and symbol, mean daily Gini."""
    conc = subnet_concentration_daily(spark, tables_dir)
    per = conc.groupBy("netuid").agg(
        F.count(F.lit(1)).alias("days"), F.avg("gini").alias("mean_gini"),
        F.max("nakamoto_33").alias("max_nakamoto_33"),
        F.max_by("miner_count", "date").alias("last_miner_count"))
    subnets = read_table(spark, tables_dir, "subnets").select("netuid", "name", "symbol")
    return per.join(subnets, "netuid", "left").select(
        "netuid", "name", "symbol", "days", "mean_gini", "max_nakamoto_33", "last_miner_count")


# -------------------------------------------------------------- approximate

def approx_distinct_hotkeys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct hotkeys (HyperLogLog++) and exact rows per day and subnet."""
    mh = read_metagraph(spark, tables_dir)
    return (mh.groupBy(utc_date(F.col("timestamp")).alias("day"), "netuid")
            .agg(F.approx_count_distinct("hotkey", rsd).alias("hotkeys"), F.count(F.lit(1)).alias("rows")))


def approx_stake_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of priced stake per day (mergeable sketches)."""
    panel = daily_miner_panel(spark, tables_dir)
    v = F.col("stake_tao_value")
    ok = panel.where(v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return ok.groupBy("date").agg(q.alias("_q"), F.count(F.lit(1)).alias("holders")).select(
        "date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "holders")


def approx_heavy_owners(spark: SparkSession, tables_dir: str, phi: float = 0.01) -> DataFrame:
    """Owner wallets holding more than ``phi`` of all observations with an owner.

    Counts are exact (a partially combined group-by), which meets any
    approximation bound; the total is a scalar subquery.
    """
    mh = read_metagraph(spark, tables_dir).where(F.col("coldkey").isNotNull()).select("coldkey")
    total = mh.agg(F.count(F.lit(1))).scalar()
    counts = mh.groupBy("coldkey").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") > F.lit(phi) * total).select(
        "coldkey", "rows_estimate", (F.col("rows_estimate") / total).alias("share_estimate"))
