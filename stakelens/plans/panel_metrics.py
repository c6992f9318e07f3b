"""Measures on the weekly miner panel: normalization, shares and Gini series.

All inputs are miner panels (``stakelens.sources.tables.MINER_PANEL``).
Paying miners are rows with ``incentive > 0``; null and NaN incentives are
not paying.  Unless stated otherwise, subnets on one date are pooled.

The jobs build the panel from saved API pages; given ``panel_table``, they
measure the panel saved there instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.operators.concentration import (
    GINI_EPSILON,
    concentration,
    concentration_from_runs,
    positive,
    share_of_total,
    value_runs,
)
from stakelens.functions.numeric import allocate_budget
from stakelens.plans.miners import PanelParams, miner_snapshots
from stakelens.session import checkpointed
from stakelens.sources.tables import MINER_PANEL, PANEL_COLUMNS, read_saved

# Daily emission budget reallocated by incentive share (about 18% of the
# network's 7200 coins a day) and the network-wide daily maximum.
EMISSION_BUDGET = 1296.0
NETWORK_MAX = 7200.0
LOW_TRUST = 0.05


def _skip_nan(col: str):
    return F.nanvl(F.col(col), F.lit(None).cast("double"))


def normalize_emission(panel: DataFrame, budget: float = EMISSION_BUDGET,
                       keys: Sequence[str] = ("date",)) -> DataFrame:
    """Reallocate ``budget`` per date to paying miners by incentive share."""
    paying = panel.where(positive("incentive"))
    out = share_of_total(paying, list(keys), "incentive", share="network_share", total="total_daily_incentive")
    return out.select(*PANEL_COLUMNS, "total_daily_incentive", "network_share",
                      allocate_budget(F.col("network_share"), budget).alias("normalized_emission"))


def incentive_gini(panel: DataFrame, keys: Sequence[str] = ("date",), extra_filter=None) -> DataFrame:
    """Gini of paying miners' incentive shares per group, with the miner count."""
    keys = list(keys)
    paying = panel.where(positive("incentive"))
    if extra_filter is not None:
        paying = paying.where(extra_filter)
    g = concentration(paying, keys, "incentive", epsilon=GINI_EPSILON, as_shares=True)
    return g.select(*keys, "gini", F.col("n").alias("miner_count"))


def _panel(spark: SparkSession, tables_dir: str, params: PanelParams | None, panel_table: str | None) -> DataFrame:
    """The saved miner panel, or a new one, checkpointed: every measure below reads it several times."""
    if panel_table is not None:
        return read_saved(spark, panel_table, MINER_PANEL)
    return checkpointed(miner_snapshots(spark, tables_dir, params))


def normalized_emission(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                        budget: float = EMISSION_BUDGET, output: str | None = None,
                        panel_table: str | None = None) -> DataFrame:
    """Panel rows of paying miners with their share of the daily budget.

    With ``output``, the rows are written there as Parquet (overwriting) and
    the written table is returned.
    """
    out = normalize_emission(_panel(spark, tables_dir, params, panel_table), budget)
    if output is None:
        return out
    from stakelens.sources.sinks import write_parquet

    write_parquet(out, output)
    return spark.read.parquet(output)


def reconcile(panel: DataFrame, normalized: DataFrame) -> DataFrame:
    """Mean daily raw emission total against mean daily normalized total (one row)."""
    raw = (panel.groupBy("date").agg(F.coalesce(F.sum(_skip_nan("emission_daily_tao")), F.lit(0.0)).alias("t"))
           .agg(F.avg("t")).scalar())
    norm = normalized.groupBy("date").agg(F.sum("normalized_emission").alias("t")).agg(F.avg("t")).scalar()
    return panel.sparkSession.range(1).select(raw.alias("raw_daily_mean"), norm.alias("normalized_daily_mean"))


def emission_reconciliation(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                            panel_table: str | None = None) -> DataFrame:
    """Mean daily raw emission (all rows) against mean daily normalized emission."""
    panel = _panel(spark, tables_dir, params, panel_table)
    return reconcile(panel, normalize_emission(panel))


def daily_incentive_gini(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                         panel_table: str | None = None) -> DataFrame:
    """Gini of incentive shares and paying miner count per sample date."""
    return incentive_gini(_panel(spark, tables_dir, params, panel_table))


def subnet_daily_gini(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                      panel_table: str | None = None) -> DataFrame:
    """Gini of incentive shares and paying miner count per sample date and subnet."""
    return incentive_gini(_panel(spark, tables_dir, params, panel_table), keys=("date", "netuid"))


def low_trust_miner_gini(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                         max_trust: float = LOW_TRUST,
                         panel_table: str | None = None) -> DataFrame:
    """Daily incentive Gini over miners with trust below ``max_trust`` only."""
    return incentive_gini(_panel(spark, tables_dir, params, panel_table), extra_filter=F.col("trust") < F.lit(max_trust))


def emission_gini_daily(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                        panel_table: str | None = None) -> DataFrame:
    """Gini of raw daily emission values (not shares) per sample date."""
    panel = _panel(spark, tables_dir, params, panel_table).where(positive("emission_daily_tao"))
    g = concentration(panel, ["date"], "emission_daily_tao")
    return g.select("date", "gini", F.col("n").alias("miner_count"))


def incentive_share(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                    panel_table: str | None = None) -> DataFrame:
    """Each paying miner's share of its date's total incentive."""
    paying = _panel(spark, tables_dir, params, panel_table).where(positive("incentive"))
    return share_of_total(paying, ["date"], "incentive").select("date", "netuid", "uid", "incentive", "share")


def cap_check(normalized: DataFrame, cap: float = NETWORK_MAX) -> DataFrame:
    total = F.sum("normalized_emission")
    return normalized.groupBy("date").agg(total.alias("normalized_total")).select(
        "date", "normalized_total", F.lit(cap).alias("network_max"),
        (F.col("normalized_total") <= F.lit(cap)).alias("under_cap"))


def emission_vs_cap(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                    panel_table: str | None = None) -> DataFrame:
    """Daily normalized emission total beside the network's daily maximum."""
    return cap_check(normalized_emission(spark, tables_dir, params, panel_table=panel_table))


def budget_check(normalized: DataFrame, budget: float = EMISSION_BUDGET, rel_tol: float = 1e-6) -> DataFrame:
    total = F.sum("normalized_emission")
    dev = F.col("normalized_total") - F.lit(budget)
    return normalized.groupBy("date").agg(total.alias("normalized_total")).select(
        "date", "normalized_total", dev.alias("deviation"),
        (F.abs(dev) <= F.lit(rel_tol * budget)).alias("ok"))


def emission_budget_check(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                          panel_table: str | None = None) -> DataFrame:
    """Per date: does the normalized emission sum to the budget?"""
    return budget_check(normalized_emission(spark, tables_dir, params, panel_table=panel_table))


def assert_budget(check: DataFrame) -> None:
    """Raise when any date's normalized emission misses the budget."""
    bad = check.where(~F.col("ok")).select("date").limit(5).collect()
    if bad:
        raise ValueError(f"normalized emission misses the budget on {[r[0] for r in bad]}")


def panel_totals(panel: DataFrame) -> DataFrame:
    paying = positive("incentive")
    return panel.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(paying, F.lit(1))).alias("paying_miners"),
        F.coalesce(F.sum(F.when(paying, F.col("incentive"))), F.lit(0.0)).alias("total_incentive"),
        F.coalesce(F.sum(_skip_nan("emission_daily_tao")), F.lit(0.0)).alias("raw_emission_total"),
        F.coalesce(F.sum(_skip_nan("stake_tao_value")), F.lit(0.0)).alias("total_stake"))


def daily_panel_totals(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                       panel_table: str | None = None) -> DataFrame:
    """Per sample date: rows, paying miners, incentive, raw emission and stake totals."""
    return panel_totals(_panel(spark, tables_dir, params, panel_table))


# Poisson(1) cumulative probabilities P(K <= k), k = 0..9, used to turn a
# uniform hash into a resampling weight.
_POISSON1_CDF = (0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
                 0.9963401531726563, 0.9994058151824183, 0.9999167588507119, 0.9999897508033253,
                 0.9999988747974020, 0.9999998885745217)


def bootstrap_gini(panel: DataFrame, replicates: int = 200, seed: int = 0, level: float = 0.95,
                   keys: Sequence[str] = ("date",)) -> DataFrame:
    """Per group: incentive Gini with a percentile bootstrap interval.

    Uses the Poisson bootstrap: in replicate ``r`` every paying miner counts
    ``K ~ Poisson(1)`` times, drawn from a hash of (seed, replicate, row),
    which resamples each group with replacement without gathering it.  The
    replicate Ginis come from weighted value runs, so the work is rows times
    replicates spread over all tasks.  The interval is the central ``level``
    quantile range of the replicate Ginis.
    """
    keys = list(keys)
    paying = panel.where(positive("incentive"))
    point = incentive_gini(panel, keys)
    reps = paying.select(*keys, "netuid", "uid", "incentive",
                         F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    u = (F.abs(F.xxhash64(F.lit(seed), "replicate", *keys, "netuid", "uid")) % F.lit(1 << 52)) \
        / F.lit(float(1 << 52))
    k = F.lit(len(_POISSON1_CDF))
    for i in reversed(range(len(_POISSON1_CDF))):
        k = F.when(u < F.lit(_POISSON1_CDF[i]), F.lit(i)).otherwise(k)
    reps = reps.withColumn("_w", k)
    rkeys = keys + ["replicate"]
    drawn = reps.where(F.col("_w") > 0)
    # Weighted runs count each drawn miner as often as it was drawn, so the
    # replicate's total, ranks and shares all follow from them.
    runs = value_runs(drawn, rkeys, "incentive", weight="_w")
    g = concentration_from_runs(runs, rkeys, epsilon=GINI_EPSILON, as_shares=True)
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    ci = g.groupBy(*keys).agg(F.percentile(F.col("gini"), lo).alias("gini_lower"),
                              F.percentile(F.col("gini"), hi).alias("gini_upper"),
                              F.count(F.lit(1)).alias("replicates"))
    return point.join(ci, keys, "left").select(*keys, "gini", "gini_lower", "gini_upper", "miner_count",
                                               "replicates")


def gini_bootstrap_interval(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                            replicates: int = 200, seed: int = 0,
                            panel_table: str | None = None) -> DataFrame:
    """95% bootstrap interval of each sample date's incentive Gini."""
    return bootstrap_gini(_panel(spark, tables_dir, params, panel_table), replicates, seed)
