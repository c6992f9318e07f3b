"""Reports that put the validator and miner concentration series side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.operators.concentration import GINI_EPSILON, concentration, positive
from stakelens.plans import panel_metrics, validators
from stakelens.plans.miners import PanelParams
from stakelens.sources.sinks import write_parquet
from stakelens.sources.tables import ENTITY_HISTORY, MINER_PANEL, read_saved


def _series(name: str, df: DataFrame, *cols: Column) -> DataFrame:
    return df.select(F.lit(name).alias("series"), *cols)


def series_mean(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.avg("gini").alias("mean_gini"), F.count(F.lit(1)).alias("periods")).select(
        F.lit(name).alias("series"), "mean_gini", "periods")


def mean_gini(spark: SparkSession, tables_dir: str, params: PanelParams | None = None) -> DataFrame:
    """Average Gini of the daily validator series (after the fill) and of the miner series."""
    v = series_mean("validators_daily", validators.daily_concentration(spark, tables_dir))
    m = series_mean("miners", panel_metrics.daily_incentive_gini(spark, tables_dir, params))
    return v.unionByName(m)


def trend(name: str, df: DataFrame) -> DataFrame:
    """OLS slope of gini on days since 1970-01-01 and the fitted value at the first date."""
    t = F.unix_date("date").cast("double")
    enough = F.count(F.lit(1)) >= 2
    agg = df.agg(F.count(F.lit(1)).alias("periods"),
                 F.when(enough, F.regr_slope("gini", t)).alias("slope_per_day"),
                 F.when(enough, F.regr_intercept("gini", t)).alias("_b0"),
                 F.min(t).alias("_t0"))
    return agg.select(F.lit(name).alias("series"), "periods", "slope_per_day",
                      (F.col("_b0") + F.col("slope_per_day") * F.col("_t0")).alias("intercept_first"))


def gini_trend(spark: SparkSession, tables_dir: str, params: PanelParams | None = None) -> DataFrame:
    """Is concentration rising or falling?  Linear trend of each Gini series."""
    v = trend("validators_daily", validators.daily_concentration(spark, tables_dir))
    m = trend("miners", panel_metrics.daily_incentive_gini(spark, tables_dir, params))
    return v.unionByName(m)


def correlation(name: str, df: DataFrame, count: str) -> DataFrame:
    """Sample Pearson correlation and OLS slope of gini on a participant count."""
    x = F.col(count).cast("double")
    ok = (F.count(F.lit(1)) >= 2) & (F.var_samp(x) > 0) & (F.var_samp("gini") > 0)
    agg = df.agg(F.count(F.lit(1)).alias("periods"), F.when(ok, F.corr("gini", x)).alias("pearson_r"),
                 F.when(ok, F.regr_slope("gini", x)).alias("slope"))
    return agg.select(F.lit(name).alias("series"), "periods", "pearson_r", "slope")


def gini_participation_correlation(spark: SparkSession, tables_dir: str,
                                   params: PanelParams | None = None) -> DataFrame:
    """Does concentration move with participation?  Per series correlation."""
    v = correlation("validators", validators.weekly_concentration(spark, tables_dir), "entity_count")
    m = correlation("miners", panel_metrics.daily_incentive_gini(spark, tables_dir, params), "miner_count")
    return v.unionByName(m)


def cross_network_concentration(spark: SparkSession, tables_dir: str,
                                params: PanelParams | None = None) -> DataFrame:
    """Validator and miner concentration on one daily timeline (full outer match)."""
    v = validators.daily_concentration(spark, tables_dir).select(
        "date", F.col("gini").alias("validator_gini"), F.col("entity_count").alias("validator_entities"),
        F.col("nakamoto_33").alias("validator_nakamoto_33"))
    m = panel_metrics.daily_incentive_gini(spark, tables_dir, params).select(
        "date", F.col("gini").alias("miner_gini"), "miner_count")
    return v.join(m, "date", "full_outer").select(
        "date", "validator_gini", "validator_entities", "validator_nakamoto_33", "miner_gini", "miner_count")


def saved_table_measures(spark: SparkSession, panel_table: str, history_table: str, normalized_output: str) -> DataFrame:
    """Concentration of miners and validators from tables saved earlier, without their raw data.

    The panel's ``date`` and the history's ``week`` may be dates, text or
    timestamps.  The panel's normalized emission is written to
    ``normalized_output`` (overwriting).
    """
    panel = read_saved(spark, panel_table, MINER_PANEL)
    write_parquet(panel_metrics.normalize_emission(panel), normalized_output)
    nakamoto = {"nakamoto_33": validators.NAKAMOTO_33}
    miners = concentration(panel.where(positive("incentive")), ["date"], "incentive", epsilon=GINI_EPSILON, nakamoto=nakamoto, as_shares=True)
    weeks = validators.concentration_of_history(read_saved(spark, history_table, ENTITY_HISTORY))
    return (_series("miners", miners, F.col("date"), F.col("gini"), F.col("n").alias("participants"), F.col("nakamoto_33"))
            .union(_series("validators", weeks, F.col("date"), F.col("gini"), F.col("entity_count"), F.col("nakamoto_33"))))
