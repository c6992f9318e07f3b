"""Miner slots over time: who held them, and what their rewards follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.functions.numeric import BLOCKS_PER_DAY
from stakelens.operators.concentration import positive
from stakelens.plans import history as H
from stakelens.sources.sinks import write_parquet

SLOT = ["netuid", "uid"]


def _runs(rows: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the number of each row's run of equal ``value`` among rows with the same ``keys``."""
    ordered = Window.partitionBy(*keys).orderBy(order)
    started = rows.withColumn("_starts", F.when(F.lag(value).over(ordered) == F.col(value), 0).otherwise(1))
    return started.withColumn(name, F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).cast("long")).drop("_starts")


def tenures(observations: DataFrame, blocks: int = BLOCKS_PER_DAY) -> DataFrame:
    """Uninterrupted holdings of slots by one hotkey, from rows unique by slot and block.

    Runs are found in ranges of ``blocks`` first, so that no slot's history is
    ordered in one task; then those that meet at a border are joined.  Rows
    without a hotkey neither end nor extend a holding.
    """
    incentive = F.nanvl(F.col("incentive"), F.lit(None).cast("double"))
    rows = observations.where("hotkey is not null").select(
        *SLOT, "block_number", "hotkey", incentive.alias("_incentive"), F.floor(F.col("block_number") / blocks).alias("_range"))
    pieces = _runs(rows, [*SLOT, "_range"], "block_number", "hotkey", "_piece").groupBy(*SLOT, "_range", "_piece").agg(
        F.first("hotkey").alias("hotkey"), F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block"),
        F.count("*").alias("observations"), F.sum("_incentive").alias("_sum"), F.count("_incentive").alias("_count"))
    whole = _runs(pieces, SLOT, "first_block", "hotkey", "tenure").groupBy(*SLOT, "tenure").agg(
        F.first("hotkey").alias("hotkey"), F.min("first_block").alias("first_block"), F.max("last_block").alias("last_block"),
        F.sum("observations").alias("observations"), F.try_divide(F.sum("_sum"), F.sum("_count")).alias("mean_incentive"))
    following = F.lead("first_block").over(Window.partitionBy(*SLOT).orderBy("tenure"))
    return whole.select(*SLOT, "tenure", "hotkey", "first_block", "last_block", following.alias("next_block"), "observations", "mean_incentive")


def slot_tenures(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Who held each miner slot and when.

    With ``output``, the holdings are written there (overwriting) and read back.
    """
    found = tenures(H.clean_metagraph(H.read_metagraph(spark, tables_dir))[0])
    if output is None:
        return found
    write_parquet(found, output)
    return spark.read.schema(found.schema).parquet(output)


def rank_correlation(rows: DataFrame, keys: list[str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Spearman correlations per group, one for each named pair of columns, with the group's row count ``n``.

    Equal values share the mean of their places.  A correlation is null where a
    side has one value only.  Each group is ordered in one task; use it for
    groups of bounded size.
    """
    columns = sorted({name for pair in pairs.values() for name in pair})
    ranks = {}
    for name in columns:
        ordered, equal = Window.partitionBy(*keys).orderBy(name), Window.partitionBy(*keys, name)
        ranks[f"_{name}"] = F.rank().over(ordered) + (F.count("*").over(equal) - 1) / 2
    ranked = rows.withColumns(ranks)
    n = F.count("*")

    def spread(one: str, other: str) -> Column:
        """Covariance of two rank columns times the square of the row count."""
        return n * F.sum(F.col(f"_{one}") * F.col(f"_{other}")) - F.sum(f"_{one}") * F.sum(f"_{other}")

    rho = {name: F.try_divide(spread(one, other), F.sqrt(spread(one, one) * spread(other, other))) for name, (one, other) in pairs.items()}
    return ranked.groupBy(*keys).agg(n.alias("n"), *[(F.round(value, 9) + F.lit(0.0)).alias(name) for name, value in rho.items()])


def reward_driver_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do miners' rewards follow their contribution (incentive) or their capital (stake)?

    By day and subnet, whose miners number a few hundred at most.
    """
    winners = H.slot_day_winners(H.read_metagraph(spark, tables_dir).select(*H.PANEL_INPUTS))
    miners = H.complete_winners(winners).where(positive("incentive")).select(F.col("day").alias("date"), "netuid", "_emission", "_stake", "incentive")
    found = rank_correlation(miners, ["date", "netuid"], {"emission_incentive_rho": ("_emission", "incentive"), "emission_stake_rho": ("_emission", "_stake")})
    return found.select("date", "netuid", F.col("n").alias("miner_count"), "emission_incentive_rho", "emission_stake_rho")
