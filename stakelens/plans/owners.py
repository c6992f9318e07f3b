"""Owner wallets of the miner network: likely operators, and holdings over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.numeric import decimal_or_null, stake_value
from stakelens.functions.time import utc_date
from stakelens.operators.connected import connected_members
from stakelens.operators.dedup import join_on_keys
from stakelens.operators.periods import best_so_far
from stakelens.operators.temporal import as_of
from stakelens.plans import history as H
from stakelens.plans.miners import PanelParams
from stakelens.sources.sinks import write_parquet


def server() -> Column:
    """Where a miner runs: its subnet and address; null without an address."""
    return F.when(F.col("axon.ip") != "", F.struct("netuid", "axon.ip"))


def cluster_owners(mh: DataFrame) -> DataFrame:
    """Wallets that mine in one subnet from one server, at any time, belong to one operator.

    Returns every wallet with its ``operator``, the smallest wallet of its set,
    and the number of ``wallets`` in it.
    """
    found = connected_members(mh.select(F.col("coldkey").alias("member"), server().alias("group")))
    sizes = found.groupBy("lowest").agg(F.count("*").alias("wallets"))
    return found.join(sizes, "lowest").select(F.col("member").alias("coldkey"), F.col("lowest").alias("operator"), "wallets")


def operator_clusters(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Likely operator of every owner wallet, so that one with many wallets isn't counted as many owners.

    With ``output``, the table is written there (overwriting) and read back.
    """
    clusters = cluster_owners(H.read_metagraph(spark, tables_dir).select("netuid", "coldkey", "axon"))
    if output is None:
        return clusters
    write_parquet(clusters, output)
    return spark.read.schema(clusters.schema).parquet(output)


def holdings(mh: DataFrame, prices: DataFrame, params: PanelParams) -> DataFrame:
    """Slots and priced stake of every owner on each sample date: ``date, coldkey, slots, subnets, stake_value``.

    A slot keeps the state last seen, however old.  Observations without an
    owner or a numeric stake are ignored.  Slots are summed by owner, subnet and
    range of dates before the ranges are expanded.
    """
    day = F.date_diff(utc_date(F.col("timestamp")), F.lit(params.start))
    seen = mh.select("netuid", "uid", "block_number", "ingested_at", decimal_or_null(F.col("stake")).alias("stake"), "coldkey",
                     F.greatest(F.ceil(day / params.step_days), F.lit(0)).alias("_from")).where("stake is not null and coldkey is not null")
    rank = [F.col(name) for name in ("block_number", "ingested_at", "stake", "coldkey")]
    states = best_so_far(seen, ["netuid", "uid"], "_from", rank, len(params.dates))
    ranges = states.groupBy("coldkey", "netuid", "first", "last").agg(F.count("*").alias("slots"), F.sum("stake").alias("stake"))
    date = F.date_add(F.lit(params.start), (F.col("at") * params.step_days).cast("int")).alias("date")
    held = (ranges.withColumn("at", F.explode(F.sequence("first", "last"))).groupBy("at", "coldkey", "netuid")
            .agg(F.sum("slots").alias("slots"), F.sum("stake").alias("stake")).select(date, "coldkey", "netuid", "slots", "stake"))
    known = as_of(held.select("date", "netuid").distinct(), prices.select(F.col("day").alias("date"), "netuid", "price"), ["netuid"], "date", "price")
    value = stake_value(F.col("stake"), F.coalesce("price", F.lit(H.FALLBACK_PRICE)))
    return join_on_keys(held, known, ["date", "netuid"]).groupBy("date", "coldkey").agg(
        F.sum("slots").alias("slots"), F.count("*").alias("subnets"), F.sum(value).alias("stake_value"))


def owner_history(spark: SparkSession, tables_dir: str, params: PanelParams | None = None, output: str | None = None) -> DataFrame:
    """Every owner wallet's miner slots and priced stake for each weekly sample date.

    With ``output``, the history is written there (overwriting) and read back.
    """
    found = holdings(H.read_metagraph(spark, tables_dir), H.daily_prices(H.read_pool(spark, tables_dir)), params or PanelParams())
    if output is None:
        return found
    write_parquet(found, output)
    return spark.read.schema(found.schema).parquet(output)
