"""Daily rewards of the whole network, split over subnets and miners.

The network mints a fixed number of coins a day.  Subnets get them in
proportion to the price of their token, miners inside a subnet in proportion to
their incentive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.operators.concentration import GINI_EPSILON, concentration, positive
from stakelens.operators.dedup import join_on_keys
from stakelens.operators.temporal import as_of
from stakelens.plans import history as H
from stakelens.plans.owners import cluster_owners
from stakelens.plans.panel_metrics import NETWORK_MAX
from stakelens.session import checkpointed
from stakelens.sources.sinks import write_parquet

#: What the split needs of an observation, and what decides between tied ones.
INPUTS = ["timestamp", "netuid", "uid", "block_number", "hotkey", "coldkey", "stake", "incentive", "ingested_at"]


def paid_miners(mh: DataFrame) -> DataFrame:
    """Each day's miners with an incentive and an owner: ``date, netuid, uid, coldkey, incentive``."""
    winners = H.slot_day_winners(mh.select(*INPUTS))
    return winners.where(positive("incentive") & F.col("coldkey").isNotNull()).select(
        F.col("day").alias("date"), "netuid", "uid", "coldkey", "incentive")


def subnet_shares(subnet_days: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``share``, a subnet's part of its day's coins, to rows of (date, netuid).

    The price is the latest one known on that day.  Subnets without a price
    above zero are left out.
    """
    priced = as_of(subnet_days, prices.select(F.col("day").alias("date"), "netuid", "price"), ["netuid"], "date", "price").where(positive("price"))
    # One row for each subnet, so a day's rows are few.
    return priced.withColumn("share", F.col("price") / F.sum("price").over(Window.partitionBy("date"))).drop("price")


def split_rewards(miners: DataFrame, prices: DataFrame, coins: float = NETWORK_MAX) -> DataFrame:
    """Each miner's reward of every day: ``date, netuid, uid, coldkey, reward``."""
    subnet_days = miners.groupBy("date", "netuid").agg(F.sum("incentive").alias("_incentives"))
    rated = join_on_keys(miners, subnet_shares(subnet_days, prices), ["date", "netuid"])
    reward = F.col("share") * (F.col("incentive") / F.col("_incentives")) * F.lit(float(coins))
    return rated.select("date", "netuid", "uid", "coldkey", reward.alias("reward"))


def concentration_of_rewards(rewards: DataFrame, coins: float = NETWORK_MAX) -> DataFrame:
    """Concentration of each day's rewards among owner wallets."""
    owners = checkpointed(rewards.groupBy("date", "coldkey").agg((F.sum("reward") / F.lit(float(coins))).alias("x")))
    subnets = rewards.select("date", "netuid").distinct().groupBy("date").agg(F.count("*").alias("subnet_count"))
    c = concentration(owners, ["date"], "x", epsilon=GINI_EPSILON, nakamoto={"nakamoto_33": H.NAKAMOTO_33})
    return c.join(subnets, "date").select("date", "gini", "nakamoto_33", F.col("n").alias("owner_count"), "subnet_count",
                                          F.col("top").alias("top_owner_share"))


def network_reward_concentration(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """How concentrated the network's daily rewards are among owner wallets.

    Each miner's daily reward is written to ``output`` (overwriting), or kept in
    the session's shared folder without one.
    """
    rewards = split_rewards(checkpointed(paid_miners(H.read_metagraph(spark, tables_dir))), H.daily_prices(H.read_pool(spark, tables_dir)))
    if output is None:
        rewards = checkpointed(rewards)
    else:
        write_parquet(rewards, output)
        rewards = spark.read.schema(rewards.schema).parquet(output)
    return concentration_of_rewards(rewards)


def concentration_among_operators(rewards: DataFrame, operators: DataFrame, coins: float = NETWORK_MAX) -> DataFrame:
    """Concentration of each day's rewards among operators, beside that among their wallets.

    ``operators`` names the ``operator`` of each ``coldkey``; a wallet that it
    doesn't hold is an operator of its own.  Rewards are summed by wallet before
    the join, so a wallet with very many miners is no larger than others.
    """
    wallets = checkpointed(rewards.groupBy("date", "netuid", "coldkey").agg(F.sum("reward").alias("reward")))
    merged = wallets.join(operators.select("coldkey", "operator"), "coldkey", "left").select(
        "date", "netuid", F.coalesce("operator", "coldkey").alias("coldkey"), "reward")
    among_operators = concentration_of_rewards(merged, coins).withColumnsRenamed(
        {"owner_count": "operator_count", "top_owner_share": "top_operator_share"})
    among_wallets = concentration_of_rewards(wallets, coins).select(
        "date", F.col("gini").alias("wallet_gini"), F.col("nakamoto_33").alias("wallet_nakamoto_33"), F.col("owner_count").alias("wallet_count"))
    return among_operators.join(among_wallets, "date")


def operator_reward_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated daily rewards are once the wallets of one likely operator count as one owner.

    Wallets that ever shared a server belong together on every day, also before
    they first did.
    """
    mh = H.read_metagraph(spark, tables_dir)
    rewards = split_rewards(checkpointed(paid_miners(mh)), H.daily_prices(H.read_pool(spark, tables_dir)))
    return concentration_among_operators(rewards, cluster_owners(mh.select("netuid", "coldkey", "axon")))


def decompose_theil(miners: DataFrame, prices: DataFrame) -> DataFrame:
    """Theil index of each day's rewards, and its parts between and within subnets.

    Inside a subnet rewards are proportional to incentive, so its own index
    follows from sums over incentives; between subnets only shares and sizes
    count.  Rewards themselves are never built.
    """
    x = F.col("incentive")
    sums = miners.groupBy("date", "netuid").agg(F.count("*").alias("n"), F.sum(x).alias("_sum"), F.sum(x * F.ln(x)).alias("_entropy"))
    own = F.col("_entropy") / F.col("_sum") - F.ln(F.col("_sum") / F.col("n"))
    subnets = subnet_shares(sums, prices).withColumn("_all", F.sum("n").over(Window.partitionBy("date")))
    parts = subnets.groupBy("date").agg(
        F.sum(F.col("share") * F.ln(F.col("share") * F.col("_all") / F.col("n"))).alias("between"),
        F.sum(F.col("share") * own).alias("within"), F.sum("n").alias("miner_count"), F.count("*").alias("subnet_count"))
    tidy = lambda value: F.round(value, 9) + F.lit(0.0)  # no negative zero
    return parts.select("date", tidy(F.col("between") + F.col("within")).alias("theil"), tidy(F.col("between")).alias("between_subnets"),
                        tidy(F.col("within")).alias("within_subnets"), "miner_count", "subnet_count")


def theil_decomposition_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each day's reward inequality lies between subnets, and how much within them."""
    return decompose_theil(paid_miners(H.read_metagraph(spark, tables_dir)), H.daily_prices(H.read_pool(spark, tables_dir)))
