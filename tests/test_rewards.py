"""The split of daily coins: hand-worked gaps in prices, and measures recomputed from the rewards."""

import datetime as dt
import math
from collections import defaultdict

from plain import gini, nakamoto, rows_by, utc
from stakelens.operators.temporal import as_of
from stakelens.plans import history, owners, rewards

ONE, TWO, THREE = (dt.date(2025, 3, day) for day in (1, 2, 3))


def test_latest_earlier_value(spark):
    series = spark.createDataFrame([(1, TWO, 2.0), (1, dt.date(2025, 3, 9), 9.0), (2, ONE, 1.0)], "netuid long, date date, price double")
    rows = spark.createDataFrame([(1, ONE, "x"), (1, TWO, "x"), (1, TWO, "y"), (1, THREE, "x"), (2, THREE, "x"), (3, ONE, "x")],
                                 "netuid long, date date, note string")
    found = as_of(rows, series, ["netuid"], "date", "price")
    assert found.columns == ["netuid", "date", "note", "price"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, ONE, "x", None), (1, TWO, "x", 2.0), (1, TWO, "y", 2.0), (1, THREE, "x", 2.0), (2, THREE, "x", 1.0), (3, ONE, "x", None)], key=str)


def test_coins_follow_price_and_incentive(spark):
    miners = spark.createDataFrame([
        (ONE, 1, 0, "a", 0.1), (ONE, 1, 1, "b", 0.3), (ONE, 2, 0, "a", 0.5), (ONE, 3, 0, "c", 0.5),
        (THREE, 1, 0, "a", 0.2), (THREE, 2, 0, "b", 0.2), (THREE, 4, 0, "c", 0.2)], "date date, netuid long, uid long, coldkey string, incentive double")
    # Subnet 1 has no price on the third day, subnet 2 fell to zero, subnet 3 never had one, and subnet 4 comes too late for the first day.
    prices = spark.createDataFrame([(ONE, 1, 3.0), (ONE, 2, 1.0), (THREE, 2, 0.0), (TWO, 4, 1.0)], "day date, netuid long, price double")
    found = rows_by(rewards.split_rewards(miners, prices), "date", "netuid", "uid")
    assert {key: round(row["reward"], 6) for key, row in found.items()} == {
        (ONE, 1, 0): 1350, (ONE, 1, 1): 4050, (ONE, 2, 0): 1800, (THREE, 1, 0): 5400, (THREE, 4, 0): 1800}
    day = rows_by(rewards.concentration_of_rewards(rewards.split_rewards(miners, prices)), "date")[ONE,]
    assert (day["owner_count"], day["subnet_count"], day["nakamoto_33"], round(day["top_owner_share"], 9)) == (2, 2, 1, 0.5625)


def test_measures_equal_those_of_the_written_rewards(spark, tmp_path, small_dir, odd_dir):
    mh = history.read_metagraph(spark, small_dir)
    mh = mh.union(mh.withColumns({"netuid": mh.netuid + 1, "incentive": mh.incentive * mh.incentive}))  # a second subnet
    pool = history.read_pool(spark, small_dir)
    pool = pool.union(pool.withColumn("netuid", pool.netuid + 1).where("day(timestamp) > 20"))
    for name, frame in (("metagraph_history", mh), ("pool_history", pool)):
        frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    output = str(tmp_path / "rewards")
    found = rows_by(rewards.network_reward_concentration(spark, str(tmp_path), output), "date")
    theil = rows_by(rewards.theil_decomposition_daily(spark, str(tmp_path)), "date")
    days = defaultdict(list)
    for row in spark.read.parquet(output).collect():
        days[row.date].append(row)
    assert found.keys() == theil.keys() == {(day,) for day in days}
    assert {row["subnet_count"] for row in found.values()} == {1, 2}
    for day, rows in days.items():
        owners, subnets = defaultdict(float), defaultdict(list)
        for row in rows:
            owners[row.coldkey] += row.reward / 7200
            subnets[row.netuid].append(row.reward)
        x, got = list(owners.values()), found[day,]
        assert math.isclose(sum(row.reward for row in rows), 7200)
        assert (got["owner_count"], got["subnet_count"], got["nakamoto_33"]) == (len(x), len(subnets), nakamoto(x))
        assert math.isclose(got["gini"], gini(x), abs_tol=1e-9) and math.isclose(got["top_owner_share"], max(x))
        index = lambda values: sum(v / (sum(values) / len(values)) * math.log(v / (sum(values) / len(values))) for v in values) / len(values)
        whole, parts = [row.reward for row in rows], theil[day,]
        within = sum(sum(values) / 7200 * index(values) for values in subnets.values())
        assert abs(parts["theil"] - index(whole)) < 2e-9 and abs(parts["within_subnets"] - within) < 2e-9
        assert abs(parts["theil"] - parts["between_subnets"] - parts["within_subnets"]) < 2e-9
        assert parts["miner_count"] == len(whole) and (len(subnets) > 1 or parts["between_subnets"] == 0)


def test_wallets_of_one_operator_count_once(spark):
    found = spark.createDataFrame([
        (ONE, 1, 0, "a", 1800.0), (ONE, 1, 1, "a", 600.0), (ONE, 2, 0, "b", 1200.0), (ONE, 2, 1, "c", 1800.0), (ONE, 2, 2, "d", 1800.0),
        (TWO, 1, 0, "b", 7200.0)], "date date, netuid long, uid long, coldkey string, reward double")
    # Wallet d is unknown to the table of operators, and wallet e earns nothing.
    operators = spark.createDataFrame([("a", "a", 3), ("b", "a", 3), ("e", "a", 3), ("c", "c", 1)], "coldkey string, operator string, wallets long")
    days = rows_by(rewards.concentration_among_operators(found, operators), "date")
    first, second = days[ONE,], days[TWO,]
    assert (first["operator_count"], first["wallet_count"], first["subnet_count"]) == (3, 4, 2)
    assert (first["nakamoto_33"], first["wallet_nakamoto_33"], first["top_operator_share"]) == (1, 1, 0.5)
    assert math.isclose(first["gini"], gini([0.5, 0.25, 0.25]), abs_tol=1e-9)
    assert math.isclose(first["wallet_gini"], gini([1 / 3, 1 / 6, 1 / 4, 1 / 4]), abs_tol=1e-9)
    assert (second["operator_count"], second["wallet_count"], second["subnet_count"], second["top_operator_share"]) == (1, 1, 1, 1.0)


def test_landed_rewards_by_operator(spark, odd_dir, tmp_path):
    """Rewards and operators as their own jobs give them, put together by hand."""
    output = str(tmp_path / "rewards")
    by_wallet = rows_by(rewards.network_reward_concentration(spark, odd_dir, output), "date")
    operator = {row.coldkey: row.operator for row in owners.operator_clusters(spark, odd_dir).collect()}
    want = defaultdict(lambda: defaultdict(float))
    for row in spark.read.parquet(output).collect():
        want[row.date][operator[row.coldkey]] += row.reward / 7200
    got = rows_by(rewards.operator_reward_concentration(spark, odd_dir), "date")
    assert got.keys() == by_wallet.keys() == {(day,) for day in want}
    for day, held in want.items():
        row, wallets, x = got[day,], by_wallet[day,], list(held.values())
        assert (row["operator_count"], row["nakamoto_33"], row["wallet_count"]) == (len(x), nakamoto(x), wallets["owner_count"])
        assert math.isclose(row["gini"], gini(x), abs_tol=1e-9) and math.isclose(row["wallet_gini"], wallets["gini"], abs_tol=1e-9)


def test_equal_rewards_have_no_inequality(spark):
    miners = spark.createDataFrame([(ONE, netuid, uid, "a", 0.1) for netuid in (1, 2) for uid in range(netuid * 3)],
                                   "date date, netuid long, uid long, coldkey string, incentive double")
    prices = spark.createDataFrame([(ONE, 1, 1.0), (ONE, 2, 2.0)], "day date, netuid long, price double")
    row = rewards.decompose_theil(miners, prices).first()
    assert [str(value) for value in row[1:4]] == ["0.0"] * 3 and row[4:] == (9, 2)
