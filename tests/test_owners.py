"""Operators behind owner wallets."""

import datetime as dt
import math
import random
import re
from collections import Counter

from plain import rows_by, table
from stakelens.operators.connected import connected_members
from stakelens.plans import history, owners


def lowest_members(edges):
    """The smallest connected member of each, by repeated merging."""
    sets = {member: {member} for member, _ in edges if member is not None}
    for group in {group for _, group in edges if group is not None}:
        merged = set().union(*[sets[member] for member, of in edges if of == group and member is not None])
        for member in merged:
            sets[member] = merged
    return {member: min(found) for member, found in sets.items()}


def test_connected_members(spark):
    rng = random.Random(4)
    chain = [(f"c{i:03}", i + step) for i in rng.sample(range(200), 200) for step in (0, 1)]
    busy = [(f"b{i:04}", 1000) for i in range(3000)]
    loose = [(f"r{rng.randrange(150):03}", 2000 + rng.randrange(200)) for _ in range(200)]
    odd = [("alone", None), (None, 1000), (None, None), ("twice", 5000), ("twice", 5000), ("z", 6000), ("b0001", 6000)]
    edges = chain + busy + loose + odd
    rows = connected_members(spark.createDataFrame(edges, "member string, group long")).collect()
    assert {row.member: row.lowest for row in rows} == lowest_members(edges) and len(rows) == len({member for member, _ in edges}) - 1
    assert connected_members(spark.createDataFrame([], "member string, group long")).collect() == []


def test_wallets_behind_one_server(spark, odd_dir, tmp_path):
    rows = [(1, "a", ("10.0.0.1",)), (1, "b", ("10.0.0.1",)), (2, "c", ("10.0.0.1",)), (2, "b", ("10.0.0.2",)), (2, "d", ("10.0.0.2",)),
            (1, "e", ("",)), (1, "f", ("",)), (1, "g", None), (1, "h", (None,)), (1, None, ("10.0.0.1",))]
    found = owners.cluster_owners(spark.createDataFrame(rows, "netuid long, coldkey string, axon struct<ip string>")).collect()
    assert sorted(map(tuple, found)) == [("a", "a", 3), ("b", "a", 3), ("c", "c", 1), ("d", "a", 3), *((name, name, 1) for name in "efgh")]
    landed = table(odd_dir, "metagraph_history")
    edges = {(coldkey, (netuid, axon["ip"]) if axon and axon["ip"] else None) for netuid, coldkey, axon in zip(landed.netuid, landed.coldkey, landed.axon)}
    want = lowest_members(edges)
    sizes = Counter(want.values())
    got = owners.operator_clusters(spark, odd_dir, str(tmp_path / "operators")).collect()
    assert {row.coldkey: (row.operator, row.wallets) for row in got} == {key: (low, sizes[low]) for key, low in want.items()}


def test_landed_holdings(spark, odd_dir, tmp_path):
    """Each sample date from all observations up to its end."""
    prices = {(row.netuid, row.day): row.price for row in history.last_price_per_day(spark, odd_dir).collect()}
    number = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    seen = [(row.timestamp.date(), (row.netuid, row.uid), (row.block_number if row.block_number == row.block_number else -1, row.ingested_at, float(row.stake), row.coldkey))
            for row in table(odd_dir, "metagraph_history").itertuples() if row.coldkey and number.fullmatch((row.stake or "").strip())]
    want = {}
    for date in (dt.date(2025, 2, 13) + dt.timedelta(days=7 * k) for k in range(26)):
        state = {}
        for day, slot, rank in seen:
            if day <= date:
                state[slot] = max(state.get(slot, rank), rank)
        for (netuid, _), (*_, stake, coldkey) in state.items():
            known = [day for of, day in prices if of == netuid and day <= date]
            row = want.setdefault((date, coldkey), [0, set(), 0.0])
            row[0] += 1
            row[1].add(netuid)
            row[2] += stake / 1e9 * (prices[netuid, max(known)] if known else 1.0)
    got = rows_by(owners.owner_history(spark, odd_dir, output=str(tmp_path / "owners")), "date", "coldkey")
    assert {key: (row["slots"], row["subnets"]) for key, row in got.items()} == {key: (slots, len(subnets)) for key, (slots, subnets, _) in want.items()}
    assert all(math.isclose(row["stake_value"], want[key][2], rel_tol=1e-9) for key, row in got.items())
