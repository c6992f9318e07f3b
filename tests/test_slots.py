"""Holdings of slots and what rewards follow."""

import math

import pytest

from plain import rows_by
from stakelens.plans import history, slots

COLUMNS = "netuid long, uid long, block_number long, hotkey string, incentive double"


def test_holdings(spark):
    nan = float("nan")
    rows = [
        (1, 0, 10, "a", 0.5), (1, 0, 95, "a", nan), (1, 0, 105, "a", 0.1),  # across the border at 100: one holding
        (1, 0, 110, None, 9.0), (1, 0, 120, "a", None), (1, 0, 130, "b", None), (1, 0, 350, "a", 1.0),  # a returns after b
        (1, 1, 20, "a", 0.2), (1, 1, 199, "b", 0.2), (1, 1, 200, "c", 0.2), (2, 0, 5, None, 1.0)]
    found = slots.tenures(spark.createDataFrame(rows, COLUMNS).repartition(3), blocks=100).collect()
    rounded = [(*row[:8], row[8] and round(row[8], 9)) for row in sorted(found)]
    assert rounded == [
        (1, 0, 1, "a", 10, 120, 130, 4, 0.3), (1, 0, 2, "b", 130, 130, 350, 1, None), (1, 0, 3, "a", 350, 350, None, 1, 1.0),
        (1, 1, 1, "a", 20, 20, 199, 1, 0.2), (1, 1, 2, "b", 199, 199, 200, 1, 0.2), (1, 1, 3, "c", 200, 200, None, 1, 0.2)]


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_landed_holdings(spark, scale, request, tmp_path):
    tables = request.getfixturevalue(scale)
    want, last = [], None
    clean = history.metagraph_clean(spark, tables).where("hotkey is not null").select("netuid", "uid", "block_number", "hotkey", "incentive")
    for netuid, uid, block, hotkey, incentive in sorted(map(tuple, clean.collect()), key=lambda row: row[:3]):
        if last != (netuid, uid, hotkey):
            want.append([netuid, uid, hotkey, block, block, 0, []])
            last = (netuid, uid, hotkey)
        want[-1][4] = block
        want[-1][5] += 1
        if incentive is not None and not math.isnan(incentive):
            want[-1][6].append(incentive)
    got = sorted(slots.slot_tenures(spark, tables, str(tmp_path / "tenures")).collect())
    assert [(row.netuid, row.uid, row.hotkey, row.first_block, row.last_block, row.observations) for row in got] == [tuple(row[:6]) for row in want]
    for row, (*_, values) in zip(got, want):
        assert math.isclose(row.mean_incentive, sum(values) / len(values)) if values else row.mean_incentive is None


def test_rank_correlation_shares_places_among_ties(spark):
    groups = {
        "by hand": [(1, 10), (2, 10), (2, 30), (4, 20)],  # ranks 1, 2.5, 2.5, 4 and 1.5, 1.5, 4, 3
        "opposed": [(1, 3), (2, 2), (3, 1)], "constant": [(1, 5), (2, 5), (3, 5)], "single": [(1, 1)]}
    rows = [(name, float(a), float(b)) for name, pairs in groups.items() for a, b in pairs]
    found = rows_by(slots.rank_correlation(spark.createDataFrame(rows, "g string, a double, b double"), ["g"], {"rho": ("a", "b"), "same": ("a", "a")}), "g")
    assert {name: (row["n"], row["rho"], row["same"]) for (name,), row in found.items()} == {
        "by hand": (4, 0.5, 1), "opposed": (3, -1, 1), "constant": (3, None, 1), "single": (1, None, None)}


def test_landed_reward_drivers(spark, odd_dir):
    winners = history.complete_winners(history.slot_day_winners(history.read_metagraph(spark, odd_dir).select(*history.PANEL_INPUTS))).toPandas()
    winners = winners[winners.incentive > 0]
    found = rows_by(slots.reward_driver_correlation(spark, odd_dir), "date", "netuid")
    groups = dict(list(winners.groupby(["day", "netuid"])))
    assert found.keys() == groups.keys()
    for key, group in groups.items():
        ranks = group[["_emission", "_stake", "incentive"]].astype(float).rank()
        assert found[key]["miner_count"] == len(group)
        for name, column in (("emission_incentive_rho", "incentive"), ("emission_stake_rho", "_stake")):
            want = ranks["_emission"].corr(ranks[column])
            assert (found[key][name] is None) if math.isnan(want) else abs(found[key][name] - want) < 2e-9
