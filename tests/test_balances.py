"""Ownership by balance: hand-worked changes, and a week-by-week replay of the landed log."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from plain import gini, nakamoto, rows_by, table
from stakelens.operators.periods import SnapshotCalendar
from stakelens.plans import balances, validators

WEEKS = [dt.date(2024, 8, 24) + dt.timedelta(days=7 * k) for k in range(27)]


def epoch(day):
    return (int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) - 1606824023) // 384


def changes(spark, rows):
    return spark.createDataFrame(rows, "validator_index long, epoch long, withdrawal_credentials string, effective_balance string")


def test_ties_exits_and_changes_between_snapshots(spark):
    first, second, third = (epoch(day) for day in WEEKS[:3])
    log = changes(spark, [
        (1, 0, "a", "32000000000"), (1, 0, "a", "32000000000"),  # a repeated row
        (1, second, "b", "40000000000"), (1, second, "a", "64000000000"),  # same epoch: the larger balance holds
        (2, first + 1, "a", "1000000000"), (2, first + 2, "b", "5000000000"),  # only the second is seen in week 2
        (2, third, "b", "0"),  # leaves
        (3, 5, "b", "7000000000"), (3, 5, None, "7000000000"),  # same balance: the named owner holds
        (4, 5, None, "9000000000"), (5, 5, "c", None), (5, 5, "c", "1.5"), (5, 5, "c", ""), (6, third + 1, "late", "32000000000")])
    found = rows_by(balances.entity_balances(log, SnapshotCalendar.of(WEEKS[0], WEEKS[2], 7)), "week", "entity_id")
    assert {key: (row["balance"], row["validators"]) for key, row in found.items()} == {
        (WEEKS[0], "a"): (32, 1), (WEEKS[0], "b"): (7, 1), (WEEKS[1], "a"): (64, 1), (WEEKS[1], "b"): (12, 2),
        (WEEKS[2], "a"): (64, 1), (WEEKS[2], "b"): (7, 1)}


def replay(tables_dir):
    """Owner balances and validators by week, from each validator's state at each week."""
    log = table(tables_dir, "validator_balances")
    log = log[log.effective_balance.fillna("").str.fullmatch("[0-9]+")]
    out = {}
    for week in WEEKS:
        state = {}
        for row in log[log.epoch <= epoch(week)].itertuples():
            owner = row.withdrawal_credentials
            rank = (row.epoch, int(row.effective_balance), owner is not None, owner or "")
            state[row.validator_index] = max(state.get(row.validator_index, rank), rank)
        held, count = defaultdict(float), defaultdict(int)
        for _, balance, named, owner in state.values():
            if named and balance:
                held[owner] += balance / 1e9
                count[owner] += 1
        out[week] = held, count
    return out


@pytest.fixture(scope="module")
def replayed(odd_dir):
    return replay(odd_dir)


def test_weekly_concentration(spark, odd_dir, replayed):
    found = rows_by(balances.validator_balance_concentration(spark, odd_dir), "date")
    assert len(found) == 27
    for week, (held, _) in replayed.items():
        row, values = found[week,], list(held.values())
        assert (row["entity_count"], row["nakamoto_33"]) == (len(values), nakamoto(values))
        assert math.isclose(row["gini"], gini(values), abs_tol=1e-9) and math.isclose(row["total_balance"], sum(values))


def test_counts_beside_the_registry(spark, odd_dir, replayed):
    found = rows_by(balances.registry_balance_reconciliation(spark, odd_dir), "week", "entity_id")
    registry = {(row.week, row.entity_id): row.validator_count for row in validators.entity_history(spark, odd_dir).collect()}
    log = {(week, owner): n for week, (_, count) in replayed.items() for owner, n in count.items()}
    assert {key: (row["registry_validators"], row["log_validators"], row["difference"]) for key, row in found.items()} == {
        key: (registry.get(key, 0), log.get(key, 0), registry.get(key, 0) - log.get(key, 0)) for key in registry.keys() | log.keys()}


def test_growth_by_size(spark, odd_dir, replayed):
    first, last = replayed[WEEKS[0]][0], replayed[WEEKS[-1]][0]
    want = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for owner in first.keys() | last.keys():
        x0, x1 = first.get(owner, 0), last.get(owner, 0)
        row = want[len(str(int(x0))) if x0 else 0]
        for i, value in enumerate((1, x1 == 0, x0, x1)):
            row[i] += value
    found = rows_by(balances.stake_growth_by_size(spark, odd_dir), "size")
    assert {size: [row["entities"], row["exited"], row["first_balance"], row["last_balance"]] for (size,), row in found.items()} == want
    assert found[0,]["growth_factor"] is None and math.isclose(sum(row["last_share"] for row in found.values()), 1)
    assert math.isclose(found[2,]["growth_factor"], want[2][3] / want[2][2])


def test_no_changes(spark):
    none = changes(spark, [])
    assert balances.entity_balances(none, SnapshotCalendar.of(WEEKS[0], WEEKS[-1], 7)).collect() == []
