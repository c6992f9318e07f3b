"""Distinct hotkeys of weeks and months from stored daily sketches."""

import datetime as dt

from plain import rows_by, utc
from stakelens.functions.time import utc_date
from stakelens.plans import history, rollups


def exact(rows):
    """(hotkeys, network hotkeys, days) by period, start and subnet."""
    seen = {}
    for day, netuid, hotkey in rows:
        week = dt.date(2025, 2, 13) + dt.timedelta(days=(day - dt.date(2025, 2, 13)).days // 7 * 7)
        for period in (("week", week), ("month", day.replace(day=1))):
            hotkeys, days = seen.setdefault((*period, netuid), (set(), set()))
            hotkeys.add(hotkey)
            days.add(day)
    network = {}
    for (*period, _), (hotkeys, _) in seen.items():
        network.setdefault(tuple(period), set()).update(hotkeys)
    return {key: (len(hotkeys), len(network[key[:2]]), len(days)) for key, (hotkeys, days) in seen.items()}


def near(found, rows):
    want = exact(rows)
    assert found.keys() == want.keys()
    for key, (hotkeys, network, days) in want.items():
        row = found[key]
        assert row["days"] == days and abs(row["hotkeys"] - hotkeys) <= 0.05 * hotkeys and abs(row["network_hotkeys"] - network) <= 0.05 * network


def test_landed_history(spark, odd_dir):
    mh = history.read_metagraph(spark, odd_dir).where("hotkey is not null")
    near(rows_by(rollups.hotkey_rollup(spark, odd_dir), "period", "period_start", "netuid"),
         map(tuple, mh.select(utc_date(mh.timestamp), "netuid", "hotkey").distinct().collect()))


def test_a_new_day_reads_and_replaces_only_that_day(spark, tmp_path):
    """Made-up keys; many of them are seen in both subnets."""
    days = [dt.date(2025, 2, 12), dt.date(2025, 2, 13), dt.date(2025, 3, 1)]
    rows = [(day, netuid, f"key{i + 2000 * at}") for at, day in enumerate(days) for netuid in (1, 2) for i in range(netuid * 1500)]
    frame = lambda some: spark.createDataFrame([(utc(f"{day}T23:59:59"), netuid, hotkey) for day, netuid, hotkey in some] + [(utc("2025-02-20T00:00:00"), 1, None)],
                                               "timestamp timestamp, netuid long, hotkey string")
    table = str(tmp_path / "summaries")
    rollups.store_summaries(frame(row for row in rows if row[0] != days[1]), table)
    rollups.store_summaries(frame(rows + [(days[2], 3, "unread")]), table, days[1])
    near(rows_by(rollups.hotkey_rollup(spark, "", table), "period", "period_start", "netuid"), rows)
    assert rollups.roll_up(rollups.read_summaries(spark, table).limit(0)).collect() == []
