"""Typed-history jobs and table checks against reference SQL and brute force."""

import os

import pandas as pd
import pytest

from compare import assert_same, duck
from stakelens.plans import history as H
from stakelens.plans import history_sql
from stakelens.plans import profile as PR

WITH_SQL = {
    H: ["latest_miner_per_day", "last_price_per_day", "daily_miner_panel", "metagraph_clean",
        "metagraph_duplicates", "sample_window_rows", "miner_snapshots_from_history",
        "subnet_concentration_daily", "stake_concentration_daily", "owner_incentive_gini",
        "slot_hotkey_changes", "subnet_overview", "herfindahl_daily", "event_comparison"],
    PR: ["late_arrival_profile", "unknown_subnets", "table_row_counts", "column_max"],
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(tables)
    for module, names in WITH_SQL.items():
        for name in names:
            assert_same(getattr(module, name)(spark, tables), con, getattr(history_sql, name.upper() + "_SQL"))


def _pandas(tables, name):
    return pd.read_parquet(os.path.join(tables, f"{name}.parquet"))


def test_approx_distinct_hotkeys_within_bound(spark, odd_dir):
    mh = _pandas(odd_dir, "metagraph_history")
    mh["day"] = mh["timestamp"].dt.tz_convert("UTC").dt.date
    exact = mh.groupby(["day", "netuid"]).agg(h=("hotkey", "nunique"), n=("hotkey", "size"))
    for r in H.approx_distinct_hotkeys(spark, odd_dir).collect():
        e = exact.loc[(r.day, r.netuid)]
        assert abs(r.hotkeys - e.h) <= max(1, 0.05 * e.h) and r.rows == e.n


def test_heavy_owners_exact_counts(spark, odd_dir):
    mh = _pandas(odd_dir, "metagraph_history").dropna(subset=["coldkey"])
    counts = mh.groupby("coldkey").size()
    n = len(mh)
    got = {r.coldkey: r.rows_estimate for r in H.approx_heavy_owners(spark, odd_dir).collect()}
    assert got == {k: v for k, v in counts.items() if v > 0.01 * n}


def test_stake_quantiles_are_ranked_values(spark, small_dir):
    panel = H.daily_miner_panel(spark, small_dir).toPandas()
    for r in H.approx_stake_quantiles(spark, small_dir).collect():
        values = sorted(panel.loc[panel.date == r.date, "stake_tao_value"].dropna())
        assert r.holders == len(values) and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            rank = values.index(v)
            assert abs(rank - q * len(values)) <= 0.01 * len(values) + 1


def test_tail_rows_match_a_full_sort(spark, odd_dir):
    order = list(PR.TAIL_ORDER)
    mh = _pandas(odd_dir, "metagraph_history")
    for c in ("timestamp", "ingested_at"):
        mh[c] = mh[c].dt.tz_convert("UTC").dt.tz_localize(None)
    want = mh.sort_values(order, na_position="first").tail(20)[order]
    got = PR.tail_rows(spark, odd_dir).toPandas()[order]
    for c in ("timestamp", "ingested_at"):
        got[c] = pd.to_datetime(got[c])
    assert [tuple(x) for x in got.astype(str).values] == [tuple(x) for x in want.astype(str).values]


def test_sample_rows_do_not_depend_on_partitioning(spark, odd_dir):
    from stakelens.operators.profile import sample_rows
    from stakelens.sources.tables import read_table

    df = read_table(spark, odd_dir, "metagraph_history")
    a = sorted(map(str, sample_rows(df, 20, 7).collect()))
    b = sorted(map(str, sample_rows(df.repartition(7), 20, 7).collect()))
    c = sorted(map(str, sample_rows(df, 20, 8).collect()))
    assert a == b and len(a) == 20 and a != c


def test_column_types_sql_names(spark, small_dir):
    types = {r.column_name: r.data_type for r in PR.column_types(spark, small_dir).collect()}
    assert types["netuid"] == "BIGINT" and types["hotkey"] == "STRING" and types["timestamp"] == "TIMESTAMP"
    assert types["axon"] == "STRUCT<ip: STRING, port: INT, protocol: INT>"


def test_hotkey_changes_follow_blocks_not_times(spark, tmp_path):
    import datetime as dt

    from stakelens.sources.tables import METAGRAPH_HISTORY

    # Made-up observations of one slot: blocks A, B, A, the middle one stamped a day later.
    seen = [(100, 0, "A"), (101, 1, "B"), (102, 0, "A")]
    rows = [{"netuid": 1, "uid": 1, "block_number": block, "hotkey": hotkey, "timestamp": dt.datetime(2025, 3, 1 + day)}
            for block, day, hotkey in seen]
    rows = [tuple(row.get(name) for name in METAGRAPH_HISTORY.fieldNames()) for row in rows]
    spark.createDataFrame(rows, METAGRAPH_HISTORY).write.parquet(str(tmp_path / "metagraph_history.parquet"))
    assert [row.changes for row in H.slot_hotkey_changes(spark, str(tmp_path)).collect()] == [2]


def test_revisions_equal_the_figures_of_the_rows_landed_by_then(spark, odd_dir):
    mh = H.read_metagraph(spark, odd_dir)
    got = {(row.date, row.netuid, row.wait_days): row for row in H.revisions(mh, (0, 3)).collect()}
    figures = lambda rows: {(row.date, row.netuid): (round(row.gini, 9), row.miner_count) for row in H.subnet_concentration(H.daily_incentives(rows)).collect()}
    final = figures(mh)
    assert len(got) == 2 * len(final) and any(row.gini != row.final_gini for row in got.values())
    for wait in (0, 3):
        landed = figures(mh.where(f"unix_micros(ingested_at) < (unix_date(to_date(timestamp)) + {1 + wait}) * 86400000000"))
        for key, (gini, count) in final.items():
            row, (then, miners) = got[*key, wait], landed.get(key, (None, 0))
            assert (round(row.final_gini, 9), row.final_miner_count, row.gini and round(row.gini, 9), row.miner_count) == (gini, count, then, miners)
