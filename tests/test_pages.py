"""Saved API pages: chain cutting, arrival order, pricing, coercion."""

import datetime as dt
import json

import pytest

from compare import normalized
from stakelens.plans import incremental, panel_metrics
from stakelens.plans.miners import PanelParams, build_miner_panel, last_prices
from stakelens.sources import pages as P
from stakelens.sources.tables import API_PAGES, MINER_PANEL

DAY = dt.date(2025, 2, 13)
T0 = dt.datetime(2025, 8, 14, 9, 0, 0)


def _body(items, next_page):
    return json.dumps({"pagination": {"current_page": 1, "next_page": next_page}, "data": items})


class Pages:
    """Builds made-up saved responses in arrival order."""

    def __init__(self):
        self.rows, self.rid = [], 0

    def add(self, request, endpoint, page, status, body, netuid=None, day=DAY):
        self.rid += 1
        fetched = T0 + dt.timedelta(seconds=self.rid)
        self.rows.append((self.rid, request, endpoint, day, netuid, page, status, fetched, body))

    def copy_last(self):
        """Save the last response a second time (same id, same arrival)."""
        self.rows.append(self.rows[-1])

    def frame(self, spark):
        return spark.createDataFrame(self.rows, API_PAGES)


def _chain_case(spark, endpoint, responses):
    pages = Pages()
    netuid = 64 if endpoint == P.MINER_ENDPOINT else None
    for page, status, body in responses:
        pages.add(1, endpoint, page, status, body, netuid)
    kept = P.chain_steps(pages.frame(spark)).where("kept").select("page").collect()
    return sorted(r.page for r in kept)


ITEM = [{"netuid": 64, "uid": 1, "price": "1"}]


@pytest.mark.parametrize("endpoint", [P.PRICE_ENDPOINT, P.MINER_ENDPOINT])
def test_chain_stops(spark, endpoint):
    assert _chain_case(spark, endpoint, [(1, 200, _body(ITEM, 2)), (2, 200, _body(ITEM, None)),
                                         (3, 200, _body(ITEM, None))]) == [1, 2]
    assert _chain_case(spark, endpoint, [(1, 200, _body(ITEM, 2)), (2, 500, "<html>err</html>"),
                                         (3, 200, _body(ITEM, None))]) == [1]
    assert _chain_case(spark, endpoint, [(1, 200, _body(ITEM, 2)), (2, 200, _body([], 3)),
                                         (3, 200, _body(ITEM, None))]) == [1]


def test_rate_limit_retries_miners_and_ends_prices(spark):
    seq = [(1, 200, _body(ITEM, 2)), (2, 429, '{"error":"Too Many Requests"}'), (2, 200, _body(ITEM, None))]
    assert _chain_case(spark, P.MINER_ENDPOINT, seq) == [1, 2]
    assert _chain_case(spark, P.PRICE_ENDPOINT, seq) == [1]


def golden_pages(spark):
    pages = Pages()
    pages.add(10, P.PRICE_ENDPOINT, 1, 200, _body([{"netuid": 64, "price": 0.5}], 2))
    pages.add(10, P.PRICE_ENDPOINT, 2, 200, _body([{"netuid": 64, "price": "0.25"}, {"netuid": 7}], None))
    miners = [
        {"uid": 1, "block_number": 100, "incentive": 0.1},
        {"uid": 1, "block_number": 101, "emission": "2000000000", "stake": "8000000000", "incentive": "0.25",
         "trust": None, "hotkey": {"ss58": "h1"}},
        {"uid": 1, "block_number": 101, "incentive": 0.9},
        {"uid": 2, "block_number": 100, "incentive": 0.75},
        {"uid": 3, "block_number": 100, "incentive": 0.5},
        {"uid": 3, "block_number": 101, "emission": None},
        {"uid": 4, "block_number": 100, "hotkey": None},
        {"uid": 5, "block_number": 100, "emission": 1000000000, "incentive": 0},
    ]
    pages.add(20, P.MINER_ENDPOINT, 1, 200, _body(miners[:4], 2), 64)
    pages.copy_last()
    pages.add(20, P.MINER_ENDPOINT, 2, 200, _body(miners[4:], None), 64)
    return pages.frame(spark)


PARAMS = PanelParams(DAY, DAY + dt.timedelta(days=1))


def test_golden_miner_panel(spark):
    panel, rejects = build_miner_panel(golden_pages(spark), PARAMS)
    got = {r.uid: r for r in panel.collect()}
    assert sorted(got) == [1, 2, 5]
    assert got[1].emission_daily_tao == pytest.approx(3600.0) and got[1].stake_tao_value == pytest.approx(2.0)
    assert got[1].trust == 0.0 and got[1].hotkey == "h1" and got[1].block == 101
    assert got[1].incentive == 0.25 and got[1].alpha_price == 0.25
    assert (got[2].emission_daily_tao, got[2].stake_tao_value, got[2].hotkey) == (0.0, 0.0, None)
    assert got[5].emission_daily_tao == pytest.approx(1800.0)
    reasons = {r.uid: (r.field, r.reason) for r in rejects.collect()}
    assert reasons == {3: ("emission", "null"), 4: ("hotkey", "null")}

    norm = {r.uid: r.normalized_emission for r in panel_metrics.normalize_emission(panel).collect()}
    assert norm == pytest.approx({1: 324.0, 2: 972.0})
    rec = panel_metrics.reconcile(panel, panel_metrics.normalize_emission(panel)).first()
    assert (rec.raw_daily_mean, rec.normalized_daily_mean) == pytest.approx((5400.0, 1296.0))
    g = panel_metrics.incentive_gini(panel).first()
    assert g.gini == pytest.approx(0.24999995, abs=1e-9) and g.miner_count == 2


def test_prices_fallback_and_missing_key(spark):
    pages = Pages()
    pages.add(1, P.PRICE_ENDPOINT, 1, 200, _body([{"netuid": 64, "price": "0.3"}, {"netuid": 64}], None))
    pages.add(2, P.PRICE_ENDPOINT, 1, 200, _body([{"netuid": 9, "price": "0.3"}, {"netuid": 9, "price": None},
                                                  {"netuid": 9, "price": "n/a"}], None))
    got = {r.netuid: (r.alpha_price, r.source, r.item_count) for r in last_prices(pages.frame(spark)).collect()}
    assert got == {64: (0.0, "missing_key", 2), 9: (0.3, "item", 3)}
    panel, _ = build_miner_panel(golden_pages(spark).where("endpoint = 'metagraph_history'"), PARAMS)
    assert {r.alpha_price for r in panel.collect()} == {1.0}


def test_later_request_supersedes(spark):
    pages = Pages()
    pages.add(1, P.MINER_ENDPOINT, 1, 200, _body([{"uid": 1, "block_number": 5, "incentive": 0.1}], None), 64)
    pages.add(2, P.MINER_ENDPOINT, 1, 200, _body([{"uid": 2, "block_number": 4, "incentive": 0.2}], None), 64)
    panel, _ = build_miner_panel(pages.frame(spark), PARAMS)
    assert [r.uid for r in panel.collect()] == [2]
    audit = {r.request_id: r.superseded for r in P.page_chain_audit(pages.frame(spark)).collect()}
    assert audit == {1: True, 2: False}


def test_merge_at_any_cutoff_equals_full_run(spark, tmp_path):
    pages = golden_pages(spark)
    full = normalized(build_miner_panel(pages, PARAMS)[0].collect())
    times = sorted({r.fetched_at for r in pages.select("fetched_at").collect()})
    for i, cut in enumerate(times[:-1]):
        table = str(tmp_path / f"panel{i}")
        old = pages.where(pages.fetched_at <= cut)
        old_panel, _ = build_miner_panel(old, PARAMS)
        old_panel.write.parquet(table)
        merged = incremental.merge_miner_pages(spark, pages, pages.where(pages.fetched_at > cut), table, PARAMS)
        assert normalized(merged.collect()) == full


def test_panel_flow_matches_reference_sql(spark, small_dir, odd_dir):
    from compare import assert_same, duck
    from stakelens.plans import miners, miners_sql, panel_metrics as PM

    for tables in (small_dir, odd_dir):
        con = duck(tables)
        for name, job in [("page_chain_audit", miners.page_chain_audit), ("miner_snapshots", miners.miner_snapshots),
                          ("price_panel", miners.price_panel), ("normalized_emission", PM.normalized_emission),
                          ("daily_incentive_gini", PM.daily_incentive_gini),
                          ("emission_reconciliation", PM.emission_reconciliation),
                          ("daily_panel_totals", PM.daily_panel_totals)]:
            assert_same(job(spark, tables), con, getattr(miners_sql, name.upper() + "_SQL"))
        rejects = miners.miner_rejects(spark, tables).drop("item")
        assert_same(rejects, con, miners_sql.MINER_REJECT_REASONS)


def test_requests_that_begin_together_are_not_superseded(spark):
    pages = Pages()
    pages.add(1, P.MINER_ENDPOINT, 1, 200, _body(ITEM, None), 64)
    pages.add(2, P.MINER_ENDPOINT, 1, 200, _body(ITEM, None), 64)
    pages.rows[1] = (*pages.rows[1][:7], pages.rows[0][7], pages.rows[1][8])
    assert {r.superseded for r in P.page_chain_audit(pages.frame(spark)).collect()} == {False}


def test_audit_shuffles_no_bodies(spark):
    audit = P.page_chain_audit(golden_pages(spark))
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    windows = plan[:plan.rindex("Window [")]
    assert "_stop" in windows and "body#" not in windows and "items#" not in windows


def test_booleans_are_numbers_and_odd_texts_are_not(spark):
    pages = Pages()
    items = [{"uid": 1, "incentive": True, "trust": True}, {"uid": 2, "incentive": "1d"}, {"uid": 3, "incentive": "NaN"},
             {"uid": 4, "incentive": " 2.5e-1 "}]
    pages.add(1, P.MINER_ENDPOINT, 1, 200, _body(items, None), 64)
    panel, rejects = build_miner_panel(pages.frame(spark), PARAMS)
    assert {r.uid: (r.incentive, r.trust) for r in panel.collect()} == {1: (1.0, 1.0), 4: (0.25, 0.0)}
    assert {(r.uid, r.field, r.reason) for r in rejects.collect()} == {(2, "incentive", "not_numeric"), (3, "incentive", "not_numeric")}


def test_items_of_kept_pages_in_arrival_order(spark):
    pages = Pages()
    pages.add(1, P.MINER_ENDPOINT, 1, 429, "wait", 64)
    pages.add(1, P.MINER_ENDPOINT, 1, 200, _body([{"uid": 5, "trust": None}, {"uid": "x y"}], 2), 64)
    pages.copy_last()
    pages.add(2, P.MINER_ENDPOINT, 1, 200, _body([{"uid": 7}], None), 3)
    pages.add(1, P.MINER_ENDPOINT, 2, 200, _body([{}], None), 64)
    pages.add(1, P.MINER_ENDPOINT, 3, 200, _body([{"uid": 9}], None), 64)  # after the last page
    pages.add(3, P.PRICE_ENDPOINT, 1, 500, "<html>")
    rows = P.page_items(pages.frame(spark)).select("request_id", "netuid", "page", "seq", "pos", "item").collect()
    assert sorted((*row[:5], json.loads(row.item)) for row in rows) == [
        (1, 64, 1, 1, 0, {"uid": 5, "trust": None}), (1, 64, 1, 1, 1, {"uid": "x y"}), (1, 64, 2, 2, 0, {}), (2, 3, 1, 1, 0, {"uid": 7})]


def test_low_trust_leaves_validators_out(spark, tmp_path):
    nan = float("nan")
    miners = [(0.2, 0.0), (0.6, 0.049), (5.0, 0.05), (7.0, 0.9), (0.0, 0.0), (None, 0.0), (nan, 0.0), (3.0, nan)]
    rows = [(DAY, 1, 64, uid, "h", 1.0, 1.0, incentive, 0.1, trust, 1.0, True) for uid, (incentive, trust) in enumerate(miners)]
    spark.createDataFrame(rows, MINER_PANEL).write.parquet(str(tmp_path / "panel"))
    found = panel_metrics.low_trust_miner_gini(spark, "", panel_table=str(tmp_path / "panel")).collect()
    # Shares 1/4 and 3/4: (-1/4 + 3/4) / 2.
    assert [(row.date, round(row.gini, 6), row.miner_count) for row in found] == [(DAY, 0.25, 2)]
