"""Validator-ownership flow: registry parsing, history, concentration."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, normalized
from stakelens.plans import incremental
from stakelens.plans import validators as V
from stakelens.plans import validators_sql
from stakelens.sources import registry

NEVER = "18446744073709551615"


def _wrapped(creds, act, ext, drop=()):
    v = {"pubkey": f"0x{abs(hash((creds, act, ext))):x}", "withdrawal_credentials": creds,
         "activation_epoch": act, "exit_epoch": ext}
    for key in drop:
        v.pop(key)
    return json.dumps({"index": "1", "balance": "32000000000", "status": "active_ongoing", "validator": v})


def golden_records(spark):
    # Made-up registry elements covering the entity and epoch rules.
    elements = [
        _wrapped("A", "0", NEVER),
        _wrapped("A", "306337", NEVER),
        _wrapped("A", 306338, NEVER),
        _wrapped("B", "0", "307912"),
        _wrapped("x", "0", "x", drop=("withdrawal_credentials", "exit_epoch")),
        _wrapped("C", "0", NEVER, drop=("activation_epoch",)),
        _wrapped(None, "0", NEVER),
        json.dumps({"pubkey": "0xd", "withdrawal_credentials": "D", "activation_epoch": "307912",
                    "exit_epoch": "307913"}),
    ]
    return spark.createDataFrame(list(enumerate(elements)), "pos bigint, record string")


def test_golden_history_and_concentration(spark):
    rows = registry.validators(golden_records(spark))
    hist = V.build_entity_history(spark, rows, "2024-08-24", "2024-09-07")
    got = sorted((r.week, r.entity_id, r.validator_count) for r in hist.collect())
    w1, w2, w3 = dt.date(2024, 8, 24), dt.date(2024, 8, 31), dt.date(2024, 9, 7)
    assert got == sorted([(w1, "A", 2), (w1, "B", 1), (w1, "unknown", 1), (w2, "A", 3), (w2, "D", 1),
                          (w2, "unknown", 1), (w3, "A", 3), (w3, "unknown", 1)])
    weekly = {r.date: r for r in V.concentration_of_history(hist).collect()}
    assert weekly[w1].gini == pytest.approx(0.166666654167, abs=1e-11)
    assert weekly[w2].gini == pytest.approx(0.266666650667, abs=1e-11)
    assert weekly[w3].gini == pytest.approx(0.249999987500, abs=1e-11)
    assert [(weekly[w].entity_count, weekly[w].total_validators, weekly[w].nakamoto_33) for w in (w1, w2, w3)] \
        == [(3, 4, 1), (3, 5, 1), (2, 4, 1)]
    daily = V.daily_from_weekly(V.concentration_of_history(hist)).collect()
    assert len(daily) == 15
    assert sum(r.gini for r in daily) / 15 == pytest.approx(0.218888874756, abs=1e-11)


def test_entities_and_epochs(spark):
    got = {r.pos: r for r in registry.validators(golden_records(spark)).collect()}
    assert got[4].entity_id == "unknown" and got[4].exit_epoch == 9223372036854775807
    assert got[5].activation_epoch == 9223372036854775807
    assert got[6].entity_id is None
    assert got[7].entity_id == "D" and got[7].activation_epoch == 307912


def test_bad_epoch_fails_the_job_and_is_rejected(spark):
    # Made-up elements with a null and a non-numeric epoch.
    bad = spark.createDataFrame([(0, _wrapped("A", None, NEVER)), (1, _wrapped("A", "soon", NEVER)),
                                 (2, "not json"), (3, _wrapped(None, "1", NEVER)), (4, _wrapped("A", "1", NEVER))],
                                "pos bigint, record string")
    with pytest.raises(Exception, match="non-numeric epoch"):
        registry.validators(bad).collect()
    reasons = {r.pos: r.reason for r in registry.rejects(bad).collect()}
    assert reasons == {0: "bad_epoch", 1: "bad_epoch", 2: "unparsable", 3: "null_entity"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(tables)
    for name in ["validators", "entity_history", "weekly_concentration", "daily_concentration",
                 "nakamoto_51", "lorenz_curve_weekly", "top_entities_weekly", "entity_weekly_change",
                 "validator_daily_concentration", "registry_duplicates", "estimated_rewards",
                 "active_validators_at", "history_summary", "first_periods", "head_daily_concentration",
                 "herfindahl_weekly", "registry_rejects"]:
        assert_same(getattr(V, name)(spark, tables), con, getattr(validators_sql, name.upper() + "_SQL"))


def test_daily_snapshots_equal_weekly_on_week_dates(spark, small_dir):
    weekly = {r.date: tuple(r) for r in V.weekly_concentration(spark, small_dir).collect()}
    daily = {r.date: tuple(r) for r in V.validator_daily_concentration(spark, small_dir).collect()}
    for day, row in weekly.items():
        assert daily[day] == pytest.approx(row)


def test_approx_gini_within_two_percent(spark, small_dir):
    exact = {r.date: r for r in V.weekly_concentration(spark, small_dir).collect()}
    for r in V.approx_weekly_gini(spark, small_dir).collect():
        assert r.gini == pytest.approx(exact[r.date].gini, rel=0.02)
        assert (r.entity_count, r.total_validators) == (exact[r.date].entity_count, exact[r.date].total_validators)


@pytest.mark.parametrize("wrapped", [True, False])
def test_document_load_splits_and_round_trips(spark, small_dir, tmp_path, wrapped):
    records = V.read_records(spark, small_dir).orderBy("pos").collect()
    body = ",".join(r.record for r in records)
    path = tmp_path / "registry.json"
    path.write_text(('{"execution_optimistic":false,"data":[' + body + "]}") if wrapped else ("[" + body + "]"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = registry.load_document(spark, str(path))
        assert df.rdd.getNumPartitions() > 1
        got = [(r.pos, json.loads(r.record)) for r in df.orderBy("pos").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, json.loads(r.record)) for i, r in enumerate(records)]
    whole = registry.load_document(spark, str(path), split_elements=False)
    assert [(r.pos, json.loads(r.record)) for r in whole.orderBy("pos").collect()] == got


def test_document_without_data_key_gives_no_rows(spark, tmp_path):
    path = tmp_path / "empty.json"
    path.write_text('{"other": [1, 2]}')
    assert registry.load_document(spark, str(path)).count() == 0


def test_land_registry_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "landed")
    count = V.land_registry(spark, small_dir, out).first().record_count
    original = sorted(r.record for r in V.read_records(spark, small_dir).collect())
    assert count == len(original)
    assert sorted(r.record for r in registry.read_landed_registry(spark, out).collect()) == original


def test_append_history_equals_full_run(spark, small_dir, tmp_path):
    rows = V.validators(spark, small_dir)
    table = str(tmp_path / "history")
    V.build_entity_history(spark, rows, V.HISTORY_START, dt.date(2024, 10, 5)).write.parquet(table)
    incremental.append_entity_history(spark, rows, table)
    final = incremental.append_entity_history(spark, rows, table)
    full = V.build_entity_history(spark, rows)
    assert normalized(final.collect()) == normalized(full.select(*final.columns).collect())
    assert final.where(F.col("week") == V.HISTORY_START).count() > 0


@pytest.mark.parametrize("step", [1, 7])
def test_histogram_equals_expanded_counts(spark, small_dir, step):
    from stakelens.operators.periods import SnapshotCalendar, count_active, count_histogram

    rows = V.validators(spark, small_dir)
    cal = SnapshotCalendar.of(V.HISTORY_START, V.HISTORY_END, step)
    hist = count_histogram(spark, rows, "entity_id", "activation_epoch", "exit_epoch", cal)
    per = count_active(spark, rows, ["entity_id"], "activation_epoch", "exit_epoch", cal, period="p", count="n")
    want = per.groupBy("p", "n").count().collect()
    assert normalized(hist.collect()) == normalized(want)


def test_herfindahl_of_equal_entities(spark):
    import datetime as dt

    from stakelens.operators.concentration import herfindahl

    rows = [("a", 3, dt.date(2024, 8, 24)), ("b", 3, dt.date(2024, 8, 24)), ("c", 3, dt.date(2024, 8, 24)),
            ("a", 9, dt.date(2024, 8, 31)), ("b", 1, dt.date(2024, 8, 31))]
    h = spark.createDataFrame(rows, "entity_id string, validator_count bigint, week date")
    got = {r.week: r for r in herfindahl(h, ["week"], "validator_count").collect()}
    assert got[dt.date(2024, 8, 24)].effective == pytest.approx(3.0)
    assert got[dt.date(2024, 8, 31)].hhi == pytest.approx(0.82)


def test_rejects_match_sql_on_edge_elements(spark):
    import duckdb

    # Made-up elements: null, text, fractional and negative epochs, non-JSON,
    # a bare array, null credentials, and a valid bare object.
    elements = [json.dumps({"validator": {"withdrawal_credentials": "a", "activation_epoch": None, "exit_epoch": NEVER}}),
                json.dumps({"validator": {"withdrawal_credentials": "a", "activation_epoch": "soon"}}),
                json.dumps({"validator": {"withdrawal_credentials": "a", "activation_epoch": 1.5}}),
                json.dumps({"validator": {"withdrawal_credentials": "a", "activation_epoch": -3}}),
                "not json", "[1, 2]",
                json.dumps({"validator": {"withdrawal_credentials": None, "activation_epoch": "1"}}),
                json.dumps({"withdrawal_credentials": "b", "activation_epoch": 5, "exit_epoch": 18446744073709551615})]
    df = spark.createDataFrame(list(enumerate(elements)), "pos bigint, record string")
    con = duckdb.connect()
    con.register("registry_records", df.toPandas())
    assert_same(registry.rejects(df), con, validators_sql.REGISTRY_REJECTS_SQL)
    assert [r.reason for r in registry.rejects(df).orderBy("pos").collect()] == \
        ["bad_epoch"] * 4 + ["unparsable"] * 2 + ["null_entity"]


def test_concentration_of_a_saved_history_with_text_weeks(spark, small_dir, tmp_path):
    path = str(tmp_path / "history")
    V.entity_history(spark, small_dir).withColumn("week", F.col("week").cast("string")).write.parquet(path)
    saved = V.weekly_concentration(spark, small_dir, history_table=path)
    assert normalized(saved.collect()) == normalized(V.weekly_concentration(spark, small_dir).collect())
