"""The end-to-end run writes every output and fails on a bad registry epoch."""

import json
import os
import shutil

import pytest

from stakelens.plans.run import OUTPUTS, run_all


def test_run_writes_every_output_and_is_repeatable(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    first = run_all(spark, small_dir, out)
    assert [r[0] for r in first] == list(OUTPUTS)
    assert all(written for _, written, _ in first)
    counts = dict((name, n) for name, _, n in first)
    assert counts["daily_concentration"] == 183 and counts["weekly_concentration"] == 27
    csv = [f for f in os.listdir(f"{out}/daily_concentration") if f.endswith(".csv")]
    header, row = open(f"{out}/daily_concentration/{csv[0]}").read().splitlines()[:2]
    assert header == "date,gini,entity_count,total_validators,nakamoto_33"
    assert row.startswith("2024-08-24 00:00:00+00:00,")
    assert run_all(spark, small_dir, out) == first


def test_run_fails_on_a_bad_epoch(spark, small_dir, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("api_pages", "metagraph_history", "pool_history", "subnets"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), tables / f"{name}.parquet")
    # Made-up registry element whose activation epoch is not a number.
    bad = json.dumps({"validator": {"withdrawal_credentials": "0xab", "activation_epoch": "soon",
                                    "exit_epoch": "18446744073709551615"}})
    spark.createDataFrame([(0, bad)], "pos bigint, record string").write.parquet(
        str(tables / "registry_records.parquet"))
    with pytest.raises(Exception, match="non-numeric epoch"):
        run_all(spark, str(tables), str(tmp_path / "out"))


def test_jobs_write_their_outputs(spark, small_dir, tmp_path):
    from stakelens.plans import history, miners, panel_metrics, validators

    out = str(tmp_path)
    panel = miners.miner_snapshots(spark, small_dir, output=out)
    assert panel.count() == miners.miner_snapshots(spark, small_dir).count()
    assert os.path.isdir(f"{out}/miner_rejects")
    assert panel_metrics.normalized_emission(spark, small_dir, output=f"{out}/normalized").count() > 0
    clean = history.metagraph_clean(spark, small_dir, output=out)
    assert clean.count() == history.metagraph_clean(spark, small_dir).count()
    assert os.path.isdir(f"{out}/metagraph_quarantine")
    daily = history.daily_miner_panel(spark, small_dir, output=f"{out}/daily_panel")
    assert any(name.startswith("date=") for name in os.listdir(f"{out}/daily_panel"))
    assert daily.count() == history.daily_miner_panel(spark, small_dir).count()
    assert validators.validators(spark, small_dir, output=out).count() == 120
    assert os.path.isdir(f"{out}/registry_rejects")
    assert validators.entity_history(spark, small_dir, output=f"{out}/history").count() > 0
    validators.daily_concentration(spark, small_dir, output=f"{out}/daily_csv")
    assert spark.read.option("header", True).csv(f"{out}/daily_csv").count() == 183
