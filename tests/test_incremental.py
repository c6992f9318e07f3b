"""Resume, streaming restarts and late rows."""

import datetime as dt
import os
import shutil
import glob

from pyspark.sql import functions as F
from stakelens.plans import incremental
from stakelens.plans.miners import PanelParams, build_miner_panel, read_pages, split_params
from compare import normalized


def test_resume_fills_missing_dates_only(spark, small_dir, tmp_path):
    params = PanelParams()
    pages = read_pages(spark, small_dir)
    table = str(tmp_path / "panel")
    first = split_params(params, 3)[0]
    build_miner_panel(pages, first)[0].write.parquet(table)
    before = {f for f in os.listdir(table) if f.endswith(".parquet")}
    incremental.resume_miner_panel(spark, pages, table, params)
    final = incremental.resume_miner_panel(spark, pages, table, params)
    assert before <= {f for f in os.listdir(table) if f.endswith(".parquet")}
    full = build_miner_panel(pages, params)[0]
    assert normalized(final.collect()) == normalized(full.collect())


def test_merge_rewrites_only_touched_dates(spark, small_dir, tmp_path):
    pages, table = read_pages(spark, small_dir), str(tmp_path / "panel")
    full = build_miner_panel(pages)[0]
    last = full.agg(F.max("date")).first()[0]
    full.where(F.col("date") < F.lit(last)).write.parquet(table)
    files = lambda: {f for f in glob.glob(f"{table}/date=*/*.parquet") if f"date={last}" not in f}
    incremental.merge_miner_pages(spark, pages, pages.where(F.col("date") == F.lit(last)), table)
    before = files()
    merged = incremental.merge_miner_pages(spark, pages, pages.where(F.col("date") == F.lit(last)), table)
    assert before and files() == before
    assert normalized(merged.collect()) == normalized(full.collect())


def _land(spark, df, folder, name):
    stage = f"{folder}/_{name}"
    df.coalesce(1).write.parquet(stage)
    for f in glob.glob(f"{stage}/part-*.parquet"):
        shutil.copy(f, f"{folder}/{name}.parquet")
