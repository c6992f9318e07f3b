"""End-to-end run of both flows with parameters, writing every output.

Miner flow: saved pages -> ``miner_snapshots`` -> ``normalized_emission`` and
``daily_incentive_gini``.  Validator flow: registry -> ``validators`` ->
``entity_history`` -> ``weekly_concentration`` -> ``daily_concentration``
(CSV).  Each written table is read back as the next step's input, so every
step starts from stored data rather than recomputing its upstream, and a
lost executor only repeats the current step.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from stakelens.plans import panel_metrics, validators
from stakelens.plans.miners import PanelParams, build_miner_panel, read_pages
from stakelens.session import shared_dir
from stakelens.sources.sinks import write_csv, write_parquet
from stakelens.sources.tables import ENTITY_HISTORY, MINER_PANEL, read_parquet

OUTPUTS = ("miner_snapshots", "normalized_emission", "daily_incentive_gini", "validators", "entity_history",
           "weekly_concentration", "daily_concentration")


def run_all(spark: SparkSession, tables_dir: str, output_dir: str, *, panel: PanelParams | None = None,
            history_start: dt.date = validators.HISTORY_START, history_end: dt.date = validators.HISTORY_END,
            history_step_days: int = validators.WEEK_DAYS, budget: float = panel_metrics.EMISSION_BUDGET,
            check_budget: bool = True) -> list[tuple[str, bool, int]]:
    """Run both flows; return ``(output, written, row_count)`` per output.

    Dropped miner items are kept in ``miner_rejects`` beside the outputs.

    Fails when a registry element has a null or non-numeric epoch, and, with
    ``check_budget``, when a date's normalized emission misses the budget.
    """
    panel = panel or PanelParams()
    out = output_dir.rstrip("/")
    report: list[tuple[str, bool, int]] = []

    snapshots, rejects = build_miner_panel(read_pages(spark, tables_dir), panel)
    write_parquet(rejects, f"{out}/miner_rejects")
    wrote = write_parquet(snapshots, f"{out}/miner_snapshots", skip_empty=True)
    if wrote:
        stored = read_parquet(spark, f"{out}/miner_snapshots", MINER_PANEL)
        report.append(("miner_snapshots", True, stored.count()))
    else:
        stored = spark.createDataFrame([], MINER_PANEL)
        report.append(("miner_snapshots", False, 0))
    for name, df in (("normalized_emission", panel_metrics.normalize_emission(stored, budget)),
                     ("daily_incentive_gini", panel_metrics.incentive_gini(stored))):
        write_parquet(df, f"{out}/{name}")
        report.append((name, True, spark.read.parquet(f"{out}/{name}").count()))
    if check_budget:
        panel_metrics.assert_budget(panel_metrics.budget_check(spark.read.parquet(f"{out}/normalized_emission"),
                                                               budget))

    write_parquet(validators.validators(spark, tables_dir), f"{out}/validators")
    vrows = spark.read.parquet(f"{out}/validators")
    report.append(("validators", True, vrows.count()))
    history = validators.build_entity_history(spark, vrows, history_start, history_end, history_step_days)
    write_parquet(history, f"{out}/entity_history")
    hist = read_parquet(spark, f"{out}/entity_history", ENTITY_HISTORY)
    report.append(("entity_history", True, hist.count()))
    write_parquet(validators.concentration_of_history(hist), f"{out}/weekly_concentration")
    weekly = spark.read.parquet(f"{out}/weekly_concentration")
    report.append(("weekly_concentration", True, weekly.count()))
    daily = validators.daily_from_weekly(weekly)
    write_csv(daily, f"{out}/daily_concentration", date_columns=["date"])
    rows = spark.read.option("header", True).csv(f"{out}/daily_concentration").count()
    report.append(("daily_concentration", True, rows))
    return report


def concentration_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Run both flows end to end and report what was written.

    ``output_dir`` defaults to a new folder under the shared checkpoint
    folder.  Keyword parameters are passed to ``run_all``.
    """
    out = output_dir or f"{shared_dir(spark)}/concentration-run-{uuid.uuid4().hex}"
    report = run_all(spark, tables_dir, out, **params)
    return spark.createDataFrame(report, "output string, written boolean, row_count bigint")
