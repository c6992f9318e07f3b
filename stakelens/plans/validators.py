"""Validator ownership: registry to weekly entity history to concentration.

The flow rebuilds, for each weekly snapshot, how many active validators each
entity (withdrawal credentials) runs, then measures how concentrated that
ownership is (Gini on raw counts, Nakamoto coefficients) and carries the
weekly series forward to days so it lines up with daily series.

Defaults: weekly snapshots from 2024-08-24 to 2025-02-22 inclusive (27 weeks)
at 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.functions.time import as_date, epoch_of_python_date
from stakelens.operators.concentration import (
    GINI_EPSILON,
    concentration,
    concentration_from_runs,
    herfindahl,
    lorenz_points,
    value_runs,
)
from stakelens.operators.periods import SnapshotCalendar, count_active, count_active_at, count_histogram
from stakelens.operators.temporal import forward_fill_daily, sample_calendar
from stakelens.sources import registry
from stakelens.sources.tables import ENTITY_HISTORY, read_saved, read_table

HISTORY_START = dt.date(2024, 8, 24)
HISTORY_END = dt.date(2025, 2, 22)
WEEK_DAYS = 7
MONTHS_START = dt.date(2021, 1, 1)
MONTHS_END = dt.date(2025, 2, 1)
NAKAMOTO_33 = 0.33
NAKAMOTO_51 = 0.51

# Distinct validator counts per week are few (distinct positive integers
# summing to the week's total number at most about sqrt(2 * total)), so the
# value runs of a week fit one task and need no value buckets.
_COUNT_BUCKETS = 1


# ---------------------------------------------------------------- registry

def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registry_records")


def validators(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One row per registry element with its entity and activation/exit epochs.

    With ``output``, the rejected elements are written to
    ``output/registry_rejects`` and the validators beside them in
    ``output/validators`` (the job fails first on a bad epoch); the written
    validators are returned.
    """
    records = read_records(spark, tables_dir)
    rows = registry.validators(records)
    if output is None:
        return rows
    from stakelens.sources.sinks import write_parquet

    base = output.rstrip("/")
    write_parquet(registry.rejects(records), f"{base}/registry_rejects")
    write_parquet(rows, f"{base}/validators")
    return spark.read.parquet(f"{base}/validators")


def registry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry elements that cannot count toward any entity, with the reason."""
    return registry.rejects(read_records(spark, tables_dir))


def registry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validators (by pubkey) listed in more than one registry element."""
    return registry.duplicates(read_records(spark, tables_dir))


# ---------------------------------------------------------- entity history

def build_entity_history(spark: SparkSession, validator_rows: DataFrame, start=HISTORY_START,
                         end=HISTORY_END, step_days: int = WEEK_DAYS) -> DataFrame:
    """Active validators per (week, entity) at each snapshot; no zero rows.

    Null entities are left out; ``'unknown'`` is an ordinary entity.
    """
    cal = SnapshotCalendar.of(start, end, step_days)
    return count_active(spark, validator_rows, ["entity_id"], "activation_epoch", "exit_epoch", cal,
                        period="week", count="validator_count")


def entity_history(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=HISTORY_END,
                   step_days: int = WEEK_DAYS, output: str | None = None) -> DataFrame:
    """Weekly number of active validators per entity over the snapshot calendar.

    With ``output``, the history is written there as Parquet (overwriting)
    and the written table is returned.
    """
    history = build_entity_history(spark, validators(spark, tables_dir), start, end, step_days)
    if output is None:
        return history
    from stakelens.sources.sinks import write_parquet
    from stakelens.sources.tables import read_parquet

    write_parquet(history, output)
    return read_parquet(spark, output, ENTITY_HISTORY)


def entity_history_monthly(spark: SparkSession, tables_dir: str, first: dt.date = MONTHS_START, last: dt.date = MONTHS_END,
                           output: str | None = None) -> DataFrame:
    """Active validators per entity on the first of every month, ``first`` to ``last`` inclusive.

    Validators are collapsed by the range of months in which they are active
    before those ranges are expanded.  With ``output``, the history is written
    there as Parquet (overwriting) and the written table is returned.
    """
    months = [dt.date(n // 12, n % 12 + 1, 1) for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    epochs = F.array(*[F.lit(epoch_of_python_date(month)).cast("long") for month in months])

    def months_before(epoch: str) -> Column:
        return F.size(F.filter(epochs, lambda month: month < F.col(epoch)))

    ranges = (validators(spark, tables_dir)
              .groupBy("entity_id", months_before("activation_epoch").alias("_from"), months_before("exit_epoch").alias("_to"))
              .agg(F.count(F.lit(1)).alias("_rows")).where("_from < _to and entity_id is not null"))
    active = ranges.select("entity_id", "_rows", F.explode(F.sequence("_from", F.col("_to") - 1)).alias("_month"))
    history = active.groupBy("entity_id", "_month").agg(F.sum("_rows").alias("validator_count")).select(
        F.add_months(F.lit(months[0]), F.col("_month")).alias("month"), "entity_id", "validator_count")
    if output is None:
        return history
    history.write.mode("overwrite").parquet(output)
    return spark.read.schema(history.schema).parquet(output)


def append_entity_history(spark: SparkSession, validator_rows: DataFrame, existing: DataFrame,
                          start=HISTORY_START, end=HISTORY_END, step_days: int = WEEK_DAYS) -> DataFrame:
    """Rows for the calendar weeks missing from ``existing`` only.

    The weeks already present are found with a distinct on the existing
    table's ``week`` column (a calendar-sized result).  Only the missing
    weeks' snapshots are computed: the calendar is cut to them, so no
    written week is recomputed.
    """
    cal = SnapshotCalendar.of(start, end, step_days)
    written = {row[0] for row in existing.select("week").distinct().collect()}
    missing = [d for d in cal.dates if d not in written]
    parts = []
    for lo, hi in _runs_of_consecutive(missing, cal.step_days):
        parts.append(build_entity_history(spark, validator_rows, lo, hi, cal.step_days))
    if not parts:
        return existing.limit(0).select("entity_id", "validator_count", "week")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _runs_of_consecutive(days: list[dt.date], step: int) -> list[tuple[dt.date, dt.date]]:
    runs: list[tuple[dt.date, dt.date]] = []
    for d in days:
        if runs and (d - runs[-1][1]).days == step:
            runs[-1] = (runs[-1][0], d)
        else:
            runs.append((d, d))
    return runs


def active_validators_at(spark: SparkSession, tables_dir: str, day=HISTORY_END) -> DataFrame:
    """Active validators per entity at 00:00 UTC of one date."""
    epoch = epoch_of_python_date(as_date(day))
    return count_active_at(validators(spark, tables_dir), ["entity_id"], "activation_epoch", "exit_epoch", epoch)


# ------------------------------------------------------------ concentration

def concentration_of_history(history: DataFrame, period: str = "week") -> DataFrame:
    """Gini, entity count, validator total and 33% Nakamoto per period."""
    runs = value_runs(history, [period], "validator_count", buckets=_COUNT_BUCKETS)
    c = concentration_from_runs(runs, [period], epsilon=GINI_EPSILON, nakamoto={"nakamoto_33": NAKAMOTO_33})
    return c.select(F.col(period).alias("date"), "gini", F.col("n").alias("entity_count"),
                    F.col("total").alias("total_validators"), "nakamoto_33")


def weekly_concentration(spark: SparkSession, tables_dir: str, history_table: str | None = None) -> DataFrame:
    """Concentration of validator ownership at each weekly snapshot, of the saved history if one is given."""
    if history_table is not None:
        return concentration_of_history(read_saved(spark, history_table, ENTITY_HISTORY))
    return concentration_of_history(entity_history(spark, tables_dir))


def daily_from_weekly(weekly: DataFrame) -> DataFrame:
    """Weekly rows carried forward to every day from the first to the last week."""
    return forward_fill_daily(weekly, "date").select(
        "date", "gini", "entity_count", "total_validators", "nakamoto_33")


def daily_concentration(spark: SparkSession, tables_dir: str, output: str | None = None,
                        history_table: str | None = None) -> DataFrame:
    """Weekly validator concentration carried forward to every day.

    With ``output``, the series is also written there as CSV with a header
    row and no index column.
    """
    daily = daily_from_weekly(weekly_concentration(spark, tables_dir, history_table))
    if output is not None:
        from stakelens.sources.sinks import write_csv

        write_csv(daily, output, date_columns=["date"])
    return daily


def head_daily_concentration(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` days of the daily validator concentration series."""
    return (daily_concentration(spark, tables_dir).orderBy("date").limit(n)
            .select("date", "gini", "entity_count", "nakamoto_33"))


def concentration_of_histogram(hist: DataFrame, period: str = "period") -> DataFrame:
    """Concentration per period from ``period, x, entities`` count histograms."""
    runs = value_runs(hist, [period], "x", buckets=_COUNT_BUCKETS, weight="entities")
    c = concentration_from_runs(runs, [period], epsilon=GINI_EPSILON, nakamoto={"nakamoto_33": NAKAMOTO_33},
                                exact=True)
    return c.select(F.col(period).alias("date"), "gini", F.col("n").alias("entity_count"),
                    F.col("total").alias("total_validators"), "nakamoto_33")


def validator_daily_concentration(spark: SparkSession, tables_dir: str, start=HISTORY_START,
                                  end=HISTORY_END) -> DataFrame:
    """Exact daily snapshots (one per day) instead of forward-filled weeks.

    Computed from per-day histograms of entity counts built from change
    points, never from one row per (entity, day).
    """
    cal = SnapshotCalendar.of(start, end, 1)
    hist = count_histogram(spark, validators(spark, tables_dir), "entity_id", "activation_epoch", "exit_epoch", cal)
    return concentration_of_histogram(hist)


def nakamoto_51(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly majority Nakamoto coefficient (51% of active validators)."""
    runs = value_runs(entity_history(spark, tables_dir), ["week"], "validator_count", buckets=_COUNT_BUCKETS)
    c = concentration_from_runs(runs, ["week"], nakamoto={"nakamoto_51": NAKAMOTO_51})
    return c.select(F.col("week").alias("date"), "nakamoto_51")


def lorenz_curve_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lorenz curve points of validator ownership per week."""
    pts = lorenz_points(entity_history(spark, tables_dir), ["week"], "validator_count", buckets=_COUNT_BUCKETS)
    return pts.select("week", "validator_count", F.col("at_or_below").alias("entities_at_or_below"),
                      "population_share", F.col("value_share").alias("validator_share"))


def approx_weekly_gini(spark: SparkSession, tables_dir: str, class_ratio: float = 1.01, start=HISTORY_START,
                       end=HISTORY_END, step_days: int = WEEK_DAYS) -> DataFrame:
    """Weekly Gini from log-spaced count classes, for very large registries.

    Starts from the per-week histogram of entity counts built from change
    points (``count_histogram``), so no (entity, week) rows are formed.
    Count values of a week are grouped into classes ``[r^j, r^(j+1))`` with
    exact sizes and sums per class; within a class the values are placed at
    the class mean.  Counts below ``1 / (r - 1)`` get a class each, so small
    counts stay exact, and the error elsewhere is bounded by the class width.
    Entity count and validator total are exact.
    """
    cal = SnapshotCalendar.of(start, end, step_days)
    hist = count_histogram(spark, validators(spark, tables_dir), "entity_id", "activation_epoch", "exit_epoch",
                           cal, period="week")
    x = F.col("x").cast("double")
    cls = F.floor(F.log(float(class_ratio), x)).cast("long")
    classes = (hist.groupBy("week", cls.alias("_class"))
               .agg(F.sum("entities").alias("c"), F.sum(x * F.col("entities")).alias("s"), F.min(x).alias("lo")))
    w = Window.partitionBy("week").orderBy("_class")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cl = classes.select(
        "week", "c", "s",
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("below"),
        F.sum("c").over(whole).alias("n"), F.sum("s").over(whole).alias("total"),
        F.min("lo").over(whole).alias("vmin"))
    # A class of c values with mean s / c at positions below+1 .. below+c
    # adds (s / c) * c * (2 * below + c - n) to the numerator.
    num = F.sum(F.col("s") * (2 * F.col("below") + F.col("c") - F.col("n")).cast("double"))
    n = F.max("n").cast("double")
    total = F.max("total")
    shift = F.least(F.max("vmin"), F.lit(0.0))
    gini = F.try_divide(num, n * (total - n * shift + n * F.lit(GINI_EPSILON)))
    return (cl.groupBy("week")
            .agg(gini.alias("gini"), F.max("n").cast("long").alias("entity_count"),
                 F.max("total").cast("long").alias("total_validators"))
            .select(F.col("week").alias("date"), "gini", "entity_count", "total_validators"))


# ----------------------------------------------------------------- reports

def history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct entities and distinct weeks of the entity history."""
    h = entity_history(spark, tables_dir)
    return h.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("entity_id").alias("entities"),
                 F.count_distinct("week").alias("weeks"))


def first_periods(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` earliest snapshot weeks with their row counts."""
    h = entity_history(spark, tables_dir)
    return h.groupBy("week").agg(F.count(F.lit(1)).alias("rows")).orderBy("week").limit(n)


def estimated_rewards(spark: SparkSession, tables_dir: str, rate: float = 1.0) -> DataFrame:
    """Rewards per entity proportional to its validator-weeks."""
    h = entity_history(spark, tables_dir)
    per = h.groupBy("entity_id").agg(F.sum("validator_count").alias("validator_weeks"))
    grand = h.agg(F.sum("validator_count")).scalar()
    return per.select("entity_id", "validator_weeks",
                      (F.col("validator_weeks") * F.lit(float(rate))).alias("estimated_rewards"),
                      (F.col("validator_weeks") / grand).alias("reward_share"))


def top_entities_weekly(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest entities of each week with share and cumulative share."""
    h = entity_history(spark, tables_dir)
    totals = h.groupBy("week").agg(F.sum("validator_count").alias("_total"))
    w = Window.partitionBy("week").orderBy(F.desc("validator_count"), F.asc("entity_id"))
    top = h.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    top = top.join(totals, "week")
    share = F.col("validator_count") / F.col("_total")
    cum = Window.partitionBy("week").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return top.select("week", F.col("rank").cast("int").alias("rank"), "entity_id", "validator_count",
                      share.alias("share"), F.sum(share).over(cum).alias("cumulative_share"))


def entity_weekly_change(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=HISTORY_END,
                         step_days: int = WEEK_DAYS) -> DataFrame:
    """Week-over-week change of each entity's active validator count."""
    h = entity_history(spark, tables_dir, start, end, step_days)
    cal = sample_calendar(spark, start, end, step_days, end_inclusive=True, column="week")
    now = h.select("week", "entity_id", F.col("validator_count").alias("now"))
    before = h.select(F.date_add("week", step_days).alias("week"), "entity_id",
                      F.col("validator_count").alias("before"))
    both = now.join(before, ["week", "entity_id"], "full_outer")
    first = as_date(start)
    both = both.join(F.broadcast(cal), "week").where(F.col("week") > F.lit(first))
    cur = F.coalesce("now", F.lit(0)).cast("long")
    prev = F.coalesce("before", F.lit(0)).cast("long")
    change = cur - prev
    status = (F.when(prev == 0, F.lit("entered")).when(cur == 0, F.lit("exited"))
              .when(change > 0, F.lit("grew")).when(change < 0, F.lit("shrank")).otherwise(F.lit("same")))
    return both.select("week", "entity_id", cur.alias("validator_count"), prev.alias("previous_count"),
                       change.alias("change"), status.alias("status"))


def concentration_of_counts(df: DataFrame, period: str, value: str) -> DataFrame:
    """Gini with Nakamoto 33 of an arbitrary count column per period."""
    return concentration(df, [period], value, nakamoto={"nakamoto_33": NAKAMOTO_33}, buckets=_COUNT_BUCKETS)


# ----------------------------------------------------------------- landing

def land_registry(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Persist the registry elements once as JSON Lines and report how many.

    ``output`` defaults to a new folder under the shared checkpoint folder.
    """
    import uuid

    from stakelens.session import shared_dir

    path = output or f"{shared_dir(spark)}/landed-registry-{uuid.uuid4().hex}"
    count = registry.land_registry(read_records(spark, tables_dir), path)
    return spark.createDataFrame([(count,)], "record_count bigint")


def herfindahl_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly Herfindahl-Hirschman index of validator ownership by entity."""
    found = herfindahl(entity_history(spark, tables_dir), ["week"], "validator_count")
    return found.select(F.col("week").alias("date"), "hhi", F.col("effective").alias("effective_entities"),
                        F.col("n").alias("entity_count"))
