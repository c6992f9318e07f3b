"""Calendars, sample windows, interval snapshots and forward fill."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.functions.time import as_date, calendar_dates, epoch_at

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def sample_calendar(spark: SparkSession, start, end, step_days: int = 7, *,
                    end_inclusive: bool = False, column: str = "date") -> DataFrame:
    """Periodic sample dates anchored on ``start`` (not on calendar weeks).

    The calendar is a parameter, not data: its size is the number of
    periods, so joining it by broadcast is bounded.
    """
    days = calendar_dates(as_date(start), as_date(end), step_days, end_inclusive)
    if not days:
        return spark.range(0).select(F.lit(None).cast("date").alias(column))
    first, last = days[0], days[-1]
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr(f"INTERVAL {step_days} DAYS"))).alias(column))


def epoch_calendar(spark: SparkSession, start, end, step_days: int = 7, *, end_inclusive: bool = True,
                   column: str = "week") -> DataFrame:
    """Calendar with the beacon epoch at 00:00 UTC of each date."""
    cal = sample_calendar(spark, start, end, step_days, end_inclusive=end_inclusive, column=column)
    return cal.withColumn("epoch", epoch_at(F.col(column)))


#: Sample windows that a scan filter names one by one.
MOST_RANGES = 60


def _ts_literal(day: dt.date):
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def assign_sample_window(df: DataFrame, ts: str, start, end, step_days: int = 7,
                         window_seconds: int = 86_400, column: str = "sample_date") -> DataFrame:
    """Tag rows falling in ``[d, d + window)`` for sample dates ``d = start + k * step < end``.

    Windows repeat every ``step_days`` and are no longer than the step, so a
    row belongs to at most one window and the window follows from
    arithmetic on the timestamp: no join.  Literal ranges on ``ts`` come first,
    so that Parquet row groups outside the windows are skipped; ``df`` is read
    once for every ``MOST_RANGES`` windows.
    """
    start_d, end_d = as_date(start), as_date(end)
    step_micros = step_days * _MICROS_PER_DAY
    window_micros = window_seconds * _MICROS_PER_SECOND
    if window_micros > step_micros:
        raise ValueError("sample windows must not overlap (window longer than step)")
    start_micros = int(dt.datetime(start_d.year, start_d.month, start_d.day,
                                   tzinfo=dt.timezone.utc).timestamp()) * _MICROS_PER_SECOND
    days = [start_d + dt.timedelta(days=at) for at in range(0, (end_d - start_d).days, step_days)]
    offset = F.unix_micros(F.col(ts)) - F.lit(start_micros)
    k = F.floor(offset / F.lit(step_micros))
    inside = offset - k * F.lit(step_micros)
    sample = F.date_add(F.lit(start_d), (k * F.lit(step_days)).cast("int"))
    length = F.make_dt_interval(secs=F.lit(window_seconds))
    ranges = [(F.col(ts) >= _ts_literal(day)) & (F.col(ts) < _ts_literal(day) + length) for day in days]
    if window_micros == step_micros and days:  # windows without gaps
        ranges = [(F.col(ts) >= _ts_literal(days[0])) & (F.col(ts) < _ts_literal(days[-1]) + length)]
    near = [df.where(reduce(or_, ranges[at:at + MOST_RANGES])) for at in range(0, len(ranges), MOST_RANGES)] or [df.where(F.lit(False))]
    return (reduce(DataFrame.union, near)
            .withColumn(column, sample)
            .where((inside < F.lit(window_micros)) & (F.col(column) < F.lit(end_d))))


def active_in_periods(intervals: DataFrame, calendar: DataFrame, start: str, end: str,
                      period: str, epoch: str = "epoch") -> DataFrame:
    """Each interval row paired with every period whose epoch lies in ``[start, end)``.

    The calendar side is broadcast; it holds one row per period, a
    parameter-sized table, so this is a map-side range join.
    """
    cal = F.broadcast(calendar.select(period, epoch))
    cond = (F.col(start) <= F.col(epoch)) & (F.col(epoch) < F.col(end))
    return intervals.join(cal, on=cond, how="inner")


def forward_fill_daily(df: DataFrame, date: str = "date") -> DataFrame:
    """Carry each row forward to every day until the next row's date.

    The grid runs from the first date to the last inclusive and is not
    extended past it.  Intended for period-level series (one row per
    period), whose size is the number of periods; the ``lead`` window is
    over those rows only.
    """
    nxt = F.lead(F.col(date)).over(Window.orderBy(date))
    spans = df.withColumn("_next", nxt)
    days = F.sequence(F.col(date), F.coalesce(F.date_sub(F.col("_next"), 1), F.col(date)))
    others = [c for c in df.columns if c != date]
    return spans.select(F.explode(days).alias(date), *others)


def as_of(rows: DataFrame, series: DataFrame, keys: Sequence[str], at: str, value: str) -> DataFrame:
    """Add the latest ``value`` of ``series`` up to and including each row's ``at``; null if there is none.

    ``series`` has one row per ``keys`` and ``at``.  Both sides are lined up
    by ``at`` and the last value is carried along, so nothing is compared pair
    by pair.  Intended for daily or rarer series: a key's rows are ordered in one task.
    """
    keys = list(keys)
    lined = rows.withColumns({"_row": F.lit(True), value: F.lit(None).cast(series.schema[value].dataType)}).unionByName(
        series.select(*keys, at, value), allowMissingColumns=True)
    # A value of the same day comes before the rows that look for it.
    before = Window.partitionBy(*keys).orderBy(at, F.col("_row").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return lined.withColumn(value, F.last(value, ignorenulls=True).over(before)).where("_row").drop("_row")


def slice_period(df: DataFrame, value, column: str = "date") -> DataFrame:
    """Rows of one period (a pushed-down equality filter)."""
    return df.where(F.col(column) == F.lit(as_date(value)))
