"""Counting interval rows active at periodic snapshot instants.

A validator is active at a snapshot when ``activation <= epoch < exit``.
Snapshots every ``step_days`` at 00:00 UTC have epochs
``e0 + k * (step_days * 86400 / 384)``; when the step is a whole number of
epochs (true for days and weeks: 225 and 1575 epochs) the active snapshots of
an interval form the index range ``[first, last]`` found by arithmetic.  Rows
are then collapsed by ``(group, first, last)`` before the ranges are expanded,
so the expansion grows with distinct intervals per group, never with the
number of rows, and no join is needed.  Other steps fall back to a broadcast
range join with the (parameter-sized) calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.functions.time import (
    GENESIS_TIME,
    SECONDS_PER_EPOCH,
    as_date,
    calendar_dates,
    epoch_of_python_date,
)
from stakelens.operators.temporal import active_in_periods, epoch_calendar


@dataclass(frozen=True)
class SnapshotCalendar:
    """Snapshot dates ``start + k * step_days`` up to ``end`` inclusive."""

    start: dt.date
    end: dt.date
    step_days: int = 7
    genesis: int = GENESIS_TIME
    epoch_seconds: int = SECONDS_PER_EPOCH

    @classmethod
    def of(cls, start, end, step_days: int = 7) -> "SnapshotCalendar":
        return cls(as_date(start), as_date(end), step_days)

    @property
    def dates(self) -> list[dt.date]:
        return calendar_dates(self.start, self.end, self.step_days, True)

    @property
    def periods(self) -> int:
        return len(self.dates)

    @property
    def first_epoch(self) -> int:
        return epoch_of_python_date(self.start, self.genesis, self.epoch_seconds)

    @property
    def epochs_per_step(self) -> int | None:
        seconds = self.step_days * 86_400
        return seconds // self.epoch_seconds if seconds % self.epoch_seconds == 0 else None

    def date_of(self, index: Column) -> Column:
        return F.date_add(F.lit(self.start), (index * F.lit(self.step_days)).cast("int"))


def _ceil_div(num: Column, den: int) -> Column:
    return F.ceil(num.cast("double") / F.lit(float(den))).cast("long")


def active_index_range(start_epoch: Column, end_epoch: Column, cal: SnapshotCalendar) -> tuple[Column, Column]:
    """First and last snapshot index with ``start <= epoch_k < end`` (empty when first > last)."""
    d = cal.epochs_per_step
    e0 = cal.first_epoch
    lo, hi = e0 - d, e0 + (cal.periods + 1) * d
    s = F.least(F.greatest(start_epoch, F.lit(lo)), F.lit(hi))
    e = F.least(F.greatest(end_epoch, F.lit(lo)), F.lit(hi))
    first = F.greatest(_ceil_div(s - F.lit(e0), d), F.lit(0))
    last = F.least(_ceil_div(e - F.lit(e0), d) - F.lit(1), F.lit(cal.periods - 1))
    return first, last


def count_active(spark: SparkSession, rows: DataFrame, groups: Sequence[str], start: str, end: str,
                 cal: SnapshotCalendar, period: str = "week", count: str = "validator_count") -> DataFrame:
    """Rows active at each snapshot, counted per ``(period, groups)``; no zero counts.

    Rows whose group columns are null are not counted.
    """
    groups = list(groups)
    if cal.periods == 0:
        return spark.createDataFrame([], rows.select(*groups).schema).select(
            *groups, F.lit(0).cast("long").alias(count), F.lit(None).cast("date").alias(period)).limit(0)
    if cal.epochs_per_step is None:
        calendar = epoch_calendar(spark, cal.start, cal.end, cal.step_days, end_inclusive=True, column=period)
        paired = active_in_periods(rows, calendar, start, end, period)
        known = F.lit(True)
        for g in groups:
            known = known & F.col(g).isNotNull()
        return (paired.groupBy(period, *groups)
                .agg(F.count(F.lit(1)).alias(count), F.max(known).alias("_known"))
                .where(F.col("_known")).select(*groups, count, period))
    first, last = active_index_range(F.col(start), F.col(end), cal)
    # Rows with a null group or no active snapshot are dropped through an
    # aggregate output rather than a filter on the row expressions: a filter
    # would be pushed down to the scan with every upstream parsing
    # expression substituted into it, evaluated again per reference.
    usable = F.col("_first") <= F.col("_last")
    for g in groups:
        usable = usable & F.col(g).isNotNull()
    spans = (rows.select(*groups, first.alias("_first"), last.alias("_last"))
             .groupBy(*groups, "_first", "_last")
             .agg(F.count(F.lit(1)).alias("_rows"), F.max(usable).alias("_usable"))
             .where(F.col("_usable")))
    expanded = spans.select(*groups, "_rows", F.explode(F.sequence("_first", "_last")).alias("_k"))
    return (expanded.groupBy("_k", *groups).agg(F.sum("_rows").alias(count))
            .select(*groups, count, cal.date_of(F.col("_k")).alias(period)))


def count_active_at(rows: DataFrame, groups: Sequence[str], start: str, end: str, epoch: int,
                    count: str = "validator_count") -> DataFrame:
    """Rows with ``start <= epoch < end`` counted per non-null group, at one instant.

    Conditions are applied through aggregate outputs (see ``count_active``).
    """
    active = (F.col(start) <= F.lit(epoch)) & (F.col(end) > F.lit(epoch))
    known = F.lit(True)
    for g in groups:
        known = known & F.col(g).isNotNull()
    return (rows.groupBy(*groups)
            .agg(F.count(F.when(active, 1)).alias(count), F.max(known).alias("_known"))
            .where(F.col("_known") & (F.col(count) > 0)).drop("_known"))


def count_histogram(spark: SparkSession, rows: DataFrame, group: str, start: str, end: str,
                    cal: SnapshotCalendar, period: str = "period", value: str = "x",
                    entities: str = "entities") -> DataFrame:
    """How many groups hold each active-row count at each snapshot.

    Returns ``period, x, entities``: at snapshot ``period``, ``entities``
    groups have exactly ``x`` active rows (``x > 0``).  This is the input of
    a concentration measure over groups without materializing one row per
    (group, snapshot):

    1. rows become per-group deltas (+n at the first active snapshot, -n
       after the last), combined by (group, snapshot index);
    2. a running sum per group (its rows are its change points, at most two
       per snapshot) gives constant segments ``[k1, k2)`` holding ``x`` rows;
    3. segments become deltas of the histogram, (+1 at k1, -1 at k2) keyed
       by (x, snapshot), and a running sum per count value gives the
       histogram, expanded between its own change points.

    Work grows with rows and change points; the output has one row per
    (snapshot, distinct count).
    """
    if cal.epochs_per_step is None or cal.periods == 0:
        per = count_active(spark, rows, [group], start, end, cal, period="_date", count="_n")
        return (per.groupBy("_date", F.col("_n").alias(value)).agg(F.count(F.lit(1)).alias(entities))
                .select(F.col("_date").alias(period), value, entities))
    first, last = active_index_range(F.col(start), F.col(end), cal)
    usable = (F.col("_first") <= F.col("_last")) & F.col(group).isNotNull()
    spans = (rows.select(group, first.alias("_first"), last.alias("_last"))
             .groupBy(group, "_first", "_last")
             .agg(F.count(F.lit(1)).alias("_rows"), F.max(usable).alias("_usable"))
             .where(F.col("_usable")))
    edges = F.array(F.struct(F.col("_first").alias("k"), F.col("_rows").alias("d")),
                    F.struct((F.col("_last") + 1).alias("k"), (-F.col("_rows")).alias("d")))
    deltas = (spans.select(group, F.explode(edges).alias("e"))
              .groupBy(group, F.col("e.k").alias("k")).agg(F.sum("e.d").alias("d")))
    by_group = Window.partitionBy(group).orderBy("k")
    levels = deltas.select(group, "k",
                           F.sum("d").over(by_group.rowsBetween(Window.unboundedPreceding, 0)).alias("level"),
                           F.lead("k").over(by_group).alias("next_k"))
    segments = levels.where(F.col("level") > 0).select(
        F.col("level").alias("x"), F.col("k").alias("k1"), F.coalesce("next_k", F.lit(cal.periods)).alias("k2"))
    hist_edges = F.array(F.struct(F.col("k1").alias("k"), F.lit(1).alias("d")),
                         F.struct(F.col("k2").alias("k"), F.lit(-1).alias("d")))
    hdeltas = (segments.select("x", F.explode(hist_edges).alias("e"))
               .groupBy("x", F.col("e.k").alias("k")).agg(F.sum("e.d").alias("d")))
    by_value = Window.partitionBy("x").orderBy("k")
    hist = hdeltas.select("x", "k", F.sum("d").over(by_value.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
                          F.lead("k").over(by_value).alias("next_k"))
    spread = hist.where((F.col("n") > 0) & (F.col("k") < cal.periods)).select(
        "x", "n", F.explode(F.sequence(F.col("k"), F.least(F.coalesce("next_k", F.lit(cal.periods)),
                                                            F.lit(cal.periods)) - 1)).alias("_k"))
    return spread.select(cal.date_of(F.col("_k")).alias(period), F.col("x").alias(value),
                         F.col("n").alias(entities))


def best_so_far(rows: DataFrame, keys: Sequence[str], first: str, rank: Sequence[Column], periods: int) -> DataFrame:
    """The best row of each key among those known by each period, as ranges of periods.

    ``first`` is the index of the period from which a row is known.  The best has
    the largest ``rank``, compared left to right with nulls lowest, then the
    largest other columns.  Returns the columns of ``rows`` with ``first`` and
    ``last``, the range in which the row is the best.  Rows are reduced to one
    per key and index before any are ordered, so a key has ``periods`` rows at most.
    """
    keys = list(keys)
    payload = [c for c in rows.columns if c not in (*keys, first)]
    best = F.max(F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)], *payload)).alias("_best")
    known = rows.where(F.col(first) < periods).groupBy(*keys, F.col(first).alias("first")).agg(best)
    order = Window.partitionBy(*keys).orderBy("first")
    following = F.coalesce(F.lead("first").over(order), F.lit(periods)) - 1
    ranges = known.select(*keys, "first", following.alias("last"), F.max("_best").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_best"))
    return ranges.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload], "first", "last")


def state_ranges(changes: DataFrame, keys: Sequence[str], epoch: str, rank: Sequence[Column], cal: SnapshotCalendar) -> DataFrame:
    """The state of each key by range of snapshots, from a log of changes.

    A change holds from its epoch until the key's next one; of changes at one
    epoch the larger ``rank`` holds.  Returns the columns of ``changes`` with the
    snapshot indexes ``first`` and ``last`` instead of the epoch.
    """
    begins = F.greatest(_ceil_div(F.col(epoch) - F.lit(cal.first_epoch), cal.epochs_per_step), F.lit(0).cast("long"))
    return best_so_far(changes.withColumn("_from", begins), keys, "_from", [F.col(epoch), *rank], cal.periods).drop(epoch)
