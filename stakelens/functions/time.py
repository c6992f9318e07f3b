"""Dates, epochs and unsigned epoch parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Beacon chain genesis (unix seconds) and epoch length: 32 slots of 12 s.
GENESIS_TIME = 1606824023
SECONDS_PER_EPOCH = 384
# "Never" in the registry is 2^64 - 1; stored saturated at the largest BIGINT.
NEVER_EPOCH_TEXT = "18446744073709551615"
NEVER_EPOCH = 9223372036854775807

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def unix_seconds_of_date(date: Column) -> Column:
    """Unix seconds of 00:00 UTC of a date."""
    return F.unix_date(date).cast("long") * F.lit(86400)


def epoch_at(date: Column, genesis: int = GENESIS_TIME, epoch_seconds: int = SECONDS_PER_EPOCH) -> Column:
    """Epoch at 00:00 UTC of ``date``: ``floor((unix - genesis) / epoch_seconds)``.

    ``floor`` of a true division, so dates before genesis give negative
    epochs rounded down, as integer floor division does.
    """
    return F.floor((unix_seconds_of_date(date) - F.lit(genesis)) / F.lit(epoch_seconds)).cast("long")


def epoch_of_python_date(day: dt.date, genesis: int = GENESIS_TIME,
                         epoch_seconds: int = SECONDS_PER_EPOCH) -> int:
    seconds = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    return (seconds - genesis) // epoch_seconds


def is_unsigned_text(text: Column) -> Column:
    return text.rlike(r"^[0-9]+$")


def parse_epoch(text: Column) -> Column:
    """Unsigned integer text to BIGINT, saturating at 2^63 - 1.

    Values above the BIGINT range, including the 2^64 - 1 "never" marker,
    become 9223372036854775807.  Returns null for text that is not an
    unsigned integer; callers decide whether that is an error.
    """
    digits = F.regexp_replace(text, r"^0+(?=[0-9])", "")
    return (F.when(~is_unsigned_text(text), F.lit(None).cast("long"))
            .when(F.length(digits) > 19, F.lit(NEVER_EPOCH))
            .otherwise(F.least(digits.cast("decimal(20,0)"), F.lit(NEVER_EPOCH).cast("decimal(20,0)"))
                       .cast("long")))


def calendar_dates(start: dt.date, end: dt.date, step_days: int, end_inclusive: bool) -> list[dt.date]:
    """Sample dates ``start + k * step`` before (or up to) ``end``."""
    if step_days <= 0:
        raise ValueError("step_days must be positive")
    out, day = [], start
    while day < end or (end_inclusive and day == end):
        out.append(day)
        day += dt.timedelta(days=step_days)
    return out


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
