"""Unit conversion and strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw chain amounts are integers of 1e-9 of a coin; the network emits one
# block every 12 seconds, 7200 blocks a day.
RAO_PER_TAO = 1e9
BLOCKS_PER_DAY = 7200

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent.  Surrounding spaces are trimmed before the check.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_or_null(text: Column) -> Column:
    """Parse decimal text to double; null when null, empty or not a number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def daily_emission(raw_per_block: Column, price: Column) -> Column:
    """Per-block raw emission scaled to a day, in coins, priced.

    Evaluated as ``(raw * 7200 / 1e9) * price`` in this order.
    """
    return (raw_per_block * F.lit(float(BLOCKS_PER_DAY)) / F.lit(RAO_PER_TAO)) * price


def stake_value(raw_stake: Column, price: Column) -> Column:
    """Raw stake in coins, priced: ``(raw / 1e9) * price``."""
    return (raw_stake / F.lit(RAO_PER_TAO)) * price


def allocate_budget(share: Column, budget: float) -> Column:
    """A participant's part of a fixed budget: ``share * budget``."""
    return share * F.lit(float(budget))
