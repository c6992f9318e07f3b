"""Column helpers: units, prices, epochs, dates and JSON field typing.

Every helper returns a ``Column`` built from built-in Spark expressions, so
they stay inside whole-stage code generation; none is a Python UDF.
"""

from stakelens.functions.json_fields import (
    json_kind,
    json_truthy,
    measure_reason,
    measure_value,
)
from stakelens.functions.numeric import (
    RAO_PER_TAO,
    BLOCKS_PER_DAY,
    allocate_budget,
    daily_emission,
    decimal_or_null,
    stake_value,
)
from stakelens.functions.time import (
    GENESIS_TIME,
    NEVER_EPOCH,
    SECONDS_PER_EPOCH,
    epoch_at,
    parse_epoch,
    utc_date,
)

__all__ = [
    "BLOCKS_PER_DAY", "GENESIS_TIME", "NEVER_EPOCH", "RAO_PER_TAO", "SECONDS_PER_EPOCH",
    "allocate_budget", "daily_emission", "decimal_or_null", "epoch_at", "json_kind", "json_truthy",
    "measure_reason", "measure_value", "parse_epoch", "stake_value", "utc_date",
]
