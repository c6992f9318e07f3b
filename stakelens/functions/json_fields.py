"""Typing of JSON fields held as VARIANT.

Landed API items keep a difference that matters to the jobs: a key that is
missing, a key holding JSON ``null``, an empty string, a numeric string, a
number, a boolean or a nested value.  VARIANT keeps these apart
(``variant_get`` is SQL NULL for a missing key and a variant null for JSON
null), so all typing is done on VARIANT columns with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakelens.functions.numeric import decimal_or_null


def field(v: Column, name: str) -> Column:
    """The VARIANT value of key ``name`` (SQL NULL when the key is missing)."""
    return F.variant_get(v, f"$.{name}", "variant")


def json_kind(value: Column, schema: Column | None = None) -> Column:
    """One of missing, null, string, number, boolean, object, array.

    ``schema`` may be a precomputed ``schema_of_variant(value)`` column, so
    that staged projections compute it once per row.
    """
    schema = F.schema_of_variant(value) if schema is None else schema
    return (F.when(value.isNull(), F.lit("missing"))
            .when(F.is_variant_null(value), F.lit("null"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def as_text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_number(value: Column, kind: Column) -> Column:
    """A number, a decimal number as text, or a boolean (1 or 0) as double; else null."""
    return (F.when(kind == "number", F.try_variant_get(value, "$", "double"))
            .when(kind == "string", decimal_or_null(as_text(value)))
            .when(kind == "boolean", F.try_variant_get(value, "$", "boolean").cast("double")))


def measure_value(value: Column, missing_default: float = 0.0, kind: Column | None = None) -> Column:
    """A measure as double.

    A missing key gives ``missing_default``; JSON null, an empty string, a
    non-numeric string or a non-scalar gives null (see ``measure_reason``).
    """
    kind = json_kind(value) if kind is None else kind
    return F.when(kind == "missing", F.lit(missing_default)).otherwise(as_number(value, kind))


def measure_reason(value: Column, kind: Column | None = None) -> Column:
    """Why ``measure_value`` is null: 'null', 'empty' or 'not_numeric'; else null."""
    kind = json_kind(value) if kind is None else kind
    return (F.when(kind == "null", F.lit("null"))
            .when((kind == "string") & (as_text(value) == ""), F.lit("empty"))
            .when((kind != "missing") & as_number(value, kind).isNull(), F.lit("not_numeric")))


def json_truthy(value: Column, kind: Column | None = None) -> Column:
    """JSON truthiness: false for missing, null, false, 0, "", [] and {}."""
    kind = json_kind(value) if kind is None else kind
    return (F.when(kind.isin("missing", "null"), F.lit(False))
            .when(kind == "boolean", F.try_variant_get(value, "$", "boolean"))
            .when(kind == "string", F.length(as_text(value)) > 0)
            .when(kind == "array", F.size(F.try_variant_get(value, "$", "array<variant>")) > 0)
            .when(kind == "object", F.size(F.try_variant_get(value, "$", "map<string,variant>")) > 0)
            .otherwise(F.coalesce(F.try_variant_get(value, "$", "double") != 0, F.lit(True))))
