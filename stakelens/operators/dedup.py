"""Keyed deduplication and null-safe key joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], rank: Sequence[Column],
              payload: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``keys``, the row whose ``rank`` tuple is largest.

    ``rank`` is compared left to right with nulls lowest, so a null never
    beats a value.  To prefer the smaller of a field, pass its negation.  The
    payload columns (default: every non-key column) follow the rank in the
    compared struct, so fully tied rows resolve deterministically to the
    largest payload rather than to whichever row arrived first.

    This is an aggregation (``max`` of a struct), not a window: Spark
    combines partial maxima before the shuffle, so a key that holds a large
    share of all rows never lands on one task whole.
    """
    keys = list(keys)
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    ranked = [r.alias(f"_r{i}") for i, r in enumerate(rank)]
    best = F.max(F.struct(*ranked, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal; the right side's keys are dropped."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_rk_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, on=cond, how=how)
    return joined.drop(*[f"_rk_{k}" for k in keys])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys seen more than once, with their row count and distinct versions.

    Rows are first grouped on every column (exact, nulls equal), then the
    distinct versions are counted per key; both steps combine partially
    before their shuffles.
    """
    keys = list(keys)
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy(*keys)
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1))
