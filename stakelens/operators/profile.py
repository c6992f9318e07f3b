"""Table profiling: schema listing, extremes, head/tail, reproducible samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_type_name(dt: T.DataType) -> str:
    """A type's name in SQL form, e.g. ``STRUCT<ip: STRING, port: INT>``."""
    if isinstance(dt, T.StructType):
        return "STRUCT<" + ", ".join(f"{f.name}: {sql_type_name(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"ARRAY<{sql_type_name(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"MAP<{sql_type_name(dt.keyType)}, {sql_type_name(dt.valueType)}>"
    if isinstance(dt, T.DecimalType):
        return f"DECIMAL({dt.precision},{dt.scale})"
    names = {T.LongType: "BIGINT", T.IntegerType: "INT", T.ShortType: "SMALLINT", T.ByteType: "TINYINT",
             T.TimestampNTZType: "TIMESTAMP_NTZ"}
    for cls, name in names.items():
        if isinstance(dt, cls):
            return name
    return dt.simpleString().upper()


def column_types(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per top-level column: position, name, SQL type, nullability.

    Built from the schema alone; no data is read.
    """
    rows = [(i + 1, f.name, sql_type_name(f.dataType), f.nullable) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def column_max(df: DataFrame, columns: Sequence[str], prefix: str = "max_") -> DataFrame:
    """Largest non-null, non-NaN value of each column (one row)."""
    aggs = [F.max(F.when(~F.isnan(F.col(c)), F.col(c))).alias(f"{prefix}{c}") for c in columns]
    return df.agg(*aggs)


def tail(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The last ``n`` rows in ascending order of ``order`` (nulls first), ascending.

    Planned as a top-k (each task keeps its own ``n`` candidates), so no
    task sorts the whole table.
    """
    last_first = [F.col(c).desc_nulls_last() for c in order]
    return df.orderBy(*last_first).limit(n).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def head(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in ascending order of ``order``."""
    return df.orderBy(*order).limit(n)


def sample_rows(df: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """``n`` rows chosen by a seeded hash of their content.

    The choice depends only on the rows, ``n`` and ``seed``, never on
    partitioning; identical rows are interchangeable.  It is a top-k on the
    hash, bounded by ``n`` per task.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    ordered = [h] + [F.col(c).asc_nulls_first() for c in df.columns if _orderable(df.schema[c].dataType)]
    return df.orderBy(*ordered).limit(n)


def _orderable(dt: T.DataType) -> bool:
    return not isinstance(dt, (T.MapType, T.VariantType))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()
