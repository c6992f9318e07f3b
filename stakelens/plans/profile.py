"""Checks and views over the landed tables: schema, extremes, samples, counts,
late arrivals and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.time import utc_date
from stakelens.operators import profile as prof
from stakelens.sources.tables import read_table

TAIL_ORDER = ("timestamp", "netuid", "uid", "block_number", "ingested_at")
VIEW_COLUMNS = ("netuid", "uid", "block_number", "timestamp", "hotkey", "coldkey", "incentive", "ingested_at")


def column_types(spark: SparkSession, tables_dir: str, table: str = "metagraph_history") -> DataFrame:
    """Column positions, names, SQL types and nullability of a landed table."""
    return prof.column_types(spark, spark.read.parquet(f"{tables_dir}/{table}.parquet"))


def column_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest incentive, consensus and trust in the miner history."""
    mh = read_table(spark, tables_dir, "metagraph_history")
    return prof.column_max(mh, ["incentive", "consensus", "trust"])


def tail_rows(spark: SparkSession, tables_dir: str, n: int = 20,
              order: Sequence[str] = TAIL_ORDER, columns: Sequence[str] = VIEW_COLUMNS) -> DataFrame:
    """The last ``n`` rows of the miner history under an explicit order."""
    mh = read_table(spark, tables_dir, "metagraph_history")
    return prof.tail(mh, list(order), n).select(*columns)


def sample_rows(spark: SparkSession, tables_dir: str, table: str = "metagraph_history", n: int = 20,
                seed: int = 0) -> DataFrame:
    """A reproducible sample of ``n`` rows of a landed table."""
    df = read_table(spark, tables_dir, table)
    out = prof.sample_rows(df, n, seed)
    return out.select(*VIEW_COLUMNS) if table == "metagraph_history" else out


#: Tables that the concentration run reads.
COUNTED_TABLES = ("metagraph_history", "pool_history", "api_pages", "registry_records", "subnets")


def table_row_counts(spark: SparkSession, tables_dir: str, tables: Sequence[str] = COUNTED_TABLES) -> DataFrame:
    """Rows in each of the named landed tables."""
    return prof.row_counts({name: read_table(spark, tables_dir, name).select(F.lit(1).alias("_one"))
                            for name in tables})


def late_arrival_profile(spark: SparkSession, tables_dir: str, threshold_seconds: int = 86_400) -> DataFrame:
    """Per table and UTC day: rows, rows landed later than the threshold, worst delay."""
    parts = []
    for name in ("metagraph_history", "pool_history"):
        t = read_table(spark, tables_dir, name).select("timestamp", "ingested_at")
        delay_micros = F.unix_micros("ingested_at") - F.unix_micros("timestamp")
        parts.append(t.select(F.lit(name).alias("table_name"), utc_date(F.col("timestamp")).alias("day"),
                              delay_micros.alias("_delay")))
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > F.lit(threshold_seconds * 1_000_000), 1)).alias("late_rows"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"))


def unknown_subnets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subnets named by landed rows that the subnet table does not list."""
    listed = read_table(spark, tables_dir, "subnets").select("netuid")
    parts = []
    for name in ("metagraph_history", "pool_history", "api_pages"):
        t = read_table(spark, tables_dir, name).where(F.col("netuid").isNotNull())
        counts = t.groupBy("netuid").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.join(listed, "netuid", "left_anti").select(F.lit(name).alias("table_name"),
                                                                      "netuid", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
