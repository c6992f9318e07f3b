"""Declared schemas of the landed tables and typed readers.

Every table lives in ``<tables_dir>/<name>.parquet``.  Readers always pass a
declared schema so that no job depends on inference, and so that column
pruning and predicate pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from stakelens.functions.time import utc_date

AXON = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("protocol", T.IntegerType()),
])

METAGRAPH_HISTORY = T.StructType([
    T.StructField("netuid", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("hotkey", T.StringType()),
    T.StructField("coldkey", T.StringType()),
    T.StructField("stake", T.StringType()),
    T.StructField("emission", T.StringType()),
    T.StructField("incentive", T.DoubleType()),
    T.StructField("consensus", T.DoubleType()),
    T.StructField("trust", T.DoubleType()),
    T.StructField("validator_trust", T.DoubleType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("validator_permit", T.BooleanType()),
    T.StructField("axon", AXON),
    T.StructField("ingested_at", T.TimestampType()),
])

POOL_HISTORY = T.StructType([
    T.StructField("netuid", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price", T.StringType()),
    T.StructField("alpha_in_pool", T.StringType()),
    T.StructField("tao_in_pool", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

API_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("netuid", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

REGISTRY_RECORDS = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("record", T.StringType()),
])

VALIDATOR_BALANCES = T.StructType([
    T.StructField("validator_index", T.LongType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("withdrawal_credentials", T.StringType()),
    T.StructField("effective_balance", T.StringType()),
])

SUBNETS = T.StructType([
    T.StructField("netuid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("owner_coldkey", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("tempo", T.IntegerType()),
    T.StructField("max_uids", T.IntegerType()),
])

SCHEMAS = {
    "metagraph_history": METAGRAPH_HISTORY,
    "pool_history": POOL_HISTORY,
    "api_pages": API_PAGES,
    "registry_records": REGISTRY_RECORDS,
    "validator_balances": VALIDATOR_BALANCES,
    "subnets": SUBNETS,
}

# Output schemas shared by several jobs.
MINER_PANEL = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("block", T.LongType()),
    T.StructField("netuid", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("hotkey", T.StringType()),
    T.StructField("stake_tao_value", T.DoubleType()),
    T.StructField("emission_daily_tao", T.DoubleType()),
    T.StructField("incentive", T.DoubleType()),
    T.StructField("consensus", T.DoubleType()),
    T.StructField("trust", T.DoubleType()),
    T.StructField("alpha_price", T.DoubleType()),
    T.StructField("active", T.BooleanType()),
])
PANEL_COLUMNS = MINER_PANEL.fieldNames()

ENTITY_HISTORY = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("validator_count", T.LongType()),
    T.StructField("week", T.DateType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read any Parquet table, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_saved(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a saved table whose columns may have other types, such as dates kept as text or as timestamps.

    A timestamp gives its UTC date, whatever the session's time zone.
    """
    rows = spark.read.parquet(path)

    def typed(field: T.StructField) -> Column:
        column = rows[field.name]
        if isinstance(field.dataType, T.DateType) and isinstance(rows.schema[field.name].dataType, T.TimestampType):
            column = utc_date(column)
        return column.cast(field.dataType).alias(field.name)

    return rows.select(*[typed(field) for field in schema])
