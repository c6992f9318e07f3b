"""Incremental maintenance of the written tables.

* ``resume_miner_panel`` restarts an interrupted weekly collection: only
  (date, netuid) slices missing from the panel table are computed and
  appended.
* ``merge_miner_pages`` upserts a batch of newer responses: every
  (date, netuid) the batch touches is recomputed from all responses and its
  rows replace the old slice, including removal of uids no longer present.
* ``append_entity_history`` extends the weekly entity history to a longer
  calendar, computing only weeks not yet written.

Each is idempotent: running it again on its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.json_fields import field
from stakelens.operators.dedup import join_on_keys
from stakelens.plans import validators as V
from stakelens.plans.miners import PanelParams, build_miner_panel
from stakelens.session import checkpointed
from stakelens.sources import pages as P
from stakelens.sources.sinks import is_partitioned, table_exists, write_parquet
from stakelens.sources.tables import ENTITY_HISTORY, MINER_PANEL, PANEL_COLUMNS, read_parquet
from stakelens.streaming.upsert import replace_partitions


def resume_miner_panel(spark: SparkSession, pages: DataFrame, table: str,
                       params: PanelParams | None = None) -> DataFrame:
    """Append the sample (date, netuid) slices missing from ``table``; return the table.

    Written slices are not rewritten.  Dates for which every chosen subnet is
    written are cut from the pages before any body is parsed.
    """
    params = params or PanelParams()
    dates = list(params.dates)
    written = None
    if table_exists(spark, table):
        written = read_parquet(spark, table, MINER_PANEL).select("date", "netuid").distinct()
        if params.subnets:
            counts = written.where(F.col("netuid").isin(list(params.subnets))).groupBy("date").count()
            full = {row[0] for row in counts.where(F.col("count") == len(set(params.subnets))).collect()}
            dates = [date for date in dates if date not in full]
    if dates:
        panel, _ = build_miner_panel(pages.where(F.col("date").isin(dates)), params)
        if written is not None:
            # Checkpointed, as the append changes the table that it is read from.
            panel = join_on_keys(panel, checkpointed(written), ["date", "netuid"], "left_anti")
        write_parquet(panel.select(*PANEL_COLUMNS), table, skip_empty=True, mode="append")
    if not table_exists(spark, table):
        return spark.createDataFrame([], MINER_PANEL)
    return read_parquet(spark, table, MINER_PANEL)


def touched_slices(new_pages: DataFrame) -> DataFrame:
    """(date, netuid) slices a batch of responses can change.

    A miner response touches its request's (date, netuid); a price response
    touches (date, netuid) for every netuid named by its price items.
    """
    miners = (new_pages.where(F.col("endpoint") == P.MINER_ENDPOINT)
              .select("date", "netuid").where(F.col("netuid").isNotNull()))
    prices = new_pages.where(F.col("endpoint") == P.PRICE_ENDPOINT).select(
        "date", F.explode(F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>")).alias("item"))
    price_keys = prices.select("date", F.try_variant_get(field(F.col("item"), "netuid"), "$", "bigint")
                               .alias("netuid")).where(F.col("netuid").isNotNull())
    return miners.unionByName(price_keys).distinct()


def merge_miner_pages(spark: SparkSession, all_pages: DataFrame, new_pages: DataFrame, table: str,
                      params: PanelParams | None = None) -> DataFrame:
    """Replace every slice touched by ``new_pages`` with its recomputation.

    ``all_pages`` holds every response (old and new).  Slices are recomputed
    from all responses so a cut inside a page chain still gives the
    complete chain.  The table has a folder for each date, and only those of
    touched dates are rewritten; a table without such folders gets them first.
    """
    params = params or PanelParams()
    touched = checkpointed(touched_slices(new_pages.where(params.date_filter())))
    dates = [r[0] for r in touched.select("date").distinct().collect()]
    panel, _ = build_miner_panel(all_pages.where(F.col("date").isin(dates)), params)
    fresh = join_on_keys(panel, touched, ["date", "netuid"], "left_semi")
    if table_exists(spark, table) and not is_partitioned(spark, table, "date"):
        write_parquet(checkpointed(read_parquet(spark, table, MINER_PANEL)), table, partition_by=["date"])
    replace_partitions(spark, fresh, touched, table, "date", ["date", "netuid"], MINER_PANEL)
    return read_parquet(spark, table, MINER_PANEL).select(*PANEL_COLUMNS)


def append_entity_history(spark: SparkSession, validator_rows: DataFrame, table: str, start=V.HISTORY_START,
                          end=V.HISTORY_END, step_days: int = V.WEEK_DAYS) -> DataFrame:
    """Append the calendar weeks missing from the history ``table``; return the table."""
    if table_exists(spark, table):
        existing = read_parquet(spark, table, ENTITY_HISTORY)
    else:
        existing = spark.createDataFrame([], ENTITY_HISTORY)
    added = V.append_entity_history(spark, validator_rows, existing, start, end, step_days)
    write_parquet(added.select("entity_id", "validator_count", "week"), table, mode="append", skip_empty=True)
    return read_parquet(spark, table, ENTITY_HISTORY)
