"""Saved API responses: copies, page chains and item unnesting.

One row of ``api_pages`` is one HTTP response of a paginated request.  A
request's chain is read in ``fetched_at`` order:

* a miner 429 (rate limit) is skipped, the same page being retried;
* any other non-200, including a price 429, stops the chain ('status');
* a 200 whose body is not JSON, or has no or an empty ``data`` list, stops
  it ('empty');
* a kept page without a truthy ``pagination.next_page`` is the last one
  ('last_page');
* a chain that runs out of responses first is 'exhausted'.

Responses saved twice share a ``response_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.json_fields import json_truthy
from stakelens.operators.dedup import join_on_keys

PRICE_ENDPOINT = "pool_history"
MINER_ENDPOINT = "metagraph_history"

_ORDER = ["fetched_at", "response_id"]


def chain_steps(pages: DataFrame) -> DataFrame:
    """Every distinct response with its chain role and kept position.

    Adds ``items`` (the body's data list) and their number ``item_count``,
    ``kept``, ``seq`` (1-based among kept responses of the request),
    ``first_fetched_at`` and the request's ``stop_reason``.  Bodies are parsed
    before responses are ordered, so a job that needs no items shuffles only a
    few flags per response.  The windows are over one request's responses, a
    chain of pages.
    """
    parsed = pages.withColumn("_v", F.try_parse_json("body")).drop("body")
    parsed = parsed.withColumn("items", F.try_variant_get("_v", "$.data", "array<variant>"))
    ok = (F.col("status") == 200) & F.col("items").isNotNull() & (F.size("items") > 0)
    skipped = (F.col("endpoint") == MINER_ENDPOINT) & (F.col("status") == 429)
    has_next = json_truthy(F.variant_get("_v", "$.pagination.next_page", "variant"))
    stop = (F.when(skipped, F.lit(None)).when(F.col("status") != 200, F.lit("status")).when(~ok, F.lit("empty"))
            .when(~F.coalesce(has_next, F.lit(False)), F.lit("last_page")))
    flagged = parsed.withColumns({"_ok": F.coalesce(ok, F.lit(False)), "_stop": stop, "item_count": F.size("items")}).drop("_v")

    w = Window.partitionBy("request_id").orderBy(*_ORDER)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # Copies of a response share request, time and id, so they sit next to
    # each other in the request's order: drop all but the first there.
    r = (flagged.withColumn("_prev_id", F.lag("response_id").over(w))
         .where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("response_id"))))
    r = r.withColumns({"first_fetched_at": F.min("fetched_at").over(whole),
                       "stop_reason": F.coalesce(F.first("_stop", ignorenulls=True).over(whole), F.lit("exhausted")),
                       "kept": F.col("_ok") & (F.count("_stop").over(before) == 0)})
    seq = F.sum(F.col("kept").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return r.withColumn("seq", F.when(F.col("kept"), seq).cast("int")).drop("_ok", "_stop", "_prev_id")


def request_summary(steps: DataFrame) -> DataFrame:
    """One row per request: first arrival, response and kept counts, stop reason."""
    return (steps.groupBy("request_id")
            .agg(F.first("endpoint").alias("endpoint"), F.first("date").alias("date"),
                 F.first("netuid").alias("netuid"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.count(F.lit(1)).alias("responses"),
                 F.sum(F.col("kept").cast("long")).alias("pages_kept"),
                 F.sum(F.when(F.col("kept"), F.col("item_count")).otherwise(0)).cast("long").alias("items_kept"),
                 F.first("stop_reason").alias("stop_reason")))


def request_arrivals(pages: DataFrame) -> DataFrame:
    """One row per request with its earliest response time; reads no body."""
    return (pages.select("request_id", "endpoint", "date", "netuid", "fetched_at")
            .groupBy("request_id", "endpoint", "date", "netuid")
            .agg(F.min("fetched_at").alias("first_fetched_at")))


def chosen_miner_requests(summary: DataFrame) -> DataFrame:
    """Per (date, netuid) the miner request whose earliest response arrived last.

    ``summary`` needs ``request_id, endpoint, date, netuid,
    first_fetched_at`` (``request_arrivals`` or ``request_summary``).
    """
    miners = summary.where(F.col("endpoint") == MINER_ENDPOINT)
    best = (miners.groupBy("date", "netuid")
            .agg(F.max(F.struct("first_fetched_at", "request_id")).alias("_b")))
    return best.select("date", "netuid", F.col("_b.request_id").alias("request_id"),
                       F.col("_b.first_fetched_at").alias("first_fetched_at"))


def chosen_miner_pages(pages: DataFrame) -> DataFrame:
    """Responses of the chosen miner requests only (a semi-join on request ids)."""
    chosen = chosen_miner_requests(request_arrivals(pages)).select("request_id")
    return pages.where(F.col("endpoint") == MINER_ENDPOINT).join(chosen, "request_id", "left_semi")


def page_chain_audit(pages: DataFrame) -> DataFrame:
    """Per request: responses, kept pages and items, why the chain stopped, superseded.

    A miner request is superseded when another one for the same (date, netuid)
    began to arrive later; requests that began at the same time are not.
    """
    latest = (request_arrivals(pages).where(F.col("endpoint") == MINER_ENDPOINT)
              .groupBy("date", "netuid").agg(F.max("first_fetched_at").alias("_latest")))
    out = join_on_keys(request_summary(chain_steps(pages)), latest, ["date", "netuid"], "left")
    superseded = (F.col("endpoint") == MINER_ENDPOINT) & (F.col("first_fetched_at") < F.col("_latest"))
    return out.select("request_id", "endpoint", "date", "netuid", "responses", "pages_kept", "items_kept",
                      "stop_reason", F.coalesce(superseded, F.lit(False)).alias("superseded"))


def kept_items(steps: DataFrame) -> DataFrame:
    """One row per data item of every kept page, with ``seq`` and ``pos``.

    ``item`` is the item as VARIANT; ``(request_id, seq, pos)`` is the
    arrival order within a request.
    """
    kept = steps.where(F.col("kept"))
    return kept.select("request_id", "endpoint", "date", "netuid", "page", "seq", "first_fetched_at",
                       F.posexplode("items").alias("pos", "item"))


def page_items(pages: DataFrame) -> DataFrame:
    """Kept items as JSON text: ``request_id, endpoint, date, netuid, page, seq, pos, item``."""
    it = kept_items(chain_steps(pages))
    return it.select("request_id", "endpoint", "date", "netuid", "page", "seq",
                     F.col("pos").cast("int").alias("pos"), F.to_json("item").alias("item"))
