"""Weekly priced miner panel from saved API pages, and what derives from it.

For each sample day (every 7 days from 2025-02-13, end 2025-08-13
exclusive) and configured subnet, the panel holds the latest observation of
every miner slot (uid) in that day's collected pages, with emission and
stake converted to coins and priced with the subnet's token price of the
day.  Price items come from the day's price requests; a subnet without a
price item is priced at 1.0.

Rules worth knowing:

* Only the miner request whose earliest response arrived last counts per
  (date, netuid); re-collections supersede earlier runs.
* Per (date, netuid, uid) the highest ``block_number`` wins, the earlier
  item on ties, null blocks last.  Coercion happens after that choice: a
  malformed winner is dropped (and reported in the rejects) rather than
  replaced by an older item.
* Missing measures are 0, JSON true is 1 and false 0; JSON null, empty or non-numeric measures drop the
  winner; trust that is falsy is 0; a hotkey that is present must be an
  object and its ``ss58`` is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.json_fields import (
    as_number,
    field,
    json_kind,
    json_truthy,
    measure_reason,
    measure_value,
)
from stakelens.functions.numeric import daily_emission, stake_value
from stakelens.functions.time import as_date, calendar_dates
from stakelens.operators.dedup import join_on_keys
from stakelens.sources import pages as P
from stakelens.sources.tables import PANEL_COLUMNS, read_table

PANEL_START = dt.date(2025, 2, 13)
PANEL_END = dt.date(2025, 8, 13)
STEP_DAYS = 7
SUBNETS = (64,)
FALLBACK_PRICE = 1.0

MEASURES = ("emission", "stake", "incentive", "consensus")


class PanelParams:
    """Sample calendar and subnets of a miner panel run."""

    def __init__(self, start=PANEL_START, end=PANEL_END, step_days: int = STEP_DAYS,
                 subnets: Sequence[int] | None = SUBNETS, fallback_price: float = FALLBACK_PRICE):
        self.start, self.end, self.step_days = as_date(start), as_date(end), step_days
        self.subnets = None if subnets is None else tuple(int(s) for s in subnets)
        self.fallback_price = fallback_price

    @property
    def dates(self) -> list[dt.date]:
        return calendar_dates(self.start, self.end, self.step_days, False)

    def date_filter(self, col: str = "date") -> Column:
        return F.col(col).isin(self.dates)

    def subnet_filter(self, col: str = "netuid") -> Column:
        return F.lit(True) if self.subnets is None else F.col(col).isin(list(self.subnets))


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


# ------------------------------------------------------------------ prices

def price_items(items: DataFrame) -> DataFrame:
    """Typed price items: ``date, netuid, arrival, price, usable, source``."""
    price = field(F.col("item"), "price")
    kind = json_kind(price)
    value = measure_value(price, missing_default=0.0)
    return items.select(
        "date",
        F.try_variant_get("item", "$.netuid", "bigint").alias("netuid"),
        F.struct(F.col("first_fetched_at"), F.col("seq"), F.col("pos")).alias("arrival"),
        value.alias("price"),
        value.isNotNull().alias("usable"),
        F.when(kind == "missing", F.lit("missing_key")).otherwise(F.lit("item")).alias("source"))


def last_prices(pages: DataFrame) -> DataFrame:
    """Per (date, netuid): last usable price seen, its source, and the item count.

    Only price responses are parsed.  Arrival order is the request's
    earliest response, then the response's position in its chain, then the
    item's position in the page.
    """
    steps = P.chain_steps(pages.where(F.col("endpoint") == P.PRICE_ENDPOINT))
    typed = price_items(P.kept_items(steps))
    last = F.max(F.when(F.col("usable"), F.struct("arrival", "price", "source")))
    return (typed.groupBy("date", "netuid")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("item_count"))
            .select("date", "netuid", F.col("_last.price").alias("alpha_price"),
                    F.col("_last.source").alias("source"), "item_count"))


def price_panel(spark: SparkSession, tables_dir: str, params: PanelParams | None = None) -> DataFrame:
    """Price applied to each sampled subnet and date, with where it came from."""
    params = params or PanelParams()
    pages = read_pages(spark, tables_dir).where(params.date_filter())
    prices = last_prices(pages)
    miner_keys = (P.request_arrivals(pages).where(F.col("endpoint") == P.MINER_ENDPOINT)
                  .select("date", "netuid").where(F.col("netuid").isNotNull()))
    configured = spark.createDataFrame([(d, s) for d in params.dates for s in (params.subnets or ())],
                                       "date date, netuid bigint")
    keys = miner_keys.unionByName(configured).distinct()
    out = join_on_keys(keys, prices, ["date", "netuid"], "left")
    fallback = F.col("alpha_price").isNull()
    return out.select("date", "netuid",
                      F.when(fallback, F.lit(params.fallback_price)).otherwise(F.col("alpha_price"))
                      .alias("alpha_price"),
                      F.when(fallback, F.lit("fallback")).otherwise(F.col("source")).alias("source"),
                      F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"))


# ------------------------------------------------------------------ miners

def _typed_miner_items(items: DataFrame) -> DataFrame:
    """Miner items with coerced fields and the first failing field, if any.

    Typing is staged (field values, then their JSON schema, then kinds, then
    values and reasons) so every expression is computed once per item.
    """
    base = [c for c in items.columns if c != "item"]
    checked = [*MEASURES, "trust", "hotkey"]
    it = F.col("item")
    fields = items.select(
        *base, F.to_json(it).alias("item_text"),
        F.try_variant_get(it, "$.uid", "bigint").alias("uid"),
        F.try_variant_get(it, "$.block_number", "bigint").alias("block"),
        F.try_variant_get(it, "$.active", "boolean").alias("active"),
        *[field(it, f).alias(f"_{f}_v") for f in checked])
    schemas = fields.select("*", *[F.schema_of_variant(F.col(f"_{f}_v")).alias(f"_{f}_s") for f in checked])
    kinds = schemas.select("*", *[json_kind(F.col(f"_{f}_v"), F.col(f"_{f}_s")).alias(f"_{f}_k") for f in checked])
    cols = {}
    for m in MEASURES:
        v, k = F.col(f"_{m}_v"), F.col(f"_{m}_k")
        cols[m] = measure_value(v, kind=k)
        cols[f"_{m}_reason"] = measure_reason(v, kind=k)
    trust, trust_kind = F.col("_trust_v"), F.col("_trust_k")
    cols["trust"] = F.when(~json_truthy(trust, trust_kind), F.lit(0.0)).otherwise(as_number(trust, trust_kind))
    hk, hk_kind = F.col("_hotkey_v"), F.col("_hotkey_k")
    cols["hotkey"] = F.when(hk_kind == "object", F.try_variant_get(hk, "$.ss58", "string"))
    cols["_hotkey_reason"] = (F.when(hk_kind == "null", F.lit("null"))
                              .when(hk_kind.isin("missing", "object"), F.lit(None).cast("string"))
                              .otherwise(F.lit("not_object")))
    typed = kinds.select(*base, "item_text", "uid", "block", "active", *[c.alias(n) for n, c in cols.items()])
    typed = typed.withColumn("_trust_reason", F.when(F.col("trust").isNull(), F.lit("not_numeric")))
    failing = F.coalesce(*[F.when(F.col(f"_{f}_reason").isNotNull(),
                                  F.struct(F.lit(f).alias("field"), F.col(f"_{f}_reason").alias("reason")))
                           for f in checked])
    return typed.withColumn("_failure", failing).drop(*[f"_{f}_reason" for f in checked])


def miner_winners(pages: DataFrame, params: PanelParams) -> DataFrame:
    """The winning item per (date, netuid, uid), typed, with its failure if any."""
    pages = pages.where(params.date_filter() & params.subnet_filter())
    items = P.kept_items(P.chain_steps(P.chosen_miner_pages(pages)))
    number = lambda name: F.try_variant_get("item", f"$.{name}", "bigint")
    rank = F.struct(number("block_number"), -F.col("seq"), -F.col("pos"))
    chosen = (items.select("date", "netuid", "item", number("uid").alias("uid"), rank.alias("rank"))
              .groupBy("date", "netuid", "uid").agg(F.max_by("item", "rank").alias("item")))
    # Only winners are typed. Typed rows pass an explode, so that conditions on them aren't traced back to the item.
    typed = _typed_miner_items(chosen.drop("uid"))
    return typed.select(F.inline(F.array(F.struct(*typed.columns))))


def _panel_from(winners: DataFrame, prices: DataFrame, params: PanelParams) -> DataFrame:
    ok = winners.where(F.col("_failure").isNull())
    priced = join_on_keys(ok, prices.select("date", "netuid", "alpha_price"), ["date", "netuid"], "left")
    price = F.coalesce(F.col("alpha_price"), F.lit(params.fallback_price))
    return priced.select(
        "date", "block", "netuid", "uid", "hotkey",
        stake_value(F.col("stake"), price).alias("stake_tao_value"),
        daily_emission(F.col("emission"), price).alias("emission_daily_tao"),
        "incentive", "consensus", "trust",
        price.alias("alpha_price"), "active").select(*PANEL_COLUMNS)


def build_miner_panel(pages: DataFrame, params: PanelParams | None = None) -> tuple[DataFrame, DataFrame]:
    """(panel, rejects) from saved pages."""
    params = params or PanelParams()
    pages = pages.where(params.date_filter())
    winners = miner_winners(pages, params)
    prices = last_prices(pages)
    panel = _panel_from(winners, prices, params)
    rejects = winners.where(F.col("_failure").isNotNull()).select(
        "date", "netuid", "uid", F.col("_failure.field").alias("field"),
        F.col("_failure.reason").alias("reason"), F.col("item_text").alias("item"))
    return panel, rejects


def miner_snapshots(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                    output: str | None = None) -> DataFrame:
    """The priced, deduplicated weekly miner panel.

    With ``output``, the panel is written to ``output/miner_snapshots``
    (overwriting; nothing is written when it is empty) and the rejected
    winners beside it in ``output/miner_rejects``; the written panel is
    returned.
    """
    panel, rejects = build_miner_panel(read_pages(spark, tables_dir), params)
    if output is None:
        return panel
    from stakelens.sources.sinks import write_parquet
    from stakelens.sources.tables import MINER_PANEL, read_parquet

    path = f"{output.rstrip('/')}/miner_snapshots"
    write_parquet(rejects, f"{output.rstrip('/')}/miner_rejects")
    if not write_parquet(panel, path, skip_empty=True):
        return spark.createDataFrame([], MINER_PANEL)
    return read_parquet(spark, path, MINER_PANEL)


def miner_rejects(spark: SparkSession, tables_dir: str, params: PanelParams | None = None) -> DataFrame:
    """Winning miner items dropped by coercion, with the failing field and reason."""
    return build_miner_panel(read_pages(spark, tables_dir), params)[1]


def page_chain_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved request: pages and items kept and why its chain stopped."""
    return P.page_chain_audit(read_pages(spark, tables_dir))


def page_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept saved pages unnested to one row per data item in arrival order."""
    return P.page_items(read_pages(spark, tables_dir))


def panel_union(*panels: DataFrame) -> DataFrame:
    """All rows of several panels, columns matched by name (UNION ALL)."""
    out = panels[0].select(*PANEL_COLUMNS)
    for p in panels[1:]:
        out = out.unionByName(p.select(*PANEL_COLUMNS))
    return out


def split_params(params: PanelParams, parts: int = 2) -> list[PanelParams]:
    """Cut a run's sample calendar into ``parts`` consecutive date ranges."""
    dates = params.dates
    size = max(1, -(-len(dates) // parts))
    out = []
    for i in range(0, len(dates), size):
        chunk = dates[i:i + size]
        end = chunk[-1] + dt.timedelta(days=1)
        out.append(PanelParams(chunk[0], end, params.step_days, params.subnets, params.fallback_price))
    return out


def panel_union_of_runs(spark: SparkSession, tables_dir: str, params: PanelParams | None = None,
                        parts: int = 2) -> DataFrame:
    """Panels of separate runs over consecutive date ranges, combined into one."""
    pages = read_pages(spark, tables_dir)
    runs = [build_miner_panel(pages, p)[0] for p in split_params(params or PanelParams(), parts)]
    return panel_union(*runs)
