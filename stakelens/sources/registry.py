"""Validator registry: element parsing, rejects, document loading and landing.

A registry document is ``{"data": [element, ...]}`` or a bare array.  Each
element is ``{"index", "balance", "status", "validator": {...}}`` or, for
some sources, the inner validator object alone.  Landed elements are one row
each: ``pos BIGINT, record STRING``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.json_fields import as_text, field, json_kind
from stakelens.functions.time import NEVER_EPOCH, is_unsigned_text, parse_epoch

UNKNOWN_ENTITY = "unknown"


def _epoch_parts(raw: Column, kind: Column) -> tuple[Column, Column]:
    """(value, is_bad) of an epoch field; a missing key means never."""
    text = as_text(raw)
    ok = kind.isin("string", "number") & is_unsigned_text(text)
    value = F.when(kind == "missing", F.lit(NEVER_EPOCH)).otherwise(parse_epoch(text))
    bad = (kind != "missing") & ~F.coalesce(ok, F.lit(False))
    return value, bad


def parse_elements(records: DataFrame) -> DataFrame:
    """Typed view of each element with its problems flagged (never fails).

    Columns: ``pos, record, is_object, entity_id, entity_is_null,
    activation_epoch, exit_epoch, bad_epoch, pubkey``.

    Parsing is staged through intermediate columns (parsed element, chosen
    validator object, raw fields, their JSON kinds) so that each is computed
    once per row.  The parsed value comes out of a one-element ``explode``:
    the optimizer pushes no filter below a generator and merges no
    projection across it, so a later filter on any derived column never
    repeats the parse.
    """
    parsed = records.select("pos", "record", F.explode(F.array(F.try_parse_json("record"))).alias("_v"))
    chosen = parsed.select("pos", "record", "_v", F.coalesce(field(F.col("_v"), "validator"), F.col("_v")).alias("_o"))
    names = {"_wc": "withdrawal_credentials", "_act": "activation_epoch", "_ext": "exit_epoch"}
    raw = chosen.select("pos", "record", "_v", "_o", *[field(F.col("_o"), k).alias(a) for a, k in names.items()])
    kinds = raw.select("*", *[json_kind(F.col(a)).alias(f"{a}_kind") for a in names])
    act, act_bad = _epoch_parts(F.col("_act"), F.col("_act_kind"))
    ext, ext_bad = _epoch_parts(F.col("_ext"), F.col("_ext_kind"))
    wc_kind = F.col("_wc_kind")
    entity = (F.when(wc_kind == "missing", F.lit(UNKNOWN_ENTITY))
              .when(wc_kind == "null", F.lit(None).cast("string"))
              .otherwise(as_text(F.col("_wc"))))
    # A parsed element is an object exactly when its text opens with a brace.
    is_object = F.col("_v").isNotNull() & F.ltrim(F.col("record")).startswith("{")
    return kinds.select(
        "pos", "record",
        is_object.alias("is_object"),
        entity.alias("entity_id"),
        (wc_kind == "null").alias("entity_is_null"),
        act.alias("activation_epoch"),
        ext.alias("exit_epoch"),
        (act_bad | ext_bad).alias("bad_epoch"),
        F.try_variant_get(F.col("_o"), "$.pubkey", "string").alias("pubkey"))


def validators(records: DataFrame) -> DataFrame:
    """One row per element: ``pos, entity_id, activation_epoch, exit_epoch``.

    The entity is ``withdrawal_credentials`` verbatim; a missing key pools
    into ``'unknown'`` and an explicit JSON null stays null.  A missing epoch
    means never.  A null or non-numeric epoch fails the job, whatever is read
    of the rows, as the history cannot be rebuilt from it.
    """
    e = parse_elements(records)
    failure = F.raise_error(F.concat(F.lit("registry element at pos "), F.col("pos").cast("string"),
                                     F.lit(" has a null or non-numeric epoch")))
    row = F.struct("pos", "entity_id", "activation_epoch", "exit_epoch")
    # Rows come out of a generator, which no projection prunes and no filter passes.
    checked = F.when(F.col("bad_epoch"), failure.cast("array<struct<pos:bigint,entity_id:string,activation_epoch:bigint,exit_epoch:bigint>>"))
    return e.select(F.inline(checked.otherwise(F.array(row))))


def rejects(records: DataFrame) -> DataFrame:
    """Elements that cannot count toward an entity, with one reason each.

    Reasons, checked in order: ``unparsable`` (not a JSON object),
    ``bad_epoch`` (an epoch present but null or not an unsigned integer),
    ``null_entity`` (credentials present and JSON null).
    """
    e = parse_elements(records)
    reason = (F.when(~F.col("is_object"), F.lit("unparsable"))
              .when(F.col("bad_epoch"), F.lit("bad_epoch"))
              .when(F.col("entity_is_null"), F.lit("null_entity")))
    return e.select("pos", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicates(records: DataFrame) -> DataFrame:
    """Validators (by pubkey) listed in more than one element.

    ``identical`` is true when all the elements' texts are byte-equal.
    """
    e = parse_elements(records).where(F.col("pubkey").isNotNull())
    return (e.groupBy("pubkey")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 (F.min("record") == F.max("record")).alias("identical"),
                 F.min("pos").alias("first_pos"))
            .where(F.col("occurrences") > 1)
            .select("pubkey", "occurrences", "identical", "first_pos"))


def land_registry(records: DataFrame, path: str) -> int:
    """Persist every element's text unchanged, one per line, and count them.

    The copy is plain text, one JSON element per line, which any reader can
    split across tasks.  The count is taken from the written copy, so it
    reports what actually landed.
    """
    records.select("record").write.mode("overwrite").text(path)
    spark = records.sparkSession
    return spark.read.text(path).count()


def read_landed_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed registry copy back as ``record`` rows."""
    return spark.read.text(path).select(F.col("value").alias("record"))


def load_document(spark: SparkSession, path: str, *, split_elements: bool = True) -> DataFrame:
    """Read one saved registry document into ``pos, record`` rows.

    Accepts ``{"data": [...]}`` and a bare array, compact, with spaces or
    indented.  By default the file is split between elements, so a document of
    hundreds of megabytes on one line is spread across tasks.  Without
    ``split_elements`` the whole document is parsed as one value on one task.
    """
    if not split_elements:
        doc = spark.read.text(path, wholetext=True).select(F.try_parse_json("value").alias("v"))
        items = F.coalesce(F.try_variant_get("v", "$.data", "array<variant>"),
                           F.try_variant_get("v", "$", "array<variant>"))
        return (doc.select(F.posexplode(items).alias("pos", "item"))
                .select(F.col("pos").cast("long"), F.to_json("item").alias("record")))
    from stakelens.sources.document import split_document
    return split_document(spark, path)
