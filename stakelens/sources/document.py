"""Split one large single-line JSON array document across tasks.

A registry document can be hundreds of megabytes on one line.  Reading it
with ``multiLine`` puts the whole document on one task.  Instead the file is
read as text with the element separator as the record delimiter, which the
text source splits at file-block boundaries like ordinary lines.  Each piece
is one element without the separator's braces; positions come from
per-task piece counts turned into offsets (one small row per input split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Leading part of the document up to the first element: an optional object
# prefix ending in the "data" key, then the opening bracket.
_HEAD = r'(?s)^\s*(\{.*?"data"\s*:\s*)?\[\s*'
# Trailing part after the last element: the closing bracket, optional other
# keys of the enclosing object, and its closing brace.
_TAIL = r'(?s)\s*\]\s*(,.*)?\}?\s*$'


def find_separator(spark: SparkSession, path: str) -> str:
    """The text between two elements of the document, from one's closing brace to the next one's opening one.

    A comma followed by a brace occurs only between the elements of an array,
    and a document is formatted alike throughout, so the first such place tells.
    """
    pieces = spark.read.option("lineSep", "}").text(path)
    between = pieces.select(F.regexp_extract("value", r"^\s*,\s*\{", 0).alias("text")).where("text != ''").first()
    return "}" + (between.text if between else ",{")


def split_document(spark: SparkSession, path: str) -> DataFrame:
    """``pos, record`` rows of a ``{"data": [...]}`` or bare-array document.

    Elements must not contain the separator inside strings, which holds for
    registry elements (hex strings and numbers).  A piece that is not exactly
    one JSON object fails the job.
    """
    separator = find_separator(spark, path)
    raw = (spark.read.option("lineSep", separator).text(path)
           .select(F.spark_partition_id().alias("_part"),
                   F.monotonically_increasing_id().alias("_mid"), "value"))
    raw = raw.withColumn("_row", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = raw.groupBy("_part").agg(F.count(F.lit(1)).alias("_pieces"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_pieces").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_pieces").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding,
                                                                   Window.unboundedFollowing)).alias("_total"))
    pieces = raw.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_row")).alias("g"), "_total", "value")
    first = F.col("g") == 0
    last = F.col("g") == F.col("_total") - 1
    text = F.col("value")
    text = F.when(first, F.regexp_replace(text, _HEAD, "")).otherwise(F.concat(F.lit("{"), text))
    text = F.when(last, F.regexp_replace(text, _TAIL, "")).otherwise(F.concat(text, F.lit("}")))
    head_ok = F.when(first, F.col("value").rlike(_HEAD))
    pieces = pieces.select("g", text.alias("record"), head_ok.alias("_head_ok"))
    shape_ok = pieces.where(F.col("g") == 0).select(F.col("_head_ok")).scalar()
    found = pieces.where(shape_ok & (F.length(F.trim("record")) > 0))
    one_object = F.try_parse_json("record").isNotNull() & ~F.col("record").rlike(r"\}\s*,\s*\{")
    failure = F.raise_error(F.concat(F.lit("element "), F.col("g").cast("string"), F.lit(" of the document is not one JSON object")))
    return found.select(F.col("g").alias("pos"), F.when(one_object, F.col("record")).otherwise(failure.cast("string")).alias("record"))
