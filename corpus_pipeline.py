"""Prepare documents for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the
one before kept, and returns them with the columns of ``documents``; the last
returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm import byte_bpe, decontamination, near_duplicates, quality, repeated_passages
from stakelens.llm.arrow_batches import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  Null texts are judged as empty ones."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "quality")
    return quality.good_rows(docs, quality.train(docs, labels, ~quality.held_out("key")))


def _packed(docs: DataFrame) -> DataFrame:
    """All columns but ``text`` as one, so that no name of theirs matters to a stage."""
    return docs.select(F.struct(*[F.col(name) for name in docs.columns if name != "text"]).alias("row"), "text")


def _unpacked(rows: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them with new contents."""
    old = {name: F.col("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns}
    return rows.select(*[new.get(name, column).cast(docs.schema[name].dataType).alias(name) for name, column in old.items()])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, whatever the keys.

    Rows are numbered first, so repeated keys and rows without one make no
    difference.  Texts without words are like no other and stay.
    """
    rows = stored(_packed(docs).withColumn("place", F.monotonically_increasing_id()))
    later = near_duplicates.group_similar(rows, key="place").where("not kept").select("place")
    return _unpacked(rows.join(later, "place", "left_anti"), docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus out of the texts."""
    row = F.struct(*[F.col(name) for name in docs.columns if name != "text"])
    found = repeated_passages.remove_repeats(docs, carried=F.struct(row.alias("row"), F.isnull("text").alias("no_text")))
    length = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("carried.row.n_chars"))
    new = {"text": F.when(~F.col("carried.no_text"), F.col("kept_text")), "n_chars": length.cast(docs.schema["n_chars"].dataType)}
    return found.select(*[new.get(name, F.col(f"carried.row.`{name}`")).alias(name) for name in docs.columns])


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark, and cut its passages out of all others."""
    found = decontamination.remove_items(_packed(docs), read_table(spark, sf_dir, "benchmark", "item_id", "text"), key="row")
    length = F.when(F.col("n_hit") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    return _unpacked(found.where(~decontamination.is_contaminated()), docs, n_chars=length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left, and decode it as a check."""
    return byte_bpe.encode_table(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
