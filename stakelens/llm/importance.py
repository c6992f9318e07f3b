"""Draw the documents that most resemble a target text collection.

Importance resampling on hashed word runs: every run of words falls into one of
many buckets, a bucket's gain says how much commoner it is in the target than
in the corpus, and a document weighs the sum of its gains.  Random noise, fixed
by seed and key, turns the highest sums into a draw without replacement.
"""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.llm.arrow_batches import map_texts, read_table, ship_package, slices, stored, texts_of
from stakelens.llm.word_hashes import ALPHANUMERIC

#: Words in the longest run, buckets, percent of documents drawn, seed, and words that a document needs to take part.
LONGEST, BUCKETS, PERCENT, SEED, LEAST_WORDS = 1, 10_000, 10, 2024, 20
#: By byte: A-Z become a-z; all but digits, letters and bytes outside ASCII become blanks.
NORMAL = bytes(byte if ALPHANUMERIC[byte] else 32 for byte in bytes(range(256)).lower())


def run_counts(text: bytes, longest: int) -> tuple[int, Counter]:
    """Words of a text, and how often each crc32 of its runs of 1 to ``longest`` words occurs."""
    words = text.translate(NORMAL).split()
    hashes = list(map(crc32, words))
    counts = Counter(hashes)
    following = [b" " + word for word in words] if longest > 1 else []
    for size in range(1, longest):
        hashes = list(map(crc32, following[size:], hashes))  # the run so far seeds the one with a word more
        counts.update(hashes)
    return len(words), counts


def bucket_totals(rows: DataFrame, text: str, longest: int, buckets: int) -> list[int]:
    """Runs of all texts by bucket."""
    ship_package(rows.sparkSession)

    def count(batches):
        totals = Counter()
        for batch in batches:
            for piece in slices(batch, text):
                for content in texts_of(piece, text):
                    for value, times in run_counts(content, longest)[1].items():
                        totals[value % buckets] += times
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(totals.keys(), pa.int32()), "n": pa.array(totals.values(), pa.int64())})

    totals = [0] * buckets
    for bucket, n in rows.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """1000 times the logarithm of target share over corpus share by bucket, both smoothed by one, rounded down."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return [math.floor(1000 * math.log(float((t + 1) * all_corpus) / float((s + 1) * all_target))) for s, t in zip(corpus, target)]


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for a key at every run."""
    head = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.ln(-F.ln((head.cast("double") + 0.5) / float(1 << 32))))


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``number``: the place of a row, from 1, in the given order of all rows.

    Rows are dealt into ranges and sorted in each; a range's first number
    follows from the sizes of those before it.
    """
    lined = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    part, inside = F.shiftrightunsigned("place", 33).alias("part"), F.col("place").bitwiseAND((1 << 33) - 1)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    starts = lined.groupBy(part).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (lined.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("number", F.col("before") + inside + 1).drop("part", "place", "before"))


def rank_by_target(documents: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", *,
                   longest: int = LONGEST, buckets: int = BUCKETS, percent: int = PERCENT, seed: int = SEED,
                   least_words: int = LEAST_WORDS) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of those with ``least_words`` at least.

    Returns one row per document: key, ``n_features`` (word runs), ``weight``,
    ``score`` (weight and noise) and ``rank``, from 1 for the highest score,
    null if not drawn; equal scores go to the smaller key.  Words are runs of
    digits, letters and all characters outside ASCII, A-Z lower-cased.  Null and
    empty texts have no runs, weigh 0 and are not drawn.  Repeated rows take part
    each time; rows without a key share one noise.
    """
    gains = bucket_gains(bucket_totals(documents, text, longest, buckets), bucket_totals(target, target_text, longest, buckets))

    def weigh(batch):
        found = [run_counts(content, longest) for content in texts_of(batch)]
        return {"key": batch.column(0), "enough": pa.array([words >= least_words for words, _ in found], pa.bool_()),
                "n_features": pa.array([counts.total() for _, counts in found], pa.int64()),
                "weight": pa.array([sum(times * gains[value % buckets] for value, times in counts.items()) for _, counts in found], pa.int64())}

    kind = documents.schema[key].dataType.simpleString()
    weighed = map_texts(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), weigh,
                        f"key {kind}, enough boolean, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(F.col("key"), seed)))
    places = scored.where("enough").agg(F.floor(F.count("*") * percent / 100)).scalar()
    ranked = numbered(scored, F.desc("enough"), F.desc("score"), F.asc_nulls_last("key"))
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("number") <= places, F.col("number")).alias("rank"))


def draw_documents(documents: DataFrame, target: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The drawn documents with all their columns; see ``rank_by_target``.  Rows that share a key are drawn together."""
    drawn = rank_by_target(documents, target, key, **settings).where("rank is not null").select(F.col(key).alias("_drawn"))
    return documents.join(drawn, documents[key].eqNullSafe(drawn["_drawn"]), "left_semi")


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the landed documents by their likeness to the benchmark."""
    return rank_by_target(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "benchmark", "text"))
