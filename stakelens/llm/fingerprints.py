"""Fingerprints of texts from closed syncmers.

A stretch of ``LENGTH`` bytes is an anchor if the smallest hash of its inner
stretches of ``INNER`` bytes lies at its first or last place.  That depends on
the stretch alone, so equal passages have the same anchors wherever they
stand.  A fingerprint keeps the anchors of small hashes, with their places, so
that it grows with the text; two texts are alike as far as they share anchors
in the same order.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.arrow_batches import read_table, ship_package, slices, texts_of
from stakelens.llm.word_hashes import BYTE_VALUES, range_hashes

LENGTH, INNER = 12, 4
#: A fingerprint keeps all anchors with a hash up to this, 1 in 16, and always the smallest few.
SMALL_HASH, KEPT = (1 << 28) - 1, 64
#: Documents in a range of ids that one task handles, and ranges at most, unless more tasks are set for shuffles.
RANGE_ROWS, MOST_RANGES = 20_000, 2_000
#: Stands for a null key while rows are sorted.
NO_KEY = -(1 << 63)
#: Bytes of one anchor in a fingerprint: its hash and its place.
_ANCHOR = np.dtype([("hash", ">u4"), ("place", ">u4")])


def anchors(texts: list[bytes]) -> list[np.ndarray]:
    """The fingerprint of every text: anchors by rising hash.

    A text without anchors, as a very short one, is one anchor as a whole; an empty text has none.
    """
    data = BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)]
    begin = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(text) for text in texts], out=begin[1:])
    places = np.zeros(0, np.int64)
    if len(data) >= LENGTH:
        starts = np.arange(len(data) - INNER + 1)
        inner = range_hashes(data, starts, starts + INNER)
        span = LENGTH - INNER + 1
        low, width = inner, 1
        while width < span:  # minima of ever wider windows
            step = min(width, span - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        edge = (inner[:len(low)] == low) | (inner[span - 1:] == low)
        places = np.flatnonzero(edge)
    owner = np.searchsorted(begin, places, side="right") - 1
    inside = places + LENGTH <= begin[owner + 1]
    places, owner = places[inside], owner[inside]
    hashes = (range_hashes(data, places, places + LENGTH) >> np.uint64(32)).astype(np.uint32)
    order = np.lexsort((places, hashes, owner))
    places, owner, hashes = places[order], owner[order], hashes[order]
    first = np.ones(len(places), bool)  # of an anchor that repeats, the first place counts
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    places, owner, hashes = places[first], owner[first], hashes[first]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    out = []
    for i, text in enumerate(texts):
        low = cuts[i]
        small = int(np.searchsorted(hashes[low:cuts[i + 1]], SMALL_HASH, side="right"))
        high = min(cuts[i + 1], low + max(small, KEPT))
        found = np.empty(high - low, _ANCHOR)
        found["hash"], found["place"] = hashes[low:high], places[low:high] - begin[i]
        if not len(found) and text:
            whole = range_hashes(data, begin[i:i + 1], begin[i + 1:i + 2])
            found = np.array([(int(whole[0]) >> 32, 0)], _ANCHOR)
        out.append(found)
    return out


def _complete_to(marks: np.ndarray) -> int:
    """The hash up to which a fingerprint has all anchors of its text."""
    return 1 << 32 if len(marks) < KEPT else max(int(marks["hash"][-1]), SMALL_HASH)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of common anchors, 0 to 1, counting those that moved as most of them did.

    Two empty texts are alike; an empty text is unlike any other.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    limit = min(_complete_to(one), _complete_to(other))
    one, other = one[one["hash"] <= limit], other[other["hash"] <= limit]
    common, i, j = np.intersect1d(one["hash"], other["hash"], assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    moved = other["place"][j].astype(np.int64) - one["place"][i]
    slack = max(LENGTH, int(one["place"].max()) // 8)
    return float(np.count_nonzero(np.abs(moved - np.median(moved)) <= slack) / (len(one) + len(other) - len(common)))


def pair_with_next(rows: DataFrame, parts: int) -> DataFrame:
    """Deal rows into ranges of their ids, each with the first row of the following range at its end.

    Takes ``id`` and ``text``; returns partitions of whole ranges, sorted by
    ``part`` and falling ``id``, with ``guest`` rows last.  The range limits
    (``parts`` at most) pass through the driver, texts move once.
    """
    number = F.col("id").cast("double").alias("number")
    limits = rows.select(number).agg(F.percentile_approx("number", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()[0]
    splits = [-float("inf"), *sorted(set(limits or [0.0])), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="number", outputCol="part")
    dealt = ranges.transform(rows.withColumn("number", number)).drop("number")
    heads = ranges.transform(rows.select("id", number)).groupBy("part").agg(F.max("id").alias("head")).orderBy(F.desc("part")).collect()
    hosts = {heads[i].head: heads[i - 1].part for i in range(len(heads))}  # the first range follows the last
    if not hosts:
        return dealt.withColumn("guest", F.lit(False))
    visits = F.create_map(*[F.lit(value) for pair in hosts.items() for value in pair])
    host = rows.sparkSession.range(1).select(F.explode(visits).alias("id", "host"))
    seats = F.when(F.col("host").isNull(), F.array(F.struct("part", F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct("part", F.lit(False).alias("guest")), F.struct(F.col("host").alias("part"), F.lit(True).alias("guest"))))
    return (dealt.join(F.broadcast(host), "id", "left").select("id", "text", F.inline(seats))
            .repartition(parts, "part").sortWithinPartitions("part", "guest", F.desc("id"), "text"))


def edited_text(text: str, following: str) -> str:
    """The last third replaced by as much of the beginning of the following text."""
    count = len(text) // 3
    return text[:len(text) - count] + following[:count]


def fingerprint_texts(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike neighbours are.

    The next text is that of the next smaller key; the largest follows the
    smallest.  Returns key, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` (hexadecimal), ``near_edited`` and ``near_next``.
    Null reads as empty, null keys come last, repeated rows stay, other columns
    are ignored.
    """
    spark = rows.sparkSession
    ship_package(spark)
    parts = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), min(rows.count() // RANGE_ROWS, MOST_RANGES))
    paired = pair_with_next(rows.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")), parts)

    def run(batches):
        previous = None  # (part, guest, id, text, anchors) of the row that waits for its next
        for batch in batches:
            for piece in slices(batch, "text"):
                columns = {name: piece.column(i) for i, name in enumerate(piece.schema.names)}
                raw = texts_of(piece)
                rows = list(zip(columns["part"].to_pylist(), columns["guest"].to_pylist(), columns["id"].to_pylist(), raw, anchors(raw)))
                chain = [previous, *rows] if previous else rows
                pairs = [(a, b) for a, b in zip(chain, chain[1:]) if a[0] == b[0] and not a[1]]
                previous = rows[-1]
                if pairs:
                    yield _compared(pairs)

    return paired.select("id", "text", "part", "guest").mapInArrow(
        run, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double").withColumn("id", F.nullif("id", F.lit(NO_KEY))).withColumnRenamed("id", key)


def _compared(pairs: list[tuple]) -> pa.RecordBatch:
    texts = [one[3].decode() for one, _ in pairs]
    edited = [edited_text(text, other[3].decode()).encode() for text, (_, other) in zip(texts, pairs)]
    marks = anchors(edited)
    return pa.RecordBatch.from_pydict({
        "id": pa.array([one[2] for one, _ in pairs], pa.int64()), "n_chars": pa.array([len(text) for text in texts], pa.int64()),
        "edited_sha256": [hashlib.sha256(text).hexdigest() for text in edited],
        "fingerprint": [one[4].tobytes().hex() for one, _ in pairs], "edited_fingerprint": [mark.tobytes().hex() for mark in marks],
        "near_edited": [likeness(one[4], mark) for (one, _), mark in zip(pairs, marks)],
        "near_next": [likeness(one[4], other[4]) for one, other in pairs]})


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents; see ``fingerprint_texts``."""
    return fingerprint_texts(read_table(spark, tables_dir, "documents", "doc_id", "text"))
