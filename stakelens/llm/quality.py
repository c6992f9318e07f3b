"""Text quality by positive-unlabelled learning.

Trusted good texts and unlabelled web text train a linear model of byte and
character-class frequencies.  It minimises the non-negative unbiased risk:
the unlabelled texts stand for the bad ones once the share of good texts
among them, the class prior, is taken out, and the difference may not fall
below zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.arrow_batches import map_texts, read_table, texts_of
from stakelens.llm.word_hashes import UNSPACED, find_words

#: Texts of each kind (trusted, unlabelled, bad) that a model is fitted on, at most.
SAMPLE = 6_000
STEPS, RATE, DECAY = 400, 0.05, 1e-4
#: Character classes of bytes: small, capital, digit, space, line end, stop, other sign, outside ASCII.
_CLASSES = np.full(256, 6)
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58], _CLASSES[128:] = 0, 1, 2, 7
_CLASSES[[32, 9, 11, 12]], _CLASSES[[10, 13]], _CLASSES[[ord(c) for c in ".,;:?'\"()-"]] = 3, 4, 5
FEATURES = 128 + 64 + 4
#: Text bytes whose features are worked out at once; the arrays for it take a hundred times as much.
AT_ONCE = 1 << 17


def features(texts: list[bytes]) -> np.ndarray:
    """A row for each text: square roots of the frequencies of ASCII bytes and of class pairs, and of its words."""
    ends = np.cumsum([len(text) + 1 for text in texts])
    rows, start = [], 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + AT_ONCE, side="right")))
        rows.append(_features(texts[start:stop], follows=start > 0))
        start = stop
    return np.concatenate(rows) if rows else np.empty((0, FEATURES), np.float32)


def _features(texts: list[bytes], follows: bool) -> np.ndarray:
    """``features`` of texts that are the first ones or follow others, whose line end then pairs with the first character."""
    count = len(texts)
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    sizes = np.array([len(text) + 1 for text in texts])
    owner = np.repeat(np.arange(count), sizes)
    ascii_bytes = np.where(data < 128, data, 0)
    single = np.bincount(owner * 128 + ascii_bytes, minlength=count * 128).reshape(count, 128)
    classes = _CLASSES[data]
    both = owner * 64 + np.append(_CLASSES[10], classes[:-1]) * 8 + classes
    pairs = np.bincount(both if follows else both[1:], minlength=count * 64).reshape(count, 64)
    words = find_words(texts, UNSPACED)
    numbers, text_ids = words.hashes(), words.text_ids()
    order = np.lexsort((numbers, text_ids))
    new = np.ones(len(order), bool)
    new[1:] = (numbers[order][1:] != numbers[order][:-1]) | (text_ids[order][1:] != text_ids[order][:-1])
    total = np.maximum(np.diff(words.first), 1)
    distinct = np.bincount(text_ids[order][new], minlength=count)
    return np.column_stack([
        np.sqrt(single / sizes[:, None]), np.sqrt(pairs / sizes[:, None]), distinct / total,
        np.log1p(total) / 10, np.minimum(sizes / total, 50) / 10, np.ones(count)]).astype(np.float32)


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    shift: float
    slope: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of good quality, 0 to 1."""
        margin = ((rows - self.mean) / self.scale) @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope * (margin - self.shift), -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, bad: np.ndarray, prior: float) -> Model:
    """Minimise prior * E_good[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_good[loss(-)]).

    The loss is the logistic one.  Where the second part is below zero, steps
    go the other way on it, so that it comes back.  Known bad texts have no part
    in this; they only set the cut at which a score is one half.
    """
    both = np.vstack([good, unlabelled]).astype(np.float64)
    mean, scale = both.mean(0), both.std(0) + 1e-3
    mean[-1], scale[-1] = 0, 1
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    weights, first, second = (np.zeros(good.shape[1]) for _ in range(3))
    for step in range(1, STEPS + 1):
        of_good, of_unlabelled = good @ weights, unlabelled @ weights
        chance = lambda margin: 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        rest = np.logaddexp(0, of_unlabelled).mean() - prior * np.logaddexp(0, of_good).mean()
        slope_plus = -prior * good.T @ (1 - chance(of_good)) / len(good)
        slope_rest = unlabelled.T @ chance(of_unlabelled) / len(unlabelled) - prior * good.T @ chance(of_good) / len(good)
        slope = (slope_plus + slope_rest if rest >= 0 else -slope_rest) + DECAY * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    bad = ((bad - mean) / scale) @ weights
    # Without bad texts, the prior's share of the unlabelled ones lies above the cut.
    cut = best_cut(good @ weights, bad) if len(bad) else float(np.quantile(unlabelled @ weights, 1 - prior))
    return Model(mean, scale, weights, cut, float(4 / ((unlabelled @ weights).std() + 1e-6)))


def best_cut(above: np.ndarray, below: np.ndarray) -> float:
    """The value that parts two kinds of texts with the fewest errors, each kind counting as a whole."""
    values = np.concatenate([above, below])
    order = np.argsort(values, kind="stable")
    values = values[order]
    steps = np.concatenate([np.full(len(above), 1 / max(len(above), 1)), np.full(len(below), -1 / max(len(below), 1))])[order]
    errors, gaps = np.cumsum(steps)[:-1], np.diff(values)
    errors = np.where(gaps > 0, errors, np.inf)  # equal values can't be parted
    if not np.isfinite(errors).any():
        return float(values.mean()) if len(values) else 0.0
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    place = best[np.argmax(gaps[best])]
    return float(values[place:place + 2].mean())


def sample_keys(rows: DataFrame, count: int) -> DataFrame:
    """``count`` rows, the same at every run."""
    return rows.orderBy(F.xxhash64("key", F.lit(11)), "key").limit(count)


def train(documents: DataFrame, labels: DataFrame, learns: Column, key: str = "doc_id", text: str = "text",
          label: str = "quality", size: int = SAMPLE) -> Model:
    """Fit a model on up to ``size`` trusted texts (label 1), as many unlabelled and as many bad ones (label 0).

    ``learns`` is a condition on the column ``key``; other rows are neither
    read for labels nor sampled.  The prior is the share of label 1 among all
    labels that may be learnt from.  Without trusted or unlabelled texts, the
    model gives every text one half, so that all are kept.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where(learns & F.col("label").isNotNull())
    prior = known.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0]
    keys = documents.select(F.col(key).alias("key")).where(learns)
    trusted = sample_keys(known.where("label = 1").select("key"), size).withColumn("kind", F.lit(1))
    bad = sample_keys(known.where("label = 0").select("key"), size).withColumn("kind", F.lit(2))
    unlabelled = sample_keys(keys.join(labels.select(F.col(key).alias("key")), "key", "left_anti"), size).withColumn("kind", F.lit(0))
    chosen = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(trusted.union(bad).union(unlabelled)), "key")
    work = lambda batch: {"kind": batch.column(1), "row": pa.array([row.tobytes() for row in features(texts_of(batch))], pa.binary())}
    rows = map_texts(chosen.select("text", "kind"), work, "kind int, row binary").toPandas()
    matrix = np.frombuffer(b"".join(rows["row"]), np.float32).reshape(-1, FEATURES)
    kinds = rows["kind"].to_numpy()
    if not (kinds == 1).any() or not (kinds == 0).any():
        return Model(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0, 1.0)
    return fit(matrix[kinds == 1], matrix[kinds == 0], matrix[kinds == 2], min(max(prior, 0.01), 0.99))


def score_texts(rows: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``score`` of every row; null reads as empty, which has a score too; repeated rows stay."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    work = lambda batch: {"key": batch.column(0), "score": pa.array(shared.value.scores(features(texts_of(batch))), pa.float64())}
    kind = rows.schema[key].dataType.simpleString()
    return map_texts(rows.select(F.col(key).alias("key"), F.col(text).alias("text")), work,
                     f"key {kind}, score double").withColumnRenamed("key", key)


def good_rows(rows: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Rows whose text scores one half or more, with all their columns; each row is judged by its own text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def work(batch):
        good = batch.filter(pa.array(shared.value.scores(features(texts_of(batch, text))) >= 0.5))
        return dict(zip(good.schema.names, good.columns))

    return map_texts(rows, work, rows.schema, text=text)


def held_out(key: str, folds: int = 3, fold: int = 1) -> Column:
    """Whether a row's label is kept for measuring only."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def score_table(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a model that learns from labels that aren't held out."""
    model = train(documents, labels, ~held_out("key"))
    return score_texts(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all landed documents; see ``score_table``."""
    return score_table(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "labels", "doc_id", "quality"))
