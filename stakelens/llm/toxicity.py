"""Find toxic passages as maximum-scoring segments.

Every word has log-odds of standing in a toxic text, smoothed by a Dirichlet
prior: rare words lean on their stems, stems on shorter ones.  A linear scan
finds all maximal segments of high total score.  The statistics of the largest
such score in clean texts, an extreme-value distribution, say how unusual a
segment is for a text of its length, and so turn passages into one score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.arrow_batches import map_texts, read_table, texts_of
from stakelens.llm.quality import best_cut, held_out, sample_keys
from stakelens.llm.word_hashes import ALPHANUMERIC, BYTE_VALUES, Words, find_words, mixed, range_hashes

#: Labelled texts of each kind (toxic, clean) that a model is fitted on, at most.
SAMPLE = 10_000
#: Bytes of the stems that a word leans on, the shortest first; the last level is the word itself.
STEMS = (4, 6, 1 << 30)
#: Weight of the prior in texts, and texts that a stem or word must be in to count.
PRIOR, LEAST_TEXTS = 5.0, 5
#: Taken from every word's log-odds, so that segments of common words fall off.
DRIFT = 0.7
#: A passage is significant if clean texts of this length have less than one such passage in 20.
SIGNIFICANT = float(np.log(20))


def stem_hashes(words: Words) -> np.ndarray:
    """A row for each level of ``STEMS``: hashes of the words' stems."""
    data = BYTE_VALUES[np.frombuffer(words.data, np.uint8)]
    return np.stack([mixed(range_hashes(data, words.start, np.minimum(words.end, words.start + size)) + np.uint64(level))
                     for level, size in enumerate(STEMS)])


class Evidence(NamedTuple):
    """Log-odds by the hash of a stem, sorted by hash."""

    hashes: np.ndarray
    odds: np.ndarray

    def of(self, stems: np.ndarray) -> np.ndarray:
        """Scores of words: those of their longest known stem, less the drift."""
        out = np.zeros(stems.shape[1])
        for level in stems:
            at = np.minimum(np.searchsorted(self.hashes, level), len(self.hashes) - 1)
            out = np.where(self.hashes[at] == level, self.odds[at], out)
        return out - DRIFT


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, one after the last, total), in linear time.

    No segment can grow or shrink to a higher total; ties keep the shorter one.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # first, end, total before, total behind
    linked: list[int] = []  # the nearest earlier segment with a lower total before it
    for place in np.flatnonzero(scores > 0).tolist():
        first, end, low, high = place, place + 1, total[place], total[place + 1]
        while True:
            earlier = len(found) - 1
            while earlier >= 0 and found[earlier][2] >= low:
                earlier = linked[earlier]
            if earlier < 0 or found[earlier][3] >= high:
                break
            first, low = found[earlier][0], found[earlier][2]
            del found[earlier:], linked[earlier:]
        found.append((first, end, low, high))
        linked.append(earlier)
    return [(first, end, float(high - low)) for first, end, low, high in found]


class Model(NamedTuple):
    evidence: Evidence
    decay: float
    rate: float
    cut: float

    def surprise(self, score: float, length: int) -> float:
        """Minus the logarithm of how many segments of at least this score a clean text of so many words has."""
        return self.decay * score - float(np.log(self.rate * length))

    def judge(self, scores: np.ndarray) -> tuple[float, list[tuple[int, int, float]]]:
        """Surprise of the significant passages of one text (0 without any), and the passages."""
        found = [(self.surprise(part[2], len(scores)), part) for part in segments(scores)]
        found = [(value, part) for value, part in found if value > SIGNIFICANT]
        return sum(value for value, _ in found), [part for _, part in found]


def _evidence(texts: DataFrame) -> Evidence:
    """Count the texts of each kind that hold a stem, and smooth level by level."""
    def work(batch):
        words = find_words(texts_of(batch), ALPHANUMERIC, lower=True)
        stems, kinds = stem_hashes(words), batch.column(1).to_numpy()
        above = np.concatenate([np.zeros((1, stems.shape[1]), np.uint64), stems[:-1]])
        rows = np.unique(np.stack([stems.ravel(), above.ravel(), np.tile(words.text_ids(), len(STEMS)).astype(np.uint64),
                                   np.repeat(np.arange(len(STEMS)), stems.shape[1]).astype(np.uint64)]), axis=1)
        toxic = kinds[rows[2].astype(np.int64)]
        keys, first, place = np.unique(rows[0], return_index=True, return_inverse=True)
        return {"stem": pa.array(keys.view(np.int64)), "above": pa.array(rows[1][first].view(np.int64)),
                "level": pa.array(rows[3][first].astype(np.int32)),
                "toxic": pa.array(np.bincount(place, toxic, len(keys)).astype(np.int64)),
                "clean": pa.array(np.bincount(place, 1 - toxic, len(keys)).astype(np.int64))}

    sizes = {row.kind: row["count"] for row in texts.groupBy("kind").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Evidence(np.zeros(1, np.uint64), np.zeros(1))
    counts = (map_texts(texts.select("text", "kind"), work, "stem long, above long, level int, toxic long, clean long")
              .groupBy("stem", "level").agg(F.min("above").alias("above"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS).toPandas().sort_values("level"))
    balance = sizes[1] / sizes[0]
    share = {0: 0.5}
    for stem, above, toxic, clean in counts[["stem", "above", "toxic", "clean"]].itertuples(index=False):
        share[stem] = (toxic + PRIOR * share.get(above, 0.5)) / (toxic + clean * balance + PRIOR)
    hashes = np.array(list(share), np.int64).view(np.uint64)
    odds = np.array(list(share.values()))
    order = np.argsort(hashes)
    return Evidence(hashes[order], np.log(odds / (1 - odds))[order])


def _decay(scores: np.ndarray, counts: np.ndarray) -> float:
    """The positive solution of E[exp(decay * score)] = 1 for words of clean texts."""
    if not (scores > 0).any():
        return 1.0
    low, high = 1e-6, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        if np.average(np.exp(np.minimum(middle * scores, 700)), weights=counts) > 1:
            high = middle
        else:
            low = middle
    return low


def train(documents: DataFrame, labels: DataFrame, learns: Column, key: str = "doc_id", text: str = "text",
          label: str = "toxic", size: int = SAMPLE) -> Model:
    """Fit a model on up to ``size`` toxic (label 1) and as many clean texts (label 0).

    ``learns`` is a condition on the column ``key``; other rows aren't read.
    Without texts of both kinds, no word counts as toxic.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("kind")).where(learns & F.col("kind").isin(0, 1))
    chosen = sample_keys(known.where("kind = 1"), size).union(sample_keys(known.where("kind = 0"), size))
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select("text", "kind")
    evidence = _evidence(texts)
    shared = documents.sparkSession.sparkContext.broadcast(evidence)

    def work(batch):
        words = find_words(texts_of(batch), ALPHANUMERIC, lower=True)
        scores, cuts = shared.value.of(stem_hashes(words)), words.first.tolist()
        parts = [scores[a:b] for a, b in zip(cuts, cuts[1:])]
        return {"kind": batch.column(1), "length": pa.array([len(part) for part in parts], pa.int64()),
                "scores": pa.array([[total for _, _, total in segments(part)] for part in parts], pa.list_(pa.float64())),
                "words": pa.array([np.bincount(np.clip(np.round(part * 4), -40, 40).astype(np.int64) + 40, minlength=81).tolist() for part in parts], pa.list_(pa.int64()))}

    rows = map_texts(texts, work, "kind int, length long, scores array<double>, words array<long>").toPandas()
    clean = rows[(rows.kind == 0) & (rows.length > 0)]
    decay = _decay((np.arange(81) - 40) / 4, np.sum(np.stack(clean.words), axis=0) + 1e-9) if len(clean) else 1.0
    highest = np.array([max(scores, default=0.0) for scores in clean.scores])
    rate = 1 / max(float(np.mean(clean.length * np.exp(-decay * highest))), 1e-9) if len(clean) else 1.0
    model = Model(evidence, decay, rate, 0.0)
    surprise = np.array([sum(value for total in scores if (value := model.surprise(total, length)) > SIGNIFICANT)
                         for scores, length in zip(rows.scores, rows.length)])
    return model._replace(cut=max(best_cut(surprise[rows.kind == 1], surprise[rows.kind == 0]), 0.1))


def find_passages(rows: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``score`` (0 to 1) and the significant toxic ``passages`` of every text.

    A passage has its first byte, the one after its last, and its total score.
    Null and empty texts have no passages and the lowest score; repeated rows
    stay; other columns are ignored.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def work(batch):
        words = find_words(texts_of(batch), ALPHANUMERIC, lower=True)
        model = shared.value
        scores, cuts, begin = model.evidence.of(stem_hashes(words)), words.first.tolist(), words.begin
        judged = [model.judge(scores[a:b]) for a, b in zip(cuts, cuts[1:])]
        surprise = np.array([one for one, _ in judged])
        spans = [[{"start": int(words.start[a + first] - begin[i]), "end": int(words.end[a + end - 1] - begin[i]), "score": total}
                  for first, end, total in parts] for i, (a, (_, parts)) in enumerate(zip(cuts, judged))]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return {"key": batch.column(0), "score": pa.array(1 / (1 + np.exp(-np.clip(surprise - model.cut, -30, 30)))),
                "passages": pa.array(spans, kind)}

    kind = rows.schema[key].dataType.simpleString()
    return map_texts(rows.select(F.col(key).alias("key"), F.col(text).alias("text")), work,
                     f"key {kind}, score double, passages array<struct<start:int,end:int,score:double>>").withColumnRenamed("key", key)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all landed documents by a model that learns from labels that aren't held out."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    out = lambda key: held_out(key, folds=5, fold=0)
    model = train(documents, read_table(spark, tables_dir, "labels", "doc_id", "toxic"), ~out("key"))
    return find_passages(documents, model).select(
        "doc_id", out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))
