"""Held-out accuracy of the models, and what they do without anything to learn from."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from prose import prose
from stakelens.llm import quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose; a fifth is junk in capitals, a fifth holds the made-up insults grobnik and vraskel."""
    rng, rows = random.Random(3), []
    for i in range(600):
        text, bad, toxic = prose(1000 + i, 80), i % 5 == 0, i % 5 == 1
        if bad:
            text = text.upper().replace(" ", "!! ")
        if toxic:
            words = text.split(" ")
            for _ in range(3):
                words.insert(rng.randrange(80), rng.choice(["grobnik", "grobniks", "Vraskel", "vraskelly"]))
            text = " ".join(words)
        rows.append((i, text, int(not bad), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_quality(labelled, no_documents):
    labels = labelled.where("doc_id % 3 > 0").select("doc_id", "quality")
    scores = quality.score_table(labelled.select("doc_id", "text"), labels)
    right = scores.join(labelled, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    assert quality.score_table(no_documents, labels).collect() == []
    assert {row.predicted for row in quality.score_table(labelled, labels.limit(0)).collect()} == {1}


def test_toxicity(spark, labelled, no_documents):
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"), F.col("key") % 4 > 0)
    rows = toxicity.find_passages(labelled, model).join(labelled.select("doc_id", "text", "toxic"), "doc_id").where("doc_id % 4 = 0").collect()
    assert sum((row.score >= 0.5) == row.toxic for row in rows) > 0.95 * len(rows)
    found = [row.text.encode()[part.start:part.end].decode().lower() for row in rows if row.toxic for part in row.passages]
    assert found and all("grobnik" in part or "vraskel" in part for part in found)
    assert toxicity.find_passages(no_documents, model).collect() == []
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "word")], "doc_id long, text string")
    assert all(row.score < 0.5 and not row.passages for row in toxicity.find_passages(odd, model).collect())
    nothing = toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic").limit(0), F.lit(True))
    assert all(row.score < 0.5 for row in toxicity.find_passages(labelled, nothing).collect())


def test_segments_are_maximal():
    assert toxicity.segments(np.zeros(0)) == []
    # From the published example of all maximal scoring subsequences.
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert toxicity.segments(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_quality_features_take_little_memory_and_are_those_of_one_go(monkeypatch):
    texts = [prose(i, 80).encode() for i in range(2500)]
    tracemalloc.start()
    found = quality.features(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
    monkeypatch.setattr(quality, "AT_ONCE", 1 << 30)
    assert (found == quality.features(texts)).all()
