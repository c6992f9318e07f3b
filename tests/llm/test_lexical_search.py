"""Ranked search against a plain calculation."""

import math
import re
from collections import Counter

import numpy as np

from stakelens.llm import lexical_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda match: match[0].lower(), term) for term in TERMS.findall(text or ""))


def plain(docs, items, most):
    counts = [(key, terms(text)) for key, text in docs]
    full = sum(bool(count) for _, count in counts)
    length = sum(count.total() for _, count in counts)
    held = Counter(term for _, count in counts for term in count)
    out = []
    for name, text in items:
        found = []
        for key, count in counts:
            damping = 10 + 90 * count.total() * full // length
            score = sum(math.floor(1000 * math.log((2 * full + 2) / (2 * held[term] + 1))) * (1_000_000_000 * count[term] // (1000 * count[term] + 8 * damping))
                        for term in terms(text) if term in count)
            found += [(-score, key is None, key or 0)] if score else []
        out += [(name, rank, None if absent else key, -score) for rank, (score, absent, key) in enumerate(sorted(found)[:most], 1)]
    return sorted(out, key=str)


def test_ranks(spark, documents, texts, no_documents, monkeypatch):
    items = [(1, texts[5]), (2, "Lamp, lamp: STONE river12"), (3, None), (4, "nowhere"), (None, "émile Émile"), (2, "a b"), (7, texts[15])]
    table = spark.createDataFrame([(*item, "x") for item in items], "item_id long, text string, key string")
    extra = documents.union(spark.createDataFrame([(None, texts[5], "x", 1, 1), (90, texts[5], "x", 1, 1)], documents.schema))
    docs = [*texts.items(), (None, texts[5]), (90, texts[5])]
    for block, tile, most in ((lexical_search.BLOCK_WORDS, 512, 10), (310, 2, 3)):
        monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block)
        monkeypatch.setattr(lexical_search, "DOCUMENT_TILE", tile)
        rows = lexical_search.search(extra, table, most=most).collect()
        assert sorted(map(tuple, rows), key=str) == plain(docs, items, most)
    assert lexical_search.search(no_documents, table).collect() == []
    assert lexical_search.search(documents, table.limit(0)).collect() == []


def test_copies_tie_and_rank_by_key(spark):
    docs = spark.range(3000).selectExpr("3000 - id as doc_id", "if(id < 2500, 'river stone', 'other words here') as text").repartition(5)
    for word, first in (("stone", 501), ("other", 1)):
        items = spark.createDataFrame([("a", word)], "item_id string, text string")
        rows = lexical_search.search(docs, items).orderBy("rank").collect()
        assert [row.doc_id for row in rows] == list(range(first, first + 10)) and len({row.score for row in rows}) == 1


def test_products_stay_whole_beyond_one_tile_of_terms():
    """Weights so large that few of their products may be added in double precision."""
    weights = np.full(40, 10 ** 9)
    tiles = lexical_search.ItemTiles([np.arange(40), np.arange(0, 40, 2)], weights)
    assert tiles.width == 9
    scores = next(tiles.scores(np.zeros(40, int), np.arange(40), np.full(40, 999_999), 1))[1]
    assert scores.tolist() == [[40 * 10 ** 9 * 999_999, 20 * 10 ** 9 * 999_999]]
