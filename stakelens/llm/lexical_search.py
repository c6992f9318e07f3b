"""Rank documents for query items by the weights of shared terms.

Scores come from dense matrix products: tiles of the items' vocabulary times
tiles of document impacts.  All numbers are whole and every partial sum stays
below 2**53, so double precision is exact and equal documents tie exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.llm.arrow_batches import read_table, ship_package, slices, stored, texts_of
from stakelens.llm.decontamination import item_blocks
from stakelens.llm.word_hashes import ALPHANUMERIC, find_words

MOST = 10
#: Length counts for 90 percent of a document's damping, which sets in with 8 thousandths of an occurrence for each percent.
LENGTH_PERCENT, DAMPING = 90, 8
#: An impact is below this, however often a term occurs.
TOP_IMPACT = 1_000_000
#: Words of the items that are ranked in one pass over the documents.
BLOCK_WORDS = 200_000
#: Items, terms and documents in a tile.
ITEM_TILE, TERM_TILE, DOCUMENT_TILE = 32, 4096, 512


def term_counts(texts: list[bytes], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text, and the (text, term, occurrences) of those in the vocabulary."""
    words = find_words(texts, ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    pairs, times = np.unique(words.text_ids()[known] * len(vocabulary) + at[known], return_counts=True)
    return np.diff(words.first), pairs // len(vocabulary), pairs % len(vocabulary), times


def corpus_counts(texts: DataFrame, vocabulary) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and by vocabulary term the documents that hold it."""
    def count(batches):
        totals = np.zeros(len(vocabulary.value) + 2, np.int64)
        for batch in batches:
            for piece in slices(batch, "text"):
                lengths, _, terms, _ = term_counts(texts_of(piece), vocabulary.value)
                totals[:-2] += np.bincount(terms, minlength=len(vocabulary.value))
                totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"term": pa.array(used), "n": pa.array(totals[used])})

    totals = np.zeros(len(vocabulary.value) + 2, np.int64)
    for term, n in texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class ItemTiles:
    """Weights of the items' terms as small dense matrices, each over the vocabulary of its own items."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray):
        self.count = len(items)
        #: Terms whose products can be added without leaving the whole numbers that a double holds.
        self.width = min(TERM_TILE, (1 << 53) // (max(int(weights.max()), 1) * TOP_IMPACT))
        self.tiles = []
        for start in range(0, len(items), ITEM_TILE):
            chosen = items[start:start + ITEM_TILE]
            terms = np.unique(np.concatenate(chosen))
            matrix = np.zeros((len(terms), len(chosen)))
            for i, item in enumerate(chosen):
                matrix[np.searchsorted(terms, item), i] = weights[item]
            self.tiles.append((start, terms, matrix))

    def scores(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, count: int):
        """(first item, scores by document and item) of ``count`` documents for every tile of items."""
        for start, known, matrix in self.tiles:
            at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            here = known[at] == terms
            used, column = np.unique(at[here], return_inverse=True)
            total = np.zeros((count, matrix.shape[1]), np.int64)
            for low in range(0, len(used), self.width):
                mine = (column >= low) & (column < low + self.width)
                dense = np.zeros((count, min(self.width, len(used) - low)))
                dense[rows[here][mine], column[mine] - low] = impacts[here][mine]
                total += (dense @ matrix[used[low:low + self.width]]).astype(np.int64)
            yield start, total


def best_of(found: pa.Table, most: int) -> pa.Table:
    """The ``most`` highest scores of each item, equal ones by ascending key."""
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("key", "ascending")])
    item = found["item"].to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < most))


def _rank_block(texts: DataFrame, block: list[tuple[str, np.ndarray]], most: int) -> DataFrame:
    """``name`` of the item, ``rank``, ``key`` and ``score`` for one block of items."""
    context = texts.sparkSession.sparkContext
    vocabulary = context.broadcast(np.unique(np.concatenate([words for _, words in block])))
    documents, length, holders = corpus_counts(texts, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()])
    items = context.broadcast([np.searchsorted(vocabulary.value, np.unique(words)) for _, words in block])

    def rank(batches):
        tiles = ItemTiles(items.value, weights)
        best, least = None, np.ones(tiles.count, np.int64)  # the score that a document needs to enter
        for batch in batches:
            for piece in slices(batch, "text"):
                lengths, rows, terms, times = term_counts(texts_of(piece), vocabulary.value)
                damping = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * documents // max(length, 1) for n in lengths.tolist()], np.int64)
                impacts = 1_000_000_000 * times // (1000 * times + DAMPING * damping[rows])
                found = []
                for low in range(0, piece.num_rows, DOCUMENT_TILE):
                    count = min(DOCUMENT_TILE, piece.num_rows - low)
                    cut = slice(*np.searchsorted(rows, [low, low + count]))
                    for start, scores in tiles.scores(rows[cut] - low, terms[cut], impacts[cut], count):
                        needed = least[start:start + scores.shape[1]]
                        if count > most:  # ties with the last place stay until their keys are compared
                            needed = np.maximum(needed, np.partition(scores, count - most, axis=0)[count - most])
                        document, item = np.nonzero(scores >= needed)
                        found.append((document + low, item + start, scores[document, item]))
                document, item, score = (np.concatenate(part) for part in zip(*found))
                new = pa.table({"item": item, "score": score, "key": piece.column(0).take(pa.array(document))})
                best = best_of(pa.concat_tables([best, new]) if best else new, most)
                item, score = best["item"].to_numpy(), best["score"].to_numpy()
                full = np.flatnonzero(np.bincount(item, minlength=tiles.count) == most)
                least[full] = score[np.searchsorted(item, full, side="right") - 1]
        if best:
            yield from best.combine_chunks().to_batches()

    kind = texts.schema["key"].dataType.simpleString()
    found = texts.select("key", "text").mapInArrow(rank, f"item long, score long, key {kind}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    names = texts.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], "item long, name string")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(F.broadcast(names), "item").select("name", "rank", "key", "score")


def search(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
           item_text: str = "text", most: int = MOST) -> DataFrame:
    """The ``most`` best documents for every item: item key, ``rank`` from 1, key and ``score``.

    Rare terms weigh more; repeats of a term in a document count less each
    time, and less in long documents.  Equal scores rank by ascending key, null
    last.  Terms are runs of digits, letters and all characters outside ASCII,
    A-Z lower-cased.  Null and empty texts match nothing and items without a hit
    have no rows.  Repeated documents rank each by itself, repeated items have
    rows each.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    blocks = item_blocks(items, item_key, item_text, BLOCK_WORDS)
    block, out = next(blocks, None), None
    while block:
        following = next(blocks, None)
        ranked = _rank_block(texts, block, most)
        if following or out:
            ranked = stored(ranked)  # one block of items at a time in memory
        out, block = out.union(ranked) if out else ranked, following
    if out is None:
        out = texts.limit(0).select(F.lit("").alias("name"), F.lit(0).alias("rank"), "key", F.lit(0).cast("long").alias("score"))
    return out.select(F.col("name").cast(items.schema[item_key].dataType).alias(item_key), "rank", F.col("key").alias(key), "score")


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten landed documents that fit each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "benchmark", "item_id", "text"))
