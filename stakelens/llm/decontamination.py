"""Find and remove benchmark passages in documents.

The normalised words of all test items form one suffix automaton.  A document
streams through it word by word; the length of the longest match so far shows
where a window of an item ends.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stakelens.llm.arrow_batches import map_texts, read_table, stored, texts_of
from stakelens.llm.word_hashes import ALPHANUMERIC, find_words

WINDOW = 13
#: A document with hits counts as contaminated if this share of its words is hit, 1 in 20.
COVERAGE = 20
#: Item words in one automaton; more items are matched block by block.
BLOCK_WORDS = 2_000_000


class ItemAutomaton:
    """A generalised suffix automaton over the words of items, which marks where their windows end.

    A window is ``window`` consecutive words of an item, or all words of a shorter one.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW):
        self.vocabulary = np.unique(np.concatenate([words for _, words in items]))
        texts = [np.searchsorted(self.vocabulary, words).tolist() for _, words in items]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for text in texts:
            state = 0
            for word in text:
                state = self._extend(state, word)
        self.window = window
        self.shortest = min(min(len(text), window) for text in texts)
        #: By state: (words in the window, item) for windows that end there.
        self.ends: dict[int, set[tuple[int, str]]] = defaultdict(set)
        for (name, _), text in zip(items, texts):
            least = min(window, len(text))
            state = 0
            for count, word in enumerate(text, 1):
                state = self.next[state][word]
                if count >= least:
                    self.ends[self._holding(state, least)].add((least, name))
        self._found: dict[int, tuple[tuple[int, str], ...]] = {}

    def _holding(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _copy(self, state: int, word: int, source: int) -> int:
        """Split ``source``: a state for its suffix that continues ``state`` by ``word``."""
        copy = len(self.next)
        self.next.append(dict(self.next[source]))
        self.link.append(self.link[source])
        self.length.append(self.length[state] + 1)
        self.link[source] = copy
        while state >= 0 and self.next[state].get(word) == source:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._copy(last, word, known)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._copy(last, word, target)
        return new

    def _windows(self, state: int) -> tuple[tuple[int, str], ...]:
        """All windows that can end in ``state``: its own and those of its suffixes."""
        path = []
        while state > 0 and state not in self._found:
            path.append(state)
            state = self.link[state]
        known = self._found.get(state, ())
        for state in reversed(path):
            known = self._found[state] = (*self.ends.get(state, ()), *known)
        return known

    def match(self, words: np.ndarray) -> Iterator[tuple[int, int, str]]:
        """(first word, word after the last, item) of every window that occurs in a text of word hashes."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        edges = np.flatnonzero(np.diff(np.concatenate([[0], known.view(np.int8), [0]])))
        long = np.flatnonzero(edges[1::2] - edges[::2] >= self.shortest)
        for begin, end in zip(edges[::2][long].tolist(), edges[1::2][long].tolist()):
            state = length = 0
            for place, word in enumerate(at[begin:end].tolist(), begin + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state, length = self.next[state][word], length + 1
                if length >= self.shortest:
                    for count, item in self._windows(state):
                        if length >= count:
                            yield place - count, place, item


def item_blocks(items: DataFrame, key: str, text: str, most_words: int = BLOCK_WORDS) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Items as word hashes, in blocks of bounded size."""
    block, size = [], 0
    for name, content in items.select(F.col(key).cast("string"), text).toLocalIterator():
        words = find_words([(content or "").encode()], ALPHANUMERIC, lower=True).hashes()
        if len(words) and size + len(words) > most_words and block:
            yield block
            block, size = [], 0
        if len(words):
            block.append((name, words))
            size += len(words)
    if block:
        yield block


def find_items(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Benchmark passages in every document.

    Adds to key and text: ``n_words``, ``spans`` (merged ranges of hit words,
    each an array of its first and the one after its last), ``n_hit`` and
    ``items``, the sorted keys of items that have a window here.  Words are runs
    of digits, letters and all characters outside ASCII, A-Z lower-cased.  Null
    and empty texts have no words; items without words fit nothing; repeated
    rows stay.
    """
    found = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumns(
        {"n_words": F.lit(0).cast("long"), "spans": F.expr("cast(array() as array<array<int>>)"), "items": F.expr("cast(array() as array<string>)")})
    schema = StructType([StructField("key", documents.schema[key].dataType), *found.schema.fields[1:]])
    context = documents.sparkSession.sparkContext
    blocks = item_blocks(items, item_key, item_text)
    block = next(blocks, [])
    while True:
        following = next(blocks, None)
        automaton = context.broadcast(ItemAutomaton(block, window) if block else None)
        found = map_texts(found, _matcher(automaton), schema)
        if following is None:
            break
        found, block = stored(found), following  # one automaton at a time in memory
    lengths = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.withColumn("n_hit", lengths).withColumnsRenamed({"key": key, "text": text})


def _matcher(automaton):
    def work(batch):
        words = find_words(texts_of(batch), ALPHANUMERIC, lower=True)
        hashes, first = words.hashes(), words.first.tolist()
        spans, items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
        for i in range(batch.num_rows) if automaton.value else ():
            windows = list(automaton.value.match(hashes[first[i]:first[i + 1]]))
            if windows:
                items[i] = sorted({item for _, _, item in windows} | set(items[i]), key=lambda item: (item is None, item))
                merged = []
                for start, end in sorted({(start, end) for start, end, _ in windows} | set(map(tuple, spans[i]))):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                spans[i] = merged
        return {"key": batch.column(0), "text": batch.column(1), "n_words": pa.array(np.diff(words.first)),
                "spans": pa.array(spans, pa.list_(pa.list_(pa.int32()))), "items": pa.array(items, pa.list_(pa.string()))}

    return work


def is_contaminated() -> F.Column:
    return (F.col("n_hit") > 0) & (COVERAGE * F.col("n_hit") >= F.col("n_words"))


def remove_items(documents: DataFrame, items: DataFrame, longest_span: int = WINDOW, **columns: str) -> DataFrame:
    """``find_items``, with ``text`` freed of the hit spans of at least ``longest_span`` words.

    Texts without such spans stay as they are, to the byte; null stays null.
    """
    key, text = columns.get("key", "doc_id"), columns.get("text", "text")
    found = find_items(documents, items, **columns).withColumnsRenamed({key: "key", text: "text"})

    def work(batch):
        raw = texts_of(batch)
        words = find_words(raw, ALPHANUMERIC, lower=True)
        out = []
        for i, spans in enumerate(batch.column(batch.schema.get_field_index("spans")).to_pylist()):
            start, parts = 0, []
            for low, high in spans:
                if high - low >= longest_span:
                    parts.append(raw[i][start:words.start[words.first[i] + low] - words.begin[i]])
                    start = words.end[words.first[i] + high - 1] - words.begin[i]
            out.append(b"".join([*parts, raw[i][start:]]))
        texts = pc.if_else(batch.column(batch.schema.get_field_index("text")).is_null(), None, pa.array(out, pa.binary()).cast(pa.string()))
        return {name: texts if name == "text" else batch.column(i) for i, name in enumerate(batch.schema.names)}

    return map_texts(found, work, found.schema).withColumnsRenamed({"key": key, "text": text})


def match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark hits of every document and whether it is contaminated."""
    found = find_items(read_table(spark, tables_dir, "documents", "doc_id", "text"),
                       read_table(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
