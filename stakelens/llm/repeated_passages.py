"""Remove word passages that stand earlier in the corpus, by seed and extend.

Seeds are winnowed: of the word sequences in every window, the one with the
smallest hash.  Equal windows have equal seeds, so only windows around a seed
that occurs more than once can repeat.  Each place of such a seed is joined
with the seed's first place in the corpus, and the match is extended both ways,
window by window.  Windows that differ from those of the first place may still
equal each other; these alone are grouped by their hashes.  Windows that
overlap make up the whole repeat.  As a place meets only one other, the work
grows with the corpus, however many documents share a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakelens.llm.arrow_batches import map_texts, read_table, stored, texts_of
from stakelens.llm.word_hashes import UNSPACED, Words, find_words, range_hashes

#: Words in a window, the shortest passage that counts, and in a seed.
WINDOW, SEED = 20, 8
#: Stands for a null key in comparisons, and among places for "the first text of its kind".
NO_KEY, FIRST_COPY = -(1 << 63), -1


class Windows:
    """All windows of some texts, each with the place of its seed among the words."""

    def __init__(self, words: Words, window: int):
        self.words, self.window = words, window
        hashes, first = words.hashes(), words.first
        counts = np.maximum(np.diff(first) - window + 1, 0)
        self.owner = np.repeat(np.arange(len(counts)), counts)
        self.start = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts - first[:-1], counts)
        self.hashes = hashes
        seed = min(SEED, window)
        places = np.arange(max(len(hashes) - seed + 1, 0))
        self.seeds = range_hashes(hashes, places, places + seed)
        # A seed's rank is its hash, then its place: the first of equals.
        low, width, span = (self.seeds >> np.uint64(28) << np.uint64(28)) | places.astype(np.uint64), 1, window - seed + 1
        while width < span and len(low):
            step = min(width, span - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        self.seed_at = (low[self.start] & np.uint64((1 << 28) - 1)).astype(np.int64)

    def window_hashes(self, chosen: np.ndarray) -> np.ndarray:
        start = self.start[chosen]
        return range_hashes(self.hashes, start, start + self.window)

    def around(self, places: list[list[int] | None]) -> np.ndarray:
        """Numbers of the windows whose seed is at one of the places, given for each text."""
        marked = np.zeros(len(self.hashes) + 1, bool)
        for first, found in zip(self.words.first.tolist(), places):
            if found:
                spots = np.array(found)
                marked[first + spots[spots >= 0]] = True
        return np.flatnonzero(marked[self.seed_at])


def _first_in_text(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flags windows that no earlier window of the same text equals."""
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))
    new = np.ones(len(hashes), bool)
    new[order[1:]] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    return new


def remove_repeats(rows: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                   carried: Column | None = None) -> DataFrame:
    """Drop every word covered by a window that also starts earlier: at a smaller key, or before in the same text.

    Returns one row per input row: the key, ``n_words``, ``n_removed``,
    ``kept_words`` (joined by a space) and ``kept_text``, the text without the
    removed words and the white space behind each removed passage.  A column
    ``carried`` is taken from the input row and returned as it is.  Words end at
    ASCII white space.  Null and empty texts have no words.  Null keys come first.
    Different texts of one key follow each other in the order of their hashes;
    exact repeats of a row count as one text and stay alike.  Windows are compared
    by 64-bit hashes.
    """
    kind = rows.schema[key].dataType.simpleString()
    texts = rows.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"), F.col(text).alias("text"),
                        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("digest"),
                        *([] if carried is None else [carried.alias("carried")]))
    texts_schema = texts.schema

    def find_seeds(batch):
        windows = Windows(find_words(texts_of(batch), UNSPACED), window)
        at, place = np.unique(windows.seed_at, return_index=True)
        owner = windows.owner[place]
        return {"seed": pa.array(windows.seeds[at].view(np.int64)), "id": batch.column("id").take(pa.array(owner)),
                "digest": batch.column("digest").take(pa.array(owner)), "place": pa.array((at - windows.words.first[owner]).astype(np.int32))}

    seeds = map_texts(texts.select("id", "text", "digest"), find_seeds, "seed long, id long, digest long, place int")
    # Stored, so that Spark can split the join where one seed is in very many texts.
    repeated = stored(seeds.groupBy("seed").count().where("count > 1").select("seed"))
    copies = texts.groupBy(F.sha2(F.coalesce("text", F.lit("")), 256), "digest").agg(F.min("id").alias("id"))
    notes = stored(seeds.join(repeated, "seed", "left_semi").select("id", "digest", "place")
                   .union(copies.select("id", "digest", F.lit(FIRST_COPY)))
                   .groupBy("id", "digest").agg(F.collect_set("place").alias("places")))
    # Both sides grow with the corpus, so they are shuffled at any size; the second use takes the same shuffle.
    noted = texts.join(notes.hint("merge"), ["id", "digest"], "left")

    def find_anchors(batch):
        places = [found if found and FIRST_COPY in found else None for found in batch.column("places").to_pylist()]
        windows = Windows(find_words(texts_of(batch), UNSPACED), window)
        chosen = windows.around(places)
        # Windows with one seed follow each other.
        at, first = np.unique(windows.seed_at[chosen], return_index=True)
        owner = windows.owner[chosen][first]
        hashes = pa.array(windows.window_hashes(chosen).view(np.int64))
        return {"seed": pa.array(windows.seeds[at].view(np.int64)), "id": batch.column("id").take(pa.array(owner)),
                "digest": batch.column("digest").take(pa.array(owner)), "place": pa.array((at - windows.words.first[owner]).astype(np.int32)),
                "windows": pa.ListArray.from_arrays(pa.array(np.append(first, len(chosen)).astype(np.int32)), hashes)}

    anchors = map_texts(noted, find_anchors, "seed long, id long, digest long, place int, windows array<long>")
    # Stored for the same reason as the repeated seeds.
    earliest = stored(anchors.groupBy("seed").agg(F.min(F.struct("id", "digest", "place", "windows")).alias("earliest")))
    here = F.struct("id", "digest", "place") == F.struct("earliest.id", "earliest.digest", "earliest.place")
    unmatched = F.when(here, F.col("windows")).otherwise(F.array_except("windows", "earliest.windows"))
    owners = (anchors.join(earliest.hint("merge"), "seed").select("id", "digest", F.explode(unmatched).alias("window"))
              .groupBy("window").agg(F.min(F.struct("id", "digest")).alias("owner")))
    owned = owners.select("window", "owner.*").groupBy("id", "digest").agg(F.collect_list("window").alias("owned"))

    def cut(batch):
        raw, places = texts_of(batch), batch.column("places").to_pylist()
        words = find_words(raw, UNSPACED)
        windows = Windows(words, window)
        chosen = windows.around(places)
        hashes, owner = windows.window_hashes(chosen), windows.owner[chosen]
        own = batch.column("owned")
        own_of = np.repeat(np.arange(len(raw)), pc.fill_null(pc.list_value_length(own), 0).to_numpy(zero_copy_only=False))
        own = pc.list_flatten(own).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        order = np.lexsort((own, own_of))
        kept = _first_in_text(owner, hashes) & _among(owner, hashes, own_of[order], own[order])
        starts = windows.start[chosen[~kept]]
        change = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        gone = np.cumsum(change[:-1]) > 0
        for i, found in enumerate(places):
            if not found or FIRST_COPY not in found:  # an exact copy of an earlier text
                gone[words.first[i]:words.first[i + 1]] |= words.first[i + 1] - words.first[i] >= window
        more = {name: batch.column(name) for name in texts_schema.names[3:]}
        return {"id": batch.column("id"), **_kept(words, raw, gone), **more}

    schema = StructType([*StructType.fromDDL("id long, n_words long, n_removed long, kept_words string, kept_text string"), *texts_schema[3:]])
    out = map_texts(noted.join(owned.hint("merge"), ["id", "digest"], "left"), cut, schema)
    return out.withColumn("id", F.nullif("id", F.lit(NO_KEY)).cast(kind)).withColumnRenamed("id", key)


def _among(owner: np.ndarray, values: np.ndarray, known_owner: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each (owner, value) is among the known pairs, which are sorted."""
    out = np.zeros(len(values), bool)
    cuts = np.searchsorted(known_owner, np.arange(int(owner.max(initial=-1)) + 2))
    edges = np.searchsorted(owner, np.arange(len(cuts)))
    for i in np.unique(owner).tolist():
        low, high = cuts[i], cuts[i + 1]
        if low < high:
            mine = values[edges[i]:edges[i + 1]]
            at = np.minimum(np.searchsorted(known[low:high], mine), high - low - 1)
            out[edges[i]:edges[i + 1]] = known[low:high][at] == mine
    return out


def _kept(words: Words, raw: list[bytes], gone: np.ndarray) -> dict[str, pa.Array]:
    joined, texts, removed = [], [], []
    for i, text in enumerate(raw):
        low, high, begin = words.first[i], words.first[i + 1], words.begin[i]
        mine = gone[low:high]
        removed.append(int(mine.sum()))
        if not removed[-1]:
            texts.append(text)
            joined.append(b" ".join(text.split()))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).view(np.int8)))
        place, parts = 0, []
        for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            parts.append(text[place:words.start[low + first] - begin])
            place = words.start[low + end] - begin if low + end < high else len(text)
        texts.append(b"".join([*parts, text[place:]]))
        joined.append(b" ".join(texts[-1].split()))
    to_text = lambda values: pa.array(values, pa.binary()).cast(pa.string())
    return {"n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed, pa.int64()),
            "kept_words": to_text(joined), "kept_text": to_text(texts)}


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier ones, and a digest of those that stay."""
    found = remove_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))
