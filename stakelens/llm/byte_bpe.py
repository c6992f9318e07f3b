"""Byte-level BPE encoding and decoding of whole texts.

``pretokens`` finds the pieces of a text; each piece is merged on its own by
the ranks of a vocabulary file, and the tokens of recent pieces are kept in a
bounded cache.  The offset of every token in the text's bytes comes along, so
that any range of tokens can be decoded or traced back to the text.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.arrow_batches import SMALL_SLICE_BYTES, map_texts, read_table, texts_of
from stakelens.llm.pretokens import split_texts

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces that a Python worker remembers before it forgets the older half.
REMEMBERED = 200_000
#: Pieces of up to this many bytes are merged together, step by step.
LOCKSTEP = 24
#: Above this many bytes a piece is merged with a heap, in n log n steps, and not remembered.
LONG_PIECE = 64


def read_ranks(path: str) -> bytes:
    """The vocabulary file's content, checked for size since it is sent to every executor."""
    if os.path.getsize(path) > 64 << 20:
        raise ValueError(f"{path} is too large for a vocabulary")
    with open(path, "rb") as file:
        return file.read()


@cache
def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Lines of a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens of one piece: join the adjacent pair of the lowest rank, the first of equals, until none is known."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    none = len(ranks) + 1
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
    return [ranks[part] for part in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    ends = list(range(1, len(piece) + 1))  # the end of the part that begins here; 0 once it is joined to the left
    before = list(range(-1, len(piece) - 1))
    waiting = [(rank, i, i + 2) for i in range(len(piece) - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(waiting)
    while waiting:
        _, i, end = heapq.heappop(waiting)
        middle = ends[i]
        if not middle or middle == len(piece) or ends[middle] != end:
            continue  # one of the two has changed since
        ends[i], ends[middle] = end, 0
        if end < len(piece):
            before[end] = i
            if (rank := ranks.get(piece[i:ends[end]])) is not None:
                heapq.heappush(waiting, (rank, i, ends[end]))
        if i and (rank := ranks.get(piece[before[i]:end])) is not None:
            heapq.heappush(waiting, (rank, before[i], end))
    return [ranks[piece[i:end]] for i, end in enumerate(ends) if end]


class PairTable:
    """Ranks of token pairs, for merging many pieces at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = len(ranks) + 1
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        joined = {ranks[token[:cut]] * self.none + ranks[token[cut:]]: rank for token, rank in ranks.items()
                  for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.keys = np.array(sorted(joined) + [np.iinfo(np.int64).max])
        self.values = np.array([joined.get(key, self.none) for key in self.keys.tolist()])

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.none + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], self.none)

    def merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for all pieces: their tokens in a row, and how many each has."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        tokens = self.of_byte[data]
        owner = np.repeat(np.arange(len(pieces)), [len(piece) for piece in pieces])
        pairs = np.append(self.of(tokens[:-1], tokens[1:]), self.none)
        pairs[:-1][owner[:-1] != owner[1:]] = self.none
        done = []
        while len(tokens):
            begin = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(pairs, begin), np.diff(begin, append=len(owner)))
            if (finished := lowest == self.none).any():
                done.append((owner[finished], tokens[finished]))
                going = ~finished
                tokens, owner, pairs, lowest = tokens[going], owner[going], pairs[going], lowest[going]
            at = np.flatnonzero(pairs == lowest)
            at = at[np.diff(owner[at], prepend=-1) != 0]  # the first of equals
            tokens[at] = pairs[at]
            kept = np.ones(len(tokens), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))
            tokens, owner, pairs = tokens[kept], owner[kept], pairs[kept]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(tokens) - 1)
                pairs[left] = np.where((owner[left] == owner[right]) & (left != right),
                                       self.of(tokens[left], tokens[right]), self.none)
        owner = np.concatenate([part[0] for part in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([part[1] for part in done])[order], np.bincount(owner, minlength=len(pieces))


class Remembered:
    """Values of pieces, computed for all new pieces of a batch together; the older half goes when there are too many."""

    def __init__(self, compute: Callable[[list[str]], list[bytes]]):
        self.compute = compute
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def of(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self.recent.get, pieces))
        missing = {pieces[i] for i, value in enumerate(found) if value is None}
        if not missing:
            return found
        known = {piece: value for piece in missing if (value := self.older.get(piece)) is not None}
        new = sorted(missing - known.keys())
        known.update(zip(new, self.compute(new)))
        if len(self.recent) + len(known) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        self.recent.update((piece, value) for piece, value in known.items() if len(piece) <= LONG_PIECE)
        return [known[piece] if value is None else value for piece, value in zip(pieces, found)]


class Codec:
    """Encodes and decodes many texts by one vocabulary."""

    def __init__(self, content: bytes):
        ranks = parse_ranks(content)
        self.ranks, self.pairs = ranks, PairTable(ranks)
        self.pieces = Remembered(self.merge_new)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(token) for token in tokens])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def merge_new(self, pieces: list[str]) -> list[bytes]:
        """Tokens of each piece as the bytes of 32-bit numbers; long pieces are merged one by one."""
        raw = [piece.encode() for piece in pieces]
        out = [b"" if len(piece) <= LOCKSTEP else np.array(merge(piece, self.ranks), np.int32).tobytes() for piece in raw]
        short = [i for i, piece in enumerate(raw) if len(piece) <= LOCKSTEP]
        if short:
            tokens, counts = self.pairs.merge_all([raw[i] for i in short])
            data, ends = tokens.astype(np.int32).tobytes(), (np.cumsum(counts) * 4).tolist()
            for i, start, end in zip(short, [0, *ends], ends):
                out[i] = data[start:end]
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one more entry than texts)."""
        pieces, first = split_texts(texts)
        found = self.pieces.of(pieces)
        counts = np.zeros(len(found) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4, out=counts[1:])
        return np.frombuffer(b"".join(found), np.int32), counts[first]

    def offsets(self, ids: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """For each token, where its bytes begin in its own text."""
        ends = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(self.sizes[ids], out=ends[1:])
        return (ends[:-1] - np.repeat(ends[begin[:-1]], np.diff(begin))).astype(np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray, begin: np.ndarray) -> list[bytes]:
        """The bytes of every text, each token's put down at its offset."""
        sizes = self.sizes[ids]
        ends = np.zeros(len(begin), np.int64)
        last = np.maximum(begin[1:] - 1, 0)
        ends[1:] = np.where(np.diff(begin) > 0, offsets[last] + sizes[last], 0) if len(ids) else 0
        np.cumsum(ends, out=ends)
        target = offsets + np.repeat(ends[:-1], np.diff(begin))
        source = np.repeat(self.begins[ids] - target, sizes) + np.arange(int(sizes.sum()))
        data = self.bytes[source].tobytes()
        cuts = ends.tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


@cache
def codec_of(content: bytes) -> Codec:
    """The codec of a vocabulary, made once in each Python worker."""
    return Codec(content)


def encode_texts(rows: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per input row: the key, ``ids`` (array of int), ``offsets``
    (where each token begins in the text's UTF-8 bytes) and ``decoded`` (the
    bytes that the ids stand for).  Null reads as empty and has no ids;
    repeated rows stay; other columns are ignored.
    """
    content = rows.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def work(batch):
        codec = codec_of(content.value)
        ids, begin = codec.encode([text.decode() for text in texts_of(batch)])
        offsets = codec.offsets(ids, begin)
        lists = pa.array(begin, pa.int32())
        return {"key": batch.column(0), "ids": pa.ListArray.from_arrays(lists, pa.array(ids)),
                "offsets": pa.ListArray.from_arrays(lists, pa.array(offsets)),
                "decoded": pa.array(codec.decode(ids, offsets, begin), pa.binary())}

    kind = rows.schema[key].dataType.simpleString()
    return map_texts(rows.select(F.col(key).alias("key"), F.col(text).alias("text")), work,
                     f"key {kind}, ids array<int>, offsets array<int>, decoded binary",
                     most_bytes=SMALL_SLICE_BYTES).withColumnRenamed("key", key)


def encode_table(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(documents, os.path.join(folder, RANK_FILE)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents; see ``encode_table``."""
    return encode_table(read_table(spark, tables_dir, "documents", "doc_id", "text"))
