"""Exact token counts of every prefix of a text.

Within a piece, the last token of each prefix is the one token that ends
there and that BPE keeps apart from the last token before it, so one pass from
left to right counts the tokens of all prefixes.  Pieces add up to texts.  The
counts answer how many tokens a cut text has, and how much of a text fits a
budget, without encoding anything again.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.arrow_batches import map_texts, read_table, texts_of
from stakelens.llm.byte_bpe import Remembered, read_ranks
from stakelens.llm.pretokens import split_texts

VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: Token pairs that a Python worker remembers.
PAIRS_REMEMBERED = 500_000


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a vocabulary: printable ones for themselves, then from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


class PrefixCounter:
    """Counts the tokens of all prefixes by a vocabulary in the format of the tokenizers library."""

    def __init__(self, content: bytes):
        file = json.loads(content)
        letters = _byte_letters()
        raw = lambda token: bytes(map(letters.__getitem__, token))
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in file["model"]["merges"]]
        tokens = [bytes([byte]) for byte in range(256)]
        self.ids = {token: byte for byte, token in enumerate(tokens)}
        # From a token's last byte up to itself, and from its first: the tokens that touch its edge as it is merged.
        self.right_edge, self.left_edge = [[byte] for byte in range(256)], [[byte] for byte in range(256)]
        self.joined: dict[tuple[int, int], int] = {}
        for number, (a, b) in enumerate(merges, 256):
            left, right = self.ids[raw(a)], self.ids[raw(b)]
            self.joined[left, right] = number
            self.ids[raw(a + b)] = number
            self.right_edge.append([*self.right_edge[right], number])
            self.left_edge.append([*self.left_edge[left], number])
        self.longest = max(map(len, self.ids))
        self.special = [token["content"] for token in file["added_tokens"]]
        self.apart: dict[tuple[int, int], bool] = {}
        self.pieces = Remembered(self.count_pieces)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves two adjacent tokens as they are: no merge across their border comes first."""
        last = len(self.ids) + 256
        ups, downs = self.right_edge[left], self.left_edge[right]
        i = j = 0
        while True:
            over_left = ups[i + 1] if i + 1 < len(ups) else last
            over_right = downs[j + 1] if j + 1 < len(downs) else last
            across = self.joined.get((ups[i], downs[j]), last)
            if across < over_left and across <= over_right:
                return False
            if over_left == over_right == last:
                return True
            if over_left <= over_right:
                i += 1
            else:
                j += 1

    def piece_counts(self, piece: str) -> np.ndarray:
        """Tokens of the first 1, 2, ... characters of one piece."""
        return np.frombuffer(self.count_pieces([piece])[0], np.int32)

    def count_pieces(self, pieces: list[str]) -> list[bytes]:
        """``piece_counts`` of sorted pieces; each takes over what it has in common with the one before."""
        ids, apart, longest = self.ids.get, self.apart, self.longest
        if len(apart) > PAIRS_REMEMBERED:
            apart.clear()
        out, before = [], b""
        counts, last = [0], [0]
        for piece in pieces:
            data = piece.encode()
            common = 0
            for one, other in zip(data, before):
                if one != other:
                    break
                common += 1
            del counts[common + 1:], last[common + 1:]
            for end in range(common + 1, len(data) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    token = ids(data[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = (last[start], token)
                        known = apart.get(pair)
                        if known is None:
                            known = apart[pair] = self.stay_apart(*pair)
                        if not known:
                            continue
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
            before = data
            out.append(self._by_character(piece, data, counts))
        return out

    @staticmethod
    def _by_character(piece: str, data: bytes, counts: list[int]) -> bytes:
        if piece in ("'re", "'ve", "'ll"):
            counts = [0, 1, 2, counts[3]]  # a cut contraction is an apostrophe and a letter
        elif len(data) > len(piece):
            counts = [0, *(counts[i] for i in range(1, len(data)) if data[i] & 0xC0 != 0x80), counts[-1]]
        return array("i", counts[1:]).tobytes()

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of every prefix, for all texts in a row, and where each text's counts begin."""
        pieces, first = split_texts(texts)
        found = self.pieces.of(pieces)
        within = np.frombuffer(b"".join(found), np.int32)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)
        begin = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(text) for text in texts], out=begin[1:])
        totals = np.zeros(len(found) + 1, np.int64)
        np.cumsum(within[ends - 1], out=totals[1:])
        base = totals[:-1] - np.repeat(totals[first[:-1]], np.diff(first))
        out = within + np.repeat(base, np.diff(ends, prepend=0))
        # Cut behind the last of several white spaces, they are one piece.
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        for i in self._open_runs(pieces, owner):
            run = pieces[i] + pieces[i + 1][0]
            out[ends[i]] = base[i] + self.piece_counts(run)[-1]
        return out, begin

    @staticmethod
    def _open_runs(pieces: list[str], owner: np.ndarray) -> list[int]:
        return [i for i, piece in enumerate(pieces[:-1])
                if piece[-1].isspace() and piece.isspace() and pieces[i + 1][0].isspace() and owner[i] == owner[i + 1]]

    def special_counts(self, text: str) -> np.ndarray:
        """Prefix counts of a text that holds special tokens: each is one token once it is complete."""
        out, base, rest = [], 0, text
        while found := [(at, -len(token), token) for token in self.special if (at := rest.find(token)) >= 0]:
            at, _, token = min(found)
            part = self.counts([rest[:at + len(token)]])[0] + base
            base = (int(part[at - 1]) if at else base) + 1
            part[-1] = base
            out.append(part)
            rest = rest[at + len(token):]
        return np.concatenate([*out, self.counts([rest])[0] + base] if rest else out)


@cache
def counter_of(content: bytes) -> PrefixCounter:
    """The counter of a vocabulary, made once in each Python worker."""
    return PrefixCounter(content)


def count_batch(counter: PrefixCounter, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``PrefixCounter.counts``, special tokens included."""
    marked = [i for i, text in enumerate(texts) if any(token in text for token in counter.special)]
    if not marked:
        return counter.counts(texts)
    counts, begin = counter.counts(texts)
    counts = counts.copy()
    for i in marked:
        counts[begin[i]:begin[i + 1]] = counter.special_counts(texts[i])
    return counts, begin


def prefix_counts(rows: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored table: the key and ``counts``, the tokens of the first 1, 2, ... characters.

    Null reads as empty and has no counts; repeated rows stay.
    """
    content = rows.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_path))

    def work(batch):
        counts, begin = count_batch(counter_of(content.value), [text.decode() for text in texts_of(batch)])
        return {"key": batch.column(0),
                "counts": pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(counts, pa.int32()))}

    kind = rows.schema[key].dataType.simpleString()
    return map_texts(rows.select(F.col(key).alias("key"), F.col(text).alias("text")), work,
                     f"key {kind}, counts array<int>").withColumnRenamed("key", key)


def count_tokens(rows: DataFrame, vocabulary_path: str, limit: int = TOKEN_LIMIT, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokens of every text, and the length of its longest prefix of at most ``limit`` tokens.

    Answers both from the prefix counts, which stay in the task.  Null reads as
    empty: no bytes, no tokens; repeated rows stay; other columns are ignored.
    """
    content = rows.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_path))

    def work(batch):
        raw = texts_of(batch)
        counts, begin = count_batch(counter_of(content.value), [text.decode() for text in raw])
        filled = np.flatnonzero(np.diff(begin))
        totals, fitting = np.zeros(len(raw), np.int64), np.zeros(len(raw), np.int64)
        if len(filled):
            totals[filled] = counts[begin[filled + 1] - 1]
            places = np.where(counts <= limit, np.arange(1, len(counts) + 1), 0)
            fitting[filled] = np.maximum(np.maximum.reduceat(places, begin[filled]) - begin[filled], 0)
        return {"key": batch.column(0), "n_bytes": pa.array([len(text) for text in raw], pa.int64()),
                "n_tokens": pa.array(totals), "fitting_chars": pa.array(fitting)}

    kind = rows.schema[key].dataType.simpleString()
    return map_texts(rows.select(F.col(key).alias("key"), F.col(text).alias("text")), work,
                     f"key {kind}, n_bytes long, n_tokens long, fitting_chars long").withColumnRenamed("key", key)


def count_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_table(spark, tables_dir, "documents", "doc_id", "text"), path).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)
