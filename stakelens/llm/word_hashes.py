"""Words of many texts at once: their boundaries and 64-bit hashes as NumPy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: ASCII white space: space and the characters 9 to 13.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
#: Bytes of words that end at ASCII white space, and of words made of digits, small letters and all that is not ASCII.
UNSPACED = ~SPACES
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: A random number for each byte.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if len(known) <= 1 << 22:
            _powers[int(base)] = known
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for every pair of positions, from one running sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_STEP, len(values)), out=sums[1:])
    return mixed((sums[end] - sums[start]) * powers(_BACK, len(values) + 1)[start])


class Words(NamedTuple):
    """Words of several texts in one byte string.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``begin[i]`` is where that text begins.
    """

    data: bytes
    begin: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return range_hashes(BYTE_VALUES[np.frombuffer(self.data, np.uint8)], self.start, self.end)

    def text_ids(self) -> np.ndarray:
        """The number of its text for every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(texts: list[bytes], letters: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of ``letters`` (a flag for each byte); ``lower`` turns A-Z into a-z first."""
    data = b" ".join(texts) + b" "
    if lower:
        data = data.lower()
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = letters[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    begin = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(text) + 1 for text in texts], out=begin[1:])
    return Words(data, begin, edges[::2], edges[1::2], np.searchsorted(edges[::2], begin))


def distinct_per_text(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (owner, value) pairs, sorted by owner; owners are ascending numbers."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]
