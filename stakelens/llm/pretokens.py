r"""Split texts where byte-level BPE vocabularies do, without a regular expression.

The split pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Every code point gets a symbol, from its class and its neighbours, and every
symbol is a function from one reading state to the next.  Composition of such
functions is associative and closed over a small set, so the state before
every code point comes from a scan over function numbers: all blocks of a text
batch advance together, one table lookup for each code point.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

# Symbols. A contraction's apostrophe says how many letters belong to it; white space says
# whether it is the last before something else, and whether that joins it (a plain space).
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, LAST_PLAIN, LAST_SPACE, END = range(9)
# States: nothing open, in letters, in numbers, in others, after a joining space,
# in white space, one letter of a contraction missing, two missing.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, IN_SPACE, ONE_MORE, TWO_MORE = range(8)

#: The state after a symbol that begins a piece.
BEGINS = [IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_MORE, TWO_MORE, IN_SPACE, JOINING, FRESH, FRESH]
#: (state, symbol): next state, for symbols that go on with the open piece.
GOES_ON = {
    (IN_LETTERS, LETTER): IN_LETTERS, (IN_NUMBERS, NUMBER): IN_NUMBERS, (IN_SPACE, SPACE): IN_SPACE,
    (JOINING, LETTER): IN_LETTERS, (JOINING, NUMBER): IN_NUMBERS,
    (ONE_MORE, LETTER): FRESH, (TWO_MORE, LETTER): ONE_MORE,
    **{(state, symbol): IN_OTHERS for state in (IN_OTHERS, JOINING) for symbol in (OTHER, SHORT, LONG)},
}

#: White space of the pattern's \s.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Letters and numbers that came with Unicode 16 and 17; Python's tables may be older.
NEWER_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEWER_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
]


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point."""
    of = {"L": LETTER, "N": NUMBER}
    table = np.array([of.get(unicodedata.category(chr(point))[0], OTHER) for point in range(0x110000)], np.uint8)
    for ranges, kind in ((NEWER_LETTERS, LETTER), (NEWER_NUMBERS, NUMBER)):
        for low, high in ranges:
            table[low:high + 1] = kind
    table[WHITE_SPACE] = SPACE
    return table


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the symbols' functions; their composition; function values; where a piece begins."""
    steps = [tuple(GOES_ON.get((state, symbol), BEGINS[symbol]) for state in range(8)) for symbol in range(9)]
    found = {tuple(range(8)): 0}
    for function in steps:
        found.setdefault(function, len(found))
    todo = list(found)
    while todo:
        function = todo.pop()
        for step in steps:
            both = tuple(step[state] for state in function)
            if both not in found:
                found[both] = len(found)
                todo.append(both)
    functions = list(found)
    compose = np.array([[found[tuple(g[state] for state in f)] for g in functions] for f in functions], np.int32)
    begins = np.array([[(state, symbol) not in GOES_ON for symbol in range(9)] for state in range(8)])
    return np.array([found[step] for step in steps], np.int32), compose, np.array(functions, np.int32), begins


def _symbols(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    classes = _classes()[codes]
    classes[ends] = END
    following = np.append(classes[1:], np.uint8(END))
    symbols = classes.copy()
    last = (classes == SPACE) & (following != SPACE) & (following != END)
    symbols[last] = np.where(codes[last] == 32, LAST_PLAIN, LAST_SPACE)
    marks = np.flatnonzero(codes == ord("'"))
    if len(marks):
        padded = np.append(codes, [0, 0])
        one, two = padded[marks + 1], padded[marks + 2]
        symbols[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        symbols[marks[long]] = LONG
    return symbols


def piece_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces begin in ``codes``; ``ends`` are the positions of one separator after each text."""
    of_symbol, compose, functions, begins = _automaton()
    symbols = _symbols(codes, ends)
    width = max(1, int(len(codes) ** 0.5))
    blocks = -(-len(codes) // width)
    padded = np.full(blocks * width, END, np.uint8)
    padded[:len(codes)] = symbols
    # Row i holds the i-th symbol of every block.
    running = np.ascontiguousarray(of_symbol[padded].reshape(blocks, width).T)
    table, size = compose.ravel(), len(compose)
    for row in range(1, width):
        running[row] = table[running[row - 1] * size + running[row]]
    entry = np.empty(blocks, np.int32)
    state = FRESH
    for block, function in enumerate(running[-1].tolist()):
        entry[block] = state
        state = functions[function, state]
    before = np.empty_like(running)
    before[0] = entry
    before[1:] = functions.ravel()[running[:-1] * 8 + entry]
    return np.flatnonzero(begins[before.T.ravel()[:len(codes)], symbols])


def split_texts(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All pieces in order, and for each text the number of its first piece (one more entry than texts)."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    starts = piece_starts(codes, ends)
    # Every separator is a piece of its own; take it out.
    separators = np.searchsorted(starts, ends)
    stops = np.delete(np.append(starts[1:], len(codes)), separators)
    pieces = [joined[a:b] for a, b in zip(np.delete(starts, separators).tolist(), stops.tolist())]
    first = np.zeros(len(texts) + 1, np.int64)
    first[1:] = separators - np.arange(len(texts))
    return pieces, first
