"""Vectorised work on the UTF-8 bytes of many texts: spans, words, hashes and shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    with np.errstate(over="ignore"):
        x = np.asarray(x, np.uint64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept up to 4 million of them."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if count <= 1 << 22:
            _powers[int(base)] = known
    return known[:count]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` gets the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODE[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from ``starts`` to ``ends``; equal bytes give equal hashes."""
    own = (sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts]
    return mix(own + (ends - starts).astype(np.uint64))


def text_chunks(column: pa.Array, most_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of the rows in them) for runs of whole texts.

    A run has up to ``most_bytes``, or one longer text.  Null counts as empty.
    """
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    ends = np.frombuffer(column.buffers()[1], wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most_bytes, side="right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes that aren't white space; none crosses a text's end."""
    word = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = np.r_[False, word[:-1]], np.r_[word[1:], False]
    starts = np.flatnonzero(word & (~before[:len(word)] | cut[:-1]))
    ends = np.flatnonzero(word & (~after[:len(word)] | cut[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``words`` words, A-Z in lower case.

    A text with fewer words has one shingle of all of them, one without words none.
    """
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    codes = span_hash(prefix_hash(data), starts, ends)
    first = np.searchsorted(rows, np.arange(len(offsets)))
    runs = np.zeros(max(0, len(codes) - words + 1), np.uint64)
    for i in range(words):
        runs = (runs + codes[i:len(codes) - words + 1 + i]) * BASE
    runs = mix(runs)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            yield np.unique(runs[a:b - words + 1])
        else:
            own = codes[a:b] * powers(BASE, words)[:b - a]
            yield mix(own.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))[:b - a]


IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True


def letters_only(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of ``data`` in lower case (A-Z; other bytes of non-ASCII letters as they are), and each span among them."""
    letter = IS_LETTER[data]
    rank = np.r_[0, np.cumsum(letter)]
    return LOWER[data[letter]], rank[starts], rank[ends]
