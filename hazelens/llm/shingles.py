"""Hashed word n-grams of whole texts, computed with numpy over a column at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SLICE_ROWS = 30_000
PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 3
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_WHOLE = (1 << 64) - 1


SPACE = bytes([32, *range(9, 14)])


@lru_cache(maxsize=4)
def _byte_values(separators: bytes, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, with ``fold`` capitals A-Z as small letters; and which bytes separate words."""
    values = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
    if fold:
        values[65:91] = values[97:123]
    space = np.zeros(256, bool)
    space[list(separators)] = True
    return values, space


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for one piece of text."""
    grow = lambda x: np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(PIECE, x, np.uint64)]))
    return grow(_BASE), grow(pow(_BASE, -1, 1 << 64))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(32))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with a few megabytes of text each; a longer text is alone in its range."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, len(texts))
        yield first, last
        first = last


def word_hashes(texts: pa.Array, separators: bytes = SPACE, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of binary ``texts`` in order, and where each text's words begin.

    The text is read a piece at a time; a word that goes on in the next piece is carried over, so that beside
    the hashes only one piece's numbers are held, however long a text or a word is.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    if size == 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    values, space = _byte_values(separators, fold)
    power, inverse = _powers()
    found, at, n_words = [], np.zeros(len(offsets), np.int64), 0
    total = np.zeros(PIECE + 1, np.uint64)
    carried, carried_length = 0, 0
    for a in range(0, size, PIECE):
        piece = data[a:a + PIECE]
        n = len(piece)
        # Whether each byte belongs to a word, with the byte before the piece and the one after it.
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~space[piece]
        inside[0] = a > 0 and not space[data[a - 1]]
        inside[-1] = a + n < size and not space[data[a + n]]
        edges = offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, a + n, "right")] - a
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        first, last = edges[edges < n], edges[edges > 0] - 1
        opens[first], closes[last] = inside[1:-1][first], inside[1:-1][last]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        at[np.searchsorted(offsets, a):np.searchsorted(offsets, a + n)] = n_words + np.searchsorted(starts, first)
        n_words += len(starts)
        np.cumsum(values[piece] * power[:n], out=total[1:n + 1])
        if carried_length:
            stop = int(ends[0]) if len(ends) else n
            carried = (carried + pow(_BASE, carried_length, 1 << 64) * int(total[stop])) & _WHOLE
            carried_length += stop
            if not len(ends):
                continue
            found.append(np.array([carried], np.uint64))
            carried_length, ends = 0, ends[1:]
        whole = starts[:len(ends)]
        found.append((total[ends] - total[whole]) * inverse[whole])
        if len(starts) > len(ends):
            begin = int(starts[-1])
            carried = (int(total[n]) - int(total[begin])) * int(inverse[begin]) & _WHOLE
            carried_length = n - begin
    at[np.searchsorted(offsets, size):] = n_words
    return _mix(np.concatenate(found)), at


def window_hashes(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Replace each word's hash by that of the ``width`` words from it on, in place.

    A text with fewer words has its whole sequence at its first word.  Other windows that would leave
    their text are meaningless; ``whole_windows`` tells them.
    """
    factors = _mix(np.arange(1, width + 2, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(at)
    few = np.flatnonzero((counts > 0) & (counts < width))
    short = [(np.append(words[at[k]:at[k + 1]], np.uint64(counts[k]))
              * np.append(factors[:counts[k]], factors[width])).sum() for k in few]
    for a in range(0, len(words), PIECE):
        ahead = words[a:a + PIECE + width - 1].copy()
        out = words[a:a + PIECE]
        out *= factors[0]
        for k in range(1, width):
            more = ahead[k:k + len(out)]
            out[:len(more)] += more * factors[k]
    words[at[few]] = np.array(short, np.uint64)
    for a in range(0, len(words), PIECE):
        words[a:a + PIECE] = _mix(words[a:a + PIECE])
    return words


def whole_windows(at: np.ndarray, width: int) -> np.ndarray:
    """Which words begin a window within their text; the first word of a short text does."""
    whole = np.ones(int(at[-1]), bool)
    for k in range(1, width):
        late = at[1:] - k
        whole[late[late > at[:-1]]] = False
    return whole


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text, as ascending hashes, and where each text's begin.

    A text with fewer words has its whole sequence as its only n-gram; one without words has none.
    """
    words, at = word_hashes(texts)
    whole = whole_windows(at, width)
    grams = window_hashes(words, at, width)[whole]
    del words
    bounds = np.concatenate([[0], np.cumsum(np.maximum(np.diff(at) - width + 1, np.diff(at) > 0))])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    kept = np.zeros(len(bounds), np.int64)
    kept[1:] = np.cumsum([np.count_nonzero(new[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())])
    return grams[new], kept
