"""Quality rules with compression bands.

Counts over words and lines reject short and repetitive documents first.  The rest is judged by how
well it compresses: text that repeats itself, or is filled from a small stock of parts, takes few compressed
bytes a character, while keys, hashes and encoded data barely shrink at all.  Both the whole document
and its fixed chunks are measured.  Longer texts compress better, so each length has limits of its own.

The lower limits count compressed bytes per character and the upper ones per byte, so that scripts with
several bytes a character are not taken for repetition.

Defined results: a null text has no words and fails like any other text of fewer than ``MIN_WORDS``.  Rows
are judged one by one, so repeated rows have equal results; an empty table gives an empty one.  Texts of any
length are measured whole.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from hazelens.llm.common import table
from hazelens.llm.shingles import PIECE, SPACE, slices, whole_windows, window_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
SYMBOLS = b"#*$%&|<>"
LEVEL = 3
CHUNK = 4096
# From this many bytes on: least compressed bytes per character, most per byte.
LIMITS = ((0, 0.52, 0.90), (512, 0.49, 0.85), (1024, 0.46, 0.80), (2048, 0.44, 0.75), (4096, 0.425, 0.70),
          (8192, 0.41, 0.68), (16384, 0.39, 0.66), (65536, 0.34, 0.66), (1 << 20, 0.28, 0.66))
# A document goes when chunks outside their limits hold more than this share of it.
MAX_ODD_SHARE = 0.25

_CONTINUED = bytes(range(0x80, 0xC0))
RULES_SQL = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, kept boolean, whole_ratio double, odd_share double")


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    seen, n = set(), 0
    for line in io.BytesIO(text):
        line = line.removesuffix(b"\n")
        if line and not line.isspace():
            seen.add(line)
            n += 1
    return n - len(seen)


def repeated_words(texts: pa.Array) -> tuple[list[int], list[int]]:
    """Of each text, its words and those in three-word windows that it holds more than once."""
    words, at = word_hashes(texts, fold=False)
    whole = whole_windows(at, WINDOW)
    windows = window_hashes(words, at, WINDOW)
    spans = list(zip(at[:-1].tolist(), at[1:].tolist()))
    for k, (a, b) in enumerate(spans):
        windows[a:b] ^= np.uint64(k * 0xD6E8FEB86659FD93 % (1 << 64))  # tells texts apart
        whole[a:b] &= b - a >= WINDOW
    windows = windows[whole]
    ranked = np.sort(windows)
    twice = np.append(np.unique(ranked[1:][ranked[1:] == ranked[:-1]]), np.uint64(0))
    del ranked, words
    again = np.concatenate([np.zeros(0, bool), *[
        twice[np.searchsorted(twice[:-1], part)] == part for part in np.array_split(windows, len(windows) // PIECE + 1)]])
    whole[whole] = again  # now the windows found more than once
    covered = whole.copy()
    for k in range(1, WINDOW):
        covered[k:] |= whole[:-k]
    return [b - a for a, b in spans], [int(np.count_nonzero(covered[a:b])) for a, b in spans]


def _inside(size: int, characters: int, packed: int) -> bool:
    least, most = next((low, high) for start, low, high in reversed(LIMITS) if size >= start)
    return least * characters <= packed <= most * size


def _characters(text: bytes) -> int:
    return len(text.translate(None, _CONTINUED))


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """(ratio of the whole, share of the text in chunks outside their limits, whether it passes)."""
    packed = len(compressor.compress(text))
    odd = 0
    if len(text) > CHUNK:
        for start in range(0, len(text), CHUNK):
            chunk = text[start:start + CHUNK]
            if not _inside(len(chunk), _characters(chunk), len(compressor.compress(chunk))):
                odd += len(chunk)
    share = odd / len(text)
    return packed / len(text), share, _inside(len(text), _characters(text), packed) and share <= MAX_ODD_SHARE


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in RULES_SQL.split(", ")]
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        texts = batch.column(1).fill_null(b"")
        for a, b in slices(texts):
            rows = []
            for doc_id, text, n_words, n_repeat in zip(
                    batch.column(0)[a:b].to_pylist(), texts[a:b].to_pylist(),
                    *repeated_words(texts[a:b])):
                failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * n_words
                ratio, share, passes = (None, None, False) if failed else compression_verdict(text, compressor)
                rows.append((doc_id, n_words, len(text.translate(None, SPACE + _CONTINUED)),
                             len(text) - len(text.translate(None, SYMBOLS)), repeated_lines(text), n_repeat,
                             failed, passes, ratio, share))
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows), [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.float64()] * 2)], names)


def judge(docs: DataFrame) -> DataFrame:
    """Per document: its counts, whether they fail it, and whether it stays.

    ``whole_ratio`` and ``odd_share`` say how it compressed; they are null where the counts failed it.
    """
    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "cast(text AS binary) AS text").mapInArrow(_judge, RULES_SQL)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and verdict."""
    return judge(table(spark, tables_dir, "documents"))
