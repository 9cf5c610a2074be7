"""Spelling variants: rare words one edit away from a much more frequent one.

The vocabulary is a finite-state acceptor.  Composing it with a transducer that makes exactly one edit, and with
the acceptor again, accepts just the pairs of words that differ by one letter inserted, deleted or replaced.

The composition is cut by initial state.  Two words one edit apart agree in their first half, or
in what follows it, whichever has no edit.  So words are dealt out by their first letters and again by their
last ones, and each part holds an acceptor of its own that begins in the state those letters lead to (those
dealt by their last letters are read backwards).  The letters dealt by grow with the word, so no part holds more
than a sliver of a large vocabulary.

States with the same right language are one, so when both sides of a pair reach one state, all the words that
follow are paired without being read.

Defined results: a null text has no words.  A null id reads as the empty text where noise depends on it.  Repeated
rows count each time.  Of equally frequent near words the one first in code-point order is the form.  An empty table
gives no words.  Texts are read whole, a piece at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelens.llm.common import materialize, table
from hazelens.llm.components import follow_chains

LEAST_LETTERS = 7
LEAST_COUNT = 2
# How many times as frequent as its variant a form is at least.
DOMINANCE = 10
NOISE = 31
LETTER = r"A-Za-zÀ-ÿ"
PIECE = 1 << 20
KEPT_WORDS = 200_000
PART_WORDS = 50_000

_RUN = re.compile(f"[{LETTER}]{{{LEAST_LETTERS},}}")
_BREAK = re.compile(f"[^{LETTER}]")
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xD1B54A32D192ED03)


def drop_letter(word: str, doc_id: bytes, noise: int = NOISE) -> str:
    """The word as this document spells it: one in ``noise`` loses a letter, by a hash of id and word."""
    h = crc32(word.encode(), crc32(doc_id + b":"))
    at = h % len(word)
    return word[:at] + word[at + 1:] if h % noise == 0 else word


def _read_words(text: bytes) -> Iterator[Counter]:
    """Counts of the text's long runs of letters, a piece at a time; A-Z become small letters."""
    letters, start = text.lower().decode("utf-8", "replace"), 0  # bytes.lower leaves other letters as they are
    while start < len(letters):
        stop = _BREAK.search(letters, start + PIECE)
        stop = stop.start() if stop else len(letters)
        yield Counter(_RUN.findall(letters, start, stop))
        start = stop


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of every word that is long and frequent enough."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                key = b"" if doc_id is None else b"%d" % doc_id
                for words in _read_words(text.as_py() or b""):
                    for word, n in words.items():
                        word = drop_letter(word, key)
                        if len(word) >= LEAST_LETTERS:
                            total[word] += n
                    if len(total) > KEPT_WORDS:
                        yield pa.record_batch([list(total), list(total.values())], ["word", "n"])
                        total.clear()
        yield pa.record_batch([pa.array(total, pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    words = docs.selectExpr("cast(doc_id AS long) AS doc_id", "cast(text AS binary) AS text").mapInArrow(
        count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


class Acceptor:
    """The minimal acceptor of sorted words, each part beginning in an initial state of its own.

    ``node_state`` and ``node_row`` are the prefixes of all words: the state each leads to, and the first word that
    begins with it.  An arc's ``skip`` is the number of words between its state's first word and its own.
    """

    def __init__(self, part: np.ndarray, letters: np.ndarray):
        n, width = letters.shape
        length = np.count_nonzero(letters, axis=1)
        differs = np.ones((n, width + 1), bool)
        differs[1:, :width] = letters[1:] != letters[:-1]
        shared = np.argmax(differs, axis=1)
        shared[np.concatenate([[True], part[1:] != part[:-1]])] = -1
        rows = [np.flatnonzero((shared < depth) & (length >= depth)) for depth in range(width + 1)]
        first = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        language, words = [None] * len(rows), [None] * len(rows)
        arcs = []
        for depth in range(width, -1, -1):
            ends = length[rows[depth]] == depth
            language[depth], words[depth] = ends * _FINAL, ends.astype(np.int64)
            if depth < width and len(rows[depth + 1]):
                below = rows[depth + 1]
                above = np.searchsorted(rows[depth], below, "right") - 1
                letter = letters[below, depth]
                begins = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
                mixed = (language[depth + 1] + letter.astype(np.uint64) * _SPREAD) * _FINAL
                mixed = (mixed ^ (mixed >> np.uint64(29))) * _SPREAD
                language[depth][above[begins]] += np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), begins)
                words[depth][above[begins]] += np.add.reduceat(words[depth + 1], begins)
                arcs.append((first[depth] + above, letter, first[depth + 1] + np.arange(len(below)),
                             below - rows[depth][above]))
        _, sample, self.node_state = np.unique(np.concatenate(language), return_index=True, return_inverse=True)
        self.node_row = np.concatenate(rows)
        self.words = np.concatenate(words)[sample]
        self.final = length[self.node_row[sample]] == np.searchsorted(first, sample, "right") - 1
        above, letter, below, skip = (np.concatenate(c) for c in zip(*arcs))
        # One node speaks for all that have its state.
        one = sample[self.node_state[above]] == above
        key = self.node_state[above[one]] << 8 | letter[one]
        order = np.argsort(key)
        self.key, self.target, self.skip = key[order], self.node_state[below[one]][order], skip[one][order]
        self.begin = np.searchsorted(self.key, np.arange(len(sample) + 1) << 8)

    def arcs(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every arc of each of the states: the state's place in ``state``, and the arc."""
        return _ranges(self.begin[state], self.begin[state + 1])


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range, with the range they belong to."""
    size = end - begin
    owner = np.repeat(np.arange(len(size)), size)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + begin[owner]


def one_edit_pairs(part: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Pairs of rows of one part whose words differ by exactly one edit, each pair once.

    ``letters`` has a word's letters in each row, zeros after its end; rows are distinct and in order.
    """
    a = Acceptor(part, letters)
    state, row = a.node_state, a.node_row
    # The edit is made after some prefix: a letter more on one side, or two different ones.
    node, arc = a.arcs(state)
    first, second = _ranges(arc + 1, a.begin[state[node] + 1])
    left = np.concatenate([a.target[arc], a.target[arc[first]]])
    right = np.concatenate([state[node], a.target[second]])
    left_row = np.concatenate([row[node] + a.skip[arc], row[node[first]] + a.skip[arc[first]]])
    right_row = np.concatenate([row[node], row[node[first]] + a.skip[second]])
    found = []
    while len(left):
        same = left == right
        owner, step = _ranges(np.zeros(same.sum(), np.int64), a.words[left[same]])
        found.append((left_row[same][owner] + step, right_row[same][owner] + step))
        left, right, left_row, right_row = left[~same], right[~same], left_row[~same], right_row[~same]
        both = a.final[left] & a.final[right]
        found.append((left_row[both], right_row[both]))
        # From here on both sides read the same letters.
        pair, arc = a.arcs(left)
        wanted = right[pair] << 8 | a.key[arc] & 255
        other = np.minimum(np.searchsorted(a.key, wanted), len(a.key) - 1)
        goes = a.key[other] == wanted
        pair, arc, other = pair[goes], arc[goes], other[goes]
        left, right, left_row, right_row = (a.target[arc], a.target[other],
                                            left_row[pair] + a.skip[arc], right_row[pair] + a.skip[other])
    x, y = (np.concatenate(side) for side in zip(*found))
    # In a run of equal letters, each may be the one that is missing.
    pairs = np.unique(np.minimum(x, y) * len(letters) + np.maximum(x, y))
    return np.stack([pairs // len(letters), pairs % len(letters)])


def _near_words(rows: pa.Table) -> pa.RecordBatch:
    """(word, n_near, best) of each word with near ones within its part."""
    side, key = rows.column("side").to_numpy(), rows.column("key").to_numpy()
    words = np.array([w.encode("latin-1") for w in rows.column("word").to_pylist()])
    n = rows.column("n").to_numpy()
    part = np.cumsum(np.concatenate([[True], (side[1:] != side[:-1]) | (key[1:] != key[:-1])]))
    width = words.dtype.itemsize
    letters = words.view(np.uint8).reshape(len(words), width)
    length, longest, half = np.count_nonzero(letters, axis=1), np.abs(side), np.abs(side) // 2
    # What is left to read after the letters dealt by: forwards, or backwards from before the last ones.
    ahead = side > 0
    at = np.where(ahead, half, length - (longest - half) - 1)[:, None] + np.where(ahead, 1, -1)[:, None] * np.arange(width)
    inside = (at >= 0) & (at < length[:, None])
    rest = np.where(inside, np.take_along_axis(letters, np.where(inside, at, 0), axis=1), 0).astype(np.uint8)
    rest = rest[:, :max(1, int(inside.sum(axis=1).max()))]
    keyed = np.concatenate([part.astype(">u4").view(np.uint8).reshape(-1, 4), rest], axis=1)
    order = np.argsort(np.ascontiguousarray(keyed).view(f"S{keyed.shape[1]}").ravel())
    x, y = order[one_edit_pairs(part[order], rest[order])]
    # Shorter pairs belong to another part; so do those read backwards that agree in their first half.
    fits = np.maximum(length[x], length[y]) == longest[x]
    differ = ((letters[x] != letters[y]) & (np.arange(width) < half[x][:, None])).any(axis=1)
    fits &= ahead[x] | differ
    x, y = np.concatenate([x[fits], y[fits]]), np.concatenate([y[fits], x[fits]])
    rank = np.empty(len(words), np.int64)
    rank[np.argsort(words)] = np.arange(len(words))
    order = np.lexsort((rank[y], -n[y], x))
    x, y = x[order], y[order]
    begins = np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1]])) if len(x) else np.zeros(0, int)
    names = rows.column("word")
    return pa.record_batch([
        names.take(pa.array(x[begins])).combine_chunks(), pa.array(np.diff(np.append(begins, len(x)))),
        names.take(pa.array(y[begins])).combine_chunks(), pa.array(n[y[begins]])], ["word", "n_near", "best", "best_n"])


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of many rows that end where a part does."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= PART_WORDS:
            rows = pa.Table.from_batches(held)
            side, key = rows.column("side").to_numpy(), rows.column("key").to_numpy()
            ends = np.flatnonzero((side[1:] != side[:-1]) | (key[1:] != key[:-1]))
            if len(ends):
                yield rows.slice(0, int(ends[-1]) + 1)
                held = rows.slice(int(ends[-1]) + 1).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, best, best_n) of words one edit from others, in parts that add up."""
    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_parts(batches):
            yield _near_words(rows)

    # A part holds words of one length and those a letter shorter.
    longest = F.explode(F.array(F.length("word"), F.length("word") + 1))
    dealt = vocabulary.select("word", "n", longest.alias("longest")).select(
        "word", "n", F.explode(F.array(
            F.struct(F.col("longest").alias("side"), F.expr("left(word, longest div 2)").alias("key")),
            F.struct((-F.col("longest")).alias("side"), F.expr("right(word, longest - longest div 2)").alias("key")))).alias("d"))
    return (dealt.select("word", "n", "d.side", "d.key").repartition("side", "key").sortWithinPartitions("side", "key")
            .mapInArrow(compose, "word string, n_near long, best string, best_n long"))


def group_variants(docs: DataFrame) -> DataFrame:
    """Per word: the form it is a variant of, the form at the end of that chain, and counts."""
    vocabulary = materialize(count_words(docs), "vocabulary")
    best = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))))
    own = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("best"),
                            F.lit(None).cast("long").alias("best_n"))
    near = near_words(vocabulary).select("word", F.lit(None).cast("long").alias("n"), "n_near", "best", "best_n")
    words = own.unionByName(near).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    far_above = -F.col("best.n") >= DOMINANCE * F.col("n")
    words = materialize(words.select("word", "n", "n_near", F.when(far_above, F.col("best.word")).alias("form"),
                                     F.when(far_above, -F.col("best.n")).alias("form_n")), "near-words")
    # Forms are ever more frequent, so chains are short and have an end.
    roots = follow_chains(words.where("form IS NOT NULL").select(F.col("word").alias("id"), F.col("form").alias("next"))).toDF(
        "word", "root")
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents, variants beside the words they stand for."""
    return group_variants(table(spark, tables_dir, "documents"))
