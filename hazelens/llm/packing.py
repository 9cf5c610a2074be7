"""Packing documents into training sequences of a fixed length, in order.

The token streams of the documents are laid end to end and cut into sequences.  A
cut may fall at the end of a document (free), at the end of a sentence or, with a
higher penalty, elsewhere.  Dynamic programming picks the cuts that minimise padding
plus penalties; a monotone queue holds the best earlier cut within reach, so the work
is linear.  Each partition is packed on its own, in blocks of bounded size, and what
follows a block's last cut moves to the next block.

A sequence is padded to the full length unless its length is a power of two.  So the
rest of a partition is split into powers of two where that costs less than padding.

Defined results: a null text is an empty one; every document ends with the end id, so
it has at least one token.  Repeated rows are packed as often as they occur.  Columns
other than the id and the text are not read.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelens.llm.common import table

TOKENIZER = "word_bpe_49k.json"
SENTENCE_ENDS = [".", "!", "?", "...", '."', ".)", "!!", "!\"", "?\""]
SENTENCE_PENALTY, OTHER_PENALTY = 4, 24
OTHER_EVERY = 64
# The vocabulary has small letters only, so texts are lowered first, and fewer words are distinct.  Not
# so with combining marks (U+0300-U+037F), which join some small letters only, or special tokens.
KEEP_CASE = (b"\xcc", b"\xcd", b"<|")
MARKS = b".,;:!?*$%&#+=_-)]\""
BLOCK_TOKENS = 1 << 20
CACHED_WORDS = 500_000

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class WordEncoder:
    """Token ids of texts, with the ids of each white-space-delimited word kept.

    The vocabulary's tokens never span white space, so words can be encoded apart.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(spec)
        self.letters = Tokenizer(self.tokenizer.model)  # all that a word of small letters a-z needs
        self.known: dict[bytes, bytes] = {}
        ends = [e.ids for e in self.tokenizer.encode_batch(SENTENCE_ENDS, add_special_tokens=False)]
        self.sentence_ends = np.array(sorted({i[0] for i in ends if len(i) == 1}), np.uint32)

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if not any(x in text for x in KEEP_CASE):
            text = text.lower()
        words, known = text.split(), self.known
        parts = list(map(known.get, words))
        if None in parts:
            if len(known) > CACHED_WORDS:
                known.clear()
            self._learn({w for w, ids in zip(words, parts) if ids is None})
            parts = [known[w] if ids is None else ids for w, ids in zip(words, parts)]
        return b"".join(parts)

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words; marks after a letter are tokens of their own, so both parts are shared."""
        known, parts = self.known, {}
        for word in words:
            stem = word.rstrip(MARKS)
            if len(stem) < len(word) and stem[-1:].isalpha():
                parts[word] = stem, word[len(stem):]
        new = [w for w in {p for w in words for p in parts.get(w, (w,))} if w not in known]
        plain = [w for w in new if w.isalpha() and w.islower()]
        other = [w for w in new if not (w.isalpha() and w.islower())]
        for tokenizer, some in ((self.letters, plain), (self.tokenizer, other)):
            found = tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            known.update((w, array("I", e.ids).tobytes()) for w, e in zip(some, found))
        known.update((w, known[stem] + known[marks]) for w, (stem, marks) in parts.items())


@lru_cache(maxsize=1)
def word_encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def choose_cuts(at: list[int], penalty: list[int], length: int, last: int) -> list[int]:
    """Cuts with the least padding plus penalties, among the positions ``at`` (the first is the start).

    Neighbouring positions lie at most ``length`` apart.  The last cut is the cheapest
    one at a position from ``last`` on.
    """
    reached, came, best = [at[0]], [0], [0]  # reached: cost so far plus position
    queue = deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0]] < here - length:
            queue.popleft()
        cost = reached[queue[0]] + length - here + penalty[j]
        came.append(queue[0])
        best.append(cost)
        while queue and reached[queue[-1]] >= cost + here:
            queue.pop()
        queue.append(j)
        reached.append(cost + here)
    j = min((k for k in range(len(at) - 1, 0, -1) if at[k] >= last), key=best.__getitem__)
    cuts = []
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def split_rest(start: int, end: int, length: int) -> list[int]:
    """Cuts that end the stream: powers of two where their penalties cost less than padding."""
    rest = end - start
    if (rest.bit_count() - 1) * OTHER_PENALTY >= length - rest:
        return [end]
    sizes = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return [start + int(x) for x in np.cumsum(sizes)]


class _Stream:
    """The tokens of one partition that are not yet in a sequence."""

    def __init__(self, length: int, sentence_ends: np.ndarray, first_sequence: int):
        self.length, self.sentence_ends, self.sequence = length, sentence_ends, first_sequence
        self.parts, self.docs, self.tokens = [], [], 0  # docs: id, position here, start in document, tokens

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, self.tokens, 0, len(ids) // 4))
        self.parts.append(ids)
        self.tokens += len(ids) // 4

    def cut(self, final: bool) -> pa.RecordBatch:
        stream = np.frombuffer(b"".join(self.parts), "<u4")
        total, starts = len(stream), np.array([d[1] for d in self.docs])
        penalty = np.full(total + 1, -1)
        penalty[OTHER_EVERY::OTHER_EVERY] = OTHER_PENALTY
        penalty[1:][np.isin(stream, self.sentence_ends)] = SENTENCE_PENALTY
        penalty[starts] = penalty[total] = 0
        at = np.flatnonzero(penalty >= 0)
        ends = choose_cuts(at.tolist(), penalty[at].tolist(), self.length,
                           total if final else total - self.length // 2)
        if final:
            ends[-1:] = split_rest(ends[-2] if len(ends) > 1 else 0, total, self.length)
        bounds = np.array([0, *ends])
        pieces = np.union1d(bounds, starts[starts < ends[-1]])
        first, sizes = pieces[:-1], np.diff(pieces)
        doc = np.searchsorted(starts, first, "right") - 1
        window = np.searchsorted(bounds, first, "right") - 1
        ids, _, base, tokens = zip(*self.docs)
        in_doc = np.array(base)[doc] + first - starts[doc]
        raw = pa.Array.from_buffers(pa.binary(), len(first), [
            None, pa.py_buffer((pieces * 4).astype("<i4")), pa.py_buffer(stream[:ends[-1]].tobytes())])
        out = pa.record_batch([
            pa.array(ids, pa.int64()).take(pa.array(doc)), pa.array(in_doc, pa.int64()),
            pa.array(sizes, pa.int64()), raw, pa.array(np.array(tokens)[doc], pa.int64()),
            pa.array(self.sequence + window, pa.int64()), pa.array(first - bounds[window], pa.int64())],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(ends)
        done = ends[-1]
        left = max(0, int(np.searchsorted(starts, done, "right")) - 1)
        self.docs = [(i, max(0, p - done), b + max(0, done - p), n) for i, p, b, n in self.docs[left:]
                     if done < total]
        self.parts, self.tokens = [stream[done:].tobytes()], total - done
        return out


def pack(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 2,
         length: int = 4096) -> DataFrame:
    """Pack the documents; one row per piece of a document in a sequence.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers.  The
    tokenizer defaults to the word-level vocabulary in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    with open(path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec.value)
        stream = _Stream(length, encoder.sentence_ends, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream.add(doc_id, encoder.encode(text.as_py() or b"") + end)
                if stream.tokens >= BLOCK_TOKENS:
                    yield stream.cut(final=False)
        if stream.tokens:
            yield stream.cut(final=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        pack_partition, PIECES)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each part of every document lies in the training sequences, with a checksum of its ids."""
    return pack(table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset")
