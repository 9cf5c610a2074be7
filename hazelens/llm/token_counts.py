"""Token counts of documents that are kept up to date while the documents are edited.

A text is cut into leaves of a few hundred characters.  Cuts lie where white space follows
other text; the tokenizer never joins characters across such a place, so the leaves' counts add up
to the text's.  Per document a segment tree holds, for every node, the characters and tokens below
it.  An edit finds its leaves by descending the tree, encodes those again, with the neighbours that
the edit touches as boundary context, and updates the sums above them.

Trees are stored as tables with each document's leaves and their counts.  ``build_trees`` encodes every document
once; each later batch of edits reads the stored trees and encodes only the leaves it touches.

Defined results: a null text is an empty one with no tokens.  An edit (start, end, text) replaces the
code points from start up to end, cut to the text's length; the edits of a row apply one after the
other, each to the text that the last one left, and null edits change nothing.  Repeated rows are
counted alike.  Other columns are kept, but those with the names of new ones are replaced.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from hazelens.llm.common import materialize

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512
TREE = {"leaves": pa.list_(pa.string()), "tokens": pa.list_(pa.int32())}
CUT = re.compile(r"(?<=\S)[ \n]")


@lru_cache(maxsize=1)
def encoding(ranks: bytes):
    import tiktoken
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def leaves(text: str) -> list[str]:
    """Parts of at least ``LEAF_CHARS`` characters, but the last, cut where no token can span."""
    parts, at = [], 0
    while len(text) - at > LEAF_CHARS and (cut := CUT.search(text, at + LEAF_CHARS)):
        parts.append(text[at:cut.start()])
        at = cut.start()
    return [*parts, text[at:]]


class CountedText:
    """A text in leaves under a segment tree: node k has the children 2k and 2k+1, and 1 is the root."""

    def __init__(self, text: str, count):
        self.count, self.encoded = count, 0
        self._build(leaves(text))

    @classmethod
    def stored(cls, parts: list[str], tokens: list[int], count) -> CountedText:
        """The tree over leaves that are counted already."""
        tree = cls.__new__(cls)
        tree.count, tree.encoded = count, 0
        tree._build(parts, tokens)
        return tree

    @property
    def leaf_tokens(self) -> list[int]:
        return self.sums[self.width:self.width + len(self.parts), 1].tolist()

    def _build(self, parts: list[str], tokens: list[int] | None = None) -> None:
        self.parts = parts
        self.width = 1 << max(0, len(parts) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        for k, part in enumerate(parts):
            self.sums[self.width + k] = len(part), self._encode(part) if tokens is None else tokens[k]
        for k in range(self.width - 1, 0, -1):
            self.sums[k] = self.sums[2 * k] + self.sums[2 * k + 1]

    def _encode(self, part: str) -> int:
        self.encoded += len(part)
        return self.count(part)

    @property
    def characters(self) -> int:
        return int(self.sums[1, 0])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where that leaf begins."""
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            if at >= begin + self.sums[node, 0] and self.sums[node + 1, 0]:
                begin += int(self.sums[node, 0])
                node += 1
        return node - self.width, begin

    def edit(self, start: int, end: int, new: str) -> None:
        start = min(max(start, 0), self.characters)
        end = min(max(end, start), self.characters)
        # A leaf's first two characters and the last one before it decide that a cut may stay there.
        first, begin = self._find(max(0, start - 2))
        last, last_begin = self._find(min(end + 1, max(0, self.characters - 1)))
        old = "".join(self.parts[first:last + 1])
        changed = leaves(old[:start - begin] + new + old[end - begin:])
        if len(changed) <= last + 1 - first:
            for k in range(first, last + 1):
                part = changed[k - first] if k - first < len(changed) else ""
                self._set(k, part)
        else:
            counts = self.leaf_tokens
            self._build([*self.parts[:first], *changed, *self.parts[last + 1:]],
                        [*counts[:first], *map(self._encode, changed), *counts[last + 1:]])

    def _set(self, leaf: int, part: str) -> None:
        node = self.width + leaf
        change = np.array([len(part), self._encode(part) if part else 0]) - self.sums[node]
        self.parts[leaf] = part
        while node:
            self.sums[node] += change
            node //= 2


def _map_trees(rows: DataFrame, read: list[str], added: dict[str, pa.DataType], ranks_path: str | None,
               change: Callable) -> DataFrame:
    """Replace the columns ``read`` by those that ``change(count, *values)`` gives for each row."""
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        ranks = rows.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in rows.columns if c not in read and c not in added]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks.value).encode_ordinary
        for batch in batches:
            results = [change(lambda part: len(encode(part)), *[v.as_py() for v in values])
                       for values in zip(*[batch.column(c) for c in read])]
            columns = zip(*results) if results else [[]] * len(added)
            yield pa.record_batch([*[batch.column(c) for c in others],
                                   *[pa.array(c, kind) for c, kind in zip(columns, added.values())]], [*others, *added])

    schema = StructType([rows.schema[c] for c in others] + [StructField(c, from_arrow_type(t)) for c, t in added.items()])
    return rows.select(*dict.fromkeys([*others, *read])).mapInArrow(apply, schema)


def build_trees(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The documents as counted trees: ``leaves`` and their ``tokens`` in place of ``text``."""
    def build(count, text):
        tree = CountedText(text or "", count)
        return tree.parts, tree.leaf_tokens

    return _map_trees(docs, ["text"], TREE, ranks_path, build)


def edit_trees(trees: DataFrame, edits_col: str = "edits", ranks_path: str | None = None) -> DataFrame:
    """The trees after each row's edits, an array of (start, end, text), which is dropped.

    Adds tokens_before, tokens_after, characters (after the edits) and encoded_again (characters that the edits
    made the tokenizer read).
    """
    def edit(count, parts, tokens, edits):
        tree = CountedText.stored(parts, tokens, count)
        before = tree.tokens
        for change in edits or []:
            if change is not None:
                tree.edit(change["start"], change["end"], change["text"] or "")
        return tree.parts, tree.leaf_tokens, before, tree.tokens, tree.characters, tree.encoded

    counts = dict.fromkeys(("tokens_before", "tokens_after", "characters", "encoded_again"), pa.int64())
    return _map_trees(trees, ["leaves", "tokens", edits_col], TREE | counts, ranks_path, edit)


def count_edited(docs: DataFrame, edits_col: str = "edits", ranks_path: str | None = None) -> DataFrame:
    """Token counts before and after each row's edits: doc_id and the columns that ``edit_trees`` adds."""
    trees = materialize(build_trees(docs.select("doc_id", "text", edits_col), ranks_path), "token-trees")
    return edit_trees(trees, edits_col, ranks_path).select(
        F.col("doc_id").cast("long"), "tokens_before", "tokens_after", "characters", "encoded_again")
