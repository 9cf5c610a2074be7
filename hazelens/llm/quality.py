"""Quality classifier: gradient-boosted trees over statistics of whole documents.

Labelled documents are turned into some forty statistics (shares of kinds of
characters, words, repetition).  Trees are grown on histograms of binned statistics
from at most ``SAMPLE`` labelled rows, then flattened into arrays, so that scoring a
batch is a few numpy look-ups per tree level.

Defined results: a null text is scored as an empty one, and every row gets a score.
Without labels, or with labels of one kind only, the score is their smoothed mean.
Repeated rows are scored alike.  Only the id and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelens.llm.common import table

# At most so many labelled rows are used to fit the trees, picked by a hash of their id.
SAMPLE = 20_000
KEEP_FROM = 0.3
BINS, DEPTH, TREES, RATE, RIDGE = 64, 4, 80, 0.15, 2.0
MARKS = b".,;:!?|#$%&*<>{}[]()=+-_/\\@~^\"'`"


def document_statistics(text: bytes) -> list[float]:
    """Statistics of one text; every one is 0 for an empty text."""
    if not text:
        return [0.0] * (16 + len(MARKS))
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = len(text)
    words, lines = text.split(), text.split(b"\n")
    n_words = max(1, len(words))
    distinct = len(set(words))
    pairs = len(set(zip(words, words[1:], words[2:]))) if len(words) > 2 else 0
    upper, lower = count[65:91].sum(), count[97:123].sum()
    return [
        np.log1p(size), np.log1p(len(words)), np.log1p(len(lines)),
        upper / size, lower / size, count[48:58].sum() / size, count[128:].sum() / size,
        count[9:33].sum() / size, count[:9].sum() / size, upper / max(1, upper + lower),
        size / n_words, max(map(len, words), default=0), distinct / n_words,
        pairs / max(1, len(words) - 2), len(set(lines)) / len(lines), size / len(lines),
        *(count[list(MARKS)] / size),
    ]


@dataclass
class Trees:
    """Complete binary trees in arrays: node k has the children 2k+1 and 2k+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        total = np.full(len(stats), self.base)
        rows = np.arange(len(stats))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(stats), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (stats[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(stats: np.ndarray, label: np.ndarray) -> Trees:
    """Boost trees on the logistic loss, choosing splits from histograms of gradients."""
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    mean = (label.sum() + 1) / (len(label) + 2)
    base = float(np.log(mean / (1 - mean)))
    if len(label) == 0 or label.min() == label.max():
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    edges = np.quantile(stats, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], stats[:, f]) for f in range(stats.shape[1])])
    total, features, thresholds, values = np.full(len(label), base), [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = label - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(label), np.int64)
        for depth in range(DEPTH):
            width, first = 2 ** depth, 2 ** depth - 1
            cell = (node - first) * BINS
            hist = np.stack([[np.bincount(cell + b, w, width * BINS) for b in binned]
                             for w in (slope, bend)]).reshape(2, len(binned), width, BINS)
            left = hist.cumsum(axis=3)[..., :-1]
            whole = hist.sum(axis=3, keepdims=True)
            right = whole - left
            gain = (left[0] ** 2 / (left[1] + RIDGE) + right[0] ** 2 / (right[1] + RIDGE)
                    - whole[0] ** 2 / (whole[1] + RIDGE))
            for k in range(width):
                f, cut = np.unravel_index(gain[:, k].argmax(), gain[:, k].shape)
                if gain[f, k, cut] > 1e-6:
                    feature[first + k], threshold[first + k] = f, edges[cut, f]
            node = 2 * node + 1 + (stats[np.arange(len(label)), feature[node]] > threshold[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + RIDGE)
        total += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return Trees(base, np.array(features), np.array(thresholds), np.array(values))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        rows = [document_statistics(t.as_py() or b"") for t in batch.column("text").cast(pa.binary())]
        yield batch, np.array(rows, float).reshape(len(rows), 16 + len(MARKS))


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, which are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Fit on a bounded sample of the labelled documents that are not held out."""
    picked = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, stats in _statistics(batches):
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(list(stats))],
                                  ["doc_id", "quality", "stats"])

    rows = (docs.select("doc_id", F.col("text").cast("binary")).join(F.broadcast(picked), "doc_id")
            .mapInArrow(collect, "doc_id long, quality int, stats array<double>")
            .toPandas().sort_values("doc_id", kind="stable"))
    stats = np.array(rows["stats"].tolist()).reshape(len(rows), 16 + len(MARKS))
    return fit_trees(stats, rows["quality"].to_numpy(float))


def score(docs: DataFrame, trees: Trees, keep_from: float = KEEP_FROM) -> DataFrame:
    """Score every document: (doc_id, held_out, score, predicted)."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, stats in _statistics(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(trees.score(stats))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        apply, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= keep_from).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    return score(docs, fit(docs, table(spark, tables_dir, "labels")))


def drop_rejected(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that score well enough, columns unchanged."""
    trees = fit(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, stats in _statistics(batches):
            yield batch.filter(pa.array(trees.score(stats) >= keep_from))

    return docs.mapInArrow(keep, docs.schema)
