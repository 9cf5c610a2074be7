"""Exact top-k search by BM25 over an inverted index in shards, with block-max pruning.

Documents are indexed in shards of a few thousand, and a shard's documents form blocks.  With each
term's postings go their block maxima: the highest contribution in each block that has the term.  A query's
maxima in a block add up to the most that any of its documents can score.  A query skips every block whose sum
is below its k-th best score so far, without reading a posting there.  In the blocks left, words
that many documents have are scored for all queries at once by a matrix product in single precision, the others
from their postings.  Documents that may be among the best by that score are then scored in full precision.
Document frequencies and the mean length are those of the whole corpus, so scores of different shards compare,
and their best k merge to the exact result.

Queries are searched in blocks too: a task takes a few query blocks through a group of shards, all read from
files in the shared folder, so neither the index nor the queries must fit in one place.  The best scores so far
go along from shard to shard, so later shards are pruned more, and a task returns k hits a query at most.
Large corpora have longer groups, not more tasks than ``MOST_TASKS``.

Defined results: words are runs of letters, digits and non-ASCII characters, A-Z as small letters; a word
that a query repeats counts as often.  A query without words has no hits, nor does a document without words
appear.  Equal scores are ordered by id.  Rows without an id are not indexed; repeated rows are separate hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazelens.llm.common import materialize, table
from hazelens.llm.shingles import slices, word_hashes
from hazelens.session import fresh_folder
from hazelens.sources.storage import Stores, session_stores

K1, B = 1.2, 0.75
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
SHARD_DOCS, SHARD_WORDS = 8192, 4_000_000
BLOCK_DOCS = 128
# So many of a shard's most frequent words are scored by matrix product.
DENSE_TERMS = 1024
QUERY_BLOCK, BLOCKS_PER_TASK, MOST_BLOCKS, SHARDS_PER_TASK = 256, 4, 16, 12
MOST_TASKS = 50_000
# Sums in another order differ by less.
SLACK = 1e-9
# Relative error, at most, of a score whose frequent words are added up in single precision.
ROUNDING = 1e-3
# From so many documents on, one product of all is faster than scoring them one by one.
MANY = 20_000
MOSTLY = 0.9


def _save(stores: Stores, uri: str, **arrays: np.ndarray) -> None:
    stores.publish(uri, lambda out: np.savez(out, **arrays))


def _load(stores: Stores, uri: str) -> dict[str, np.ndarray]:
    store, path = stores.locate(uri)
    with store.open_input_file(path) as f, np.load(f) as arrays:
        return dict(arrays)


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term) with their counts, in order, and each row's number of words."""
    rows, terms, lengths = [], [], []
    for a, b in slices(texts):
        words, at = word_hashes(texts[a:b], SEPARATORS)
        size = np.diff(at)
        rows.append(np.repeat(np.arange(a, b), size))
        terms.append(words)
        lengths.append(size)
    row, term = np.concatenate(rows), np.concatenate(terms)
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (term[1:] != term[:-1])])) if len(row) else order
    return row[new], term[new], np.diff(np.append(new, len(row))), np.concatenate(lengths)


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write the shards; return (path, docs, words, terms, frequencies) of each."""
    stores = session_stores(docs.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs, n_words, number = [], 0, 0, 0

        def shard():
            row, term, count, length, ids = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(term, kind="stable")
            terms, begins = np.unique(term[order], return_index=True)
            path = f"{folder}/shard-{TaskContext.get().partitionId():06d}-{number:04d}.npz"
            _save(stores, path, ids=ids, length=length, terms=terms, begins=np.append(begins, len(term)),
                  docs=row[order].astype(np.int32), counts=count[order].astype(np.int32))
            found = np.diff(np.append(begins, len(term)))
            return pa.record_batch([[path], [len(ids)], [int(length.sum())], [terms.tobytes()],
                                    [found.astype(np.int64).tobytes()]],
                                   ["path", "docs", "words", "terms", "frequencies"])

        for batch in batches:
            for a in range(0, batch.num_rows, 1024):
                part = batch.slice(a, 1024)
                row, term, count, length = term_counts(part.column(1).fill_null(b""))
                held.append((row + n_docs, term, count, length, part.column(0).to_numpy()))
                n_docs, n_words = n_docs + part.num_rows, n_words + len(term)
                if n_docs >= SHARD_DOCS or n_words >= SHARD_WORDS:
                    yield shard()
                    held, n_docs, n_words, number = [], 0, 0, number + 1
        if held:
            yield shard()

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return materialize(rows.mapInArrow(
        build, "path string, docs long, words long, terms binary, frequencies binary"), "search-shards")


def write_queries(queries: DataFrame, shards: DataFrame, n_docs: int, folder: str) -> int:
    """Write blocks of queries, each word weighted by its rarity in the corpus; return their number."""
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, found in zip(batch.column(0), batch.column(1)):
                yield pa.record_batch([pa.array(np.frombuffer(terms.as_py(), np.int64)),
                                       pa.array(np.frombuffer(found.as_py(), np.int64))], ["term", "found"])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term, count, _ = term_counts(batch.column(1).fill_null(b""))
            yield pa.record_batch([batch.column(0).take(pa.array(row)), pa.array(term.view(np.int64)), pa.array(count)],
                                  ["query_id", "term", "count"])

    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = (shards.select("terms", "frequencies").mapInArrow(frequencies, "term long, found long")
             .groupBy("term").agg(F.sum("found").alias("found")))
    rarity = F.log1p((n_docs - F.col("found") + 0.5) / (F.col("found") + 0.5))
    asked = queries.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        words, "query_id long, term long, count long")

    stores = session_stores(queries.sparkSession)

    def write(key: tuple, rows: pa.Table) -> pa.Table:
        _save(stores, f"{folder}/queries-{key[0].as_py():06d}.npz", query=rows.column("query_id").to_numpy(),
              term=rows.column("term").to_numpy().view(np.uint64), weight=rows.column("weight").to_numpy())
        return pa.table([key[0:1], [rows.num_rows]], ["block", "terms"])

    weighted = asked.join(found, "term").select(
        F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"), "query_id", "term",
        (F.col("count") * rarity).alias("weight"))
    materialize(weighted.groupBy("block").applyInArrow(write, "block long, terms long"), "query-blocks")
    return blocks


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range, with the range they belong to."""
    size = end - begin
    owner = np.repeat(np.arange(len(size)), size)
    return owner, np.arange(len(owner)) + (begin - np.cumsum(size) + size)[owner]


class Shard:
    """One shard, ready to be searched.

    ``read`` and ``skipped`` count the postings of rarer words, ``scored`` the documents scored in full precision.
    """

    def __init__(self, parts: dict[str, np.ndarray], mean_length: float):
        self.ids, self.terms, self.begins, self.docs = parts["ids"], parts["terms"], parts["begins"], parts["docs"]
        norm = K1 * (1 - B + B * parts["length"] / mean_length)
        self.gain = parts["counts"] * (K1 + 1) / (parts["counts"] + norm[self.docs])
        self.blocks = -(-len(self.ids) // BLOCK_DOCS)
        found = np.diff(self.begins)
        self.dense = np.sort(np.argsort(-found, kind="stable")[:DENSE_TERMS])
        self.column = np.full(len(self.terms), -1)
        self.column[self.dense] = np.arange(len(self.dense))
        self.matrix = np.zeros((self.blocks * BLOCK_DOCS, len(self.dense)))
        for k, t in enumerate(self.dense.tolist()):
            at = slice(self.begins[t], self.begins[t + 1])
            self.matrix[self.docs[at], k] = self.gain[at]
        self.rounded = self.matrix.astype(np.float32)
        self.highest = self.matrix.reshape(self.blocks, BLOCK_DOCS, -1).max(axis=1)
        # The block maxima of every posting list: a list is cut where its documents enter the next block.
        block = self.docs // BLOCK_DOCS
        cut = np.ones(len(block), bool)
        cut[1:] = block[1:] != block[:-1]
        cut[self.begins[:-1][found > 0]] = True
        self.cut = np.append(np.flatnonzero(cut), len(block))
        self.cut_block = block[self.cut[:-1]]
        self.cut_gain = np.maximum.reduceat(self.gain, self.cut[:-1]) if len(block) else self.gain
        self.term_cuts = np.searchsorted(self.cut, self.begins)
        self.read = self.skipped = self.scored = 0

    def search(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray, best: np.ndarray) -> tuple:
        """Documents that may be among the best: (query, id, score).

        ``query`` numbers the queries from 0; ``best`` holds each one's k best scores so far, and is updated.
        """
        n, k = best.shape
        place = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[place] == term
        query, place, weight = query[known], place[known], weight[known]
        column = self.column[place]
        common = np.zeros((n, len(self.dense)))
        common[query[column >= 0], column[column >= 0]] = weight[column >= 0]
        rare = column < 0
        query, place, weight = query[rare], place[rare], weight[rare]
        entry, cut = _ranges(self.term_cuts[place], self.term_cuts[place + 1])
        pair = query[entry] * self.blocks + self.cut_block[cut]
        most = np.bincount(pair, weight[entry] * self.cut_gain[cut], n * self.blocks).reshape(n, self.blocks)
        bound = common @ self.highest.T + most + SLACK
        owner, posting = _ranges(self.begins[place], self.begins[place + 1])
        size = self.cut[cut + 1] - self.cut[cut]
        left, found = np.ones(bound.shape, bool), []
        while True:
            least = best.min(axis=1)
            open_ = left & (bound > np.maximum(least, 2 * SLACK)[:, None])
            if not found and not least.all():
                # Queries without k scores yet begin with their most promising blocks.
                first = np.zeros_like(open_)
                np.put_along_axis(first, np.argsort(-bound, axis=1, kind="stable")[:, :max(1, self.blocks // 8)], True, axis=1)
                open_ &= first
            asked = open_.ravel()[pair]
            read = int(size[asked].sum())
            # Leaving out a few postings takes longer than reading them.
            if read > MOSTLY * len(posting) and left.all():
                open_, read, of, at = left.copy(), len(posting), owner, posting
            else:
                goes = np.repeat(asked, size)
                of, at = owner[goes], posting[goes]
            self.read += read
            self.skipped -= read
            width = self.blocks * BLOCK_DOCS
            score = np.bincount((query * width)[of] + self.docs[at], weight[of] * self.gain[at], n * width)
            found.append(self._improve(score.reshape(n, width).astype(float, copy=False), common, open_, best))
            left &= ~open_
            if len(found) == 2 or least.all():
                break
        self.skipped += len(posting)
        return tuple(np.concatenate(x) for x in zip(*found))

    def _improve(self, score: np.ndarray, common: np.ndarray, open_: np.ndarray, best: np.ndarray) -> tuple:
        """Add the frequent words to the scores of the open blocks, and the best documents to ``best``."""
        n, k = best.shape
        rough = common.astype(np.float32) @ self.rounded.T
        rough += score
        rough.reshape(n, self.blocks, BLOCK_DOCS)[~open_] = 0
        least = best.min(axis=1)
        new = np.flatnonzero(least <= 0)
        if len(new) and k <= rough.shape[1]:
            least[new] = np.partition(rough[new], -k, axis=1)[:, -k]
        q, d = np.nonzero(rough > (least * (1 - ROUNDING))[:, None])
        self.scored += len(q)
        if len(q) > MANY:
            exact = (score + common @ self.matrix.T)[q, d]
        else:
            exact = score[q, d]
            for a in range(0, len(q), 4096):
                part = slice(a, a + 4096)
                exact[part] += np.einsum("ij,ij->i", self.matrix[d[part]], common[q[part]])
        order = np.lexsort((-exact, q))
        nth = np.arange(len(q)) - np.searchsorted(q, q)
        top = nth < k
        highest = np.zeros((n, k))
        highest[q[top], nth[top]] = exact[order[top]]
        best[:] = np.partition(np.concatenate([best, highest], axis=1), -k, axis=1)[:, -k:]
        good = exact >= best.min(axis=1)[q] - SLACK
        return q[good], self.ids[d[good]], exact[good]


def _best_hits(asked: np.ndarray, hits: list[tuple], best: np.ndarray) -> pa.RecordBatch:
    """The k best of the hits, equal scores in order of id."""
    q, doc, score = (np.concatenate(x) for x in zip(*hits))
    good = score >= best.min(axis=1)[q] - SLACK
    q, doc, score = q[good], doc[good], np.round(score[good], 6)
    order = np.lexsort((doc, -score, q))
    q, doc, score = q[order], doc[order], score[order]
    top = np.arange(len(q)) - np.searchsorted(q, q) < best.shape[1]
    return pa.record_batch([pa.array(asked[q[top]]), pa.array(doc[top]), pa.array(score[top])],
                           ["query_id", "doc_id", "score"])


def top_matches(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that match each query row best: (query_id, rank, doc_id, score)."""
    folder = fresh_folder(docs.sparkSession, "search")
    shards = build_index(docs, folder)
    n_docs, n_words, n_shards = shards.agg(F.sum("docs"), F.sum("words"), F.count(F.lit(1))).first()
    mean_length = max(1.0, (n_words or 0) / (n_docs or 1))
    blocks = write_queries(queries, shards, n_docs or 0, folder)
    # A task prepares each of its shards once for all its query blocks, so it takes more of them when there are many.
    per_run = max(BLOCKS_PER_TASK, min(MOST_BLOCKS, blocks // 8))
    runs = -(-blocks // per_run)

    stores = session_stores(docs.sparkSession)
    # Longer groups of shards for a large corpus, so that the number of tasks stays bounded.
    per_task = max(SHARDS_PER_TASK, -(-runs * n_shards // MOST_TASKS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for paths, run in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                asked = []
                for block in range(run * per_run, min(blocks, (run + 1) * per_run)):
                    uri = f"{folder}/queries-{block:06d}.npz"
                    store, place = stores.locate(uri)
                    if store.get_file_info(place).is_file:  # a block may have got no query
                        parts = _load(stores, uri)
                        ids, number = np.unique(parts["query"], return_inverse=True)
                        asked.append((ids, number, parts["term"], parts["weight"], np.zeros((len(ids), k)), []))
                for path in paths:
                    shard = Shard(_load(stores, path), mean_length)
                    for _, number, term, weight, best, hits in asked:
                        hits.append(shard.search(number, term, weight, best))
                for ids, _, _, _, best, hits in asked:
                    if hits:
                        yield _best_hits(ids, hits, best)

    groups = -(-n_shards // per_task)
    numbered = shards.where("words > 0").groupBy(F.pmod(F.xxhash64("path"), F.lit(max(1, groups))).alias("group")).agg(
        F.sort_array(F.collect_list("path")).alias("paths"))
    work = numbered.select("paths", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    found = work.repartition(max(1, groups * runs)).mapInArrow(search, "query_id long, doc_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match best for every hundredth document as a query."""
    docs = table(spark, tables_dir, "documents")
    return top_matches(docs, docs.where("doc_id % 100 = 0"))
