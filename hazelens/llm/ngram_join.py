"""Near-duplicate documents by an exact similarity join on word n-grams.

Two documents are linked when the Jaccard similarity of their sets of five-word n-grams is
at least 0.8.  The join is a prefix filter: with n-grams in one global order, rarest first, two
linked sets share an n-gram among the first fifth of each.

1. Index.  Each n-gram is counted over the whole corpus.  Texts are hashed a slice at a time;
   a slice sends its n-grams to buckets by hash, and the buckets answer with the counts of those
   that occur more than once.  An n-gram common in a slice is sent once with its count, so a
   passage that everybody quotes costs one entry per slice.  Documents with too many unique
   n-grams to be linked at all end here.
2. Equal sets are one node, so copies are never paired with each other.
3. Stars.  Each node is compared with one hub, which shares most of its prefix n-grams; this
   joins most of a large group without pairing its members.
4. Rest.  Only nodes of different stars that still share a prefix n-gram are paired, and only
   where length and position allow a link; a suffix filter discards most pairs left, and each other
   pair is verified once.  Components are sought among whole stars, of which few are left to link.

Slices and buckets both grow with the square root of the corpus, so the number of messages between them
grows in line with it.

Defined results: a null or blank text has an empty set and is linked with nothing.  A text of fewer
than five words has its whole sequence as its only n-gram.  Letters A-Z count as small letters.
Repeated rows are copies; different texts under one id are told apart.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazelens.llm.common import add_salt, attach_totals, free_name, materialize, release_shuffles, table, totals_per_key
from hazelens.llm.components import connected_components, follow_chains
from hazelens.llm.shingles import shingle_sets, slices

PERCENT = 80
# Text behind one slice and one bucket, which both follow the size of the corpus between these bounds.
SLICE_RANGE = (2 << 20, 64 << 20)
LEAST_BUCKETS = 64
# Text behind one message at least, while slices and buckets may still grow.
MESSAGE_BYTES = 700
SUFFIX_BINS = 32

MESSAGES = pa.schema([
    ("address", pa.int64()), ("slice", pa.int64()), ("grams", pa.binary()), ("refs", pa.binary()),
    ("counts", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("digests", pa.binary())])
MESSAGE_SQL = ("address long, slice long, grams binary, refs binary, counts binary, doc_ids array<long>, "
               "sizes binary, digests binary")
INDEX = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("shared", pa.binary())])
INDEX_SQL = "doc_id long, n_shingles long, digest binary, shared binary"


def least_overlap(size):
    """N-grams that a set of this size shares at least with any set linked to it."""
    return -(-PERCENT * size // 100)


def _message(**parts) -> dict:
    return {name: parts.get(name) for name in MESSAGES.names}


def _slice_messages(number: int, doc_ids: pa.Array, texts: pa.Array, buckets: int) -> Iterator[dict]:
    """What one slice sends: its n-grams to the buckets, and to itself what the answers need."""
    grams, at = shingle_sets(texts)
    sizes = np.diff(at)
    digests = [hashlib.blake2b(grams[a:b], digest_size=16).digest() if b > a else bytes(16)
               for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    first = {d: k for k, d in reversed(list(enumerate(digests)))}
    speaks = np.zeros(len(sizes), bool)  # one row of each set of copies
    speaks[list(first.values())] = True
    home = {"address": buckets + number, "slice": number, "doc_ids": doc_ids.to_pylist(),
            "sizes": np.where(speaks, sizes, -sizes).astype(np.int32).tobytes(), "digests": b"".join(digests)}
    if len(sizes) == 1:  # such as a very long text: its n-grams are distinct and in order
        sent, refs = grams, np.zeros(len(grams), np.int16)
        yield _message(**home, grams=b"", refs=b"")
    else:
        row = np.repeat(np.arange(len(sizes), dtype=np.int16), sizes)
        grams, row = grams[speaks[row]], row[speaks[row]]
        order = np.argsort(grams)
        grams, row = grams[order], row[order]
        begins = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
        count = np.diff(np.append(begins, len(grams)))
        repeated = np.repeat(count > 1, count)
        sent, refs = grams[begins], np.where(count > 1, -np.minimum(count, 1 << 14), row[begins]).astype(np.int16)
        yield _message(**home, grams=grams[repeated].tobytes(), refs=row[repeated].tobytes())
    # Buckets are ranges of hashes.
    edges = np.searchsorted(sent, np.array([k * ((1 << 64) // buckets) for k in range(1, buckets)], np.uint64))
    for b, (i, j) in enumerate(zip([0, *edges.tolist()], [*edges.tolist(), len(sent)])):
        if j > i:
            yield _message(address=b, slice=number, grams=sent[i:j].tobytes(), refs=refs[i:j].tobytes())


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _count_bucket(messages: pa.Table) -> pa.Table:
    """Answer each slice with the corpus-wide counts of its n-grams that occur more than once."""
    if messages.column("doc_ids")[0].is_valid:
        return messages
    grams, refs = _joined(messages.column("grams"), np.uint64), _joined(messages.column("refs"), np.int16)
    sizes = [len(x) // 8 for x in messages.column("grams").to_pylist()]
    order = np.argsort(grams)
    ranked = grams[order]
    begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    total = np.add.reduceat(np.where(refs < 0, -refs.astype(np.int64), 1)[order], begins)
    count = np.empty(len(grams), np.int64)
    count[order] = np.repeat(total, np.diff(np.append(begins, len(grams))))
    answers, at = [], 0
    for number, size in zip(messages.column("slice").to_pylist(), sizes):
        keep = np.flatnonzero(count[at:at + size] > 1) + at
        at += size
        if len(keep):
            answers.append(_message(address=0, slice=number, grams=grams[keep].tobytes(), refs=refs[keep].tobytes(),
                                    counts=np.minimum(count[keep], (1 << 32) - 1).astype(np.uint32).tobytes()))
    return pa.Table.from_pylist(answers, MESSAGES)


def _finish_slice(messages: pa.Table) -> pa.Table:
    """One row per document; ``shared`` has its repeated n-grams, rarest first, if it can be linked."""
    rows = messages.to_pylist()
    home = next(r for r in rows if r["doc_ids"] is not None)
    told = [r for r in rows if r["doc_ids"] is None]
    read = lambda part, kind: np.frombuffer(b"".join(r[part] for r in told), kind)
    grams, refs, counts = read("grams", np.uint64), read("refs", np.int16), read("counts", np.uint32)
    own, own_row = np.frombuffer(home["grams"], np.uint64), np.frombuffer(home["refs"], np.int16)
    many = np.flatnonzero(refs < 0)
    many = many[np.argsort(grams[many])]
    of_own = counts[many][np.searchsorted(grams[many], own)] if len(own) else np.zeros(0, np.uint32)
    one = refs >= 0
    grams, row = np.concatenate([grams[one], own]), np.concatenate([refs[one], own_row])
    order = np.lexsort((grams, np.concatenate([counts[one], of_own]), row))
    grams, at = grams[order], np.searchsorted(row[order], np.arange(len(home["doc_ids"]) + 1))
    signed = np.frombuffer(home["sizes"], np.int32)
    size = np.abs(signed)
    linkable = (signed > 0) & (np.diff(at) >= least_overlap(size))
    return pa.table([
        pa.array(home["doc_ids"], pa.int64()), pa.array(size, pa.int64()),
        pa.array([home["digests"][16 * k:16 * k + 16] for k in range(len(size))], pa.binary()),
        pa.array([grams[at[k]:at[k + 1]].tobytes() if ok else None for k, ok in enumerate(linkable)], pa.binary())],
        schema=INDEX)


def index_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, shared) of every document, as described at ``_finish_slice``."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    volume = int(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    slice_bytes = min(max(math.isqrt(MESSAGE_BYTES * volume), SLICE_RANGE[0]), SLICE_RANGE[1])
    buckets = max(LEAST_BUCKETS, volume // slice_bytes)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            text = batch.column(1).fill_null(b"")
            for a, b in slices(text, slice_bytes):
                messages = _slice_messages(number, batch.column(0)[a:b], text[a:b], buckets)
                while some := list(itertools.islice(messages, 64)):
                    yield pa.RecordBatch.from_pylist(some, MESSAGES)
                number += 1

    answers = materialize(texts.mapInArrow(send, MESSAGE_SQL).groupBy("address").applyInArrow(_count_bucket, MESSAGE_SQL),
                          "ngram-counts")
    # All n-grams have been sent by now; they need not stay on disk beside the answers and the index.
    release_shuffles(docs.sparkSession)
    return materialize(answers.groupBy("slice").applyInArrow(_finish_slice, INDEX_SQL), "ngram-index")


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shared n-grams among the first fifth of each set, with their positions in the whole order."""
    for batch in batches:
        for node, size, shared in zip(*[c.to_pylist() for c in batch.columns]):
            grams = np.frombuffer(shared, np.int64)
            unique = size - len(grams)
            prefix = size - least_overlap(size) + 1 - unique
            yield pa.record_batch([
                pa.array(grams[:prefix]), pa.array(np.full(prefix, node)), pa.array(np.full(prefix, size)),
                pa.array(np.arange(unique, unique + prefix)), pa.array(np.full(prefix, unique / size))],
                ["gram", "node", "size", "position", "unique"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, size_a, size_b, left, right = [c.to_pylist() for c in batch.columns]
        ok = []
        for m, n, x, y in zip(size_a, size_b, left, right):
            common = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True))
            ok.append(100 * common >= PERCENT * (m + n - common))
        yield batch.select([0, 1]).filter(pa.array(ok, pa.bool_()))


def _sets(nodes: DataFrame, side: str) -> DataFrame:
    return nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                        F.col("shared").alias(f"shared_{side}"))


def verify(pairs: DataFrame, nodes: DataFrame, hot_sides: tuple[str, ...] = ("b", "a")) -> DataFrame:
    """The pairs (a, b) that are linked; a node of many pairs on a hot side has its set sent once per salt."""
    for side in ("b", "a"):
        if side in hot_sides:
            salted = add_salt(pairs, "a" if side == "b" else "b")
            pairs = attach_totals(salted, totals_per_key(salted, [side]).join(_sets(nodes, side), side), [side])
        else:
            pairs = pairs.join(_sets(nodes, side), side)
    return materialize(pairs.select("a", "b", "size_a", "size_b", "shared_a", "shared_b")
                       .mapInArrow(_compare, "a long, b long"), "near-duplicate-links")


def link_stars(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links of each node with its most frequent hub: the fullest shared set among its n-grams' nodes.

    A hub comes before its nodes in the order by share of unique n-grams, so links never form a ring.
    """
    salted = add_salt(prefixes.select("gram", "node", "unique"), "node")
    hubs = totals_per_key(salted, ["gram"], hub=F.min(F.struct("unique", "node")), n=F.count(F.lit(1))).where("n > 1")
    votes = attach_totals(salted, hubs, ["gram"]).select(F.col("node").alias("a"), F.col("hub.node").alias("b"))
    return verify(votes.where("a != b").groupBy("a").agg(F.mode("b", True).alias("b")), nodes, hot_sides=("b",))


def name_stars(links: DataFrame) -> DataFrame:
    """(node, star) of every node with a hub, the star being the node at the end of its chain of hubs."""
    salted = add_salt(links, "a")
    hubs = materialize(totals_per_key(salted, ["b"]), "hubs")
    above = follow_chains(links.join(hubs.select(F.col("b").alias("a")), "a").select(F.col("a").alias("id"), F.col("b").alias("next")))
    ends = hubs.join(above.withColumnRenamed("id", "b"), "b", "left").withColumn("end", F.coalesce("end", "b"))
    return materialize(attach_totals(salted, ends, ["b"]).select(F.col("a").alias("node"), F.col("end").alias("star")), "stars")


def _size_bin(size: Column) -> Column:
    """Sizes in bins about one percent wide."""
    return F.floor(F.log2(size) * 64).cast("int")


def pair_rest(prefixes: DataFrame, nodes: DataFrame, stars: DataFrame) -> DataFrame | None:
    """Links between nodes of different stars that share a prefix n-gram, as pairs of stars.

    Two sets that have their first common n-gram at a given position overlap in what follows it at
    most, which bounds the size that the other set may have.  Sizes are therefore part of the join's
    key: a set seeks smaller ones in the bins it can be linked with, and is found by larger ones
    likewise, so members of a large group that are too far apart never meet.
    """
    placed = prefixes.join(stars, "node", "left").withColumn("star", F.coalesce("star", "node"))
    salted = add_salt(placed, "node")
    mixed = totals_per_key(salted, ["gram"], low=F.min("star"), high=F.max("star")).where("low < high")
    size = F.col("size")
    largest = F.floor((size - F.col("position")) * (100 + PERCENT) / PERCENT) - size
    open_ = materialize(attach_totals(salted, mixed, ["gram"]).withColumn("largest", largest).select(
        "gram", "star", "node", "size", "position", "largest", _size_bin(size).alias("bin")), "open-prefixes")
    if open_.isEmpty():
        return None

    def bins(low: Column, high: Column) -> Column:
        return F.explode(F.when(low <= high, F.sequence(_size_bin(low), _size_bin(high))))

    def side(name: str, own: str, other: str, low: Column, high: Column) -> DataFrame:
        return open_.select("gram", F.col("bin").alias(own), bins(low, high).alias(other),
                            *[F.col(c).alias(f"{c}_{name}") for c in ("star", "node", "size", "position")])
    larger = side("a", "bin_a", "bin_b", F.ceil(size * PERCENT / 100), F.least(size, "largest"))
    smaller = side("b", "bin_b", "bin_a", size, F.least(F.floor(size * 100 / PERCENT), "largest"))
    key = ["gram", "bin_a", "bin_b"]
    across = (larger.select(*key, "star_a").distinct().join(smaller.select(*key, "star_b").distinct(), key)
              .where("star_a != star_b"))
    needed = F.ceil(F.lit(PERCENT) * (F.col("size_a") + F.col("size_b")) / (100 + PERCENT))
    reachable = F.least(F.col("size_a") - F.col("position_a"), F.col("size_b") - F.col("position_b"))
    pairs = materialize(
        across.join(larger, [*key, "star_a"]).join(smaller, [*key, "star_b"])
        .where((reachable >= needed) & ((F.col("size_a") > F.col("size_b")) | (F.col("node_a") < F.col("node_b"))))
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), needed.alias("needed"), "star_a", "star_b")
        .distinct(), "open-pairs")
    if pairs.isEmpty():
        return None
    links = verify(_suffix_filter(pairs, nodes).select("a", "b"), nodes)
    return None if links.isEmpty() else links.join(pairs, ["a", "b"]).select(F.col("star_a").alias("a"), F.col("star_b").alias("b"))


def _suffix_filter(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop pairs whose n-grams differ too much in number between any ranges of hashes."""
    both = (pairs.join(nodes.select(F.col("node").alias("a"), F.col("bins").alias("bins_a")), "a")
            .join(nodes.select(F.col("node").alias("b"), F.col("bins").alias("bins_b")), "b"))
    common = F.aggregate(F.zip_with("bins_a", "bins_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    return both.where(common >= F.col("needed"))


def _with_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each node how many of its n-grams fall into each range of hashes."""
    for batch in batches:
        bins = [np.bincount((np.frombuffer(x, np.uint64) >> np.uint64(59)).astype(np.uint8), minlength=SUFFIX_BINS).tolist()
                for x in batch.column("shared").to_pylist()]
        yield batch.append_column("bins", pa.array(bins, pa.list_(pa.int32())))


def group_nodes(nodes: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link."""
    prefixes = materialize(nodes.select("node", "size", "shared").mapInArrow(
        _prefixes, "gram long, node long, size long, position long, unique double"), "prefixes")
    stars = name_stars(link_stars(prefixes, nodes))
    release_shuffles(nodes.sparkSession)
    stars = stars.unionByName(stars.select(F.col("star").alias("node"), "star").distinct())
    links = pair_rest(prefixes, nodes, stars)
    if links is None:
        return stars.withColumnRenamed("star", "component")
    joined = materialize(connected_components(links), "joined-stars")
    # A lone node that a link joins to others is a star too.
    salted = add_salt(stars.unionByName(joined.select(F.col("id").alias("node"), F.col("id").alias("star"))).distinct(), "node")
    ends = totals_per_key(salted, ["star"]).join(joined.withColumnRenamed("id", "star"), "star", "left")
    return attach_totals(salted, ends, ["star"]).select("node", F.coalesce("component", "star").alias("component"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that each document reaches over links."""
    index = index_documents(docs)
    release_shuffles(docs.sparkSession)
    distinct = index.where("shared IS NOT NULL").select("digest", F.col("n_shingles").alias("size"), "shared").dropDuplicates(["digest"])
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()).mapInArrow(
        _with_bins, "digest binary, size long, shared binary, node long, bins array<int>"), "ngram-nodes")
    release_shuffles(docs.sparkSession)
    groups = group_nodes(nodes).join(nodes.select("digest", "node"), "node").select("digest", "component")
    salted = add_salt(index.where("n_shingles > 0"), "doc_id")
    copies = materialize(totals_per_key(salted, ["digest"], first=F.min("doc_id")).withColumnRenamed("_salts", "copies")
                         .join(groups, "digest", "left"), "copies")
    # The smallest id of each component, then of each set of copies, then each document's.
    members = add_salt(copies.where("component IS NOT NULL"), "digest")
    joined = attach_totals(members, totals_per_key(members, ["component"], least=F.min("first")), ["component"])
    least = joined.select("digest", "copies", "least").unionByName(
        copies.where("component IS NULL").select("digest", "copies", F.col("first").alias("least")))
    found = attach_totals(salted, least.withColumnRenamed("copies", "_salts"), ["digest"])
    return found.select("doc_id", "n_shingles", F.col("least").alias("component_id")).unionByName(
        index.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents without near copies, columns unchanged: of each group the smallest id stays.

    An id may be reused for different texts, so texts are grouped by a key of id and text.
    """
    key = F.xxhash64("doc_id", "text")
    named = docs.where("doc_id IS NOT NULL")
    keys = named.select(key.alias("key"), F.col("doc_id").alias("id")).distinct()
    groups = near_duplicate_groups(named.select(key.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("key"), F.col("component_id").alias("group")).distinct()
    salted = add_salt(materialize(groups.join(keys, "key"), "near-copies"), "key")
    first = totals_per_key(salted, ["group"], first=F.min("id"), n=F.count(F.lit(1))).where("n > 1")
    name = free_name(docs, "_gone")
    gone = attach_totals(salted, first, ["group"]).where("id != first").select(F.col("key").alias(name))
    return docs.join(gone, (key == F.col(name)) & F.col("doc_id").isNotNull(), "left_anti")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"))
