"""The prefix trie of conversations: which turns many conversations begin with.

Training and serving both reuse the state of a shared prefix, so the trie says what reuse saves.  Conversations
are sorted by their path, the digests of their turns in order, and each node of the trie is a run of them.

1. A bounded sample of paths gives splitters, which cut the order into ranges of similar size.
2. The skeleton, the trie of the splitters' own paths, is broadcast.  Only its nodes can have members in
   more than one range.
3. Each task walks one sorted range with a stack and finishes all other nodes.
4. A skeleton node's parts from all ranges are added up.  There are few such nodes, however many conversations
   there are.

The order ends with the id, so even a group of equal conversations is cut into several ranges.

Defined results: turns are ordered by number, those without one first; turns with equal numbers by role, then
by the first 64 characters of their text, then by its digest.  A null role or text is empty.  Repeated rows are
turns of their own.  An empty table gives no node.  Other columns are ignored.  A task holds a conversation's
digests, 21 bytes a turn, but never its texts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazelens.llm.common import materialize, table

RANGE_BYTES = 16 << 20
LEAST_RANGES = 8
SAMPLE_PER_RANGE = 20
# Splitters are cut to this many turns, which bounds the skeleton.
SKELETON_TURNS = 256
FAMILY = 5
HEAD_TURNS = 8
# A turn is this byte, 16 of its digest and 4 of its text's size; a path ends with a zero byte and the id.
TURN = b"\x01"
STEP = 21
ID_BYTES = 8
BLOCK_IDS = 50_000
EMPTY = hashlib.sha256().hexdigest()

NODES_SQL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_tokens long, ends_sha256 string")
PARTS_SQL = NODES_SQL + ", node long, parent long, ends string"
PARTS = pa.schema([(part.split()[0], pa.string() if part.endswith("string") else pa.int64())
                   for part in PARTS_SQL.split(", ")])


def turn_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): the digests of each conversation's turns in order, as hex text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps role and text apart.
    digest = F.concat(F.lit("01"), F.md5(F.concat_ws(":", F.length(role), F.concat(role, text))),
                      F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.struct(
            F.col("turn"), role.alias("role"), F.substring(text, 1, 64).alias("opening"), digest.alias("digest")).alias("t"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: t["digest"]).alias("turns"))


def share_openings(digests: DataFrame, family: int = FAMILY, head: int = HEAD_TURNS) -> DataFrame:
    """Let the conversations of each family begin with up to ``head`` turns of its first one.

    A family is ``family`` consecutive ids.  How many turns a conversation takes over depends on its id.
    """
    first = F.col("conv_id") - F.col("conv_id") % family
    n = (F.crc32(F.col("conv_id").cast("string")) % (head + 1)).cast("int")
    opening = F.max(F.when(F.col("conv_id") == first, F.slice("turns", 1, head))).over(Window.partitionBy("first"))
    return digests.withColumn("first", first).withColumn("opening", opening).select("conv_id", F.concat(
        F.slice(F.coalesce("opening", F.array().cast("array<string>")), F.lit(1), n),
        F.slice("turns", n + 1, F.greatest(F.size("turns"), F.lit(1)))).alias("turns"))


def path(turns: Column, conv_id: Column) -> Column:
    """A key that sorts conversations by their turns, then by id; shorter ones come before their continuations."""
    # The sign bit is turned, so that negative ids come first.
    number = F.lpad(F.hex(conv_id.bitwiseXOR(F.lit(-(1 << 63)))), 2 * ID_BYTES, "0")
    return F.unhex(F.concat(F.array_join(turns, ""), F.lit("00"), number))


def _conv_id(key: bytes) -> int:
    return int.from_bytes(key[-ID_BYTES:]) - (1 << 63)


def choose_splitters(paths: DataFrame) -> list[bytes]:
    """Keys that cut the order into ranges of similar size, from a bounded sample."""
    n, size = paths.agg(F.count(F.lit(1)), F.sum(F.octet_length("path"))).first()
    ranges = max(LEAST_RANGES, (size or 0) // RANGE_BYTES)
    wanted = ranges * SAMPLE_PER_RANGE
    key = F.substring("path", 1, STEP * SKELETON_TURNS + 1 + ID_BYTES)
    share = min(1.0, 2 * wanted / max(1, n))
    drawn = sorted(r[0] for r in paths.where(F.pmod(F.xxhash64("path"), F.lit(1 << 20)) <= int(share * (1 << 20)))
                   .select(key).limit(4 * wanted).collect())
    return sorted({bytes(drawn[k * len(drawn) // ranges]) for k in range(1, ranges)}) if drawn else []


def skeleton_nodes(splitters: list[bytes]) -> dict[bytes, int]:
    """Every prefix in whole turns of a splitter, numbered; the root is number 0."""
    nodes = {b"": 0}
    for key in splitters:
        depth = 0
        while key[depth:depth + 1] == TURN and len(key) >= depth + STEP:
            depth += STEP
            nodes.setdefault(key[:depth], len(nodes))
    return nodes


@dataclass
class Node:
    """What one task knows of a node while its conversations pass by."""

    conv_id: int
    number: int | None  # of a skeleton node
    text_bytes: int = 0
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: object = None  # the hash of the ids that end here; a list of them for a skeleton node
    children: list[tuple] = field(default_factory=list)  # finished, but for this node's id


class RangeWalk:
    """Builds the trie of sorted paths, holding only the nodes of the current one."""

    def __init__(self, skeleton: dict[bytes, int]):
        self.skeleton = skeleton
        self.stack: list[Node] = []
        self.turns = b""
        self.rows: list[tuple] = []

    def add(self, key: bytes) -> None:
        turns, conv_id = key[:-1 - ID_BYTES], _conv_id(key)
        if not self.stack:
            self.stack.append(Node(conv_id, 0))
        if turns != self.turns:
            shared = 0
            while turns[shared:shared + STEP] == self.turns[shared:shared + STEP] != b"":
                shared += STEP
            self.close(shared // STEP + 1)
            for end in range(shared + STEP, len(turns) + 1, STEP):
                above = self.stack[-1].number
                self.stack.append(Node(conv_id, None if above is None else self.skeleton.get(turns[:end]),
                                       int.from_bytes(turns[end - 4:end])))
            self.turns = turns
        top = self.stack[-1]
        top.n_convs += 1
        top.conv_id = min(top.conv_id, conv_id)
        if top.number is None:
            if top.ends is None:
                top.ends = hashlib.sha256(b"%d" % conv_id)
            else:
                top.ends.update(b",%d" % conv_id)
        else:
            top.ends = top.ends or []
            top.ends.append(conv_id)
            if len(top.ends) == BLOCK_IDS:
                self.send_ends(top, len(self.stack) - 1)

    def send_ends(self, node: Node, depth: int) -> None:
        self.rows.append((node.ends[0], depth, None, 0, 0, 0, 0, None, node.number, None, ",".join(map(str, node.ends))))
        node.ends = None

    def close(self, height: int) -> None:
        """Finish the nodes above ``height``, deepest first."""
        while len(self.stack) > height:
            node, depth = self.stack.pop(), len(self.stack)
            above = self.stack[-1] if self.stack else None
            self.rows += [(*child[:2], node.conv_id, *child[3:]) for child in node.children]
            if above:
                above.n_convs += node.n_convs
                above.conv_id = min(above.conv_id, node.conv_id)
            if node.number is not None:
                if node.ends:
                    self.send_ends(node, depth)
                self.rows.append((node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved,
                                  None, node.number, above.number if above else None, None))
                continue
            leaves = node.n_leaves or 1
            saved = node.saved + (node.n_convs - 1) * node.text_bytes
            above.n_children += 1
            above.n_leaves += leaves
            above.saved += saved
            row = (node.conv_id, depth, None, node.n_convs, node.n_children, leaves, saved,
                   node.ends.hexdigest() if node.ends else EMPTY, None, above.number, None)
            # The parent's id is known once all its members have passed, or once all ranges are added up.
            (above.children if above.number is None else self.rows).append(row)

    def take_rows(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [[]] * len(PARTS)
        return pa.record_batch([pa.array(column, f.type) for column, f in zip(columns, PARTS)], schema=PARTS)


def walk_ranges(paths: DataFrame, splitters: list[bytes], skeleton: dict[bytes, int]) -> DataFrame:
    """Finished nodes, and the skeleton nodes' parts, which have their number in ``node``."""
    context = paths.sparkSession.sparkContext
    shared = context.broadcast((splitters, skeleton))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = shared.value[0]
        for batch in batches:
            at = [bisect_right(cuts, key) for key in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(at, pa.int32())], ["path", "range"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RangeWalk(shared.value[1])
        for batch in batches:
            for key in batch.column(0).to_pylist():
                trie.add(key)
                if len(trie.rows) > 10_000:
                    yield trie.take_rows()
        trie.close(0)
        yield trie.take_rows()

    return (paths.select("path").mapInArrow(place, "path binary, range int")
            .repartitionById(len(splitters) + 1, "range").sortWithinPartitions("path")
            .select("path").mapInArrow(walk, PARTS_SQL))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids from blocks in order, holding one block at a time."""
    node, running = None, None
    for batch in batches:
        for number, ends in zip(*[c.to_pylist() for c in batch.columns]):
            if number != node:
                if running:
                    yield pa.record_batch([[node], [running.hexdigest()]], ["node", "ends_sha256"])
                node, running = number, hashlib.sha256(ends.encode())
            else:
                running.update(b"," + ends.encode())
    if running:
        yield pa.record_batch([[node], [running.hexdigest()]], ["node", "ends_sha256"])


def join_skeleton(parts: DataFrame, skeleton: dict[bytes, int]) -> list[tuple]:
    """(number, then the columns of a node) for every skeleton node that has members."""
    sums = (parts.where("node IS NOT NULL AND ends IS NULL").groupBy("node")
            .agg(F.min("conv_id"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens")))
    ends = (parts.where("ends IS NOT NULL").select("node", "conv_id", "ends")
            .repartition("node").sortWithinPartitions("node", "conv_id").select("node", "ends")
            .mapInArrow(_hash_ends, "node long, ends_sha256 string"))
    found = {r[0]: list(r[1:]) for r in sums.join(ends, "node", "left").collect()}  # as many as the skeleton has
    rows = []
    for turns, number in sorted(skeleton.items(), key=lambda item: -len(item[0])):
        if number not in found:
            continue
        conv_id, n, children, leaves, saved, digest = found[number]
        parent = None
        if turns:
            up = found[skeleton[turns[:-STEP]]]
            parent = up[0]
            leaves, saved = leaves or 1, saved + (n - 1) * int.from_bytes(turns[-4:])
            up[2], up[3], up[4] = up[2] + 1, up[3] + leaves, up[4] + saved
        rows.append((number, conv_id, len(turns) // STEP, parent, n, children, leaves or 1, saved, digest or EMPTY))
    return rows


def prefix_trie(rebuilt: DataFrame) -> DataFrame:
    """Every node of the trie of conversations (conv_id, turns).

    ``conv_id`` is a node's smallest member and ``parent_conv_id`` its parent's; ``saved_tokens`` are the bytes
    of text that members share with others, summed over the subtree; ``ends_sha256`` hashes the ids that end there.
    """
    spark = rebuilt.sparkSession
    paths = materialize(rebuilt.select(path(F.col("turns"), F.col("conv_id")).alias("path")), "conversation-paths")
    splitters = choose_splitters(paths)
    skeleton = skeleton_nodes(splitters)
    parts = materialize(walk_ranges(paths, splitters, skeleton), "trie-parts")
    top = spark.createDataFrame(join_skeleton(parts, skeleton), "node long, " + NODES_SQL)
    done = parts.where("node IS NULL").drop("node", "ends")
    names = [part.split()[0] for part in NODES_SQL.split(", ")]
    under = done.join(F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))), "parent", "left")
    return under.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*names).unionByName(top.select(*names))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations, those of a family sharing their opening turns."""
    return prefix_trie(share_openings(turn_digests(table(spark, tables_dir, "conversations"))))
