"""The prefix trie against one built from plain dictionaries; all conversations are made up."""

import hashlib
import random
import zlib

import pytest

from hazelens.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def rebuilt(rows):
    """{conv_id: its turns}, openings shared as the operator's defaults say."""
    own = {}
    for conv, turn, role, text, _ in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    out = {}
    for c, turns in own.items():
        n = zlib.crc32(b"%d" % c) % 9
        out[c] = own.get(c - c % 5, [])[:n] + turns[n:]
    return out


def brute_force(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("seed,ranges,block", [(1, 8, 50_000), (2, 25, 2), (3, 1, 3)])
def test_trie_equals_brute_force(spark, monkeypatch, seed, ranges, block):
    monkeypatch.setattr(trie, "LEAST_RANGES", ranges)
    monkeypatch.setattr(trie, "BLOCK_IDS", block)
    rng = random.Random(seed)
    rows = [(c, t if rng.random() < 0.97 else None, rng.choice(["user", "bot", None]) if t > 2 else "user",
             rng.choice(["hi", "é", None, ""]) if rng.random() < 0.9 else "x" * 99, "clash")
            for c in [*range(60), 63, 64, 99] for t in range(rng.choice([1, 2, 4, 12]))]
    rows += [(c, t, "user", f"same {t}", "clash") for c in range(100, 160) for t in range(10)]
    rows += rows[:5] + [(-7, 0, "user", "hi", "clash")]
    rng.shuffle(rows)
    got = trie.prefix_trie(trie.share_openings(trie.turn_digests(spark.createDataFrame(rows, SCHEMA))))
    assert sorted([tuple(r) for r in got.collect()], key=str) == brute_force(rebuilt(rows))


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(trie.share_openings(trie.turn_digests(empty))).count() == 0
