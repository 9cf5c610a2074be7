"""Spelling variants against a comparison of all pairs; the words are made up."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from hazelens.llm import spelling

from .helpers import documents


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts):
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 31 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] if vs and counts[vs[0]] >= 10 * counts[w] else None for w, vs in near.items()}
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_brute_force(spark, monkeypatch, seed):
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abÉé") for _ in range(rng.randint(6, 15))) for _ in range(80)]
    words = []
    for k, stem in enumerate(stems):
        words += [stem] * rng.choice([1, 2, 30, 400])
        for _ in range(rng.randint(0, 12)):
            i = rng.randrange(len(stem))
            words += [stem[:i] + rng.choice(["", "a", "bb", stem[i] * 2]) + stem[i + 1:]] * rng.choice([1, 2, 3, 30])
    words += ["aaaaaaa"] * 3 + ["aaaaaaaa"] * 40 + ["Aaaaaaaaa"] * 500 + ["×" * 8] * 2
    rng.shuffle(words)
    texts = [None, "", "--"] + [rng.choice(" \n-1").join(words[k::50]) for k in range(50)]
    docs = documents(spark, texts)
    assert sorted(map(tuple, spelling.group_variants(docs).collect())) == brute_force(texts)


def test_pairs_within_parts(monkeypatch):
    rng = random.Random(4)
    rows = sorted({(rng.randrange(3), "".join(rng.choice("abc") for _ in range(rng.randint(0, 5)))) for _ in range(300)})
    letters = np.array([list(w.encode().ljust(6, b"\0")) for _, w in rows], np.uint8)
    got = spelling.one_edit_pairs(np.array([p for p, _ in rows]), letters)
    want = [(i, j) for i, (p, a) in enumerate(rows) for j, (q, b) in enumerate(rows) if i < j and p == q and one_edit(a, b)]
    assert sorted(zip(*got.tolist())) == want


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = ("Wordly École " * 40 + "x" * 50).encode()
    whole = sum(spelling._read_words(text), Counter())
    monkeypatch.setattr(spelling, "PIECE", 9)
    assert sum(spelling._read_words(text), Counter()) == whole


def test_no_words(spark):
    assert spelling.group_variants(documents(spark, [None, "short words"])).count() == 0
    assert spelling.group_variants(documents(spark, [])).count() == 0
