"""Mixing, packing, quality, token counts, secrets, archives and search on small made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazelens.llm import mixing, packing, quality, search, secret_scan, token_counts, warc

from .helpers import documents, words


def test_targets_reshare_what_capped_sources_leave(spark):
    texts = [words(*range(n)) for n in (10, 100, 400)] + [None, "  "]
    docs = documents(spark, texts, ["a", "b", "c", "d", None])
    got = {r.source: round(r.target, 6) for r in mixing.mix(docs).collect()}
    # 765 words: a takes 20, its cap; b (weight 1) and c (weight 2) share the other 745, and b has its cap.
    assert got == {"a": 20.0, "b": 200.0, "c": 545.0, "d": 0.0, None: 0.0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(5)
    texts = [words(*range(rng.randint(1, 40))) for _ in range(900)]
    docs = documents(spark, texts, [rng.choice("aaabc") for _ in texts])
    mixed = mixing.mix(docs).withColumn("taken", F.col("size") * F.col("copies"))
    for r in mixed.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) < 0.03 * r.target
    assert mixed.where("copies > 2").count() == 0
    assert mixing.apply_mix(docs).count() == mixed.agg(F.sum("copies")).first()[0]
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs).withColumn("taken", F.col("size") * F.col("copies")).collect())
    assert mixing.apply_mix(documents(spark, [])).count() == 0


def test_mix_decides_for_each_row_without_an_id(spark):
    docs = documents(spark, [(None, f"{words(*range(9))} end{k}") for k in range(40)])
    copies = [r.copies for r in mixing.mix(docs).collect()]
    assert len(copies) == 40 and set(copies) == {1, 2} and abs(sum(copies) - 60) <= 1
    mixed = [r.text for r in mixing.apply_mix(docs).collect()]
    assert len(mixed) == sum(copies) and len(set(mixed)) == 40


def test_packing_gives_every_id_once(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    texts = [None, "", "J̌ x́ café.", "It's DON'T... 12,5 <|endoftext|>. <|ENDOFTEXT|>", "z" * 3000,
             "A short one. " * 900, " ".join(map(str, range(5000)))]
    rows = packing.pack(documents(spark, texts).coalesce(1), length=256).collect()
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    windows = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    padding = sum(0 if n.bit_count() == 1 else 256 - n for n in windows.values())
    assert max(windows.values()) <= 256 and padding < 0.03 * sum(windows.values())
    assert packing.pack(documents(spark, [])).count() == 0


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(200):
        at = [0, *sorted(rng.sample(range(1, 40), 12)), 40]
        penalty = [0, *[rng.choice([0, 2, 5]) for _ in range(12)], 0]
        length = max(12, max(b - a for a, b in zip(at, at[1:])))
        best = {0: 0}
        for j in range(1, 14):
            best[j] = min(best[i] + length - at[j] + at[i] for i in range(j) if at[j] - at[i] <= length) + penalty[j]
        cuts = [0, *packing.choose_cuts(at, penalty, length, 40)]
        cost = sum(length - b + a + penalty[at.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert cost == best[13] and max(b - a for a, b in zip(cuts, cuts[1:])) <= length


def test_quality_separates_held_out_junk(spark):
    rng = random.Random(7)
    good = lambda: " ".join(rng.choice(["the", "river", "runs", "over", "old", "stones."]) for _ in range(rng.randint(5, 80)))
    texts = [good() if k % 2 else "$$$ ".join(good().upper().split()) for k in range(400)] + [None, "", "x" * 50_000]
    labels = spark.createDataFrame([(k, k % 2, None) for k in range(400)] + [(500, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    docs = documents(spark, texts)
    scored = quality.score(docs, quality.fit(docs, labels)).collect()
    assert len(scored) == len(texts) and all(0 <= r.score <= 1 for r in scored)
    assert all(r.predicted == r.doc_id % 2 for r in scored if r.held_out and r.doc_id < 400)
    assert {r.doc_id % 2 for r in quality.drop_rejected(docs, labels).where("doc_id < 400").collect()} == {1}
    plain = quality.score(docs, quality.fit(docs, labels.limit(0))).select("score").distinct().collect()
    assert [r.score for r in plain] == [0.5]


def test_token_counts_follow_edits(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS), "rb") as f:
        encode = token_counts.encoding(f.read()).encode_ordinary
    rng = random.Random(1)
    parts = ["the", "don't", "  ", "\n\n", "123", "é", "***", " \t", "I'll", " ", ". "]
    for _ in range(300):
        text = " ".join(rng.choice(parts) for _ in range(rng.choice([0, 3, 900])))
        counted = token_counts.CountedText(text, lambda p: len(encode(p)))
        for _ in range(4):
            a = rng.randint(0, len(text) + 2)
            b, new = a + rng.choice([0, 1, 60, 2000]), "".join(rng.choices(parts, k=rng.choice([0, 1, 700])))
            counted.edit(a, b, new)
            text = text[:a] + new + text[b:]
            assert counted.tokens == len(encode(text)) and counted.characters == len(text)


def test_stored_trees_take_edits_in_batches(spark):
    """Each batch encodes only the leaves it touches, and counts stay those of the edited texts."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS), "rb") as f:
        encode = token_counts.encoding(f.read()).encode_ordinary
    rng = random.Random(6)
    texts = {1: "one two three", 2: None, 3: "", 4: " ".join(rng.choice(["alpha", "b", "\n\n", "77"]) for _ in range(40_000))}
    trees = token_counts.build_trees(spark.createDataFrame(
        [(k, t, "kept", "replaced") for k, t in texts.items()], "doc_id long, text string, note string, tokens string"))
    batches = [{1: [(0, 3, "four"), None], 3: [(5, 9, None)], 4: [(70_000, 70_009, "changed")]},
               {1: [(0, 0, "zero ")], 2: [(0, 0, "new text")], 4: [(70_003, 70_003, "again"), (5, 6, "")]}, {}]
    for batch in batches:
        edits = spark.createDataFrame([(k, batch.get(k)) for k in texts],
                                      "doc_id long, edits array<struct<start: int, end: int, text: string>>")
        edited = token_counts.edit_trees(trees.drop("edits").join(edits, "doc_id")).cache()
        for k, changes in batch.items():
            for start, end, new in filter(None, changes):
                text = texts[k] or ""
                texts[k] = text[:start] + (new or "") + text[end:]
        for r in edited.collect():
            assert ("".join(r.leaves), r.note) == (texts[r.doc_id] or "", "kept")
            assert (r.tokens_after, r.characters) == (len(encode(texts[r.doc_id] or "")), len(texts[r.doc_id] or ""))
            assert r.encoded_again <= 2000 and (r.doc_id in batch or r.encoded_again == 0)
        trees = edited.select("doc_id", "note", "leaves", "tokens")


def test_secrets_are_told_apart_by_their_owners(spark):
    # Credentials made up for the test.
    shared, own = "Zq3" + "aB9" * 8, "Xk7" + "cD2" * 8
    texts = [f"é password: hunter22 and {shared}", f"see {shared}", f"mine {own} {own}", None, "",
             "secret=token:abcdefghij", "AKIA123 AKIA" + "B" * 12, "f" * 32 + "g" + "0" * 31]
    rows = {r.doc_id: [(s.kind, s.start, s.end, s.owners) for s in r.spans]
            for r in secret_scan.scan(documents(spark, texts, list("abcdefgh"))).collect()}
    assert rows == {0: [("assign", 2, 20, 1)], 1: [], 2: [("mixed", 5, 32, 1), ("mixed", 33, 60, 1)], 3: [], 4: [],
                    5: [], 6: [("access", 8, 24, 1)], 7: [("hex", 0, 32, 1)]}
    assert secret_scan.scan(documents(spark, [])).count() == 0


def test_archives_return_every_page(spark, tmp_path):
    pages = [(1, "http://a/\r\nx: y", "<p>é</p>"), (2, None, None), (3, "b", ""), (4, "c", "<p>é</p>"),
             (None, "d", "\r\n\r\nWARC/1.1\r\n"), (5, "e", "x" * 200_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)
    archives = warc.normalize_archives(warc.write_archives(warc.link_revisits(frame), str(tmp_path / "warc")))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, bytes(r.payload).decode())
           for r in warc.read_archives(archives).collect()}
    assert got == {1: ("revisit", 4, 9, ""), 2: ("revisit", 3, 0, ""), 3: ("response", None, 0, ""),
                   4: ("response", None, 9, "<p>é</p>"), None: ("response", None, 14, pages[4][2]),
                   5: ("response", None, 200_000, "x" * 200_000)}
    empty = warc.link_revisits(frame.limit(0))
    assert warc.read_archives(warc.normalize_archives(warc.write_archives(empty, str(tmp_path / "none")))).count() == 0


def test_other_payloads_under_a_reused_id_are_no_revisits(spark):
    pages = spark.createDataFrame([(1, "a", "old"), (1, "a", "new"), (2, "b", "old")],
                                  "page_id long, url string, html string")
    got = {(r.page_id, r.html): r.refers_to for r in warc.link_revisits(pages).collect()}
    assert got == {(1, "old"): 2, (1, "new"): None, (2, "old"): None}


@pytest.mark.parametrize("shard_docs", [7, 8192])
def test_search_equals_brute_force(spark, monkeypatch, shard_docs):
    import math
    import re
    from collections import Counter
    monkeypatch.setattr(search, "SHARD_DOCS", shard_docs)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["a", "B", "c,", "dd", "e-f", f"r{rng.randint(0, 60)}"]) for _ in range(rng.randint(0, 30)))
             for _ in range(60)] + [None, "...", "a a a"]
    bags = [Counter(re.findall(r"[0-9a-z]+", (t or "").lower())) for t in texts]
    found, mean = Counter(w for b in bags for w in b), sum(map(lambda b: sum(b.values()), bags)) / len(bags)

    def score(q, d):
        length = sum(d.values())
        return sum(n * math.log1p((len(bags) - found[w] + 0.5) / (found[w] + 0.5)) * d[w] * 2.2
                   / (d[w] + 1.2 * (0.25 + 0.75 * length / mean)) for w, n in q.items() if w in d)
    docs = documents(spark, texts)
    got = {}
    for r in search.top_matches(docs, docs.where("doc_id % 3 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(round(r.score, 4))
    for q in range(0, len(texts), 3):
        expected = sorted((round(score(bags[q], d), 4) for d in bags if score(bags[q], d) > 0), reverse=True)[:5]
        assert got.get(q, []) == pytest.approx(expected, abs=2e-4)
    assert search.top_matches(docs.limit(0), docs.limit(0)).count() == 0


def test_search_skips_postings_of_blocks_that_cannot_win(monkeypatch):
    monkeypatch.setattr(search, "DENSE_TERMS", 40)
    rng = np.random.default_rng(2)
    # 4096 documents of ten words; documents near each other share a topic of rare words.
    words_of = [np.append(rng.integers(0, 50, 2), 1000 + (k // 64) * 40 + rng.integers(0, 40, 8)) for k in range(4096)]
    term, doc = np.concatenate(words_of), np.repeat(np.arange(4096), 10)
    pairs, counts = np.unique(np.stack([term, doc], axis=1), axis=0, return_counts=True)
    terms, begins = np.unique(pairs[:, 0], return_index=True)
    parts = {"ids": np.arange(4096), "length": np.full(4096, 10), "terms": terms.astype(np.uint64),
             "begins": np.append(begins, len(pairs)), "docs": pairs[:, 1].astype(np.int32), "counts": counts}
    shard = search.Shard(parts, 10.0)
    asked = np.array([5, 900, 2000, 4000])
    query = np.repeat(np.arange(4), 10)
    best = np.zeros((4, 3))
    hits = shard.search(query, term[np.isin(doc, asked)].astype(np.uint64), np.ones(40), best)
    plain = np.zeros((4, 4096))
    for q, d in enumerate(asked):
        for t in term[doc == d]:
            at = slice(*np.searchsorted(pairs[:, 0], [t, t + 1]))
            plain[q, pairs[at, 1]] += shard.gain[at]
    assert shard.skipped > 100 and shard.read > 0 and hits
    assert np.allclose(np.sort(best), np.sort(plain)[:, -3:], rtol=0, atol=1e-9)


@pytest.mark.parametrize("many", [0, 20_000])
def test_search_scores_few_documents_in_full_precision(monkeypatch, many):
    monkeypatch.setattr(search, "MANY", many)
    counts = np.random.default_rng(3).integers(0, 5, (300, 2000))
    term, doc = np.nonzero(counts)
    parts = {"ids": np.arange(2000), "length": counts.sum(axis=0), "terms": np.arange(300, dtype=np.uint64),
             "begins": np.searchsorted(term, np.arange(301)), "docs": doc.astype(np.int32), "counts": counts[term, doc]}
    shard, best = search.Shard(parts, 600.0), np.zeros((1, 5))
    _, found, score = shard.search(np.zeros(300, int), parts["terms"], np.linspace(1, 2, 300), best)
    plain = np.bincount(doc, np.linspace(1, 2, 300)[term] * shard.gain)
    assert np.allclose(np.sort(best[0]), np.sort(plain)[-5:], rtol=0, atol=1e-9)
    assert np.allclose(score, plain[found], rtol=0, atol=1e-9) and set(np.argsort(-plain)[:5]) <= set(found)
    assert shard.scored < 200
