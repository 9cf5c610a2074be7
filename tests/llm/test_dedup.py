"""Exact, near and line deduplication against brute force."""

import hashlib
import random
import re
import uuid
from collections import Counter

from hazelens.llm import exact_dedup, line_windows, mixing, ngram_join
from hazelens.llm.components import connected_components

from .helpers import documents, words


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def groups_by_brute_force(texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(x):
        return x if parent[x] == x else root(parent[x])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in range(len(texts))}


def near_groups(spark, texts):
    return {r.doc_id: (r.n_shingles, r.component_id)
            for r in ngram_join.near_duplicate_groups(documents(spark, texts)).collect()}


def test_near_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one two", "ONE  two", "one two three four five", "a a a a a a a", "a a a a a"]
    base = list(range(60))
    texts += [words(*base)]
    for edits in (1, 1, 2, 2, 3, 4, 6, 9):  # near copies, some too far from the first one
        copy = base.copy()
        for _ in range(edits):
            copy[rng.randrange(60)] = rng.randrange(1000, 9999)
        texts.append(words(*copy))
    chain = [words(*range(100 + 4 * k, 160 + 4 * k)) for k in range(6)]  # each is near the next only
    shared = words(*range(500, 520))  # a passage that unlike texts quote
    texts += chain + [shared + " " + words(*range(600 + 50 * k, 640 + 50 * k)) for k in range(5)] + [words(*base)] * 3
    assert near_groups(spark, texts) == groups_by_brute_force(texts)


def test_near_groups_of_odd_tables(spark):
    assert near_groups(spark, []) == {}
    assert near_groups(spark, [None, None]) == {0: (0, 0), 1: (0, 1)}
    long = "x" * 100_000 + " " + words(*range(20_000))
    assert near_groups(spark, [long, long + " end", "y"]) == {0: (19_997, 0), 1: (19_998, 0), 2: (1, 2)}
    repeated = ngram_join.drop_near_copies(documents(spark, [(4, "a b"), (4, "a b"), (7, "a  B"), (None, "c")]))
    assert sorted((r.doc_id or -1, r._salt) for r in repeated.collect()) == [(-1, "x"), (4, "x"), (4, "x")]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (1, 0)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(21)}, **{k: 100 for k in range(100, 140)}}


def by_brute_force(known, batch, rows):
    """What the index should answer to (id, text) rows; ``known`` maps each text to its batch and kept id."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for text, ids in groups.items():
        known.setdefault(text, (batch, max(ids)))
    return sorted((i, known[text][1], len(ids), known[text] == (batch, i), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


def test_index_equals_brute_force_and_repeats_batches(spark, tmp_path):
    rng = random.Random(8)
    index = exact_dedup.open_index(spark, f"index_{uuid.uuid4().hex}", str(tmp_path / "index"), 4)
    known, batches = {}, []
    for n in range(3):
        rows = [(100 * n + k, rng.choice(["a", "A", "é", "", None, f"own {n} {k}", f"text {k % 9}"])) for k in range(40)]
        batches.append((f"day {n}", rows))
    for name, rows in [*batches, batches[1], batches[2]]:  # each batch once, then two of them again
        got = exact_dedup.ingest_batch(documents(spark, rows), index, name, 4)
        assert sorted(map(tuple, got.collect())) == by_brute_force(known, name, rows)
    assert spark.table(index).count() == len(known)
    again = exact_dedup.open_index(spark, f"index_{uuid.uuid4().hex}", str(tmp_path / "index"), 4)
    assert spark.table(again).count() == len(known)


def test_a_batch_stopped_halfway_is_completed(spark, tmp_path):
    index = exact_dedup.open_index(spark, f"index_{uuid.uuid4().hex}", str(tmp_path / "index"), 4)
    exact_dedup.ingest_batch(documents(spark, [(1, "a"), (2, "b")]), index, "first", 4)
    # Only part of the second batch reached the index before the stop.
    exact_dedup.ingest_batch(documents(spark, [(5, "c"), (7, "c")]), index, "second", 4)
    rows = [(5, "c"), (7, "c"), (8, "b"), (9, "d")]
    kept = exact_dedup.ingest_batch(documents(spark, rows), index, "second", 4).where("kept")
    assert sorted(r.doc_id for r in kept.collect()) == [7, 9]


def test_deduplication_leaves_no_table_behind(spark):
    before = spark.catalog.listTables()
    assert exact_dedup.deduplicate(documents(spark, ["a", "a"])).where("kept").count() == 1
    assert spark.catalog.listTables() == before


def test_exact_copies_of_odd_rows(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (5, "a"), (None, "a"), (None, "z"), (7, None)])
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == {
        (5, "a"): 1, (None, "a"): 1, (None, "z"): 1, (7, None): 1}
    assert exact_dedup.drop_copies(documents(spark, [])).count() == 0


def test_other_texts_under_a_reused_id_stay(spark):
    exact = exact_dedup.drop_copies(documents(spark, [(1, "a"), (5, "a"), (1, "b")]))
    assert sorted((r.doc_id, r.text) for r in exact.collect()) == [(1, "b"), (5, "a")]
    long, other = words(*range(60)), words(*range(100, 160))
    near = ngram_join.drop_near_copies(documents(spark, [(1, long), (5, long + " end"), (5, other), (7, other + " end")]))
    assert sorted((r.doc_id, r.text) for r in near.collect()) == [(1, long), (5, other)]


def test_repeated_windows_are_removed_but_for_the_first(spark):
    passage = "First part. Second part! Third part?"
    texts = [f"Intro one. {passage} Own end.", f"Other. {passage}\nTail.", "a\nb\nc\na\nb\nc\nd", None, "",
             "First part. Second part! Alone.", "x. y. z. x"]
    got = {r.doc_id: (r.text, r.removed_lines)
           for r in line_windows.remove_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("Other. Tail.", 3), 2: ("a\nb\nc\nd", 3), 3: (None, 0), 4: ("", 0),
                   5: (texts[5], 0), 6: (texts[6], 0)}


def test_passages_within_long_sentences_are_removed(spark):
    passage = ("along the river that turned north behind the mill, where the miller and his three sons had lived since "
               "the flood, people used to gather in the evening to hear what the boatmen had brought from the coast, "
               "which was mostly salt and gossip, though once a year they carried letters for the whole valley")
    texts = [f"It is said that {passage} and for the towns beyond.", f"My aunt wrote how {passage} or so she thought."]
    first, second = line_windows.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert len(passage.split()) > 50 and (first.text, first.removed_lines) == (texts[0], 0)
    assert second.text.startswith("My aunt wrote how ") and second.text.endswith(" or so she thought.")
    assert len(second.text.split()) < len(texts[1].split()) - 30


def test_windows_of_repeated_rows_and_empty_tables(spark):
    text = "a\nb\nc\nd"
    rows = line_windows.remove_repeated_lines(documents(spark, [(1, text), (1, text), (2, text), (None, text)])).collect()
    assert sorted((r.doc_id or -1, r.text) for r in rows) == [(-1, text), (1, text), (1, text), (2, "")]
    assert line_windows.remove_repeated_lines(documents(spark, [])).count() == 0


def split_plainly(text):
    """The rule for lines, character by character."""
    lines, begin = [], 0
    for end in range(1, len(text)):
        before, after = text[:end], text[end:]
        quiet = lambda mark, stops: before.endswith(mark) and len(before) >= 20 + len(mark) and not set(
            before[-20 - len(mark):-len(mark)]) & set(stops)
        ends = (before[-1] == "\n" or before[-1] == " " and before[-2:-1] in (".", "!", "?")
                or quiet(", ", ",.!?\n") or quiet("d ", "d,.!?\n"))
        if ends and re.match(r"[^\w\n,.!?]*\w", after):
            lines.append(text[begin:end])
            begin = end
    return [*lines, text[begin:]]


def without_repeats(texts):
    seen, out = set(), []
    for text in texts:
        lines = split_plainly(text)
        keys = [x.rstrip(" \t\r\n") for x in lines]
        covered = set()
        for k in range(len(lines) - 2):
            window = tuple(keys[k:k + 3])
            covered |= {k, k + 1, k + 2} if window in seen else set()
            seen.add(window)
        out.append("".join(x for k, x in enumerate(lines) if k not in covered))
    return out


def test_lines_equal_brute_force(spark):
    rng = random.Random(9)
    parts = ["a", "b", "c. ", "d ", "e! ", "\n", "\n\n", "}\n", "  }\n", "- ", "word, ", "more words without a mark, "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    got = line_windows.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == without_repeats(texts)


def test_programs_keep_their_braces_and_blank_lines(spark):
    # Two programs made up for the test; they share only their layout.
    first = "int f() {\n  if (a) {\n    while (b) {\n      c();\n    }\n  }\n}\n\n\n\nint x;\n"
    second = "void g() {\n  for (;;) {\n    if (q) {\n      r();\n    }\n  }\n}\n\n\n\nlong y;\n"
    got = line_windows.remove_repeated_lines(documents(spark, [first, second, first + "\uffff"])).orderBy("doc_id")
    assert [r.text for r in got.collect()] == [first, second, first + "\uffff"]


def test_columns_with_the_names_that_are_used_inside(spark):
    docs = documents(spark, ["a b", "a b", "c"]).selectExpr(
        "*", "7 AS lines", "8 AS _lines", "9 AS _covered", "1 AS _gone", "2 AS _gone_id", "3 AS _row", "4 AS _copies", "5 AS col")
    lines = line_windows.remove_repeated_lines(docs)
    assert {(r.lines, r._lines, r._covered) for r in lines.collect()} == {(1, 8, 9)}
    for operator in (exact_dedup.drop_copies, ngram_join.drop_near_copies, mixing.apply_mix):
        left = operator(docs)
        assert left.columns == docs.columns
        assert {(r._gone, r._gone_id, r._row, r._copies, r.col) for r in left.collect()} == {(1, 2, 3, 4, 5)}
