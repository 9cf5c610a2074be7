"""Compression rules against plain counting; all texts are made up."""

import base64
import random
from collections import Counter

import pyarrow as pa

from hazelens.llm import compression

from .helpers import documents


def counts(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of one text."""
    space = " \t\n\r\v\f"
    lines, words = text.split("\n"), text
    for c in space:
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    worded = [x for x in lines if x.strip(space)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(worded) - len(set(worded)),
            len(repeated))


def prose(rng, n):
    """Sentences of invented words, as varied as natural text."""
    parts = "ba co di fu ge hy jo ka lu mi no pe qui ro sa te vu wa xe zi".split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_counts_equal_plain_ones(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a b c a b c", "x y z |", "Ab ab Ab ab Ab"]
    texts += ["".join(rng.choice(["a", "b", "é", "\n", "\n\n", " ", "\t", "#", "<"]) for _ in range(rng.randint(1, 300)))
              for _ in range(300)]
    rows = {r.doc_id: r for r in compression.judge(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        want = counts(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_prose_stays_and_odd_text_goes(spark):
    rng = random.Random(5)
    noise = lambda n: " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(n))
    few = [prose(rng, 1) for _ in range(6)]
    texts = {
        "short": prose(rng, 80), "long": prose(rng, 3000), "longest": prose(rng, 60_000),
        "encoded": noise(60), "long encoded": noise(2000),
        # Few words in ever new order have no repeated windows to speak of, but little content.
        "few words": " ".join(rng.choice(few) for _ in range(60)) + " " + prose(rng, 70),
        "half encoded": prose(rng, 3000) + noise(600), "one picture": prose(rng, 9000) + noise(90)}
    kept = {name for name, r in zip(texts, sorted(compression.judge(documents(spark, list(texts.values()))).collect())) if r.kept}
    assert kept == {"short", "long", "longest", "one picture"}


def test_scripts_of_several_bytes_a_letter_are_not_repetition():
    rng = random.Random(6)
    thai = " ".join("".join(chr(rng.randint(0xE01, 0xE2E)) for _ in range(rng.randint(2, 9))) for _ in range(900))
    row = next(compression._judge([pa.record_batch([[1], pa.array([thai.encode()], pa.binary())], ["doc_id", "text"])]))
    assert row.column("kept").to_pylist() == [True]


def test_empty_table(spark):
    assert compression.judge(documents(spark, [])).count() == 0
