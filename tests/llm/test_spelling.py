"""Spelling variants against a comparison of every pair, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tokodata.llm import spelling
from tokodata.sources.publish import RunWriter


@pytest.fixture
def writer(spark):
    return RunWriter(spark, "spelling-tests")


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, shortest, fewest, times):
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= fewest}
    near = {w: [x for x in words if one_apart(w, x)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def test_variants_match_all_pairs(spark, writer):
    rnd = random.Random(11)
    counts = Counter()
    for _ in range(500):
        word = "".join(rnd.choices("abé😀", k=rnd.randint(1, 7)))
        counts[word] += rnd.choice([1, 2, 5, 5, 26, 130, 700])
    counts["aaaaaaa"], counts["aaaaaa"], counts["z" * 3000], counts["z" * 3001] = 5, 30, 9, 9
    # Every count comes in two rows; a row without a word does not count.
    rows = [(w, n - n // 2, 0) for w, n in counts.items()] + [(w, n // 2, 1) for w, n in counts.items()] + [(None, 50, 2)]
    table = spark.createDataFrame(rows, "word string, n long, near int")
    got = sorted(tuple(r) for r in spelling.variants(table, writer, shortest=3).collect())
    want = expected(counts, 3, 5, 5)
    assert got == want and any(form and root != form for _, form, root, *_ in want)


def test_long_chains_of_forms(spark, writer):
    table = spark.createDataFrame([("b" * i + "a" * (12 - i), 3**i) for i in range(13)], "word string, n long")
    got = spelling.variants(table, writer, fewest=1, times=3).collect()
    assert {r.root for r in got} == {"b" * 12} and len(got) == 13


def test_words_are_counted_without_case(spark):
    texts = ["Aé a1bé É\nÀÉ aé", None, "", "x" * 200_000, "aé " * 5000]
    docs = spark.createDataFrame([(t, 1, "n") for t in texts], "text string, n int, word string")
    want = Counter()
    for t in texts:
        want.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == want


def test_no_words(spark, writer):
    docs = spark.createDataFrame([], "text string")
    assert spelling.variants(spelling.count_words(docs), writer).count() == 0
