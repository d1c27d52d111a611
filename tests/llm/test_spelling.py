"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from earnedflow.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(runs):
    n = {w: k for w, k in Counter(runs).items() if w is not None and len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(rows)


def made_up_runs():
    """Made-up words: frequent ones, rarer ones an edit or two away, and unrelated ones."""
    draw = random.Random(2)
    runs = []
    for _ in range(60):
        word = "".join(draw.choice(["ti", "on", "the", "é", "ing", "re", "a", "ß"]) for _ in range(draw.randrange(4, 9)))
        times = draw.choice([3, 40, 400, 4000])
        runs += [word] * times
        while times > 15:
            i = draw.randrange(len(word))
            word, times = draw.choice([word[:i] + word[i + 1:], word[:i] + "x" + word[i:], word[:i] + "ç" + word[i + 1:]]), times // 12
            runs += [word] * times
    return runs + [None, "", "once-only", "z" * 300, "z" * 301, "z" * 300, "z" * 301, "aaaaaaa", "aaaaaaa"] + ["aaaaaab"] * 20 + ["aaaaaac"] * 20


@pytest.mark.parametrize("cell_words", [30, 50_000])
def test_matches_comparison_of_all_words(spark, cell_words):
    runs = made_up_runs()
    df = spark.createDataFrame([(w, 1, "x") for w in runs], "word string, n int, near string")
    assert sorted(map(tuple, spelling_variants(df, cell_words).collect()), key=repr) == sorted(expected(runs), key=repr)


def test_letter_runs(spark):
    docs = [(1, "Straße ABCDEFG-Éclairs×x don't Internationalé"), (2, None), (3, ""), (3, "short words only")]
    df = spark.createDataFrame([(i, t, "w") for i, t in docs], "doc_id long, text string, word string")
    got = sorted((r.doc_id, r.word) for r in letter_runs(df).collect())
    assert got == [(1, "abcdefg"), (1, "internationalé"), (1, "Éclairs×x")]


def test_empty_table(spark):
    assert spelling_variants(spark.range(0).select(F.lit("w").alias("word"))).count() == 0
