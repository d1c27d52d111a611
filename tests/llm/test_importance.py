"""Importance resampling against a plain recomputation from the texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from earnedflow.llm.importance import ranked, resampled, scored

SCHEMA = "doc_id long, text string, weight string, n_words int, score string"


def features(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(w), [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def expected(docs, items, share=0.05):
    everything = Counter(b for _, t in docs for b in features(t)[1])
    target = Counter(b for t in items for b in features(t)[1])
    s, t = everything.total(), target.total()
    rows = []
    for i, text in docs:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * (s + 10000) / ((everything[b] + 1) * (t + 10000)))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((-r[4], r[0] is None, r[0] or 0) for r in rows if r[1] >= 20)
    rank = {key: n for n, key in enumerate(order[:math.floor(len(order) * share + 1e-9)], 1)}
    return [(*r, rank.get((-r[4], r[0] is None, r[0] or 0)) if r[1] >= 20 else None) for r in rows]


def table(spark, docs):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in docs], SCHEMA)


def made_up_documents():
    draw = random.Random(3)
    word = lambda: draw.choice(["Solar", "solar", "wind", "Çédille", "x1", "the", "of", "a-b", "POWER"])
    docs = [(i * 7, " ".join(word() for _ in range(draw.choice([0, 1, 2, 19, 20, 21, 60])))) for i in range(200)]
    docs += [(None, "solar " * 30), (5, None), (6, ""), (8, " .,;\n"), (9, "wind\x00of\tday " * 9), (10, "solar power " * 50_000)]
    return docs, ["solar power of the day", "Solar wind", None, ""]


def test_matches_plain_recomputation(spark):
    docs, items = made_up_documents()
    target = spark.createDataFrame([(t,) for t in items], "text string")
    for share in (0.05, 0.29):
        got = ranked(scored(table(spark, docs), target), share).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected(docs, items, share), key=repr)


def test_resampled_rows_are_the_ranked_ones(spark):
    docs, items = made_up_documents()
    target = spark.createDataFrame([(t,) for t in items], "text string")
    got = resampled(table(spark, docs), target, 0.2)
    assert got.columns == ["doc_id", "text", "weight", "n_words", "score"]
    assert sorted(r.doc_id or -1 for r in got.collect()) == sorted(r[0] or -1 for r in expected(docs, items, 0.2) if r[5])


def test_repeated_rows_and_empty_tables(spark):
    docs = [(1, "one two three " * 9)] * 40
    target = spark.createDataFrame([("one two",)], "text string")
    ranks = [r.rank for r in ranked(scored(table(spark, docs), target)).collect()]
    assert sorted(r for r in ranks if r) == [1, 2]
    assert ranked(scored(table(spark, docs).limit(0), target.limit(0))).count() == 0
    assert resampled(table(spark, docs).limit(0), target).count() == 0
