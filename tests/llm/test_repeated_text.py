"""Removal of repeated passages against a plain table of all 50-byte strings."""

from __future__ import annotations

import hashlib
import random


from earnedflow.llm.repeated_text import without_repeats


def expected(rows):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    order = lambda i: float("inf") if i is None else i
    for i, t in texts:
        for a in range(len(t) - 49):
            first[t[a:a + 50]] = min(first.get(t[a:a + 50], float("inf")), order(i))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for a in range(len(t) - 49):
            if first[t[a:a + 50]] < order(i):
                gone[a:a + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((str(i), len(t), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(out)


def test_matches_plain_table(spark):
    draw = random.Random(4)
    text = lambda n: "".join(draw.choice("ab é\n") for _ in range(n))
    passages = [text(n) for n in (48, 49, 50, 51, 60, 75, 120, 400)]
    rows = [(None, passages[5]), (1, None), (2, ""), (3, "x" * 200), (4, "x" * 120), (5, "\0" * 80), (6, "\0" * 60), (7, passages[7])]
    for i in range(10, 90):
        rows.append((i * (-1) ** i, "".join(text(draw.randrange(40)) + draw.choice(passages)[draw.randrange(3):] for _ in range(4))))
    rows += [(500, rows[20][1]), (500, rows[20][1]), (501, text(3000))]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, block int, data string")
    got = sorted((str(r.doc_id), *r[1:5]) for r in without_repeats(docs.repartition(5)).collect())
    assert got == expected(rows)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
