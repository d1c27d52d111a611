"""Toxicity on held-out made-up documents, and odd rows."""

from __future__ import annotations

import random

from earnedflow.llm.toxicity import toxicity


def test_held_out_accuracy(spark):
    draw = random.Random(1)
    words = ["".join(draw.choice("aeiounrstl") for _ in range(draw.randrange(2, 8))) for _ in range(400)]
    docs, labels, truth = [], [], {}
    for i in range(1500):
        text = [draw.choice(words) for _ in range(60)]
        truth[i] = int(i % 8 == 0)
        if truth[i]:
            text[5:5] = draw.sample(["grobnik", "grobling", "zuxish", "zuxes"], 2)  # made up, stands for abuse
        docs.append((i, " ".join(text), 0.5, 1))
        if i % 2 == 0:
            labels.append((i, truth[i]))
    docs += [(5000, None, 0.1, 1), (5001, "", 0.1, 1), (None, "x", 0.1, 1)]
    got = toxicity(spark.createDataFrame(docs, "doc_id long, text string, score double, toxic int"),
                   spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int")).collect()
    assert len(got) == len(docs)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity(*none).count() == 0
