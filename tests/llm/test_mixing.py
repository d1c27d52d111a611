"""The mixture has its target shares, repeats exactly, and copes with odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

from earnedflow.llm.mixing import mixed

SCHEMA = "doc_id long, text string, source string, copy_no string, rate int"


def test_shares_follow_the_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else "little", "c", 1) for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixed(docs, {"big": 1, "little": 3}).groupBy("source").count().collect()
    share = {r.source: r["count"] / 20_000 for r in got}
    assert share == {"big": pytest.approx(0.25, abs=0.01), "little": pytest.approx(0.75, abs=0.03)}
    first, again = (sorted((r.doc_id, r.copy_no) for r in mixed(docs, {"big": 1}).collect()) for _ in range(2))
    assert first == again
    copies = Counter(i for i, _ in first)
    times = Counter(copies.values())  # mean 20000 / 18000
    assert times[1] / 18_000 == pytest.approx(0.366, abs=0.015) and times[2] / 18_000 == pytest.approx(0.203, abs=0.015)


def test_odd_rows(spark):
    rows = [(1, None, "a", "", 0), (None, "text", None, "", 0), (2, "", None, "", 0), (2, "", None, "", 0)]
    got = mixed(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "source", "rate", "copy_no"]
    assert {r.source for r in got.collect()} <= {None}
    assert mixed(spark.createDataFrame([], SCHEMA)).count() == 0
