"""Exact deduplication against a plain comparison of the normalised texts."""

from __future__ import annotations

import hashlib
import re

from earnedflow.llm.exact_dedup import equal_texts

SCHEMA = "doc_id long, text string, name string, row int, block string"


def expected(rows):
    groups = {}
    for place, (i, t) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i, place))
    return sorted(
        (i, min(group)[1], len(group), (size, i, place) == min(group), hashlib.sha256(n.encode()).hexdigest())
        for n, group in groups.items() for size, i, place in group
    )


def test_matches_plain_comparison(spark):
    long = "abcdefghij" * 50
    texts = ["", None, " \n", "a b", "ab", "a  b", "b a", long, long + "x", "x" + long, long + " x", long[:8], long[:8],
             "é ü", "éü", "a b", "a  b", long[:16], long[:16] + "\t", "abcdefgh" * 2, "abcdefgh"]
    rows = list(enumerate(texts)) + [(3, "a b"), (-5, "ab"), (2**62, long)] + [(70, "twice"), (71, "only")] * 2 + [(-5, "ab")] * 3
    df = spark.createDataFrame([(i, t, "n", 1, "b") for i, t in rows], SCHEMA)
    for size in (8, 4096):
        assert sorted(tuple(r) for r in equal_texts(df, size).collect()) == expected(rows)


def test_rows_without_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a", "", 0, ""), (None, "b", "", 0, ""), (1, "a", "", 0, "")], SCHEMA)
    got = {(r.doc_id, r.text_sha256[:4], r.group_size) for r in equal_texts(df).collect()}
    assert got == {(None, "ca97", 2), (1, "ca97", 2), (None, "3e23", 1)}
    assert equal_texts(df.limit(0)).count() == 0


def test_very_long_texts(spark):
    long = "word " * 400_000
    rows = [(1, long), (2, long + "."), (3, long.replace(" ", "\n")), (4, "." + long)]
    df = spark.createDataFrame([(i, t, "n", 1, "b") for i, t in rows], SCHEMA)
    assert sorted(tuple(r) for r in equal_texts(df).collect()) == expected(rows)
