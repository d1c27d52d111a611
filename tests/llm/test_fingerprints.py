"""Sketches against plain sets of shingle hashes."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from earnedflow.llm import fingerprints as P

LARGEST = 2**63 - 1


def shingles(text, k=16):
    body = (text or "").encode()
    return {xxhash.xxh64_intdigest(body[i:i + k], 42) & LARGEST for i in range(max(1, len(body) - k + 1))} if body else set()


def expected(text, every=64, least=64):
    n = len((text or "").encode())
    while every > 1 and every * least > max(n, least):
        every //= 2
    return every, sorted(h for h in shingles(text) if h <= LARGEST // every)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    return [None, "", "a", "Ünï cödé texts", "x" * 5000, *["".join(draw.choice("abcdeé \n") for _ in range(n))
            for n in (15, 16, 17, 64, 127, 128, 1000, 4095, 4096, 9000, 300_000)]]


def test_keeps_every_hash_below_the_fraction(spark, texts):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] * 2, "doc_id long, text string, sketch int")
    got = P.fingerprinted(df).select("text", "sketch.every", "sketch.hashes").collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        assert (r.every, r.hashes) == expected(r.text)
    assert P.fingerprinted(df.limit(0)).count() == 0


def pair(spark, a, b):
    df = spark.createDataFrame([(a, b, a + b)], "a string, b string, both string")
    return df.select(*[P.sketch(c).alias(c) for c in df.columns])


def test_likeness_and_containment_are_near_the_exact_shares(spark, texts):
    long, other = texts[-1], texts[-2]
    for a, b in [(long, long[:150_000]), (long[:20_000] + other, other), (other, long), (texts[8], texts[8][:80]), ("", "a")]:
        x, y = shingles(a), shingles(b)
        got = pair(spark, a, b).select(P.likeness("a", "b").alias("like"), P.containment("b", "a").alias("within")).first()
        assert abs(got.like - len(x & y) / len(x | y)) < 0.08
        assert abs(got.within - len(x & y) / max(1, len(y))) < 0.08


def test_equal_and_missing_sketches(spark):
    df = pair(spark, "", "").withColumn("none", F.expr("cast(null as struct<every bigint, hashes array<bigint>>)"))
    got = df.select(P.likeness("a", "b").alias("same"), P.likeness("a", "none").alias("none"), P.as_text("a").alias("text")).first()
    assert (got.same, got.none, got.text) == (1.0, None, "1:")


def test_merged_sketches_hold_both_texts(spark, texts):
    a, b = texts[-2], texts[8]
    got = pair(spark, a, b).select(P.merged("a", "b").alias("m")).first().m
    every = expected(a)[0]
    assert (got.every, got.hashes) == (every, sorted(h for h in shingles(a) | shingles(b) if h <= LARGEST // every))
