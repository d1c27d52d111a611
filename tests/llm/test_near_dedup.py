"""Near-duplicate groups against a comparison of all pairs, and the signature against the true similarity."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from earnedflow.llm.near_dedup import bags, near_duplicates, signatures


def bag(text):
    w = re.findall(r"[a-z0-9_\x80-\U0010ffff]+", (text or "").lower())
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def similarity(a, b):
    return (a & b).total() / max(1, (a | b).total())


def made_texts():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = ["", None, "...", "one two", "One, two!", "two one", "a a a a a a a a", "a a a a a a a a a", "a a a a a"]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.choice([6, 40, 200]))]
        for changes in (0, 0, 1, 2, 3, 12):
            copy = base[:]
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_groups_match_all_pairs(spark):
    texts = made_texts()
    rows = [(i, t) for i, t in enumerate(texts)]
    known = [bag(t) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if known[a] and similarity(known[a], known[b]) >= 0.8:
                label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, band int, label string")
    got = {r.doc_id: (r.class_id, r.class_size, r.kept) for r in near_duplicates(docs).collect()}
    sizes = Counter(label)
    assert got == {i: (label[i], sizes[label[i]], label[i] == i) for i in range(len(texts))}


def test_pairs_within_a_family_on_one_passage(spark):
    """Each two texts are similar, and all share a passage of three quarters of their shingles."""
    draw, passage = random.Random(5), " ".join(f"p{i}" for i in range(379))
    new = lambda n: " ".join(f"w{draw.randrange(10**9)}" for _ in range(n))
    texts = []
    for _ in range(200):
        both = f"{passage} {new(30)}"
        texts += [f"{both} {new(44)}", f"{both} {new(44)}"]
    assert similarity(bag(texts[0]), bag(texts[1])) >= 0.8 > 0.75 > similarity(bag(texts[0]), bag(texts[2]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == {i: i - i % 2 for i in range(len(texts))}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signature_estimates_weighted_similarity():
    rng = np.random.default_rng(2)
    shingle = rng.integers(0, 2**63, 300, dtype=np.uint64)
    errors = []
    for _ in range(40):
        a, b = rng.integers(0, 9, 300), rng.integers(0, 9, 300)
        b = np.where(rng.random(300) < 0.7, a, b)
        sig = [signatures(np.zeros((c > 0).sum(), np.int64), shingle[c > 0], c[c > 0], 1)[0] for c in (a, b)]
        errors.append(np.mean(sig[0] == sig[1]) - np.minimum(a, b).sum() / np.maximum(a, b).sum())
        shingle = rng.integers(0, 2**63, 300, dtype=np.uint64)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.08


def test_bags_count_shingles():
    texts = made_texts()
    owner, _, count = bags(texts)
    assert [int(count[owner == i].sum()) for i in range(len(texts))] == [bag(t).total() for t in texts]
