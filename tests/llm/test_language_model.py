"""Scores against plain counting and a plain forward recursion, and better than word counts on held-out texts."""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from earnedflow.llm import hidden_markov as hmm
from earnedflow.llm.language_model import _blocks, _learned, _starting_pieces, document_scores, language_model_scores


def test_forward_and_counts_match_all_paths():
    rng = np.random.default_rng(0)
    model = hmm.fitted(hmm.Model(rng.random(2), rng.random((2, 2)), rng.random((3, 2))))
    texts = [[0, 2, 1], [1], [2, 2]]
    lengths = np.array([len(t) for t in texts])
    args = np.concatenate(texts), np.cumsum(lengths) - lengths, lengths
    chances, counts = [], np.zeros((3, 2))
    for t in texts:
        paths = {}
        for path in itertools.product(range(2), repeat=len(t)):
            p = model.first[path[0]] * math.prod(model.moves[a, b] for a, b in zip(path, path[1:]))
            paths[path] = p * math.prod(model.symbols[s, z] for s, z in zip(t, path))
        chances.append(sum(paths.values()))
        for path, p in paths.items():
            for s, z in zip(t, path):
                counts[s, z] += p / chances[-1]
    assert np.exp(hmm.log_likelihood(model, *args)) == pytest.approx(chances)
    got = hmm.expected_counts(model, *args)
    assert got.symbols == pytest.approx(counts)
    assert got.first.sum() == pytest.approx(3) and got.moves.sum() == pytest.approx(3)


def made_blocks(spark, docs, size):
    """Blocks of `size` documents each, numbered in order."""
    frame = pd.DataFrame(docs, columns=["doc_id", "held_out", "text"])
    blocks = pd.concat(_blocks(frame.iloc[i:i + size] for i in range(0, len(frame), size)))
    blocks["block"] = range(len(blocks))
    return spark.createDataFrame(blocks, """block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>,
        n_words int, words binary, seen binary, tokens binary""")


def test_first_model_comes_from_all_blocks(spark):
    docs = [(i, i < 6, f"some words {i} " * (i + 1)) for i in range(12)]
    assert _learned(made_blocks(spark, docs, 2)) is not None, "the first three blocks are held out"
    assert _learned(made_blocks(spark, docs[:6], 2)) is None
    many = [(i, i % 5 == 1, f"word{i} other{i % 7} " * (i % 3 + 1)) for i in range(6000)]
    one, other = (_starting_pieces(made_blocks(spark, many, size)) for size in (6000, 700))
    assert 1800 < len(one) < 2200 and [x.tolist() for x in one] == [x.tolist() for x in other]


def test_scores_of_the_table(spark, medium_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) + [None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    c = Counter(w for i, ws in words.items() if not held[i] for w in ws)
    n, v = c.total(), len(c)
    got = document_scores(spark, medium_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        ws = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(ws), sum(c[w] > 0 for w in ws), n)
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + .5) / (n + .5 * (v + 1))) for w in ws))
    assert sum(r.score for r in got if r.held_out) > 0.97 * sum(r.base_score for r in got if r.held_out)


def test_odd_rows(spark):
    schema = "doc_id long, text string, block long, score string"
    rows = [(0, None, 1, "x"), (None, "a b a", 1, "x"), (2, "", 1, "x"), (3, "a", 1, "x"), (3, "a", 1, "x")]
    got = language_model_scores(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.n_tokens, r.doc_id is None) for r in got) == [(1, False), (1, False), (2, False), (2, False), (4, True)]
    assert all(r.score < 0 and math.isfinite(r.score) for r in got if r.n_tokens > 1)
    assert language_model_scores(spark.createDataFrame([], schema)).count() == 0
