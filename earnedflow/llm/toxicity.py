"""Toxicity by non-negative positive-unlabelled learning.

Only documents confirmed as toxic are used as examples of a class; all others are
unlabelled and may hide toxic ones.  The risk of calling a text clean is estimated
on unlabelled text, less the toxic share that the class prior says is in it, and is not
allowed to fall below zero.  The classifier is linear over words and their beginnings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.llm.bytehash import chunks, joined, runs, span_hashes
from earnedflow.llm.tables import read

#: Lengths in bytes of the word beginnings, which catch inflected forms.
BEGINNINGS = (4, 6, 8)
BUCKETS = 1 << 20
#: Bounds of the training sample, in documents, and of the word parts that the classifier weighs.
MOST_TOXIC, MOST_UNLABELLED, MOST_FEATURES = 4000, 8000, 20_000
LEAST_LIKELY = 0.3

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _parts(texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every word and word beginning."""
    data, starts = joined(texts, lower=True)
    begin, end = runs(_LETTER[data])
    doc = np.searchsorted(starts, begin, side="right") - 1
    found = [(span_hashes(data, begin, end) ^ np.uint64(1), doc)]
    for n in BEGINNINGS:
        long = end - begin >= n
        found.append((span_hashes(data, begin[long], begin[long] + n), doc[long]))
    buckets = np.concatenate([h for h, _ in found]) & np.uint64(BUCKETS - 1)
    return buckets.astype(np.int32), np.concatenate([d for _, d in found])


@dataclass(frozen=True)
class Classifier:
    """A weight for some buckets of word parts; a text's evidence is the sum over those it has."""

    place: np.ndarray  # for each bucket its number among the features, or -1
    weights: np.ndarray
    bias: float

    def scores(self, texts) -> np.ndarray:
        """Probability that each text is toxic; null and empty texts get that of a text without evidence."""
        out = np.zeros(len(texts))
        for a, b in chunks(texts):
            buckets, doc = _parts(texts[a:b])
            feature = self.place[buckets]
            known = feature >= 0
            pairs = np.unique(doc[known].astype(np.int64) * len(self.weights) + feature[known])
            out[a:b] = np.bincount(pairs // len(self.weights), self.weights[pairs % len(self.weights)], b - a)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300) -> Classifier:
    """Minimise the non-negative risk over texts given as their distinct buckets."""
    def counts(texts):
        return np.bincount(np.concatenate([*texts, np.zeros(0, np.int32)]), minlength=BUCKETS)

    n_p, n_u = max(1, len(toxic)), max(1, len(unlabelled))
    in_p, in_u = counts(toxic), counts(unlabelled)
    # A text with a word part is toxic with probability prior * p / u.  Only word parts for which that is likely, even at
    # the low end of p and the high end of u, are weighed; else a long text gathers much weak evidence.
    p, u = in_p / n_p, in_u / n_u
    low, high = p - 1.5 * np.sqrt(p / n_p), u + 1.5 * np.sqrt((u + 1 / n_u) / n_u)
    likely = np.where(in_p >= 3, prior * low / high, 0)
    chosen = np.argsort(-likely, kind="stable")[:MOST_FEATURES]
    chosen = chosen[likely[chosen] > LEAST_LIKELY]
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    n = max(1, len(chosen))

    def matrix(texts):
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        features = place[np.concatenate([*texts, np.zeros(0, np.int32)])]
        return rows[features >= 0], features[features >= 0]

    (rp, fp), (ru, fu) = matrix(toxic), matrix(unlabelled)
    w, bias, m, v = np.zeros(n), float(np.log(prior / (1 - prior))), np.zeros(n + 1), np.zeros(n + 1)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        s_p = sigmoid(np.bincount(rp, w[fp], len(toxic)) + bias)
        s_u = sigmoid(np.bincount(ru, w[fu], len(unlabelled)) + bias)
        loss = lambda s: -np.log1p(-np.minimum(s, 1 - 1e-9))  # of calling a text clean
        clean_risk = loss(s_u).sum() / n_u - prior * loss(s_p).sum() / n_p
        # Slopes by each text's evidence: the toxic texts' own risk, then the corrected risk of calling texts clean.
        g_p, g_u = -prior * (1 - s_p) / n_p, np.zeros(len(unlabelled))
        if clean_risk >= 0:
            g_p, g_u = g_p - prior * s_p / n_p, s_u / n_u
        else:  # step back from over-fitting, as the non-negative estimator does
            g_p, g_u = prior * s_p / n_p, -s_u / n_u
        grad = np.bincount(fp, g_p[rp], n) + np.bincount(fu, g_u[ru], n) + 1e-5 * w
        grad = np.append(grad, g_p.sum() + g_u.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return Classifier(place, w, float(bias))


def _buckets(batches):
    for batch in batches:
        for a, b in chunks(batch["text"]):
            buckets, doc = _parts(batch["text"].iloc[a:b].tolist())
            pairs = np.unique(doc.astype(np.int64) * BUCKETS + buckets)
            cut = np.searchsorted(pairs // BUCKETS, np.arange(1, b - a))
            parts = np.split((pairs % BUCKETS).astype(np.int32), cut)
            yield pd.DataFrame({"toxic": batch["toxic"].iloc[a:b].tolist(), "buckets": [x.tobytes() for x in parts]})


def learned(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from the documents that `labels` marks as toxic, and a sample of all `docs`.

    The samples are bounded by MOST_TOXIC and MOST_UNLABELLED.  The class prior is the toxic share of the labels.
    """
    marks = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n, n_toxic = marks.agg(F.count("*"), F.sum("toxic")).first()
    prior = min(0.5, max(1, n_toxic or 0) / max(2, n))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    toxic = marks.filter("toxic = 1").filter(draw < MOST_TOXIC / max(1, n_toxic or 0)).limit(MOST_TOXIC)
    examples = docs.join(F.broadcast(toxic), "doc_id").select("text", F.lit(1).alias("toxic"))
    others = docs.filter(draw < MOST_UNLABELLED / max(1, docs.count())).select("text", F.lit(0).alias("toxic"))
    rows = examples.union(others.limit(2 * MOST_UNLABELLED)).mapInPandas(_buckets, "toxic int, buckets binary").toPandas()
    texts = {k: [np.frombuffer(x, np.int32) for x in rows["buckets"][rows["toxic"] == k]] for k in (0, 1)}
    return fit(texts[1], texts[0], prior)


def scored(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """`docs` with `score`, the probability that its text is toxic."""
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.value.scores(text.tolist()))

    return docs.withColumn("score", score(F.col("text")))


def held_out(parts: int = 5) -> Column:
    """A fixed fifth of the documents, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 0, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, held_out, score and predicted (1 from a score of 0.5).

    Learns from documents that are not held out.  A null text scores as an empty one.
    """
    classifier = learned(docs.filter(~held_out()).select("doc_id", "text"), labels.filter(~held_out()))
    return scored(docs.select("doc_id", held_out().alias("held_out"), "text"), classifier).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """`toxicity` of the whole `documents` table, learned from `labels`."""
    return toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
