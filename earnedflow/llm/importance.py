"""Choosing documents that resemble a target text collection, by importance resampling.

Texts are compared by their runs of one to three words, hashed into a fixed number of buckets.  A bucket's
gain is the logarithm of its share in the target over its share in all documents, and a document's weight is the sum
of its features' gains.  Adding Gumbel noise, drawn from a hash of the doc_id, to the weights and keeping the
highest scores draws documents without replacement in proportion to their weights.

Words are made of UTF-8 bytes: one table lower-cases A-Z and blanks everything that is neither letter, digit nor
part of a longer character.  The checksum of a run of words goes on from that of the run without its last word.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.llm.tables import numbered, read, stored

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
SHARE = 0.05

_KEPT = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_WORD_BYTES = bytes(b if b in _KEPT else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text; none for null."""
    return (text or b"").translate(_WORD_BYTES).split()


def feature_buckets(found: list[bytes], buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> list[int]:
    """The bucket of every run of 1 to `longest` consecutive words, repeats included."""
    runs = [crc32(word) for word in found]
    all_runs, later = list(runs), [b" " + word for word in found]
    for _ in range(1, longest):
        later = later[1:]
        runs = list(map(crc32, later, runs))
        all_runs += runs
    return [run % buckets for run in all_runs]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> Counter:
    """How many features of all texts fall in each bucket; `buckets` numbers at most reach the driver."""

    def counted(batches):
        total = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(feature_buckets(words(text), buckets))
        yield pd.DataFrame({"bucket": list(total.keys()), "n": list(total.values())}, dtype="int64")

    counts = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(counted, "bucket long, n long")
    return Counter(dict(map(tuple, counts.groupBy("bucket").agg(F.sum("n")).collect())))


def gains(all_counts: Counter, target_counts: Counter, buckets: int = BUCKETS) -> list[int]:
    """Each bucket's gain in thousandths, every bucket counted once more than it occurs; floors go down."""
    total, target = all_counts.total() + buckets, target_counts.total() + buckets
    return [math.floor(1000 * math.log((target_counts[b] + 1) * total / ((all_counts[b] + 1) * target))) for b in range(buckets)]


def scored(docs: DataFrame, target: DataFrame, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """`docs` with n_words, n_features, weight and score (the weight plus the document's noise), in place of
    columns with these names.

    Only the `text` of `target` counts.  Null texts have no words and a weight of 0.  Rows that share a doc_id get the
    same noise, and so do all rows without one.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets), buckets)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = words(text)
            features = feature_buckets(found, buckets)
            rows.append((len(found), len(features), sum(map(gain.__getitem__, features))))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    draw = F.expr(f"conv(left(sha2(concat('{int(seed)}:', coalesce(cast(doc_id as string), '')), 256), 8), 16, 10)")
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    docs = docs.drop("n_words", "n_features", "weight", "score")
    found = docs.withColumn("weighed", weighed(F.col("text").cast("binary")))
    return found.select(*docs.columns, "weighed.*").withColumn("score", F.col("weight") + noise)


def ranked(scores: DataFrame, share: float = SHARE, least_words: int = LEAST_WORDS) -> DataFrame:
    """`scores` (doc_id, n_words, score and others) with `rank`: 1, 2, 3... for the rows drawn, null for others.

    Drawn is the given share, rounded down, of the rows with enough words: the highest scores, ties by doc_id, rows
    without one last.
    """
    enough = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    scores = stored(scores, "importance")
    # The quotient of two whole numbers keeps 5% of 100 from becoming 4.
    drawn = math.floor(scores.filter(enough).count() * round(share * 1_000_000) / 1_000_000)
    places = numbered(scores, enough.desc(), F.desc("score"), F.asc_nulls_last("doc_id"))
    return places.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place")


def resampled(docs: DataFrame, target: DataFrame, share: float = SHARE, seed: int = 42) -> DataFrame:
    """The rows of `docs` that are drawn to resemble `target`, columns as they are.

    Texts aren't sorted or moved: the last score drawn decides about each row where it is.  Rows that repeat the last
    one's doc_id and text are all drawn.
    """
    scores = scored(docs.select("doc_id", "text"), target, seed)
    last = ranked(scores.drop("text"), share).filter("rank is not null").orderBy(F.desc("rank")).select("score", "doc_id").first()
    if last is None:
        return docs.limit(0)
    marked = scored(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"), target, seed)
    tie = F.lit(True) if last.doc_id is None else F.coalesce(F.col("doc_id") <= last.doc_id, F.lit(False))
    above = (F.col("score") > last.score) | ((F.col("score") == last.score) & tie)
    return marked.filter((F.col("n_words") >= LEAST_WORDS) & above).select("row.*")


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight, score and rank when 5% of `documents` are drawn to resemble `benchmark`."""
    scores = scored(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return ranked(scores.drop("text")).select("doc_id", "n_features", "weight", "score", "rank")
