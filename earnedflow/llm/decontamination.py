"""Benchmark decontamination by winnowing.

Of the word 5-gram hashes in every window of 10 words the smallest is kept as a
fingerprint.  Equal windows keep equal fingerprints, so joining the fingerprints of documents
and benchmark misses no shared window.  The windows behind each match are then
compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.llm.tables import read, small, stored

WINDOW = 10
GRAM = 5
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def row_identity() -> Column:
    """Tells rows apart that share a doc_id or have none: the doc_id with a hash of the text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _words(text: str) -> Column:
    """The text's words; only A-Z are lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _fingerprinted(df: DataFrame) -> DataFrame:
    """`df`, which has `words`, with `prints`: at each window's start, the smallest hash of the 5-grams in it."""
    gram = ", ".join(f"hashes[i + {k}]" for k in range(GRAM))
    least = ", ".join(f"grams[i + {k}]" for k in range(WINDOW - GRAM + 1))
    return (
        df.withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))"))
        .withColumn("grams", F.expr(f"if(size(hashes) < {WINDOW}, array(),"
                                    f" transform(sequence(0, size(hashes) - {GRAM}), i -> xxhash64({gram})))"))
        .withColumn("prints", F.expr(f"if(size(grams) = 0, array(),"
                                     f" transform(sequence(0, size(grams) - {WINDOW - GRAM + 1}), i -> least({least})))"))
        .drop("hashes", "grams")
    )


def _windows(length: str, starts: str) -> Column:
    """(place, length, content) of the windows of `words` that begin at the given 0-based places."""
    return F.expr(f"transform({starts}, i -> struct(i as place, {length} as length,"
                  f" concat_ws(' ', slice(words, i + 1, {length})) as content))")


def shared_windows(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where documents (doc_id, text) repeat windows of benchmark items (item_id, text).

    Returns hits (doc_id, place, length, content) and the benchmark's windows (item_id, content).
    An item of fewer than ten words is one window.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             _words("text").alias("words")).filter("size(words) > 0")
    items = stored(items, "decontamination")
    length = f"least(size(words), {WINDOW})"
    windows = stored(
        items.select("item_id", F.explode(_windows(length, f"sequence(0, size(words) - {length})")).alias("w"))
        .select("item_id", "w.length", "w.content").distinct(), "decontamination")
    contents = small(windows.select("length", "content").distinct())

    texts = docs.select("doc_id", _words("text").alias("words"))
    # array_distinct also keeps the optimizer from copying the fingerprint expressions into a filter, once for each use.
    prints = _fingerprinted(items).select(F.explode(F.array_distinct("prints")).alias("print")).distinct()
    found = stored(
        _fingerprinted(texts).select("doc_id", F.explode(F.array_distinct("prints")).alias("print"))
        .join(small(prints), "print").groupBy("doc_id").agg(F.collect_set("print").alias("found")), "decontamination")
    found = small(found.withColumnRenamed("doc_id", "found_id"))
    near = docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")))
    near = _fingerprinted(near.select("doc_id", "found", _words("text").alias("words")))
    tried = near.select("doc_id", F.explode(_windows(
        str(WINDOW), "filter(sequence(0, size(prints) - 1), i -> size(prints) > 0 and array_contains(found, prints[i]))",
    )).alias("w"))
    for row in windows.filter(F.col("length") < WINDOW).select("length").distinct().collect():  # nine at most
        n = row.length
        tried = tried.union(texts.filter(F.size("words") >= n).select(
            "doc_id", F.explode(_windows(str(n), f"sequence(0, size(words) - {n})")).alias("w")))
    hits = tried.select("doc_id", "w.*").join(contents, ["length", "content"])
    return stored(hits.select("doc_id", "place", "length", "content"), "decontamination"), windows


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    n_hit counts the words that lie in any occurrence of a benchmark window, n_items the items with such
    windows; the digest is of their ids, sorted as strings and comma-joined.  Null texts have no words.
    Every row counts by itself, also if others have its doc_id or none has one.
    """
    docs = docs.select(row_identity().alias("doc_id"), "text")
    hits, windows = shared_windows(docs, benchmark)
    covered = """aggregate(sort_array(collect_set(struct(place, length))), struct(0 as stop, 0L as n),
        (a, w) -> struct(greatest(a.stop, w.place + w.length) as stop,
                         a.n + greatest(0, w.place + w.length - greatest(a.stop, w.place)) as n), a -> a.n)"""
    words = hits.groupBy("doc_id").agg(F.expr(covered).alias("hit"))
    items = (
        hits.select("doc_id", "content").distinct().join(small(windows.select("item_id", "content")), "content")
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    found = words.join(items.withColumnRenamed("doc_id", "item_doc"), F.col("doc_id").eqNullSafe(F.col("item_doc")))
    found = small(stored(found.select(F.col("doc_id").alias("hit_id"), "hit", "items"), "decontamination"))
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(ANY_CASE_WORD)).cast("long")
    return (
        docs.select("doc_id", n_words.alias("n_words"))
        .join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
        .select(F.col("doc_id.doc_id").alias("doc_id"), "n_words", F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                F.col("hit").isNotNull().alias("contaminated"))
    )


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that share no window with the benchmark; each is judged by itself."""
    hits, _ = shared_windows(docs.select(row_identity().alias("doc_id"), "text"), benchmark)
    found = stored(hits.select(F.col("doc_id").alias("found_row")).distinct(), "decontamination")
    return docs.join(small(found), row_identity() == F.col("found_row"), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """`contamination` of the whole `documents` table by the whole `benchmark` table."""
    return contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
