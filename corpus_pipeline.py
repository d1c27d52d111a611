"""From raw documents to a training mixture: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.llm import decontamination, exact_dedup, mixing, near_dedup, toxicity
from earnedflow.llm.tables import read, stored, without


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5, learned from all labels."""
    classifier = toxicity.learned(docs.select("doc_id", "text"), read(spark, folder, "labels"))
    return toxicity.scored(docs, classifier).filter("score < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts.

    A doc_id goes only if none of its rows stays; rows that repeat a doc_id and its text are reduced to one.
    """
    kept = exact_dedup.equal_texts(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    docs = without(docs, kept.filter("not kept").select("doc_id"))
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    if not repeated.limit(1).count():
        return docs
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without(docs, repeated).unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without(docs, near_dedup.near_duplicates(docs).filter("not kept").select("doc_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    return decontamination.uncontaminated(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents repeated so that sources take their target shares, in random order."""
    return mixing.mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table, each result written to shared storage before the next one."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '_')}")
    return docs
