"""Language identification by rank-order profiles.

A language's profile is the ranking of its most frequent n-grams.  A document is
ranked in the same way; its distance to a language adds up how far each n-gram is out of place
there, and the nearest language is the answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnedflow.llm.bytehash import byte_grams, chunks, joined
from earnedflow.llm.tables import read

#: N-grams of 1 to 4 bytes are numbered by a hash below BUCKETS; PROFILE of them are ranked.
SIZES, BUCKETS, PROFILE = (1, 2, 3, 4), 1 << 16, 400

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


def _counted(texts) -> np.ndarray:
    """How often each n-gram occurs in the texts together; runs of anything but letters count as one gap."""
    data, _ = joined(texts, lower=True)
    data = np.where(_LETTER[data], data, np.uint8(32))
    data = np.concatenate([np.full(1, 32, np.uint8), data[(data != 32) | (np.append(np.uint8(32), data[:-1]) != 32)]])
    grams = np.concatenate([byte_grams(data, n) for n in SIZES]) & np.uint64(BUCKETS - 1)
    return np.bincount(grams.astype(np.int64), minlength=BUCKETS)


def _ranked(counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, first to last; equal ones in order of their number."""
    some = np.flatnonzero(counts)
    return some[np.argsort(-counts[some], kind="stable")[:PROFILE]]


def _language_counts(batches):
    """Counts of each language within a task, handed on when the task ends or has met many languages."""
    counts: dict[str, np.ndarray] = {}

    def rows():
        for lang, n in counts.items():
            some = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "gram": some.astype(np.int32), "n": n[some]})
        counts.clear()

    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for a, b in chunks(texts):
                counts[lang] = counts.get(lang, 0) + _counted(texts.iloc[a:b].tolist())
        if len(counts) > 100:
            yield from rows()
    yield from rows()


def learned_profiles(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of `docs` (text, lang) and, for each, the rank of every n-gram; PROFILE means unranked.

    All texts with a language count.  Only the ranked n-grams of each language reach the driver.
    """
    counts = docs.filter("text is not null and lang is not null").select("text", "lang").mapInPandas(
        _language_counts, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < PROFILE).toPandas()
    languages = sorted(top["lang"].unique())
    ranks = np.full((len(languages), BUCKETS), PROFILE, np.int16)
    ranks[np.searchsorted(languages, top["lang"]), top["gram"]] = top["rank"]
    return languages, ranks


def identified(docs: DataFrame, languages: list[str], ranks: np.ndarray) -> DataFrame:
    """`docs` with lang_pred, the nearest language, and score, how much nearer it is than the next one (0 to 1).

    Null texts and those without any letter are `und` with score 0, as is every text if no language was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast((languages, ranks))

    @F.pandas_udf("lang_pred string, score double")
    def identify(text: pd.Series) -> pd.DataFrame:
        languages, ranks = model.value
        out = []
        for t in text:
            top = _ranked(_counted([t]))
            far = np.abs(ranks[:, top].astype(np.int32) - np.arange(len(top))).sum(axis=1)
            far[(ranks[:, top] == PROFILE).all(axis=1)] += 1  # nothing in common
            best = int(np.argmin(far))
            rest = np.delete(far, best).min(initial=len(top) * PROFILE + 1)
            out.append((languages[best], float((rest - far[best]) / max(1, rest))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    if not languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("found_language", identify(F.coalesce("text", F.lit("")))).withColumn("has_letters", has_letters)
    return found.withColumns({
        "lang_pred": F.when(F.col("has_letters"), F.col("found_language.lang_pred")).otherwise("und"),
        "score": F.when(F.col("has_letters"), F.col("found_language.score")).otherwise(0.0),
    }).drop("found_language", "has_letters")


def held_out() -> Column:
    """A fixed third of the documents, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def languages_of(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, held_out, lang_pred, score; learned from the documents not held out."""
    languages, ranks = learned_profiles(docs.filter(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identified(rows, languages, ranks).select("doc_id", "held_out", "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """`languages_of` the whole `documents` table."""
    return languages_of(read(spark, folder, "documents"))
