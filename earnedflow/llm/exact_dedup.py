"""Exact deduplication by deterministic block naming.

A text, white space removed, is cut into fixed-size blocks.  Every distinct
block gets an integer name; then adjacent pairs of names are named in the same
way, again and again, until one name is left for each document.  Names come
from comparing contents, never from a digest, so two documents share their last
name only if their texts are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.llm.tables import read, stored

BLOCK_BYTES = 4096
WHITE_SPACE = " \n\t\r\x0b\x0c"

#: `row` numbers a document: its doc_id, then ten digits of a text check that tells apart rows that wrongly share
#: a doc_id.  `row * 10^8 + place` then numbers each cell of each document.
_ROW = """cast(cast(coalesce(cast(doc_id as decimal(20, 0)), -9300000000000000000BD) as decimal(28, 0)) * 10000000000BD
    + pmod(xxhash64(text), 10000000000) as decimal(30, 0))"""
_CELL = "cast(row * 100000000BD + place as decimal(38, 0))"


def _named(cells: DataFrame, keys: list[str]) -> DataFrame:
    """`cells` with `name`, the smallest number among the cells with equal keys, in place of the keys.

    Only keys that occur more than once are joined back.  Partial aggregation reduces a hot key
    before the shuffle, and adaptive execution can split the hot side of the join.
    """
    names = (
        cells.groupBy(*[F.col(k).alias(f"same_{k}") for k in keys])
        .agg(F.expr(f"min({_CELL})").alias("smallest"), F.count("*").alias("times"))
        .filter("times > 1")
    )
    same = [F.col(k).eqNullSafe(F.col(f"same_{k}")) for k in keys]
    kept = [c for c in cells.columns if c not in keys]
    return cells.join(names, same, "left").select(*kept, F.coalesce("smallest", F.expr(_CELL)).alias("name"))


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: row, doc_id, n_chars, text_sha256, n_blocks, copies and its last `name`.

    Two documents have equal (n_blocks, name) exactly when their texts are equal without white space.
    `docs` needs an integral doc_id and a text; other columns are ignored.  A null text counts as empty,
    and rows that repeat both doc_id and text are one document, whose `copies` counts them.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.expr(_ROW).alias("row"), F.char_length("text").cast("long").alias("n_chars"),
        reduce(lambda text, c: F.replace(text, F.lit(c), F.lit("")), WHITE_SPACE, F.col("text")).cast("binary").alias("body"),
    )
    cut = texts.select(
        "doc_id", "row", "n_chars", F.sha2("body", 256).alias("text_sha256"),
        F.expr(f"transform(sequence(0, cast(greatest(octet_length(body) - 1, 0) div {block_bytes} as int)),"
               f" i -> substring(body, i * {block_bytes} + 1, {block_bytes}))").alias("blocks"),
    ).withColumn("n_blocks", F.size("blocks"))
    facts = cut.groupBy("row", "doc_id", "n_chars", "text_sha256", "n_blocks").agg(F.count("*").alias("copies"))
    blocks = cut.select("row", "n_blocks", F.posexplode_outer("blocks").alias("place", "block"))
    cells = stored(_named(blocks, ["block"]), "exact_dedup")

    done, width = cells.filter("n_blocks = 1").select("row", "name"), 1
    todo = cells.filter("n_blocks > 1")
    longest = todo.agg(F.max("n_blocks")).first()[0] or 1
    while width < longest:
        width *= 2
        pairs = todo.groupBy("row", "n_blocks", F.expr("place div 2").cast("int").alias("place")).agg(
            F.max(F.expr("if(place % 2 = 0, name, null)")).alias("left"),
            F.max(F.expr("if(place % 2 = 1, name, null)")).alias("right"),
        )
        named = stored(_named(pairs, ["left", "right"]), "exact_dedup")
        done = done.union(named.filter(F.col("n_blocks") <= width).select("row", "name"))
        todo = named.filter(F.col("n_blocks") > width)
    return facts.join(done.dropDuplicates(["row"]), "row")


def equal_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which document stays of each group of equal texts: the one with most characters, then smallest doc_id.

    Returns one row per row of `docs`, dropped ones too: doc_id, keep_id, group_size, kept, text_sha256
    (of the text without white space).  Of rows that repeat both doc_id and text one stays at most.
    See `document_names` for nulls.
    """
    named = stored(document_names(docs, block_bytes), "exact_dedup")
    groups = (
        named.groupBy("n_blocks", "name")
        .agg(F.min(F.struct(-F.col("n_chars"), F.col("doc_id"), F.col("row"))).alias("best"),
             F.sum("copies").alias("group_size"))
        .filter("group_size > 1")
        .select(F.col("n_blocks").alias("b"), F.col("name").alias("n"), "group_size",
                F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))
    )
    of = named.join(groups, (F.col("n_blocks") == F.col("b")) & (F.col("name") == F.col("n")), "left")
    return of.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce(F.col("keep_row") == F.col("row"), F.lit(True)) & (F.col("copy") == 1)).alias("kept"), "text_sha256",
    )


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """`equal_texts` over the whole `documents` table."""
    return equal_texts(read(spark, folder, "documents"))
