"""Reading the corpus tables, and writing intermediate tables to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.workspace import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of the folder (`documents`, `pages`, `benchmark`, `labels`)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows written to a fresh shared folder and read back: a lost executor then costs no recomputation."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """`df`, marked for broadcast only if its counted rows are few; otherwise Spark joins it by shuffling.

    Meant for stored or cheap tables of short rows, since counting reads them once more.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` less the rows whose doc_id is in the one column of `ids`; rows without a doc_id stay."""
    ids = stored(ids.toDF("left_out").filter("left_out is not null").distinct(), "left_out")
    return docs.join(small(ids), F.col("doc_id") == F.col("left_out"), "left_anti")


def numbered(df: DataFrame, *order) -> DataFrame:
    """`df` with `place`, which counts its rows from 1 in the given order; ties are in no particular order.

    Each task sorts one range of the rows, and only the ranges' sizes come to the driver.
    """
    tie = F.monotonically_increasing_id()
    rows = df.withColumn("tie", tie).repartitionByRange(*order, "tie").sortWithinPartitions(*order, "tie").drop("tie")
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("place", 33)
    sizes = sorted(tuple(r) for r in rows.groupBy(task).count().collect())
    starts = [(part, sum(n for _, n in sizes[:i])) for i, (part, _) in enumerate(sizes)]
    starts = df.sparkSession.createDataFrame(starts, "part long, before long")
    within = F.col("place").bitwiseAND(F.lit(2**33 - 1)) + 1
    return rows.join(F.broadcast(starts), task == F.col("part")).select(*df.columns, (F.col("before") + within).alias("place"))
