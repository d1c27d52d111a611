"""Mixing sources to target weights by Poisson replication.

Each source should fill a given share of the mixed text.  A document is repeated as
often as a Poisson variable says whose mean is its source's target size over its present size;
the variable is the inverse of the distribution at a number drawn from a hash of the doc_id, so every run
gives the same mixture.  The copies are then dealt out in random order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.llm.tables import read, small, stored

#: cdf: the chances of at most 0, 1, 2, ... copies, as far as they differ from 1.
_CDF = """aggregate(sequence(1, cast(ceil(rate + 12 * sqrt(rate) + 20) as int)),
    named_struct('log', -rate, 'sum', exp(-rate), 'cdf', array(exp(-rate))),
    (a, k) -> named_struct('log', a.log + ln(rate / k), 'sum', a.sum + exp(a.log + ln(rate / k)),
                           'cdf', concat(a.cdf, array(a.sum + exp(a.log + ln(rate / k))))), a -> a.cdf)"""


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5) -> DataFrame:
    """(mix_source, rate): how often a document of each source is repeated on average.

    The mixture has as many characters as `docs`.  `weights` gives the sources' target shares, in any unit, and a
    source that it does not name gets none.  Without it a source's share follows its size to the power of `temperature`.
    """
    sizes = docs.groupBy(F.col("source").alias("mix_source")).agg(
        F.sum(F.char_length(F.coalesce("text", F.lit("")))).cast("double").alias("size"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "named string, weight double")
        wanted = sizes.join(given, F.col("mix_source") == F.col("named"), "left").fillna(0.0, ["weight"])
    wanted = stored(wanted.select("mix_source", "size", "weight"), "mixing")
    size, weight = wanted.agg(F.sum("size"), F.sum(F.when(F.col("size") > 0, F.col("weight")))).first()
    rate = F.col("weight") / F.lit(weight or 1.0) * F.lit(size or 0.0) / F.col("size")
    return wanted.select("mix_source", F.when(F.col("size") > 0, rate).otherwise(0.0).alias("rate"))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, seed: int = 0) -> DataFrame:
    """`docs` with each row repeated by its source's rate, in random order, and `copy_no` counting from 1.

    Null sources are one source.  Empty and null texts take no room; a source that has nothing else is left out.
    Rows that share a doc_id are repeated equally often, and a column named copy_no is replaced.
    """
    rates = source_rates(docs, weights, temperature).filter("rate > 0")
    chances = small(rates.select("mix_source", F.expr(_CDF).alias("mix_cdf")))
    docs = docs.drop("copy_no")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    copies = (
        docs.withColumn("mix_draw", draw).join(chances, F.col("source").eqNullSafe(F.col("mix_source")))
        .withColumn("mix_times", F.expr("size(filter(mix_cdf, c -> c <= mix_draw))")).filter("mix_times > 0")
        .select(*docs.columns, F.explode(F.sequence(F.lit(1), "mix_times")).alias("copy_no"))
    )
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy_no")
    return copies.repartition(place).sortWithinPartitions(F.xxhash64(F.lit(seed + 2), "doc_id", "copy_no"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole `documents` table mixed so that large sources don't crowd out small ones."""
    return mixed(read(spark, folder, "documents"))
