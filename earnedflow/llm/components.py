"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnedflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of `links` (a, b); label is the smallest node that it is connected to.

    In each pass a node takes the smallest label among its neighbours', then its label's own
    label, so that long chains shrink quickly.  Labels stay in shared storage; only a count comes back.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "components")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label"))
    labels = stored(labels, "components")
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
            .join(labels, F.col("a") == F.col("node")).select("node", "label", F.least("label", "near").alias("next"))
        )
        jump = labels.select(F.col("node").alias("at"), F.col("label").alias("far"))
        moved = stored(near.join(jump, F.col("next") == F.col("at"), "left").select(
            "node", F.least("next", "far").alias("label"), (F.least("next", "far") < F.col("label")).alias("moved"),
        ), "components")
        labels = moved.select("node", "label")
        if not moved.filter("moved").limit(1).count():
            return labels
