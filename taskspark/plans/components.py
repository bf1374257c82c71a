"""Connected components of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b) but the smallest of each component.

    ``component`` is the smallest node that can be reached.  Alternates large
    stars (larger neighbours move to the smallest one) and small stars until
    nothing changes, which takes a number of rounds in the logarithm of the
    longest path.  Each round is stored, so lost executors cost one round.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .where("node > low").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("node", "low"), 24))).first()
        if state == before or not state[0]:
            return edges.withColumnRenamed("low", "component")
        before = state
        both = edges.union(edges.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("least"))
        large = (both.where("low > node").join(lowest, "node")
                 .select(F.col("low").alias("node"), F.least("least", "node").alias("low")).distinct())
        lowest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(lowest, "node").where("low > least")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")))
        edges = stored(small.union(lowest.withColumnRenamed("least", "low")).distinct(), "links")
