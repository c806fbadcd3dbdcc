"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``component``.

    ``links`` has the bigint columns ``a`` and ``b``.  Each round ties every
    node's larger neighbours, then its smaller ones, to the smallest node
    around it (large-star and small-star).  Only minima are gathered for a
    node, never its neighbours, and rounds grow with the logarithm of the
    longest path.  Nodes without links don't appear.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    mark = None
    while True:
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if total == mark or not total[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", F.col("v"))).distinct()
        mark = total
        both = edges.select("u", "v").union(edges.select("v", "u")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
        large = both.join(lowest, "node").where("other > node").select(F.col("other").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        edges = stored(small.union(lowest.select("u", "low")).distinct())
