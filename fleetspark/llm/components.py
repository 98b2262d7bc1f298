"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each component, as (node, root); ``edges`` has columns a and b.

    Alternates large-star and small-star steps: every node points its neighbours to the
    smallest node it knows, until all components are stars. Nodes with very many
    neighbours cost a partial aggregate and a join that can be split, never a collected list.
    Nodes without an edge to another node are absent.
    """
    stars = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = None
    while True:
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node")
        stars = cut_lineage(
            small.select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("root").alias("node"), "low"))).alias("e"))
            .select(F.col("e.node").alias("node"), F.col("e.low").alias("root")).where("node <> root").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
