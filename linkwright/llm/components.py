"""Connected components of a large edge list, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.llm.textops import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """Hang every neighbour of a node on the least node among them.  ``edges``: (u, v)."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns u and v); the root is its least node.

    Each round joins edges with one minimum per node and keeps at most as many edges as
    before; rounds end when the stars no longer change, after about log(n) of them.
    """
    now = materialize(edges.where("u <> v")
                      .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                      .distinct())
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_stars(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        small = _stars(large)
        now = materialize(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                          .unionByName(small.select("u", F.col("m").alias("v")))
                          .where("u <> v").distinct())
        found = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
    return (now.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct())
