"""Connected components of a table of links, by contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuepanel.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in links ``a, b``; the component is its smallest id.

    Each step merges every node into its first neighbour, in the order of ids and
    then of fresh hashes, which leaves a constant share of the nodes.  Links
    and members stay in tables; ids without a link to another have no row.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    members = None
    step = 0
    while not edges.isEmpty():
        def rank(c: str, step: int = step) -> Column:
            return F.struct((F.xxhash64(F.lit(step), c) if step else F.lit(0)).alias("order"), F.col(c).alias("id"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
        nearer = F.when(F.col("first") < rank("a"), F.col("first")["id"]).otherwise(F.col("a"))
        parent = stored(first.select(F.col("a").alias("id"), nearer.alias("parent")), "parents")
        if members is None:
            members = parent.withColumnRenamed("parent", "root")
        else:
            up = parent.withColumnRenamed("id", "root")
            members = stored(members.join(up, "root", "left").select("id", F.coalesce("parent", "root").alias("root")), "members")
        edges = stored(edges.join(parent.toDF("a", "pa"), "a").join(parent.toDF("b", "pb"), "b").where("pa <> pb")
                       .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
        step += 1
    if members is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    lowest = members.groupBy("root").agg(F.min("id").alias("component"))
    return members.join(lowest, "root").select("id", "component")
