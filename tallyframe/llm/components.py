"""Connected components of a graph held as a table of links, with DataFrame operations only.

Distributed union-find by alternating stars: every node repeatedly hangs its neighbours on
the smallest node it knows, until each component is one star around its smallest node. The
number of links never grows, each round is written to the checkpoint folder, and a node
with very many links is one row per link in a join (which adaptive execution can split),
never one group in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node; component is the smallest node of its group.

    ``links`` may hold both directions, repeats, self-links and NULLs (ignored). Nodes
    without a link to another node are not in the result.
    """
    spark = links.sparkSession
    current = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct(),
        spark,
        "links",
    )
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = current.agg(mark.alias("m")).first()["m"]
    while before[0]:
        current = materialize(_small_star(_large_star(current)), spark, "links")
        after = current.agg(mark.alias("m")).first()["m"]
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
