"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancelscope.llm.shared import stored


def _with_least(links: DataFrame) -> DataFrame:
    """(u, v, m): m is the least of u and all its neighbours, of links listed from both ends."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("_u"), "m")
    return links.join(least, F.col("u") == F.col("_u")).select("u", "v", F.least("u", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v); the component is its least node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its least neighbour, then its smaller ones.  Links only ever
    get fewer, and long chains shrink by half each time.  Loops and repeated
    links do no harm; a node that has only loops does not appear.
    """
    links = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = _with_least(larger)
        smaller = least.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        links = stored(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    least = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        least.withColumn("component", F.col("node"))
    )
