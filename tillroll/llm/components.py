"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``.

    ``edges`` has the long columns ``a`` and ``b``, in either order. Alternates two steps that
    hang a node's neighbours on the smallest of them, first the larger neighbours, then the
    smaller ones, until every node hangs on its root. Both are aggregations and joins over the
    edge table, which never grows beyond one row per edge.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("u > v")
        .distinct(),
        "links",
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u > v").distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(moved.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return roots.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
