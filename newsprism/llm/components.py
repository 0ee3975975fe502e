"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.storage import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    """``v`` and ``low``, the smallest ``u`` paired with it.

    It is stored so that Spark can split the pairs of a frequent id when they
    are joined with it.
    """
    return stored(pairs.groupBy("v").agg(F.min("u").alias("low")), "lowest_neighbours")


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id with an edge.

    ``edges`` has ``a`` and ``b``. Edges are hung under ever smaller ids, once
    from the larger and once from the smaller neighbours of each id, until
    nothing changes. No task has to take all edges of an id.
    """
    pairs = stored(edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "components")
    mark = None
    while True:
        lowest = _lowest(pairs.unionByName(pairs.select(F.col("u").alias("v"), F.col("v").alias("u"))))
        larger = pairs.select(F.col("v").alias("larger"), F.col("u").alias("v")).join(lowest, "v")
        large = stored(larger.select(F.col("larger").alias("v"), F.least("v", "low").alias("u")).distinct(), "components")
        small = large.join(_lowest(large), "v")
        hung = small.select(F.explode(F.array(F.struct("v", F.col("low").alias("u")), F.struct(F.col("u").alias("v"), F.col("low").alias("u")))).alias("x"))
        pairs = stored(hung.select("x.*").where(F.col("v") != F.col("u")).distinct(), "components")
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
        if now == mark:
            break
        mark = now
    return pairs.select(F.col("v").alias("id"), F.col("u").alias("component")).unionByName(
        pairs.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct())
