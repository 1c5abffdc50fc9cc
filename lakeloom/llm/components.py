"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node reachable from each node of ``edges``.

    ``edges`` has two long columns, ``a`` and ``b``; direction, order and repeats
    do not matter. Each step hangs the neighbours of a node on its smallest
    neighbour, first the larger ones and then the smaller ones, until every
    component is a star around its smallest node. Steps work on edges alone, so a
    node with very many links is only a long run of rows that Spark can split.
    Every step is written to the shared folder; the driver sees two numbers of it.
    """
    links = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        links = written(links, "links")
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest, "a")
        links = written(
            moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b")))
            .distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
