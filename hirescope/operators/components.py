"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import scratch_path


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _gather(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the nodes `b` of `moved` to the smallest node near `a`.

    The minimum is aggregated before it is joined back, so that a node with
    very many neighbours is never gathered in one task.
    """
    smallest = neighbours.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))
    return moved.join(smallest, "a").select(F.col("low").alias("a"), "b")


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, smallest) for every node of `links` (a, b), named after the smallest node it reaches.

    Each round links every node's larger neighbours, then its smaller ones and
    itself, to the smallest of them, which keeps groups connected and shortens
    paths by about half. So even long chains take few rounds. A round is stored
    before the next one starts.
    """

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_path(df.sparkSession, "links")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    links = stored(links.select("a", "b").where("a != b").distinct())
    while True:
        both = _both_ways(links)
        larger = _gather(both, both.where("b > a")).distinct()
        below = _both_ways(larger).where("b < a")
        itself = below.select("a", F.col("a").alias("b")).distinct()
        shorter = stored(_gather(below, below.unionByName(itself)).where("a != b").distinct())
        # Nothing changes once every group is a star around its smallest node.
        if shorter.exceptAll(links).isEmpty() and links.exceptAll(shorter).isEmpty():
            break
        links = shorter
    smallest = F.col("a").alias("smallest")
    return links.select(F.col("b").alias("node"), smallest).unionByName(links.select(F.col("a").alias("node"), smallest).distinct())
