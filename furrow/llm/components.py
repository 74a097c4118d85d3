"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.texts import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked with (``component``), for every node in ``links``.

    ``links`` has two columns a and b. Each round hangs all larger neighbours of a node on its
    smallest one, then its smaller neighbours, until only stars around the smallest nodes are
    left; the number of links never grows. Rounds are written to the shared folder, so no
    link is held on the driver and a lost executor costs only its current tasks.
    """
    def around(edges: DataFrame, key: str, other: str) -> DataFrame:
        """Each link beside the smallest node around its ``key``, found by a partly summed minimum."""
        least = edges.groupBy(F.col(key).alias("hub")).agg(F.least(F.min(other), F.first(key)).alias("least"))
        return edges.join(least, F.col(key) == F.col("hub")).select(F.col(key).alias("hub"), F.col(other).alias("leaf"), "least")

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    now, before = state(edges), None
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = around(both, "a", "b").where("leaf > hub").select(F.col("leaf").alias("a"), F.col("least").alias("b"))
        # Now b < a throughout: the smaller neighbours of a node, and the node itself, go to the smallest.
        large = saved(large.where("a <> b").distinct(), "links-large")
        small = around(large, "a", "b")
        edges = saved(small.select(F.col("leaf").alias("a"), F.col("least").alias("b"))
                      .unionByName(small.select(F.col("hub").alias("a"), F.col("least").alias("b")))
                      .where("a <> b").distinct(), "links-small")
        now, before = state(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
