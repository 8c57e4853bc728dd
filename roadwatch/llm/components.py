"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import join, run_dir

_EDGE = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for nodes that aren't their own root.

    ``edges`` has the two ends of each edge, in either order. Every round links each node's larger
    neighbours, then its smaller ones, to the smallest of them, until all links lead to a root.
    The rounds grow with the logarithm of the graph, and each is written down before the next.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    a, b = (F.col(c).cast("long") for c in edges.columns)

    def written(links: DataFrame, name: str) -> DataFrame:
        links.where("node != root").distinct().write.parquet(join(folder, name))
        return spark.read.schema(_EDGE).parquet(join(folder, name))

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("node"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first())

    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("node").agg(F.min("root").alias("least"))

    links = written(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")), "round-0")
    before, turn = None, 0
    while (now := state(links)) != before:
        before, turn = now, turn + 1
        # Larger neighbours of a node go to the smallest of all its neighbours and itself.
        both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = (both.join(smallest(both), "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("least", "node").alias("root")))
        links = written(larger, f"round-{turn}-larger")
        # Smaller neighbours of a node, and the node itself, go to the smallest of them.
        least = smallest(links)
        smaller = links.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = written(smaller.unionAll(least.select("node", F.col("least").alias("root"))), f"round-{turn}-smaller")
    return links
