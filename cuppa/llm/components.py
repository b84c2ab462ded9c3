"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.llm.shared import staged


def _to_smallest(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Hang the neighbours of every node on its smallest neighbour.

    With ``keep_smaller`` the neighbours are the smaller ones and the node moves
    too; without it they are the larger ones. Minima are pre-aggregated before
    the shuffle, and rows of a node with many links can be split over tasks.
    """
    if keep_smaller:
        sides = links
    else:
        sides = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = sides.groupBy("node").agg(F.min("root").alias("least"))
    joined = sides.join(least.withColumn("least", F.least("least", "node")), "node")
    if keep_smaller:
        moved = joined.select(F.col("root").alias("node"), F.col("least").alias("root"))
        own = least.select("node", F.col("least").alias("root"))
        out = moved.unionAll(own)
    else:
        out = joined.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        out = out.unionAll(least.where("least < node").select("node", F.col("least").alias("root")))
    return out.where("root < node").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every linked node, the smallest node it is connected with.

    ``links`` has the long columns ``node`` and ``root`` in any direction; nulls
    and links of a node to itself are ignored. Returns ``node`` and ``root``
    without the nodes that are themselves smallest. Alternates two star
    operations until nothing moves, which takes about as many steps as the
    logarithm of the number of nodes; each step is written to the shared folder.
    """
    pairs = links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    current = staged(pairs.where("node <> root").distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            return current
        seen = tuple(state)
        current = staged(_to_smallest(_to_smallest(current, keep_smaller=False), keep_smaller=True), "links")
