"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.llm.staging import shuffled, stage


def _is_settled(links: DataFrame) -> bool:
    """Whether every node points at one root and no root points on."""
    onward = links.join(shuffled(links.select(F.col("low").alias("node"))), "node", "left_semi")
    double = links.groupBy("node").count().where("count > 1")
    return onward.isEmpty() and double.isEmpty()


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b).

    The component is its smallest node.  Alternates the large-star and
    small-star steps: each node's neighbours are linked to the smallest node it
    knows, first those above it, then those below it, until only stars remain.
    A node with very many links is summed up before the shuffle, and the joins
    leave its links in as many tasks as they need.
    """
    links = stage(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct(),
        job,
    )
    while not _is_settled(links):
        both = links.select("node", F.col("low").alias("next")).union(links.select("low", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("low"))
        above = (
            both.where("next > node").join(shuffled(lowest), "node").select(F.col("next").alias("node"), "low").distinct()
        )
        lowest = above.groupBy("node").agg(F.min("low").alias("lowest"))
        below = above.join(shuffled(lowest), "node")
        links = stage(
            below.where("low > lowest")
            .select(F.col("low").alias("node"), F.col("lowest").alias("low"))
            .union(lowest.select("node", "lowest"))
            .distinct(),
            job,
        )
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select("node", F.col("low").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
