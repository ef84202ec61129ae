"""Totals of every subtree by parallel tree contraction.

Going down or up a tree level by level takes as many steps as it is deep, and
one long conversation makes it very deep.  Contraction needs few rounds for any
shape.  Each round compresses all chains of nodes with a single child, by
joins that double the distance known, and rakes off all leaves.  What is left
has at most half as many nodes.  At the end the compressed nodes are put back,
round by round from the last, each with the total of the node it was joined to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.llm.staging import stage


def _follow_chains(chains: DataFrame, amounts: list[str], job: str) -> DataFrame:
    """Move ``onto`` of every chain node to the chain's end, adding up amounts and steps on the way."""
    chains = stage(chains.withColumn("open", F.lit(True)), job)
    while not chains.where("open").isEmpty():
        ahead = chains.select(
            F.col("node").alias("onto"),
            F.col("onto").alias("further"),
            F.col("steps").alias("more_steps"),
            F.col("open").alias("more_open"),
            *[F.col(a).alias(f"more_{a}") for a in amounts],
        )
        moved = chains.where("open").join(ahead, "onto", "left").select(
            "node",
            F.coalesce("further", "onto").alias("onto"),
            "parent",
            *[f"up_{a}" for a in amounts],
            (F.col("steps") + F.coalesce("more_steps", F.lit(0))).alias("steps"),
            *[(F.col(a) + F.coalesce(f"more_{a}", F.lit(0))).alias(a) for a in amounts],
            F.coalesce("more_open", F.lit(False)).alias("open"),
        )
        chains = stage(chains.where("not open").unionByName(moved), job)
    return chains.drop("open")


def _contracted(tree: DataFrame, amounts: list[str], job: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One round: (the smaller tree, totals of its leaves, its compressed chain nodes).

    ``up_<amount>`` of a node is what its parent gets beside the node's own
    total: the amounts of the nodes compressed between them.
    """
    ups = [f"up_{a}" for a in amounts]
    only = F.min(F.struct("node", *ups)).alias("only")
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), only)
    tree = stage(tree.join(children, "node", "left").withColumn("children", F.coalesce("children", F.lit(0))), job)
    chains = _follow_chains(
        tree.where("children = 1").select(
            "node",
            F.col("only.node").alias("onto"),
            "parent",
            *ups,
            F.lit(1).alias("steps"),
            *[(F.col(a) + F.col(f"only.up_{a}")).alias(a) for a in amounts],
        ),
        amounts,
        job,
    )
    # The node furthest from a chain's end is its top; the end takes its place below the top's parent.
    tops = chains.groupBy(F.col("onto").alias("node")).agg(
        F.max(F.struct("steps", "parent", *[(F.col(a) + F.col(f"up_{a}")).alias(f"up_{a}") for a in amounts])).alias("top")
    )
    moved = tree.where("children <> 1").join(tops, "node", "left").select(
        "node",
        F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.parent")).alias("parent"),
        "children",
        *amounts,
        *[F.coalesce(f"top.{u}", u).alias(u) for u in ups],
    )
    moved = stage(moved, job)
    leaves = moved.where("children = 0")
    raked = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        *[F.sum(F.col(a) + F.col(f"up_{a}")).alias(f"new_{a}") for a in amounts]
    )
    smaller = moved.where("children > 1").join(raked, "node", "left").select(
        "node", "parent", *[(F.col(a) + F.coalesce(f"new_{a}", F.lit(0))).alias(a) for a in amounts], *ups
    )
    return stage(smaller, job), leaves.select("node", *amounts), chains.select("node", "onto", *amounts)


def subtree_totals(tree: DataFrame, amounts: list[str], job: str = "subtree-totals") -> DataFrame:
    """(node, *amounts) for every node of ``tree``: its amounts summed over its subtree, itself included.

    ``tree`` has columns node (unique, not null), parent (null for a root) and
    the whole-number ``amounts`` (not null).  It may hold several trees; every
    parent must be a node and nothing may go round in a circle.
    """
    left = tree.select("node", "parent", *amounts, *[F.lit(0).cast("bigint").alias(f"up_{a}") for a in amounts])
    rounds = []
    while not left.isEmpty():
        left, leaves, chains = _contracted(left, amounts, job)
        rounds.append((leaves, chains))
    known = [tree.select("node", *amounts).limit(0)]
    for leaves, chains in reversed(rounds):
        known.append(leaves)
        ends = reduce(DataFrame.union, known).select(F.col("node").alias("onto"), *[F.col(a).alias(f"end_{a}") for a in amounts])
        known.append(
            stage(chains.join(ends, "onto").select("node", *[(F.col(a) + F.col(f"end_{a}")).alias(a) for a in amounts]), job)
        )
    return reduce(DataFrame.union, known)
