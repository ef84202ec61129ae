"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

Conversations that begin with the same turns share the nodes of these turns, so
a model can read a shared opening once.  A node is named by running sums over
the hashes of its turns, each hashed with its place; so every row finds its node
by itself, however long its conversation is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotide.llm.staging import placed, stage
from thermotide.llm.tree_totals import subtree_totals

# Independent 32-bit sums that name a prefix together.
_SUMS = [f"sum{i}" for i in range(4)]
# Turns summed up in one task; longer conversations are summed in blocks.
_BLOCK_TURNS = 4096


def _name(depth, sums):
    return F.unhex(F.md5(F.concat_ws(",", depth, *sums)))


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv, depth, last, size, node, parent) for each of ``turns`` (conv, turn, role, text)."""
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    ordered = turns.orderBy("conv", "turn", "role", "text").select("conv", digest.alias("digest"), F.length("text").alias("size"))
    rows = placed(ordered, [], "place", "trie-turns")
    spans = rows.groupBy("conv").agg(F.min("place").alias("first"), F.max("place").alias("final"))
    rows = rows.join(spans, "conv").select(
        "conv",
        "size",
        (F.col("place") - F.col("first") + 1).alias("depth"),
        (F.col("place") == F.col("final")).alias("last"),
        "digest",
    )
    hashes = [F.xxhash64(F.lit(i), "depth", "digest").bitwiseAND(0xFFFFFFFF).alias(s) for i, s in enumerate(_SUMS)]
    block = F.floor((F.col("depth") - 1) / _BLOCK_TURNS).alias("block")
    rows = stage(rows.select("conv", "size", "depth", "last", block, *hashes), "trie-hashes")
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv", "block").agg(*[F.sum(s).alias(s) for s in _SUMS])
    starts = blocks.select("conv", "block", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"start_{s}") for s in _SUMS])
    within = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.select("conv", "size", "depth", "last", "block", *_SUMS, *[F.sum(s).over(within).alias(f"to_{s}") for s in _SUMS])
    return sums.join(starts, ["conv", "block"]).select(
        "conv",
        "depth",
        "last",
        "size",
        _name(F.col("depth"), [F.col(f"start_{s}") + F.col(f"to_{s}") for s in _SUMS]).alias("node"),
        _name(F.col("depth") - 1, [F.col(f"start_{s}") + F.col(f"to_{s}") - F.col(s) for s in _SUMS]).alias("parent"),
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie over all conversations.

    ``nodes`` has one row for each distinct sequence of first turns, the empty
    one (the root) included: ``node`` (its name), ``parent``, ``depth``,
    ``n_convs`` (conversations that begin with it), ``conv_id`` (the smallest of
    these), ``parent_conv_id``, ``n_children``, ``n_leaves`` (childless nodes in
    its subtree) and ``saved_chars``: the characters that its subtree's turns
    have in all conversations beyond the first of each.  ``ends`` has one row
    (node, conv_id) for each conversation, at the node of its whole sequence.

    Turns are ordered by ``turn``, nulls first, and ties by role and text.  Null
    roles and texts count as empty.  Repeated rows are repeated turns.  Rows
    without an id are left out.  ``conversations`` may name further ids, in a
    column of the same name, whose conversations have no turn.  Without any
    conversation both results are empty.  Other columns are not read.
    """
    given = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    rows = stage(_prefixes(given), "trie-prefixes")
    root = _name(F.lit(0).cast("bigint"), [F.lit(0).cast("bigint")] * len(_SUMS))
    known = rows.where("last").select("conv")
    if conversations is not None:
        known = known.union(conversations.where(F.col(id_col).isNotNull()).select(id_col)).distinct()
    known = stage(known, "trie-conversations")
    top = known.agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv_id")).where("n_convs > 0").select(
        root.alias("node"),
        F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("bigint").alias("depth"),
        "n_convs",
        "conv_id",
        F.lit(0).alias("size"),
    )
    shared = rows.groupBy("node", "parent", "depth").agg(
        F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"), F.max("size").alias("size")
    )
    nodes = stage(top.unionByName(shared), "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stage(
        nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint"))),
        "trie-nodes",
    )
    totals = subtree_totals(
        nodes.select(
            "node",
            "parent",
            F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("size")).alias("saved_chars"),
        ),
        ["n_leaves", "saved_chars"],
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.drop("size").join(parents, "parent", "left").join(totals, "node")
    ends = rows.where("last").select("node", F.col("conv").alias("conv_id"))
    turnless = known.join(rows.where("last").select("conv"), "conv", "left_anti").select(root.alias("node"), "conv")
    return nodes, ends.union(turnless)
