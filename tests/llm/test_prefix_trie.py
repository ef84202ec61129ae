"""Subtree totals and the trie of conversations against plain loops, on small built rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from thermotide.llm import prefix_trie
from thermotide.llm.tree_totals import subtree_totals


def test_totals_of_chains_stars_and_random_trees(spark):
    rand = random.Random(2)
    parents = {0: None, 1000: None, 2000: None}
    parents |= {i: i - 1 for i in range(1, 70)}  # one long chain
    parents |= {i: 1000 for i in range(1001, 1040)}  # one wide star
    parents |= {i: rand.choice([2000, *range(max(2000, i - 5), i)]) for i in range(2001, 2200)}
    amounts = {node: (rand.randrange(9), 1) for node in parents}
    want = {node: [0, 0] for node in parents}
    for node, own in amounts.items():
        up = node
        while up is not None:
            want[up] = [want[up][0] + own[0], want[up][1] + own[1]]
            up = parents[up]
    tree = spark.createDataFrame([(n, p, *amounts[n]) for n, p in parents.items()], "node long, parent long, a long, b long")
    got = subtree_totals(tree, ["a", "b"]).collect()
    assert len(got) == len(parents) and {r["node"]: [r["a"], r["b"]] for r in got} == want
    assert subtree_totals(tree.limit(0), ["a", "b"]).isEmpty()


def plain_trie(rows: list[tuple]) -> Counter:
    """(conv_id, depth, parent's conv_id, n_convs, n_children, n_leaves, saved_chars, ending ids) of each node."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        whole = tuple(t[2:] for t in sorted(turns[conv]))
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv)
        ends[whole].append(conv)
    nodes = Counter()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        nodes[
            convs[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(n not in inner for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            tuple(ends[node]),
        ] += 1
    return nodes


def test_trie_matches_a_plain_one(spark, monkeypatch):
    # Small blocks, so that short conversations are summed in several.
    monkeypatch.setattr(prefix_trie, "_BLOCK_TURNS", 3)
    rand = random.Random(5)
    # Made-up chat turns, with nulls, ties and repeated rows.
    rows = [(c, t, rand.choice(["user", None, ""]), rand.choice(["hi", "hi", "what?", None])) for c in range(-3, 40) for t in range(rand.randrange(1, 9))]
    rows += rows[:6] + [(50, None, "user", "hi"), (50, 0, "user", "hi"), (50, 0, "bot", "é𝔘\n")]
    rows += [(60 + c, t, "user", "again") for c in range(9) for t in range(12)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "conv_id long, turn long, role string, text string, node int, depth int")
    nodes, ends = prefix_trie.prefix_trie(table)
    ending = defaultdict(list)
    for row in ends.collect():
        ending[bytes(row["node"])].append(row["conv_id"])
    got = Counter(
        (r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_chars"],
         tuple(sorted(ending[bytes(r["node"])])))
        for r in nodes.collect()
    )
    assert got == plain_trie(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_trie.prefix_trie(turns)
    assert nodes.isEmpty() and ends.isEmpty()
    silent = spark.createDataFrame([(4,), (2,), (4,), (None,)], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(turns, silent)
    (root,) = nodes.collect()
    assert (root["conv_id"], root["n_convs"], root["n_leaves"], root["saved_chars"]) == (2, 2, 1, 0)
    assert sorted(r["conv_id"] for r in ends.collect()) == [2, 4]
