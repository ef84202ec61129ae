"""Near-duplicate vectors found by counting collisions of projections.

Vectors are projected onto many random lines.  Two vectors with a high cosine
lie close together on nearly all of them, others only on some.  On each line,
sorted, a vector's window holds those near it; a pair that meets in enough
windows is verified by its cosine.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.llm.components import connected_components
from thermotide.llm.staging import stage
from thermotide.llm.tiles import tiled

MIN_COSINE = 0.93
# Lines that vectors are projected onto; a window reaches this many standard
# deviations of the distance of a pair that only just counts as near.
LINES = 32
REACH = 2.0
# Share of the near pairs that the required number of windows may miss.
MISSED = 1e-6
# Vectors compared with as many others at a time, and pairs verified at a time.
TILE_ROWS = 1024
_PAIRS = 1 << 16


def needed_windows(lines: int = LINES, reach: float = REACH, missed: float = MISSED) -> int:
    """The most windows that all but ``missed`` of the pairs at the limit share."""
    inside = erf(reach / sqrt(2))
    chance, needed = 0.0, 0
    while True:
        chance += comb(lines, needed) * inside**needed * (1 - inside) ** (lines - needed)
        if chance > missed:
            return needed
        needed += 1


def collisions(left: np.ndarray, right: np.ndarray, window: float) -> np.ndarray:
    """In how many lines (columns) each row of ``right`` lies in the window of each row of ``left``."""
    count = np.zeros((len(left), len(right)), dtype=np.uint16)
    for queries, places in zip(left.T, right.T):
        order = np.argsort(places)
        rank = np.empty(len(places), dtype=np.uint16)
        rank[order] = np.arange(len(places), dtype=np.uint16)
        line = places[order]
        # A window is one run of the sorted line; ranks before its start wrap round to large numbers.
        first = np.searchsorted(line, queries - window, "left").astype(np.uint16)
        inside = np.searchsorted(line, queries + window, "right").astype(np.uint16) - first
        count += (rank[None, :] - first[:, None]) < inside[:, None]
    return count


def near_pairs(left: np.ndarray, right: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two sets of unit vectors whose cosine is at least ``min_cosine``."""
    lines = np.random.default_rng(5).standard_normal((left.shape[1], LINES))
    window = REACH * sqrt(2 - 2 * min_cosine)
    a, b = np.nonzero(collisions(left @ lines, right @ lines, window) >= needed_windows())
    near = [
        np.einsum("ij,ij->i", left[a[i : i + _PAIRS]], right[b[i : i + _PAIRS]]) >= min_cosine
        for i in range(0, len(a), _PAIRS)
    ]
    near = np.concatenate([np.zeros(0, dtype=bool), *near])
    return a[near], b[near]


def _tile_links(min_cosine: float):
    """Compares the two parts of a tile, or one part with itself."""

    def of(tile: pa.Table) -> pa.Table:
        node, size, part = (tile[c].to_numpy() for c in ("node", "size", "part"))
        vectors = tile["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(node), -1)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        upper = np.flatnonzero(part == part.min())
        lower = upper if tile["tile_a"][0] == tile["tile_b"][0] else np.flatnonzero(part != part.min())
        a, b = near_pairs(vectors[upper], vectors[lower], min_cosine)
        a, b = upper[a], lower[b]
        if lower is not upper:
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
        a, b = a[a != b], b[a != b]
        links = np.bincount(a, weights=size[b], minlength=len(node)).astype(np.int64)
        low = node.copy()
        while True:
            lower_still = low.copy()
            np.minimum.at(lower_still, a, low[b])
            if np.array_equal(lower_still, low):
                break
            low = lower_still
        linked = links > 0
        return pa.table({"node": node[linked], "low": low[linked], "links": links[linked]})

    return of


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors of the same label and length are linked where their cosine is at
    least ``min_cosine``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable, and a row is kept if that is
    its own.  Rows with a null label, or a vector that is null, empty, zero or
    holds null or non-finite numbers, link with nothing.  Equal vectors are
    compared once, whatever their number.
    """
    vector = F.col(vector_col)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(label_col).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).alias("id"),
        F.when(usable, F.concat_ws(":", label_col, F.size(vector))).alias("group"),
        F.when(usable, vector).alias("vector"),
    )
    classes = stage(
        rows.where("group is not null")
        .groupBy("group", "vector")
        .agg(F.min("id").alias("first"), F.count("*").alias("size"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vector-classes",
    )
    found = stage(
        tiled(classes.drop("first"), "group", F.col("node"), TILE_ROWS)
        .groupBy("group", "tile_a", "tile_b")
        .applyInArrow(_tile_links(min_cosine), "node bigint, low bigint, links bigint"),
        "vector-links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")), "vector-components")
    members = components.join(classes.select("node", "first"), "node")
    lowest = members.groupBy("component").agg(F.min("first").alias("lowest"))
    joined = members.join(lowest, "component").join(links, "node").select("node", "lowest", "links")
    results = classes.join(joined, "node", "left").select(
        "group",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("lowest", "first").alias("component_id"),
    )
    return rows.join(results, ["group", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
    )
