"""SimHash near-duplicates found through Golay-code keys.

A text's fingerprint has 64 bits; each is the majority of that bit over the
hashes of its word shingles.  Fingerprints that differ in at most four bits
are linked.  The binary Golay code maps every 23-bit word to the one codeword
within three bits of it.  A fingerprint is cut into three segments of at most
22 bits.  Four wrong bits leave two segments with at most two wrong bits
between them, and the codewords that lie around two such segments always have
a pair in common.  So fingerprints that share no key need no comparison.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from thermotide.llm.components import connected_components
from thermotide.llm.staging import free_name, shuffled, stage, told_apart
from thermotide.llm.tiles import tiled

# Generator polynomial of the binary Golay code: x^11+x^9+x^7+x^6+x^5+x+1.
GOLAY_GENERATOR = 0b101011100011
# First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SEGMENT_PAIRS = ((0, 1), (0, 2), (1, 2))
# Links up to this many differing bits are sure to share a key.
MAX_BITS = 4
# Fingerprints compared at a time when many share a key.
TILE_ROWS = 512
# Shingles hashed at a time, so that a very long text needs little memory.
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text; zero for a null text or one without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for lo in range(0, count, _BLOCK):
        hashes = [digest(join(words[i : i + shingle_words]), 42) for i in range(lo, min(lo + _BLOCK, count))]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder (11 bits) of 23-bit words by the generator; zero for codewords."""
    for bit in range(22, 10, -1):
        words = np.where((words >> bit) & 1 == 1, words ^ (GOLAY_GENERATOR << (bit - 11)), words)
    return words


@lru_cache(maxsize=1)
def _decoding() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all 12-bit upper parts, and for each remainder its error of at most three bits."""
    single = np.concatenate([[0], 1 << np.arange(23)])
    errors = np.unique(single[:, None, None] ^ single[None, :, None] ^ single[None, None, :])
    by_remainder = np.zeros(1 << 11, dtype=np.int64)
    by_remainder[_remainder(errors)] = errors
    return _remainder(np.arange(1 << 12) << 11), by_remainder


def golay_cell(words: np.ndarray) -> np.ndarray:
    """The codeword within three bits of each 23-bit word, told by its upper 12 bits."""
    remainders, errors = _decoding()
    return (words ^ errors[remainders[words >> 11] ^ (words & 0x7FF)]) >> 11


def fingerprint_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """The join keys of each fingerprint; any two at most MAX_BITS apart share one."""
    home, near = [], []
    for first, width in SEGMENTS:
        part = ((fingerprints >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        home.append(golay_cell(part))
        flipped = part[:, None] ^ np.concatenate([[0], 1 << np.arange(width, dtype=np.int64)])[None, :]
        near.append(golay_cell(flipped))
    keys = np.concatenate(
        [
            np.concatenate(
                [
                    (pair << 24) | (near[a] << 12) | home[b][:, None],
                    (pair << 24) | (home[a][:, None] << 12) | near[b],
                ],
                axis=1,
            )
            for pair, (a, b) in enumerate(SEGMENT_PAIRS)
        ],
        axis=1,
    )
    return [np.unique(row) for row in keys]


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """docs with ``fingerprint`` (a 64-bit integer) of each whole text."""

    @pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(prints.view(np.int64))

    return docs.withColumn("fingerprint", of(text_col))


def _keys(fingerprints: Column) -> Column:
    @pandas_udf("array<bigint>")
    def of(values: pd.Series) -> pd.Series:
        return pd.Series(fingerprint_keys(values.to_numpy(dtype=np.int64).view(np.uint64)))

    return of(fingerprints)


def lowest_linked(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row of fingerprints: per member, the lowest one reachable by links within the row."""
    # Of signed integers, bitwise_count would count the bits of the absolute value.
    bits = members.view(np.uint64)
    linked = np.bitwise_count(bits[:, :, None] ^ bits[:, None, :]) <= max_bits
    low = members
    while True:
        lower = np.where(linked, low[:, None, :], np.iinfo(np.int64).max).min(axis=2)
        if np.array_equal(lower, low):
            return low
        low = lower


def _lowest(max_bits: int, members: Column) -> Column:
    @pandas_udf("array<bigint>")
    def of(tiles: pd.Series) -> pd.Series:
        sizes = tiles.map(len).to_numpy()
        found = np.empty(len(tiles), dtype=object)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            step = max(1, (1 << 22) // int(size) ** 2)
            for lo in range(0, len(same), step):
                some = same[lo : lo + step]
                low = lowest_linked(np.stack(tiles.iloc[some].to_list()), max_bits)
                for at, row in zip(some, low):
                    found[at] = row
        return pd.Series(found)

    return of(members)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``fingerprints`` has one row for each distinct value.  Within a tile only
    the links to each connected set's lowest member are returned, so a large
    group of near copies costs rows in proportion to its size.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    keyed = fingerprints.select("fingerprint", F.explode(_keys(F.col("fingerprint"))).alias("key"))
    # Most keys with two members are shared by chance; the pair is judged without gathering it.
    pairs = (
        keyed.groupBy("key")
        .agg(F.count("*").alias("members"), F.max("fingerprint").alias("a"), F.min("fingerprint").alias("b"))
        .where((F.col("members") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    )
    tiles = (
        tiled(keyed, "key", F.col("fingerprint"), TILE_ROWS, least=3)
        .groupBy("key", "tile_a", "tile_b")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    gathered = (
        tiles.withColumn("lowest", _lowest(max_bits, F.col("members")))
        .select(F.explode(F.arrays_zip("members", "lowest")).alias("link"))
        .select(F.col("link.members").alias("a"), F.col("link.lowest").alias("b"))
        .where("a <> b")
    )
    return pairs.select("a", "b").union(gathered).distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Group rows whose ``fingerprint`` is reachable by steps of at most ``max_bits``.

    Adds ``component_id``, the smallest id of the group, and ``kept``, true for
    exactly one row of each group: the one with that id, and of several such
    rows the first.  Rows with a null id are grouped like others and stay only
    where the whole group has none.  Columns of these names are replaced.
    """
    row = free_name(docs, "row")
    docs = stage(docs.withColumn(row, F.monotonically_increasing_id()), "near-copies")
    first = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(row).alias("row")))
    classes = stage(docs.groupBy("fingerprint").agg(first.alias("first")), "near-copies-classes")
    components = connected_components(fingerprint_links(classes, max_bits), "near-copies-links")
    members = classes.join(shuffled(components), classes["fingerprint"] == components["node"]).select(
        "fingerprint", "component", "first"
    )
    lowest = members.groupBy("component").agg(F.min("first").alias("lowest"))
    moved = members.join(shuffled(lowest), "component").select("fingerprint", "lowest")
    keeps = classes.join(shuffled(moved), "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "first").alias(keep := free_name(docs, "keep"))
    )
    return (
        docs.join(shuffled(keeps), "fingerprint")
        .withColumn("component_id", F.col(f"{keep}.id"))
        .withColumn("kept", F.col(row) == F.col(f"{keep}.row"))
        .drop(row, keep)
    )


def without_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = MAX_BITS
) -> DataFrame:
    """The rows of docs that ``near_copies`` would keep, with their columns as they are."""
    row = free_name(docs, "row")
    docs = told_apart(docs, row, "near-copies-docs")
    texts = docs.select(F.col(row).alias("place"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kept = near_copies(with_fingerprint(texts, "text", shingle_words).drop("text"), "id", max_bits).where("kept")
    return docs.join(shuffled(kept.select(F.col("place").alias(row))), row, "left_semi").drop(row)
