"""Shards that each hold the whole table's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  A row's
rank as a fraction of its source's size is its place between 0 and 1; ordered
by that place, all sources run through the table at an even rate, and cutting
the order into equal runs gives every shard its share of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.llm.staging import free_name, placed


def stratified_shards(
    rows: DataFrame, shards: int, id_col: str = "doc_id", source_col: str = "source", seed: int = 7
) -> DataFrame:
    """rows with ``shard`` (0 to shards - 1) and ``slot`` (from 0 without gaps).

    Shards differ by at most one row, and a source's rows in two shards by at
    most a few.  Rows without a source form a source of their own; repeated
    rows are placed one by one.  Columns of these names are replaced.  Carry
    only what is needed: the rows are sorted twice.
    """
    mixed, rank, first, size, position = (
        free_name(rows, x) for x in ("mixed", "rank", "first", "size_of_source", "position")
    )
    rows = rows.withColumn(mixed, F.xxhash64(F.lit(seed), F.col(id_col)))
    ranked = placed(rows, [F.col(source_col), F.col(mixed), F.col(id_col)], rank, "shards-by-source")
    source = free_name(ranked, "of_source")
    sources = ranked.groupBy(F.col(source_col).alias(source)).agg(F.min(rank).alias(first), F.count("*").alias(size))
    share = (F.col(rank) - F.col(first) + 0.5) / F.col(size)
    spread = (
        ranked.join(sources, ranked[source_col].eqNullSafe(sources[source]))
        .withColumn(rank, share)
        .drop(source, first, size)
    )
    ordered = placed(spread, [F.col(rank), F.col(mixed), F.col(id_col)], position, "shards")
    total = max(ordered.count(), 1)
    # Whole numbers keep the cuts exact: shard s begins at s * total / shards, rounded up.
    return (
        ordered.withColumn("shard", F.expr(f"cast(({position} * {shards}) div {total} as int)"))
        .withColumn("slot", F.expr(f"{position} - (cast(shard as bigint) * {total} + {shards - 1}) div {shards}"))
        .drop(rank, mixed, position)
    )
