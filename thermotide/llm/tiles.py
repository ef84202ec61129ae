"""Comparing all members of a group with one another, whatever its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.llm.staging import shuffled


def tiled(rows: DataFrame, group: str, member: Column, tile_rows: int, least: int = 2) -> DataFrame:
    """Spread each group of at least ``least`` rows over tiles of bounded size.

    A group is split by a hash of ``member`` into parts of about ``tile_rows``
    rows, and every pair of parts (a part with itself too) is one tile.  So any
    two rows of a group meet in at least one tile, and a group with a third of
    all rows becomes many small tasks.  Adds ``tile_a`` <= ``tile_b``, the
    tile's parts, and ``part``, the row's own.  Smaller groups are left out.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("members")).where(F.col("members") >= least)
    parts = F.ceil(F.col("members") / tile_rows)
    return (
        rows.join(shuffled(sizes), group)
        .withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
        .withColumn("tile_a", F.least("part", "other"))
        .withColumn("tile_b", F.greatest("part", "other"))
        .drop("members", "other")
    )
