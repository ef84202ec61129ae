"""Exact duplicates by radix partitioning: texts are told apart byte by byte.

Documents are split by their first bytes, each group again by the bytes that
follow, and so on until a group holds one document or its texts have ended.
Texts are equal only if all their bytes are; no digest decides it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.llm.staging import free_name, shuffled, stage, told_apart

# Bytes read in the first step; each later step reads this many times more.
FIRST_BYTES = 128
GROWTH = 4


def normalised(text: Column) -> Column:
    """A text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _splits(rows: DataFrame, job: str) -> DataFrame | None:
    """(row, first, size) for each row of ``rows`` (row, id, bytes) that has a copy."""
    ended = None
    rows = rows.withColumn("group", F.lit(0))
    start, width = 1, FIRST_BYTES
    while True:
        digits = rows.withColumn("digit", F.substring("bytes", start, width))
        # The row number names the group, so a group needs no counter of its own.
        groups = (
            digits.groupBy("group", "digit")
            .agg(
                F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"),
                F.count("*").alias("size"),
            )
            .where("size > 1")
        )
        split = stage(
            digits.join(shuffled(groups), ["group", "digit"]).select(
                "row", "id", "first", "size",
                F.col("first.row").alias("group"),
                (F.length("digit") < width).alias("ended"),
                F.when(F.length("digit") == width, F.col("bytes")).alias("bytes"),
            ),
            job,
        )
        same = split.where("ended").select("row", "first", "size")
        ended = same if ended is None else ended.union(same)
        rows = split.where("not ended").select("row", "id", "bytes", "group")
        if rows.isEmpty():
            return ended
        start, width = start + width, width * GROWTH


def _with_copies(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, str]:
    """docs with a column that tells its rows apart, (row, first, size) of those with a copy, and that column's name."""
    row = free_name(docs, "row")
    docs = told_apart(docs, row, "exact-copies")
    text = normalised(F.col(text_col)).cast("binary")
    rows = docs.select(F.col(row).alias("row"), F.col(id_col).alias("id"), text.alias("bytes"))
    return docs, _splits(rows, "exact-copies-split"), row


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of docs with ``keep_id``, ``group_size`` and ``kept``.

    Of rows with equal normalised texts, the one with the smallest id stays,
    and of several such rows the first; a row with a null id stays only where
    no copy has an id.  Null and empty texts are equal.  Columns of these names
    are replaced; an empty table gives an empty result.
    """
    docs, copies, row = _with_copies(docs, id_col, text_col)
    first, size = free_name(docs, "first"), free_name(docs, "size")
    copies = copies.select(F.col("row").alias(row), F.col("first").alias(first), F.col("size").alias(size))
    return (
        docs.join(shuffled(copies), row, "left")
        .withColumn("keep_id", F.when(F.col(first).isNull(), F.col(id_col)).otherwise(F.col(f"{first}.id")))
        .withColumn("group_size", F.coalesce(size, F.lit(1).cast("bigint")))
        .withColumn("kept", F.col(first).isNull() | (F.col(f"{first}.row") == F.col(row)))
        .drop(row, first, size)
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs that ``mark_copies`` would keep, with their columns as they are."""
    docs, copies, row = _with_copies(docs, id_col, text_col)
    others = copies.where("first.row <> row").select(F.col("row").alias(row))
    return docs.join(shuffled(others), row, "left_anti").drop(row)
