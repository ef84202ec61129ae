"""Tables written in the course of a job, and exact positions in a global order."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.config import new_run_dir

# monotonically_increasing_id() keeps the partition above this bit, the row below.
_BLOCK_BIT = 33


def stage(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """Write df once under the shared folder and read it back.

    Later steps start from the written table, so losing executors costs no
    more than the step that is running, and row ids made before it stay put.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """df, to be joined without being broadcast.

    Spark judges a written table by its compressed files, and takes exploding and
    Python columns for no larger than what they start from.  So it would gather
    tables that grow with the corpus in the driver.
    """
    return df.hint("merge")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores before it until no column of df has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def told_apart(df: DataFrame, name: str, job: str) -> DataFrame:
    """df with column ``name``, which differs between any two rows and stays the same on every reading.

    Rows of a table just read from files are told apart by their place there,
    so nothing is written.  Any other df is written first and its rows numbered.
    """
    if df._jdf.queryExecution().analyzed().children().isEmpty():
        place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        try:
            return df.select("*", place.alias(name))
        except AnalysisException:
            pass  # Not a table of files.
    return stage(df.withColumn(name, F.monotonically_increasing_id()), job)


def placed(df: DataFrame, order: list[Column], name: str, job: str, amount: str | None = None) -> DataFrame:
    """df with column ``name``: how many rows stand before each one in the whole order.

    With ``amount``, a column of integers, it is their sum over the rows before.
    An empty ``order`` takes df as it stands, sorted already.
    The rows are range-sorted and written with their place in their partition;
    only one total of each partition is brought together.
    """
    at, block, before = (free_name(df, x) for x in ("at", "block", "before"))
    rows = stage((df.orderBy(*order) if order else df).withColumn(at, F.monotonically_increasing_id()), job)
    rows = rows.withColumn(block, F.shiftright(at, _BLOCK_BIT))
    totals = rows.groupBy(block).agg((F.sum(amount) if amount else F.count("*")).alias(before))
    earlier = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(block, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    if amount:
        within = Window.partitionBy(block).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
        here = F.coalesce(F.sum(amount).over(within), F.lit(0))
    else:
        here = F.col(at).bitwiseAND((1 << _BLOCK_BIT) - 1)
    # One row for each sorted partition: small whatever the input.
    return (
        rows.withColumn(name, here)
        .join(F.broadcast(starts), block)
        .withColumn(name, F.col(name) + F.col(before))
        .drop(at, block, before)
    )
