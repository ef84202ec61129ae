"""Replaying a stored message table as a stream, slice by slice.

A backfill or a restart drill needs the stream's micro-batches to follow the
order the bus delivered the messages.  The table is cut into publish-time
ranges; each range is written to a private folder and then renamed into the
feed folder in one step, so a streaming file source never sees half a slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_time_slices(messages: DataFrame, slices: int, column: str = "publish_time") -> list[DataFrame]:
    """The rows cut into ``slices`` equal ranges of ``column``, in order.

    Only the least and greatest value reach the driver; every row falls in
    exactly one slice (rows where ``column`` is null go to the last one).
    """
    lo, hi = messages.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return [messages]
    step = (hi - lo) / slices
    edges = [lo + step * i for i in range(1, slices)]
    parts = []
    for i in range(slices):
        cond = F.lit(True)
        if i > 0:
            cond = cond & (F.col(column) >= F.lit(edges[i - 1]))
        if i < slices - 1:
            cond = cond & (F.col(column) < F.lit(edges[i]))
        else:
            cond = cond | F.col(column).isNull()
        parts.append(messages.where(cond))
    return parts


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def land_slice(part: DataFrame, feed_dir: str, index: int) -> str:
    """Write one slice and move it into ``feed_dir/slice-<index>`` at once."""
    spark = part.sparkSession
    landing = f"{feed_dir}-landing/slice-{index:05d}"
    part.write.mode("errorifexists").parquet(landing)
    return move_in(spark, landing, f"{feed_dir}/slice-{index:05d}")


def move_in(spark: SparkSession, landing: str, folder: str) -> str:
    """Move a folder that was written elsewhere to its place at once."""
    fs, src = _fs(spark, landing)
    _, dst = _fs(spark, folder)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {landing} to {folder}")
    return folder


def feed_glob(feed_dir: str) -> str:
    """The path a file stream source reads to follow the landed slices."""
    return f"{feed_dir}/slice-*"
