"""Each device's trailing temperature, and merging it into served documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_window_state(means_15m: DataFrame, as_of=None) -> DataFrame:
    """Per device, the mean of its 15-minute window with the greatest end.

    With ``as_of`` only windows that had ended by then count.  Partial
    aggregation keeps one candidate per device per task before the shuffle.
    """
    if as_of is not None:
        means_15m = means_15m.where(F.col("window_end") <= F.lit(as_of).cast("timestamp"))
    best = F.max(F.struct("window_end", "mean"))
    return means_15m.groupBy("devicename").agg(best.alias("_b")).select(
        "devicename",
        F.col("_b.mean").alias("trailing_15_min_temperature"),
        F.col("_b.window_end").alias("window_end"),
    )


def merge_documents(docs: DataFrame, new_state: DataFrame) -> DataFrame:
    """Upsert: new state replaces a document unless the document is newer.

    A device with new state takes it when it has no document, when the
    document has no window_end, or when the new window_end is at least the
    document's.  Documents without new state stay; nothing is deleted.
    Applying the same new state twice gives the same table.
    """
    cols = ["devicename", "trailing_15_min_temperature", "window_end"]
    both = docs.select(*cols, F.lit(0).alias("_new")).unionByName(new_state.select(*cols, F.lit(1).alias("_new")))
    rank = F.struct(
        F.col("window_end").isNotNull().alias("_has_end"), "window_end", "_new", "trailing_15_min_temperature"
    )
    return both.groupBy("devicename").agg(F.max(rank).alias("_b")).select(
        "devicename",
        F.col("_b.trailing_15_min_temperature").alias("trailing_15_min_temperature"),
        F.col("_b.window_end").alias("window_end"),
    )
