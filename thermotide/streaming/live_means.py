"""The sliding means that a stream has emitted, kept in a store where late readings can still be added.

The store holds runs of windows with the same readings, by day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide import schemas
from thermotide.operators import windows
from thermotide.sources.store import TableStore
from thermotide.sources.tables import written_once
from thermotide.streaming.jobs import MEAN_SINKS, SensorStream
from thermotide.streaming.merged import MergedSummary

TABLE = "means"


def _stored(job: SensorStream) -> MergedSummary:
    return MergedSummary(job.out("live_means"), TABLE, schemas.MEANS, windows.by_day, windows.fullest_windows)


def keep_means(job: SensorStream) -> None:
    """Take what the stream has emitted since the last call into the store, by day."""
    emitted = reduce(DataFrame.unionByName, [job.emitted_means(sink) for sink in MEAN_SINKS.values()])
    query = emitted.writeStream.foreachBatch(_stored(job)).option("checkpointLocation", job.checkpoint("live_means"))
    query.trigger(availableNow=True).start().awaitTermination()


def add_late_readings(job: SensorStream) -> None:
    """Bring readings that came after their windows had closed into the stored means.

    The staged readings tell what each closed window should hold.  Where windows
    lack some, or are missing altogether, the device's day is replaced; days without
    such windows are not written again.  A second repair finds nothing to do.
    """
    store = TableStore(job.spark, job.out("live_means"))
    staged = job.spark.read.schema(schemas.PARSED).parquet(job.out("staged"))
    watermark = staged.agg(F.max("event_time") - F.expr(f"INTERVAL {job.options.watermark_delay}")).scalar()
    complete = written_once(windows.by_day(windows.closed_runs(job.complete_runs(), watermark)), "complete-means")
    known = store.read(TABLE, f"{schemas.MEANS}, part string")
    lacking = written_once(windows.fuller_days(complete, known), "late-readings")
    days = {row.part for row in lacking.select("part").distinct().collect()}
    if not days:
        return
    before = store.folders(TABLE, days)
    stored = store.read_folders(before, TABLE, f"{schemas.MEANS}, part string")
    replaced = lacking.select(*windows.DEVICE_DAY).distinct()
    after = stored.join(replaced, windows.DEVICE_DAY, "left_anti").unionByName(lacking).hint("rebalance", "part")
    store.publish(add=store.write(after, TABLE), drop=before)


def live_means(job: SensorStream) -> DataFrame:
    """The stored means."""
    return windows.each_window(_stored(job).read(job.spark))
