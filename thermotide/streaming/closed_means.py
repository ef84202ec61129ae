"""The means of a stream's sliding windows, appended as the watermark closes them.

A micro-batch is summed per device and minute, and the windows that it closes are
computed as for a stored table.  What stays for later are the sums of the minutes
whose windows are still open, at most an hour on a live feed, so neither a long
backlog nor many devices have to fit the memory of a task.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide import schemas
from thermotide.operators import messages as msg
from thermotide.operators import windows
from thermotide.sources import snapshots
from thermotide.streaming.feed import move_in

_OPEN = f"{schemas.MINUTE_SUMS}, closed bigint"


def folders(root: str) -> str:
    """The path by which a reader, a stream too, finds the means below ``root``."""
    return f"{root}/batch-*"


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The emitted windows as they are stored, in runs (see :func:`windows.each_window`)."""
    if not snapshots.folder_names(spark, root):
        return spark.createDataFrame([], schemas.MEANS)
    return spark.read.schema(schemas.MEANS).parquet(folders(root))


class ClosedMeans:
    """``foreachBatch`` sink for parsed messages: emits each window of ``minutes`` once, when it has ended.

    The watermark is the greatest event time of all messages less ``delay``, of
    rejected ones too.  A micro-batch counts whole before it moves the watermark;
    readings of windows closed by earlier ones are left out.

    Micro-batch ``b`` reads version ``b`` of the open sums in ``state`` and writes
    the next.  Its means then appear in ``root`` in one step.  If they are there
    already, it is a replay after a failure and does nothing.
    """

    def __init__(self, minutes: int, delay: str, locations: DataFrame, root: str, state: str):
        self.minutes, self.delay, self.locations = minutes, delay, locations
        self.root, self.state = root, state
        self.written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{self.root}/batch-{batch_id:012d}"
        if snapshots.path_exists(spark, folder):
            return
        known = spark.createDataFrame([], _OPEN)
        if batch_id:
            known = spark.read.schema(_OPEN).parquet(snapshots.version_path(self.state, batch_id))
        closed = known.agg(F.max("closed")).first()[0]
        closed = windows.NEVER if closed is None else closed
        # Summed once for all that follows.
        arrived = self._sums(batch, closed).persist(StorageLevel.DISK_ONLY)
        try:
            until = max(closed, arrived.agg(F.coalesce(F.max("_passed"), F.lit(windows.NEVER))).first()[0])
            sums = known.drop("closed").unionByName(arrived.drop("_passed"))
            self._keep_open(sums, until, batch_id + 1)
            ended = sums.where(F.col("devicename").isNotNull() & (F.col("_minute") < until))
            runs = windows.mean_runs(ended, (self.minutes,), tasks=windows.tasks_for(sums))
            landing = f"{self.state}/landing/{uuid.uuid4().hex}"
            windows.runs_ended_between(runs, closed, until).write.option("compression", "zstd").parquet(landing)
        finally:
            arrived.unpersist()
        move_in(spark, landing, folder)

    def _sums(self, batch: DataFrame, closed: int) -> DataFrame:
        """Sums of the readings that open windows hold, and the minute ``_passed`` by the watermark.

        Rejected messages count under no name.
        """
        rows = msg.classify(batch, self.locations)
        name = F.when(F.col("reason").isNull(), F.col("devicename"))
        passed = F.max(windows.minute_index(F.col("event_time") - F.expr(f"INTERVAL {self.delay}"))).alias("_passed")
        sums = windows.minute_sums(rows.withColumn("devicename", name), tuple(windows.MEASURES), passed)
        return sums.where(F.col("_minute") > closed - self.minutes)

    def _keep_open(self, sums: DataFrame, until: int, version: int) -> None:
        """Keep what later windows hold; the latest message is always among it, so ``closed`` is never lost."""
        names = ["n", *[f"_s_{name}" for name in windows.MEASURES]]
        left = sums.where(F.col("_minute") > until - self.minutes).groupBy("devicename", "_minute").agg(
            *[F.sum(c).alias(c) for c in names]
        )
        if snapshots.write_version(left.withColumn("closed", F.lit(until).cast("bigint")), self.state, version):
            self.written.append(version)
        # This micro-batch still needs the version before.
        while len(self.written) > 2:
            snapshots.remove_version(left.sparkSession, self.state, self.written.pop(0))
