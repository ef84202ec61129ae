"""The sensor job on Structured Streaming.

Messages are parsed and decoded once, in the *staging* query, which writes every
message row to a staged Parquet table through Spark's exactly-once file sink.
Every other output is its own query reading the staged table as a stream, each
with its own checkpoint:

* ``raw_archive`` and ``processed_archive``: text sinks partitioned by the
  five-minute event-time bucket; no watermark, so late rows are kept.  The raw
  archive needs no room lookup, so a mistake in the mapping does not stop it.
* ``quarantine`` and ``readings``: Parquet sinks of the rejected and located rows.
* ``reconciliation``: what became of each bucket's messages, late ones included.
* ``means_15``, ``means_30``, ``means_60``: windowed means, appended as the
  watermark closes the windows, both measures in one sink per window length.
  Neighbouring windows with the same readings are stored as one row.
* ``device_docs``: a third stage reading the 15-minute means sink and
  upserting every micro-batch into versioned device-document snapshots.

Queries share no state, so they can run on separate clusters; the staged
table is what keeps the expensive text parse from running once per sink.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermotide import schemas
from thermotide.config import JobOptions, prepare_session
from thermotide.functions.sensor import bucket_start
from thermotide.operators import messages as msg
from thermotide.operators import state, windows
from thermotide.plans.batch import processed_lines, raw_lines, reconciled
from thermotide.sources import archive, snapshots
from thermotide.sources.tables import read_stream, written_once
from thermotide.streaming import closed_means
from thermotide.streaming.closed_means import ClosedMeans
from thermotide.streaming.merged import MergedSummary

STAGE_ONE = ("staged",)
STAGE_TWO = ("raw_archive", "processed_archive", "quarantine", "readings", "reconciliation", "means_15", "means_30",
             "means_60")
STAGE_THREE = ("device_docs",)
# Document versions of a run that are kept for readers.
KEPT_VERSIONS = 10
MEAN_SINKS = {15: "means_15", 30: "means_30", 60: "means_60"}


def _bucket_counts(rows: DataFrame) -> DataFrame:
    return reconciled(rows).withColumn("part", F.substring_index("window_start", "T", 1))


def _merged_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("raw_records", "processed_records", *msg.REASONS)]
    latest = F.max("latest").alias("latest")
    return counts.groupBy("part", "window_start", "bucket_end").agg(latest, *sums)


@dataclass
class SensorStream:
    """One deployment of the streaming job: where it reads, writes and checkpoints.

    ``root`` is a folder on shared storage; outputs live in ``root/<sink>``
    and checkpoints in ``root/_checkpoints/<sink>``.  Restarting with the same
    root resumes every query where its checkpoint left off.
    """

    spark: SparkSession
    messages_path: str
    locations: DataFrame
    device_docs: DataFrame
    root: str
    options: JobOptions = field(default_factory=lambda: JobOptions(on_error="quarantine"))
    max_files_per_trigger: int | None = None
    # Round-robin each micro-batch over this many tasks before the parse; for
    # feeds of few large files, whose micro-batches have fewer splits than cores.
    parse_partitions: int | None = None

    def out(self, sink: str) -> str:
        return f"{self.root}/{sink}"

    def checkpoint(self, sink: str) -> str:
        return f"{self.root}/_checkpoints/{sink}"

    # -- streams -----------------------------------------------------------

    def parsed(self) -> DataFrame:
        """The message stream parsed and decoded; under 'fail' it stops at a message to reject."""
        prepare_session(self.spark)
        messages = read_stream(self.spark, self.messages_path, "messages", self.max_files_per_trigger)
        if self.parse_partitions:
            messages = messages.repartition(self.parse_partitions)
        rows = msg.decode_frames(msg.parse_messages(messages), self.options.temperature_mode)
        if self.options.on_error == "fail":
            rows = msg.fail_on_rejects(msg.classify(rows, self.locations))
        return rows.select(*schemas.PARSED_COLUMNS)

    def staged(self) -> DataFrame:
        return self.spark.readStream.schema(schemas.PARSED).parquet(self.out("staged"))

    def classified(self) -> DataFrame:
        """The staged rows with their room, or the reason to reject them."""
        return msg.classify(self.staged(), self.locations)

    # -- sinks -------------------------------------------------------------

    def _writer(self, df: DataFrame, sink: str, trigger: dict):
        return df.writeStream.queryName(f"{sink}-{abs(hash(self.root)) % 10**8}").option(
            "checkpointLocation", self.checkpoint(sink)
        ).trigger(**trigger)

    def start(self, sink: str, trigger: dict) -> StreamingQuery:
        """Start the query that feeds ``sink``."""
        if sink == "staged":
            rows = self._writer(self.parsed(), sink, trigger).option("compression", "zstd")
            return rows.format("parquet").start(self.out(sink))
        if sink == "raw_archive":
            return self._text_sink(raw_lines(self._by_bucket(self.staged())), sink, trigger)
        if sink == "processed_archive":
            rows = msg.classify(self._by_bucket(self.staged()), self.locations)
            return self._text_sink(processed_lines(msg.located(rows)), sink, trigger)
        if sink == "quarantine":
            bad = msg.rejected(self.classified()).select(*schemas.QUARANTINE_COLUMNS)
            return self._writer(bad, sink, trigger).format("parquet").start(self.out(sink))
        if sink == "readings":
            good = msg.located(self.classified()).select(*schemas.LOCATED_COLUMNS)
            return self._writer(good, sink, trigger).format("parquet").start(self.out(sink))
        if sink in MEAN_SINKS.values():
            minutes = {v: k for k, v in MEAN_SINKS.items()}[sink]
            means = ClosedMeans(
                minutes, self.options.watermark_delay, self.locations, self.out(sink), self.out(f"_open/{sink}")
            )
            return self._writer(self.staged(), sink, trigger).foreachBatch(means).start()
        if sink == "reconciliation":
            return self._writer(self.classified(), sink, trigger).foreachBatch(self._bucket_counts()).start()
        if sink == "device_docs":
            self._initial_documents()
            return self._writer(self.emitted_means("means_15"), sink, trigger).foreachBatch(DocumentUpsert(self.out(sink))).start()
        raise ValueError(f"unknown sink {sink!r}")

    def _by_bucket(self, staged: DataFrame) -> DataFrame:
        """Staged rows dealt to tasks in ranges of five-minute buckets.

        A busy bucket, which on a live feed is the present one, spans several
        ranges and so is written by several tasks; quiet ones share a task.
        """
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return staged.repartitionByRange(tasks, bucket_start(F.col("event_time")), F.col("_metadata.row_index"))

    def _text_sink(self, lines: DataFrame, sink: str, trigger: dict) -> StreamingQuery:
        return self._writer(lines, sink, trigger).format("text").partitionBy("window_start").start(self.out(sink))

    def _bucket_counts(self) -> MergedSummary:
        return MergedSummary(self.out("reconciliation"), "buckets", schemas.RECONCILED, _bucket_counts, _merged_counts)

    def _initial_documents(self) -> None:
        """Version 0 of the document store is the served documents before the stream."""
        if snapshots.latest_version(self.spark, self.out("device_docs")) is None:
            snapshots.write_version(self.device_docs.select(*schemas.STATE_COLUMNS), self.out("device_docs"), 0)

    # -- running -----------------------------------------------------------

    def start_all(self, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start every query; by default each runs a new micro-batch as soon as it can."""
        trigger = trigger or {"processingTime": "0 seconds"}
        return [self.start(s, trigger) for s in STAGE_ONE + STAGE_TWO + STAGE_THREE]

    def run_available_now(self, sinks: tuple[str, ...] | None = None) -> None:
        """Consume everything available, stage by stage, then stop.

        Stage two starts after stage one has committed, so every downstream
        query sees the newly staged rows in one micro-batch.  ``sinks`` limits
        the run to some outputs (the staging query always runs).
        """
        wanted = set(sinks or STAGE_TWO + STAGE_THREE) | set(STAGE_ONE)
        if "device_docs" in wanted:
            wanted.add("means_15")
        for stage in (STAGE_ONE, STAGE_TWO, STAGE_THREE):
            queries = [self.start(s, {"availableNow": True}) for s in stage if s in wanted]
            for q in queries:
                q.awaitTermination()
                if q.exception() is not None:
                    raise q.exception()

    # -- reading results back -------------------------------------------------

    def documents(self) -> DataFrame:
        return snapshots.read_latest(self.spark, self.out("device_docs"), schemas.DEVICE_DOCS)

    def archive(self, sink: str) -> DataFrame:
        return archive.read_archive(self.spark, self.out(sink))

    def table(self, sink: str) -> DataFrame:
        """A Parquet sink read back through its commit log."""
        if sink in MEAN_SINKS.values():
            return windows.each_window(self.mean_runs(sink))
        return self.spark.read.parquet(self.out(sink))

    def mean_runs(self, sink: str) -> DataFrame:
        """The emitted windows of one length as they are stored, in runs."""
        return closed_means.read_runs(self.spark, self.out(sink))

    def emitted_means(self, sink: str) -> DataFrame:
        """The same as a stream."""
        return self.spark.readStream.schema(schemas.MEANS).parquet(closed_means.folders(self.out(sink)))

    def reconciliation(self) -> DataFrame:
        """Counts per five-minute bucket, of the buckets that the watermark has passed."""
        counts = self._bucket_counts().read(self.spark)
        watermark = counts.agg(F.max("latest") - F.expr(f"INTERVAL {self.options.watermark_delay}")).scalar()
        return counts.where(F.col("bucket_end") <= watermark).drop("latest", "bucket_end")

    def complete_runs(self, measures: tuple[str, ...] = tuple(windows.MEASURES)) -> DataFrame:
        """What all windows hold when late readings count too, in runs."""
        readings = msg.located(msg.classify(self.spark.read.schema(schemas.PARSED).parquet(self.out("staged")), self.locations))
        sums = written_once(windows.minute_sums(readings, measures), "minute-sums")
        return windows.mean_runs(sums, measures=measures, tasks=windows.tasks_for(sums))

    def missed_readings(self) -> DataFrame:
        """Per device and emitted window, the readings that came too late for it.

        Compares the staged readings with what the windowed queries counted.  A
        window is closed if one that ends as late or later has been emitted; it
        is missing altogether if all its readings were late.  Only the days on
        which a device's windows lack readings are compared window by window.
        """
        emitted = reduce(DataFrame.unionByName, [self.mean_runs(sink) for sink in MEAN_SINKS.values()])
        emitted = windows.by_day(emitted.where("measure = 'temperature'"))
        # One row for each window length.
        closed = F.broadcast(emitted.groupBy("minutes").agg(F.max("window_end").alias("closed_until")))
        arrived = self.complete_runs(("temperature",)).join(closed, "minutes")
        arrived = windows.closed_runs(arrived, F.col("closed_until")).drop("closed_until")
        arrived = written_once(windows.by_day(arrived), "arrived-readings")
        lacking = written_once(windows.fuller_days(arrived, emitted), "missed-readings")
        days = lacking.select(*windows.DEVICE_DAY).distinct()
        counted = windows.each_window(emitted.join(days, windows.DEVICE_DAY, "left_semi"))
        key = ["minutes", "devicename", "window_start", "window_end"]
        return (
            windows.each_window(lacking).select(*key, F.col("n").alias("readings"))
            .join(counted.select(*key, F.col("n").alias("counted")), key, "left")
            .select(*key, "readings", (F.col("readings") - F.coalesce("counted", F.lit(0).cast("bigint"))).alias("missed"))
            .where("missed > 0")
        )


class DocumentUpsert:
    """``foreachBatch`` sink merging emitted 15-minute windows into device documents.

    Micro-batch ``b`` writes snapshot version ``b + 1`` from the newest
    complete snapshot.  The temperature rows are picked inside the batch: a
    partition-column filter on the file stream itself breaks Spark's
    predicate pushdown once a micro-batch has no new files.  A batch whose version
    is already complete is a replay after a failure and does nothing, so every
    batch lands exactly once.  Old versions that this run wrote are removed.
    """

    def __init__(self, root: str):
        self.root = root
        self.written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        batch = batch.where(F.col("measure") == "temperature")
        if snapshots.is_complete(spark, self.root, version) or batch.isEmpty():
            return
        current = snapshots.read_latest(spark, self.root, schemas.DEVICE_DOCS)
        merged = state.merge_documents(current, state.latest_window_state(batch))
        snapshots.write_version(merged, self.root, version)
        self.written.append(version)
        # Readers have some micro-batches' time to finish with an old version.
        while len(self.written) > KEPT_VERSIONS:
            snapshots.remove_version(spark, self.root, self.written.pop(0))
