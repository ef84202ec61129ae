"""The producer side on Structured Streaming: publishing and the scan census.

Detections are read as a file stream.  Each output is its own query with its
own checkpoint under ``root/_checkpoints/<sink>``:

* ``messages``: every accepted reading as a bus message, through Spark's
  exactly-once Parquet file sink, so a stop and restart at any point neither
  loses nor repeats a message.
* ``quarantine``: publishable detections that carry no thermometer frame.
* ``census``: the devices that each scan discovered, kept current as detections
  arrive, however late.  Reading the census counts those of finished scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermotide import schemas
from thermotide.config import new_run_dir, prepare_session
from thermotide.operators import detections as det
from thermotide.plans.batch import with_message_ids
from thermotide.sources.tables import input_partitions, read_stream, read_table, table_path
from thermotide.streaming import feed
from thermotide.streaming.merged import MergedSummary

PRODUCER_SINKS = ("messages", "quarantine")
# Scans whose devices are stored together; a late detection rewrites those of so many scans.
SCANS_PER_PART = 10_000


def _scan_devices(detections: DataFrame) -> DataFrame:
    part = F.floor(F.col("scan_id") / SCANS_PER_PART).cast("string")
    return det.latest_detections(detections).withColumn("part", part)


def _merged_devices(devices: DataFrame) -> DataFrame:
    return devices.groupBy("part", "scan_id", "address").agg(F.max("latest").alias("latest"))


@dataclass
class ProducerStream:
    """One deployment of the streaming producer over a detections folder."""

    spark: SparkSession
    detections_path: str
    scan_runs_path: str
    root: str
    # Round-robin each micro-batch over this many tasks (see SensorStream).
    spread: int | None = None

    def out(self, sink: str) -> str:
        return f"{self.root}/{sink}"

    def checkpoint(self, sink: str) -> str:
        return f"{self.root}/_checkpoints/{sink}"

    def detections(self) -> DataFrame:
        prepare_session(self.spark)
        detections = read_stream(self.spark, self.detections_path, "detections")
        return detections.repartition(self.spread) if self.spread else detections

    def _writer(self, df: DataFrame, sink: str, trigger: dict):
        return df.writeStream.queryName(f"{sink}-{abs(hash(self.root)) % 10**8}").option(
            "checkpointLocation", self.checkpoint(sink)
        ).trigger(**trigger)

    def start(self, sink: str, trigger: dict) -> StreamingQuery:
        if sink == "messages":
            messages = with_message_ids(det.reading_messages(det.accepted_readings(self.detections())))
            return self._writer(messages, sink, trigger).format("parquet").start(self.out(sink))
        if sink == "quarantine":
            bad = det.rejected_detections(self.detections())
            return self._writer(bad, sink, trigger).format("parquet").start(self.out(sink))
        if sink == "census":
            return self._writer(self.detections(), sink, trigger).foreachBatch(self._devices()).start()
        raise ValueError(f"unknown sink {sink!r}")

    def _devices(self) -> MergedSummary:
        return MergedSummary(self.out("census"), "devices", schemas.SCAN_DEVICES, _scan_devices, _merged_devices)

    def messages(self) -> DataFrame:
        return self.spark.read.schema(schemas.MESSAGES).parquet(self.out("messages"))

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.out("quarantine"))

    def census(self) -> DataFrame:
        """Device and record counts of every scan that is over, from all detections so far."""
        scan_runs = self.spark.read.schema(schemas.SCAN_RUNS).parquet(self.scan_runs_path)
        devices = self._devices().read(self.spark).select("scan_id", "address", F.col("latest.name").alias("name"))
        return det.census_of_devices(devices, scan_runs)


def _run_in_slices(job: ProducerStream, sinks: tuple[str, ...], detections: DataFrame, feed_dir: str,
                   slices: int, stop_after: int | None) -> None:
    """Land detections in epoch slices while the queries run; optionally stop and restart them."""
    queries = {s: job.start(s, {"processingTime": "0 seconds"}) for s in sinks}
    try:
        for i, part in enumerate(feed.publish_time_slices(detections, slices, column="epoch")):
            feed.land_slice(part, feed_dir, i)
            if stop_after is not None and i == stop_after:
                for q in queries.values():
                    q.stop()
                queries = {s: job.start(s, {"processingTime": "0 seconds"}) for s in sinks}
            for q in queries.values():
                q.processAllAvailable()
    finally:
        for q in queries.values():
            q.stop()


def producer_stream(spark: SparkSession, data_dir: str, detections_path: str | None = None,
                    root: str | None = None) -> ProducerStream:
    return ProducerStream(
        spark,
        detections_path or table_path(data_dir, "detections"),
        table_path(data_dir, "scan_runs"),
        root or new_run_dir(spark, "producer-stream"),
        spread=input_partitions(spark),
    )


def sliced_producer(spark: SparkSession, data_dir: str, sinks: tuple[str, ...], slices: int = 3,
                    stop_after: int | None = None) -> ProducerStream:
    """The producer fed the detections in ``slices`` capture-time slices."""
    root = new_run_dir(spark, "producer-stream-sliced")
    job = producer_stream(spark, data_dir, detections_path=feed.feed_glob(f"{root}/feed"), root=root)
    _run_in_slices(job, sinks, read_table(spark, data_dir, "detections"), f"{root}/feed", slices, stop_after)
    return job


def stream_producer_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish detections as a stream that is stopped after the first of three slices and resumed.

    Returns the published messages; the quarantine sits beside them.
    """
    job = sliced_producer(spark, data_dir, PRODUCER_SINKS, slices=3, stop_after=0)
    return job.messages().select("value", "attributes", "publish_time")


def stream_scan_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census of every finished scan, as the stream writes it."""
    job = producer_stream(spark, data_dir)
    job.start("census", {"availableNow": True}).awaitTermination()
    return job.census()
