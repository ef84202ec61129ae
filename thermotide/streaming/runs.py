"""Streaming jobs over the stored tables, run until the input is consumed.

Each function takes ``(spark, data_dir)``, streams ``data_dir/messages.parquet``
(or ``detections.parquet``) through the streaming job with an
``availableNow`` trigger, and returns what its sinks hold afterwards.  Run
folders are fresh folders below the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermotide import schemas
from thermotide.config import JobOptions, new_run_dir, prepare_session
from thermotide.sources.tables import load_locations, input_partitions, read_table, table_path
from thermotide.streaming import feed
from thermotide.streaming.jobs import MEAN_SINKS, SensorStream, STAGE_ONE, STAGE_THREE, STAGE_TWO


def sensor_stream(
    spark: SparkSession, data_dir: str, messages_path: str | None = None, with_documents: bool = True,
    options: JobOptions | None = None, root: str | None = None,
) -> SensorStream:
    """The streaming job over a data folder's tables (messages from ``messages_path`` if given)."""
    prepare_session(spark)
    docs = read_table(spark, data_dir, "device_docs")
    if not with_documents:
        docs = docs.limit(0)
    return SensorStream(
        spark,
        messages_path or table_path(data_dir, "messages"),
        load_locations(spark, data_dir),
        docs,
        root or new_run_dir(spark, "sensor-stream"),
        options or JobOptions(on_error="quarantine"),
        parse_partitions=input_partitions(spark),
    )


def stream_decoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located readings written by the stream's readings sink (rejects go to quarantine)."""
    job = sensor_stream(spark, data_dir)
    job.run_available_now(("readings", "quarantine"))
    return job.table("readings").select(*schemas.LOCATED_COLUMNS)


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw archive as the stream writes it, read back."""
    job = sensor_stream(spark, data_dir)
    job.run_available_now(("raw_archive",))
    return job.archive("raw_archive")


def stream_processed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed archive as the stream writes it, read back."""
    job = sensor_stream(spark, data_dir)
    job.run_available_now(("processed_archive",))
    return job.archive("processed_archive")


def stream_temperature_mean_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute temperature windows the stream emitted once the watermark passed them."""
    job = sensor_stream(spark, data_dir)
    job.run_available_now(("means_15",))
    means = job.table("means_15").where(F.col("measure") == "temperature")
    return means.select(*schemas.MEAN_COLUMNS)


def stream_sliding_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six means as the stream emitted them, one sink per window length."""
    job = sensor_stream(spark, data_dir)
    job.run_available_now(("means_15", "means_30", "means_60"))
    return job.table("means_15").unionByName(job.table("means_30")).unionByName(job.table("means_60"))


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device state kept current from the emitted 15-minute windows alone."""
    job = sensor_stream(spark, data_dir, with_documents=False)
    job.run_available_now(("device_docs",))
    return job.documents()


def sensor_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sink of the streaming job; returns the served device documents."""
    job = sensor_stream(spark, data_dir)
    job.run_available_now()
    return job.documents()


def live_reading_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each located reading as it arrives, as a line of JSON.

    The tasks print, so the lines stand in the executors' error output (in
    local mode, that of this process) and no reading passes through the
    driver.  Returns the staged readings that were printed.
    """
    job = sensor_stream(spark, data_dir)
    job.run_available_now(("readings",))
    readings = job.table("readings").select(*schemas.LOCATED_COLUMNS)

    def show(row):
        print(row["line"], flush=True)

    printer = (
        spark.readStream.schema(readings.schema).parquet(job.out("readings"))
        .select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
        .writeStream.foreach(show)
        .option("checkpointLocation", job.checkpoint("console")).trigger(availableNow=True).start()
    )
    printer.awaitTermination()
    return readings


def _run_in_slices(job: SensorStream, messages: DataFrame, feed_dir: str, slices: int,
                   stop_after: int | None, sinks: tuple[str, ...]) -> None:
    """Land the messages slice by slice while the queries of ``sinks`` keep running.

    After each slice the queries are drained stage by stage, so each
    downstream micro-batch holds one upstream batch.  With ``stop_after`` the
    queries are stopped after that slice has landed but before it is drained,
    and restarted from their checkpoints.
    """
    stages = [[s for s in stage if s in sinks] for stage in (STAGE_ONE, STAGE_TWO, STAGE_THREE)]

    def started() -> dict[str, StreamingQuery]:
        return {s: job.start(s, {"processingTime": "0 seconds"}) for stage in stages for s in stage}

    queries = started()
    try:
        for i, part in enumerate(feed.publish_time_slices(messages, slices)):
            feed.land_slice(part, feed_dir, i)
            if stop_after is not None and i == stop_after:
                for q in queries.values():
                    q.stop()
                queries = started()
            for stage in stages:
                for s in stage:
                    queries[s].processAllAvailable()
    finally:
        for q in queries.values():
            q.stop()


def sliced_run(
    spark: SparkSession, data_dir: str, slices: int = 3, stop_after: int | None = None, sinks: tuple[str, ...] | None = None
) -> SensorStream:
    """The streaming job fed the messages in ``slices`` publish-time slices.

    ``sinks`` limits the run to some outputs (the staging query always runs).
    """
    root = new_run_dir(spark, "sensor-stream-sliced")
    job = sensor_stream(spark, data_dir, messages_path=feed.feed_glob(f"{root}/feed"), root=root)
    _run_in_slices(job, read_table(spark, data_dir, "messages"), f"{root}/feed", slices, stop_after,
                   STAGE_ONE + (sinks or STAGE_TWO + STAGE_THREE))
    return job


def stream_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the job after the second of three slices and resume from its checkpoints.

    Returns the device documents of the resumed run; an uninterrupted run
    fed the same slices ends with the same documents, archives and means.
    """
    return sliced_run(spark, data_dir, slices=3, stop_after=1).documents()


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and window, how many readings the windowed queries missed because they came late.

    The messages are fed in publish order, three slices, so a reading
    published late meets a watermark its event time has fallen behind.
    """
    return sliced_run(spark, data_dir, slices=3, sinks=tuple(MEAN_SINKS.values())).missed_readings()


def stream_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive reconciliation as the stream keeps it, for the buckets that are closed."""
    job = sensor_stream(spark, data_dir)
    job.run_available_now(("reconciliation",))
    return job.reconciliation()
