"""Batch jobs over the stored tables.

Every public function takes ``(spark, data_dir)``: ``data_dir`` holds the
input tables as ``<name>.parquet``.  Jobs that write (archives, state tables,
message tables) put their output under a fresh folder below the shared
``spark.checkpoint.dir`` and return what they read back, so the result shows
what a downstream reader would see.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide import schemas
from thermotide.config import ARCHIVE_BUCKET_SECONDS, JobOptions, new_run_dir, prepare_session
from thermotide.operators import detections as det
from thermotide.operators import messages as msg
from thermotide.operators import state, windows
from thermotide.functions.sensor import bucket_name, bucket_start
from thermotide.sources import archive, snapshots
from thermotide.sources.tables import load_locations, read_input, read_table, written_once

# Default point in time for the device-state-as-of report.
DEFAULT_AS_OF = "2024-03-11 00:00:00"


# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_input(spark, data_dir, "messages")


def decoded(spark: SparkSession, data_dir: str, temperature_mode: str = "byte_sum") -> DataFrame:
    """Every message with its parse, frame decode and event time."""
    return msg.decode_frames(msg.parse_messages(_messages(spark, data_dir)), temperature_mode)


def classified(spark: SparkSession, data_dir: str, temperature_mode: str = "byte_sum") -> DataFrame:
    """Every message with its room and quarantine reason (null for good readings)."""
    return msg.classify(decoded(spark, data_dir, temperature_mode), load_locations(spark, data_dir))


def _located(spark: SparkSession, data_dir: str, temperature_mode: str = "byte_sum") -> DataFrame:
    return msg.located(classified(spark, data_dir, temperature_mode))


def _detections(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_input(spark, data_dir, "detections")


# ---------------------------------------------------------------------------
# Messages to readings
# ---------------------------------------------------------------------------


def messages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus deliveries with their event time and which rule supplied it."""
    parsed = msg.parse_messages(_messages(spark, data_dir))
    return parsed.select("message_id", "value", "attributes", "publish_time", "event_time", "event_source")


def utf8_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload text under strict UTF-8, null with valid=false when invalid."""
    text = msg.utf8_text(F.col("value"))
    return _messages(spark, data_dir).select("message_id", text.alias("text"), text.isNotNull().alias("valid"))


def record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reading fields parsed from each UTF-8 payload, with ok."""
    parsed = msg.parse_messages(_messages(spark, data_dir)).where("valid")
    return parsed.select("message_id", "epoch", "device", "devicename", "rssi", "advertisement", "ok")


def _decoded_readings(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    rows = decoded(spark, data_dir, mode).where(F.col("ok") & F.col("frame_ok"))
    return rows.select(*schemas.DECODED_COLUMNS)


def decoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of well-formed messages, temperature as the byte sum."""
    return _decoded_readings(spark, data_dir, "byte_sum")


def decoded_readings_int16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings, temperature as signed big-endian tenths."""
    return _decoded_readings(spark, data_dir, "int16")


def locations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name-to-room mapping, refused when a name occurs twice."""
    prepare_session(spark)
    return load_locations(spark, data_dir)


def located_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings whose device the mapping knows, with the room."""
    return _located(spark, data_dir).select(*schemas.LOCATED_COLUMNS)


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that is not a located reading, with the first reason."""
    return msg.rejected(classified(spark, data_dir)).select("message_id", "value", "publish_time", "reason")


def unknown_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertised names that decode but have no room: how often, how many addresses, when."""
    unknown = classified(spark, data_dir).where(F.col("reason") == "unknown_device")
    return unknown.groupBy("devicename").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("device").alias("addresses"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def measure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per located reading: its temperature and its humidity."""
    rows = F.array(
        F.struct(F.lit("temperature").alias("measure"), F.col("temperature").alias("value")),
        F.struct(F.lit("humidity").alias("measure"), F.col("humidity").cast("double").alias("value")),
    )
    return _located(spark, data_dir).select("devicename", "event_time", F.inline(rows))


# ---------------------------------------------------------------------------
# Sliding means and device state
# ---------------------------------------------------------------------------


def mean_table(spark: SparkSession, data_dir: str, measure: str, minutes: int, temperature_mode: str = "byte_sum") -> DataFrame:
    """One per-device sliding mean table."""
    readings = _located(spark, data_dir, temperature_mode)
    means = windows.sliding_means(readings, (minutes,), (measure,))
    return windows.single_mean(means, measure, minutes)


def temperature_mean_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_table(spark, data_dir, "temperature", 15)


def temperature_mean_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_table(spark, data_dir, "temperature", 30)


def temperature_mean_60m(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_table(spark, data_dir, "temperature", 60)


def humidity_mean_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_table(spark, data_dir, "humidity", 15)


def humidity_mean_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_table(spark, data_dir, "humidity", 30)


def humidity_mean_60m(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_table(spark, data_dir, "humidity", 60)


def temperature_mean_15m_int16(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_table(spark, data_dir, "temperature", 15, "int16")


def write_mean_tables(readings: DataFrame, path: str) -> None:
    """The six mean tables of ``readings``, each in its own folder ``measure=../minutes=..``.

    Neighbouring windows with the same readings are stored as one row.
    """
    sums = written_once(windows.minute_sums(readings), "minute-sums")
    runs = windows.mean_runs(sums, tasks=windows.tasks_for(sums))
    runs.write.mode("errorifexists").partitionBy("measure", "minutes").parquet(path)


def read_mean_runs(spark: SparkSession, path: str) -> DataFrame:
    """The mean tables as they are stored, in runs of windows."""
    return spark.read.schema(schemas.MEANS).option("basePath", path).parquet(path)


def read_mean_tables(spark: SparkSession, path: str) -> DataFrame:
    """The mean tables, one row for each window."""
    return windows.each_window(read_mean_runs(spark, path))


def sliding_means_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six means in one pass, written as six tables and read back as one."""
    out = new_run_dir(spark, "sliding-means")
    write_mean_tables(_located(spark, data_dir), out)
    return read_mean_tables(spark, out)


def _state_from_readings(readings: DataFrame, as_of=None) -> DataFrame:
    if as_of is not None:
        # A window ending by as_of holds only readings before as_of.
        readings = readings.where(F.col("event_time") < F.lit(as_of).cast("timestamp"))
        means = windows.single_mean(windows.sliding_means(readings, (15,), ("temperature",)), "temperature", 15)
        return state.latest_window_state(means, as_of)
    return windows.latest_mean(readings, 15)


def device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's latest 15-minute mean, written as a keyed state table."""
    root = new_run_dir(spark, "device-state")
    snapshots.write_version(_state_from_readings(_located(spark, data_dir)), root, 1)
    return snapshots.read_latest(spark, root, schemas.DEVICE_DOCS)


def device_state_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Device state as it stood at ``as_of`` (UTC): windows ended by then only."""
    return _state_from_readings(_located(spark, data_dir), as_of)


def device_docs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new device state into the served documents as a new snapshot.

    The store starts from the served documents (version 0); the merge is
    version 1.  Writing version 1 again is a no-op, so a replay changes
    nothing.
    """
    prepare_session(spark)
    root = new_run_dir(spark, "device-docs")
    docs = read_table(spark, data_dir, "device_docs")
    snapshots.write_version(docs, root, 0)
    merged = state.merge_documents(
        snapshots.read_latest(spark, root, schemas.DEVICE_DOCS), _state_from_readings(_located(spark, data_dir))
    )
    snapshots.write_version(merged, root, 1)
    return snapshots.read_latest(spark, root, schemas.DEVICE_DOCS)


# ---------------------------------------------------------------------------
# Archives
# ---------------------------------------------------------------------------


def raw_lines(parsed_rows: DataFrame) -> DataFrame:
    text = msg.utf8_text(F.col("value"))
    return archive.archive_lines(parsed_rows.where("valid").withColumn("_line", text), "_line")


def processed_lines(located_rows: DataFrame) -> DataFrame:
    return archive.archive_lines(located_rows.withColumn("_line", msg.processed_record_text()), "_line")


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every UTF-8 message's text in five-minute event-time folders, read back."""
    out = new_run_dir(spark, "raw-archive")
    archive.write_archive(raw_lines(msg.parse_messages(_messages(spark, data_dir))), out)
    return archive.read_archive(spark, out)


def processed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located reading as eleven-field record text, in event-time folders."""
    out = new_run_dir(spark, "processed-archive")
    archive.write_archive(processed_lines(_located(spark, data_dir)), out)
    return archive.read_archive(spark, out)


def typed_archive(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """Each located reading with its typed columns, in event-time folders of ``file_format`` files."""
    path = new_run_dir(spark, "typed-archive")
    archive.write_typed_archive(_located(spark, data_dir).select(*schemas.LOCATED_COLUMNS), path, file_format)
    return archive.read_typed_archive(spark, path, schemas.LOCATED, file_format)


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-minute bucket: raw and processed lines against quarantine reasons."""
    return reconciled(classified(spark, data_dir)).drop("latest", "bucket_end")


def reconciled(rows: DataFrame) -> DataFrame:
    """Counts of each five-minute bucket, with its end and its latest event time."""
    width = F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {ARCHIVE_BUCKET_SECONDS})")
    counts = [F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in msg.REASONS]
    return rows.groupBy(bucket_name(F.col("event_time")).alias("window_start")).agg(
        F.max("event_time").alias("latest"),
        (F.max(bucket_start(F.col("event_time"))) + width).alias("bucket_end"),
        F.count(F.when(F.col("valid"), 1)).alias("raw_records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("processed_records"),
        *counts,
    )


def archive_as_messages(lines: DataFrame) -> DataFrame:
    """Archive lines as messages without attributes or publish time."""
    return lines.select(
        F.lit(None).cast("string").alias("message_id"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.create_map().cast("map<string,string>").alias("attributes"),
        F.lit(None).cast("timestamp").alias("publish_time"),
    )


def raw_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 15-minute temperature means from the raw archive alone."""
    out = new_run_dir(spark, "raw-archive")
    archive.write_archive(raw_lines(msg.parse_messages(_messages(spark, data_dir))), out)
    replayed = archive_as_messages(archive.read_archive(spark, out))
    rows = msg.classify(msg.decode_frames(msg.parse_messages(replayed)), load_locations(spark, data_dir))
    means = windows.sliding_means(msg.located(rows), (15,), ("temperature",))
    return windows.single_mean(means, "temperature", 15)


# ---------------------------------------------------------------------------
# The whole job, replayed over stored messages
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class SensorJobPaths:
    root: str

    @property
    def staged(self) -> str:
        return f"{self.root}/staged"

    @property
    def raw_archive(self) -> str:
        return f"{self.root}/unprocessed"

    @property
    def processed_archive(self) -> str:
        return f"{self.root}/processed"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def means(self) -> str:
        return f"{self.root}/means"

    @property
    def device_docs(self) -> str:
        return f"{self.root}/device_docs"


def run_sensor_job(
    spark: SparkSession, data_dir: str, options: JobOptions = JobOptions(), root: str | None = None
) -> SensorJobPaths:
    """Decode, locate, archive, quarantine, six means and device documents.

    Messages are parsed once and staged as Parquet in the run folder; that
    cuts lineage and lets every output read the same rows.  Under the fail
    policy a single quarantined row stops the job before any output exists.
    """
    prepare_session(spark)
    paths = SensorJobPaths(root or new_run_dir(spark, "sensor-job"))
    rows = classified(spark, data_dir, options.temperature_mode)
    if options.on_error == "fail":
        rows = msg.fail_on_rejects(rows)
    rows.select(*schemas.STAGED_COLUMNS).write.mode("errorifexists").parquet(paths.staged)
    staged = spark.read.schema(schemas.STAGED).parquet(paths.staged)
    good = msg.located(staged)
    archive.write_archive(raw_lines(staged), paths.raw_archive)
    archive.write_archive(processed_lines(good), paths.processed_archive)
    msg.rejected(staged).select("message_id", "value", "publish_time", "reason").write.parquet(paths.quarantine)
    write_mean_tables(good, paths.means)
    means_15 = windows.single_mean(read_mean_runs(spark, paths.means), "temperature", 15)
    snapshots.write_version(read_table(spark, data_dir, "device_docs"), paths.device_docs, 0)
    merged = state.merge_documents(
        snapshots.read_latest(spark, paths.device_docs, schemas.DEVICE_DOCS), state.latest_window_state(means_15)
    )
    snapshots.write_version(merged, paths.device_docs, 1)
    return paths


def sensor_batch_job(
    spark: SparkSession, data_dir: str, on_error: str = "fail", temperature_mode: str = "byte_sum"
) -> DataFrame:
    """The sensor job over stored messages; returns the final device documents."""
    paths = run_sensor_job(spark, data_dir, JobOptions(temperature_mode=temperature_mode, on_error=on_error))
    return snapshots.read_latest(spark, paths.device_docs, schemas.DEVICE_DOCS)


def sensor_batch_job_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor job with bad messages set aside instead of stopping it."""
    return sensor_batch_job(spark, data_dir, on_error="quarantine")


# ---------------------------------------------------------------------------
# Producer side
# ---------------------------------------------------------------------------


def vendor_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections whose address carries the vendor prefix."""
    return det.vendor_detections(_detections(spark, data_dir))


def accepted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-field readings of the publishable detections."""
    return det.accepted_readings(_detections(spark, data_dir))


def rejected_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishable detections that carry no thermometer frame."""
    return det.rejected_detections(_detections(spark, data_dir))


def with_message_ids(messages: DataFrame) -> DataFrame:
    return messages.select(F.expr("uuid()").alias("message_id"), "value", "attributes", "publish_time")


def publish_messages(
    spark: SparkSession, data_dir: str, root: str, on_error: str = "fail"
) -> str:
    """Write the producer's messages (and its quarantine) under root; returns the message path."""
    JobOptions(on_error=on_error)
    detections = _detections(spark, data_dir)
    if on_error == "fail":
        detections = det.fail_on_missing_frames(detections)
    else:
        det.rejected_detections(detections).write.mode("errorifexists").parquet(f"{root}/quarantine")
    messages = with_message_ids(det.reading_messages(det.accepted_readings(detections)))
    messages.write.mode("errorifexists").parquet(f"{root}/messages")
    return f"{root}/messages"


def producer_publish(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Captured detections to bus messages, read back as the message source would."""
    root = new_run_dir(spark, "producer")
    path = publish_messages(spark, data_dir, root, on_error)
    return spark.read.schema(schemas.MESSAGES).parquet(path).select("value", "attributes", "publish_time")


def message_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted readings, read the messages back and decode them."""
    prepare_session(spark)
    root = new_run_dir(spark, "round-trip")
    messages = with_message_ids(det.reading_messages(det.accepted_readings(_detections(spark, data_dir))))
    messages.write.mode("errorifexists").parquet(f"{root}/messages")
    back = msg.parse_messages(spark.read.schema(schemas.MESSAGES).parquet(f"{root}/messages"))
    return back.select("epoch", "device", "devicename", "rssi", "advertisement", "event_time")


def scan_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan, discovered vendor devices under each advertised name."""
    return det.scan_name_counts(_detections(spark, data_dir))


def scan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan, distinct vendor names and discovered vendor devices."""
    return det.scan_totals(_detections(spark, data_dir))


def scan_census_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census log of finished scans, written as a table and read back."""
    out = new_run_dir(spark, "scan-census")
    census = det.scan_census(_detections(spark, data_dir), read_table(spark, data_dir, "scan_runs"))
    census.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def scanner_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scanning host's scans, failures and yield by day, written as a table and read back."""
    out = new_run_dir(spark, "scanner-health")
    health = det.scanner_health(_detections(spark, data_dir), read_table(spark, data_dir, "scan_runs"))
    health.write.mode("errorifexists").parquet(out)
    return spark.read.schema(health.schema).parquet(out)
