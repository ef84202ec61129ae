"""The streaming jobs give the batch results, including across a stop and restart."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from thermotide import schemas
from thermotide.operators import state
from thermotide.plans import batch
from thermotide.sources import snapshots
from thermotide.sources.tables import read_table
from thermotide.streaming import producer, runs
from thermotide.streaming.jobs import DocumentUpsert, KEPT_VERSIONS


def _bag(df):
    return Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect())


def test_stream_readings_and_raw_archive_match_batch(spark, small_dir):
    job = runs.sensor_stream(spark, small_dir)
    job.run_available_now(("readings", "quarantine", "raw_archive"))
    cols = [c for c in schemas.LOCATED_COLUMNS if c != "advertisement"]
    assert _bag(job.table("readings").select(*cols)) == _bag(batch.located_readings(spark, small_dir).select(*cols))
    assert _bag(job.table("quarantine").select("message_id", "reason")) == _bag(
        batch.rejected_readings(spark, small_dir).select("message_id", "reason"))
    assert _bag(job.archive("raw_archive")) == _bag(batch.raw_archive(spark, small_dir))


def _final_watermark(spark, folder):
    """Greatest event time of the messages less the two-minute delay."""
    latest = batch.messages_ingest(spark, folder).agg(F.max("event_time")).first()[0]
    return latest - dt.timedelta(minutes=2)


def test_stream_windows_are_the_closed_batch_windows(spark, small_dir):
    streamed = runs.stream_temperature_mean_15m(spark, small_dir)
    closed = batch.temperature_mean_15m(spark, small_dir).where(
        F.col("window_end") <= F.lit(_final_watermark(spark, small_dir))
    )
    assert streamed.count() > 0
    key = ["devicename", "window_start", "window_end", "n"]
    assert _bag(streamed.select(*key)) == _bag(closed.select(*key))
    joined = streamed.alias("s").join(closed.alias("b"), ["devicename", "window_start"])
    assert joined.where(F.abs(F.col("s.mean") - F.col("b.mean")) > 1e-9).count() == 0


def test_stream_state_is_state_as_of_final_watermark(spark, small_dir):
    streamed = runs.stream_device_state(spark, small_dir)
    as_of = batch.device_state_as_of(spark, small_dir, _final_watermark(spark, small_dir).isoformat(sep=" "))
    got = {r.devicename: (r.window_end, r.trailing_15_min_temperature) for r in streamed.collect()}
    want = {r.devicename: (r.window_end, r.trailing_15_min_temperature) for r in as_of.collect()}
    assert got.keys() == want.keys()
    for name, (end, mean) in want.items():
        assert got[name][0] == end and abs(got[name][1] - mean) < 1e-9


def test_restart_matches_uninterrupted_run(spark, small_dir):
    whole = runs.sliced_run(spark, small_dir, slices=3)
    resumed = runs.sliced_run(spark, small_dir, slices=3, stop_after=1)
    assert _bag(resumed.documents()) == _bag(whole.documents())
    assert _bag(resumed.archive("processed_archive")) == _bag(whole.archive("processed_archive"))
    assert _bag(resumed.table("means_60")) == _bag(whole.table("means_60"))


def test_stream_producer_survives_restart(spark, small_dir):
    streamed = producer.stream_producer_publish(spark, small_dir).select("value", "attributes")
    once = batch.producer_publish(spark, small_dir).select("value", "attributes")
    as_text = [F.hex("value").alias("v"), F.to_json("attributes").alias("a")]
    assert _bag(streamed.select(*as_text)) == _bag(once.select(*as_text))


def test_stream_census_equals_the_batch_census(spark, small_dir):
    streamed = producer.stream_scan_census(spark, small_dir)
    full = batch.scan_census_job(spark, small_dir)
    cols = ["scan_id", "scanner", "started_at", "device_count", "record_count"]
    assert _bag(streamed.select(*cols)) == _bag(full.select(*cols))


@pytest.mark.parametrize("policy", ["fail"])
def test_fail_policy_stops_on_a_bad_message(spark, data_root, policy):
    with pytest.raises(Exception):
        batch.sensor_batch_job(spark, f"{data_root.rstrip('/')}/odd", on_error=policy)


def test_stream_census_on_built_scans(spark, table_dir):
    # Made-up scans: one heard only foreign devices, one is never finished, and one holds a tie on epoch between two names.
    base = dt.datetime(2024, 3, 16, 12, 0)

    def ms(t):
        return (t - dt.datetime(1970, 1, 1)).total_seconds() * 1000

    runs_rows, det_rows = [], []
    for s in range(12):
        start = base + dt.timedelta(minutes=10 * s)
        runs_rows.append((s, f"node-{s % 2}", start, None if s == 5 else start + dt.timedelta(seconds=20)))
        for k in range(4):
            t = ms(start + dt.timedelta(seconds=5 * k))
            addr = "A4:C1:38:00:00:0%d" % (k % 3) if s != 3 else "A4:C1:39:00:00:01"
            det_rows.append((s, t, addr, f"n{k % 2}", -60, None))
    det_rows.append((7, ms(base + dt.timedelta(minutes=70, seconds=5)), "A4:C1:38:00:00:09", "zz", -50, None))
    det_rows.append((7, ms(base + dt.timedelta(minutes=70, seconds=5)), "A4:C1:38:00:00:09", None, -50, None))
    table_dir("scan_runs", runs_rows)
    folder = table_dir("detections", det_rows)
    streamed = {r.scan_id: (r.device_count, r.record_count) for r in producer.stream_scan_census(spark, folder).collect()}
    full = {r.scan_id: (r.device_count, r.record_count) for r in batch.scan_census_job(spark, folder).collect()}
    assert set(streamed) == {s for s in range(12) if s != 5}
    assert streamed == full
    assert streamed[3] == (0, 0)
    assert streamed[7] == (3, 4)


def test_stream_job_documents_merge_the_served_ones(spark, small_dir):
    docs = runs.sensor_stream_job(spark, small_dir)
    as_of = batch.device_state_as_of(spark, small_dir, _final_watermark(spark, small_dir).isoformat(sep=" "))
    want = state.merge_documents(read_table(spark, small_dir, "device_docs"), as_of)
    rounded = [F.col("devicename"), F.round("trailing_15_min_temperature", 9), F.col("window_end")]
    assert _bag(docs.select(*rounded)) == _bag(want.select(*rounded))


def test_live_feed_prints_every_reading_within_the_tasks(small_dir, tmp_path):
    # A process of its own, whose error output holds what its tasks print.
    program = f"""
from pyspark.sql import SparkSession
from thermotide.streaming import runs
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", {str(tmp_path)!r}).getOrCreate())
print("readings", runs.live_reading_feed(spark, {small_dir!r}).count())
spark.stop()
"""
    done = subprocess.run(
        [sys.executable, "-c", program], cwd=Path(runs.__file__).parents[2], capture_output=True, text=True, check=True, timeout=300
    )
    printed = [line for line in done.stderr.splitlines() if '{"' in line and '"devicename":' in line]
    assert f"readings {len(printed)}" in done.stdout.splitlines() and printed


def test_reconciliation_adds_late_messages(spark, small_dir):
    job = runs.sliced_run(spark, small_dir, slices=3, stop_after=1)
    closed = F.to_timestamp("window_start", "yyyyMMdd'T'HHmm") + F.expr("interval 5 minutes") <= F.lit(_final_watermark(spark, small_dir))
    want = batch.archive_reconciliation(spark, small_dir)
    assert _bag(job.reconciliation().select(*want.columns)) == _bag(want.where(closed))
    # A micro-batch that comes again changes nothing.
    job._bucket_counts()(job.spark.read.schema(schemas.STAGED).parquet(job.out("staged")), 0)
    assert _bag(job.reconciliation().select(*want.columns)) == _bag(want.where(closed))


def test_missed_readings_are_what_emitted_windows_lack(spark, small_dir):
    job = runs.sliced_run(spark, small_dir, slices=3)
    missed = {(r.minutes, r.devicename, r.window_start): (r.readings, r.missed) for r in job.missed_readings().collect()}
    assert missed
    for minutes, sink in ((15, "means_15"), (60, "means_60")):
        emitted = {(r.devicename, r.window_start): r.n for r in job.table(sink).where("measure = 'humidity'").collect()}
        until = max(start for _, start in emitted)
        for r in getattr(batch, f"humidity_mean_{minutes}m")(spark, small_dir).where(F.col("window_start") <= until).collect():
            lacking = r.n - emitted.get((r.devicename, r.window_start), 0)
            assert missed.get((minutes, r.devicename, r.window_start), (r.n, 0)) == (r.n, lacking)


def test_raw_archive_goes_on_with_a_faulty_mapping(spark, table_dir):
    at = dt.datetime(2024, 3, 5)
    rows = [(f"m{i}", bytearray(b"x" * (i % 50)), {}, at) for i in range(20_000)]  # Made up, all in one bucket.
    rows.append(("quiet", bytearray(b"y"), {}, at + dt.timedelta(hours=1)))
    table_dir("locations", [("a", "x"), ("a", "y")])
    table_dir("device_docs", [])
    job = runs.sensor_stream(spark, table_dir("messages", rows))
    job.run_available_now(("raw_archive",))
    assert job.archive("raw_archive").count() == len(rows)
    files = Counter(Path(f).parent.name for f in spark.read.text(job.out("raw_archive")).inputFiles())
    assert files["window_start=20240305T0000"] > 2 and files["window_start=20240305T0100"] == 1


def test_census_counts_detections_that_come_late(spark, table_dir):
    start = dt.datetime(2024, 3, 16, 12)
    table_dir("scan_runs", [(1, "node", start, start)])
    folder = table_dir("detections", [(1, 1.0, "A4:C1:38:01", "a", -60, None)])
    job = producer.producer_stream(spark, folder)
    job.start("census", {"availableNow": True}).awaitTermination()
    assert [(r.device_count, r.record_count) for r in job.census().collect()] == [(1, 1)]
    late = [(1, 2.0, "A4:C1:38:02", "b", -60, None), (1, 3.0, "A4:C1:38:01", "b", -60, None)]
    spark.createDataFrame(late, schemas.DETECTIONS).write.mode("append").parquet(job.detections_path)
    job.start("census", {"availableNow": True}).awaitTermination()
    assert [(r.device_count, r.record_count) for r in job.census().collect()] == [(1, 2)]


def test_document_store_stays_small(spark, tmp_path):
    root = str(tmp_path / "docs")
    snapshots.write_version(spark.createDataFrame([], schemas.DEVICE_DOCS), root, 0)
    upsert = DocumentUpsert(root)
    start = dt.datetime(2024, 3, 5)
    for i in range(30):
        end = start + dt.timedelta(minutes=i)
        upsert(spark.createDataFrame([(f"d{i % 4}", end, end, 1, float(i), 15, "temperature")], schemas.MEANS).coalesce(1), i)
    assert len(snapshots.folder_names(spark, root)) == KEPT_VERSIONS + 1
    assert {r[0]: r[1] for r in snapshots.read_latest(spark, root, schemas.DEVICE_DOCS).collect()} == {f"d{i % 4}": float(i) for i in range(26, 30)}
