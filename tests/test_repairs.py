"""Repairs of an archive and of live means, and the streamed redelivery report.

Messages that the tests build are made up.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from thermotide import schemas
from thermotide.operators import messages as msg
from thermotide.plans import batch, temperature_repair
from thermotide.sources.store import TableStore
from thermotide.streaming import  live_means, runs

NOON = dt.datetime(2024, 3, 5, 12)


def _bag(frame):
    return Counter(map(tuple, frame.collect()))


def _archived(store, spark, folder, mode="byte_sum"):
    temperature_repair.add_lines(store, batch.processed_lines(msg.located(batch.classified(spark, folder, mode))))
    return store


def test_temperatures_are_corrected_from_the_archive_alone(spark, table_dir, tmp_path):
    names = ["a", "'temperature': 1.0, 'x", "b'\\x00', \"q\"", "line\nbreak\x1b"]
    frames = [(0, 200), (1, 0), (255, 255), (128, 0), (39, 92), (0, 0)]
    rows = []
    for i, (high, low) in enumerate(frames * 4):
        name, at = names[i // 6], NOON + dt.timedelta(minutes=i % 6 * 5)
        record = {"epoch": at.timestamp() * 1000, "devicename": name, "device": "'advertisement': b'1'",
                  "advertisement": bytes([39, 34, 92, 10, 0, 0, high, low, 40, 90, 0, 0, 1])}
        rows.append((f"m{i}", bytearray(str(record).encode()), {"epoch": str(int((at - dt.datetime(1970, 1, 1)).total_seconds() * 1000))}, at))
    table_dir("locations", [(name, f"{{'temperature': {name}") for name in names])
    folder = table_dir("messages", [*rows, rows[1]])
    store = _archived(TableStore(spark, str(tmp_path / "archive")), spark, folder)
    before = set(store.folders())
    temperature_repair.correct_temperatures(store)
    right = _archived(TableStore(spark, str(tmp_path / "right")), spark, folder, "int16")
    assert _bag(temperature_repair.archived_records(store)) == _bag(temperature_repair.archived_records(right))
    after = set(store.folders())
    # The first and the last five minutes hold no frame with a first byte above 0.
    assert {f.part for f in before & after} == {"20240305T1200", "20240305T1225"}
    temperature_repair.correct_temperatures(store)
    assert set(store.folders()) == after


def test_a_failed_correction_leaves_the_old_archive(spark, small_dir, tmp_path, monkeypatch):
    store = _archived(TableStore(spark, str(tmp_path / "archive")), spark, small_dir)
    before = _bag(temperature_repair.archived_records(store))
    assert before == _bag(batch.processed_archive(spark, small_dir))

    def full(*args, **kwargs):
        raise OSError("made up")

    with monkeypatch.context() as patch:
        patch.setattr(store, "write", full)
        with pytest.raises(OSError, match="made up"):
            temperature_repair.correct_temperatures(store)
    assert _bag(temperature_repair.archived_records(store)) == before


def test_late_readings_complete_the_live_means(spark, small_dir):
    job = runs.sliced_run(spark, small_dir, slices=3)
    live_means.keep_means(job)
    emitted = {tuple(r[:5]): r.n for r in live_means.live_means(job).collect()}
    live_means.add_late_readings(job)
    watermark = batch.messages_ingest(spark, small_dir).agg(F.max("event_time")).first()[0] - dt.timedelta(minutes=2)
    want = _bag(batch.sliding_means_all(spark, small_dir).where(F.col("window_end") <= F.lit(watermark)))
    repaired = _bag(live_means.live_means(job))
    assert repaired == want
    now = {row[:5]: row[5] for row in repaired}
    assert all(now[window] >= n for window, n in emitted.items()) and now != emitted
    store = TableStore(spark, job.out("live_means"))
    folders = store.folders()
    live_means.keep_means(job)
    live_means.add_late_readings(job)
    assert store.folders() == folders
