"""Archives: processed lines parse back to the readings, and the raw archive replays."""

from __future__ import annotations

import ast
import datetime as dt
from collections import Counter

import pytest

from thermotide.plans import batch
from thermotide.sources import archive

KEYS = ["epoch", "device", "devicename", "RSSI", "advertisement", "utc", "temperature", "humidity",
        "battery", "packet_counter", "location"]


def test_processed_lines_parse_back_exactly(spark, small_dir):
    lines = batch.processed_archive(spark, small_dir).collect()
    readings = batch.located_readings(spark, small_dir).collect()
    parsed = []
    for line in lines:
        d = ast.literal_eval(line.value)
        keys = list(d)
        assert keys == [k for k in KEYS if k in keys] and {"device", "RSSI"} >= set(KEYS) - set(keys)
        parsed.append(tuple(d.get(k) for k in KEYS))
    want = [
        (r.epoch, r.device, r.devicename, r.rssi, bytes(r.advertisement), r.utc, r.temperature, r.humidity,
         r.battery, r.packet_counter, r.location)
        for r in readings
    ]
    assert Counter(parsed) == Counter(want)


def test_raw_archive_keeps_every_utf8_message(spark, small_dir):
    raw = Counter(r.value for r in batch.raw_archive(spark, small_dir).collect())
    texts = Counter(r.text for r in batch.utf8_decode(spark, small_dir).collect() if r.valid)
    assert raw == texts


def test_reconciliation_law(spark, small_dir):
    for r in batch.archive_reconciliation(spark, small_dir).collect():
        assert r.raw_records == r.processed_records + r.malformed_record + r.short_frame + r.unknown_device


@pytest.fixture()
def payload_timed_dir(table_dir):
    # Made-up readings without attributes, so event time comes from the payload.
    import datetime as dt

    frame = bytes([0xA4, 0xC1, 0x38, 0, 0, 1, 0, 200, 50, 90, 0x0B, 0xB8, 7])
    rows = []
    for i in range(60):
        text = str({"epoch": 1710590400000.5 + i * 37_000.25, "devicename": "d%d" % (i % 3),
                    "advertisement": frame[:7] + bytes([i]) + frame[8:]})
        rows.append((f"p{i}", bytearray(text.encode()), {}, dt.datetime(2024, 3, 17)))
    table_dir("locations", [("d0", "a"), ("d1", "b"), ("d2", "c")])
    return table_dir("messages", rows)


def test_replay_equals_direct_means(spark, payload_timed_dir):
    replay = batch.raw_archive_replay(spark, payload_timed_dir).collect()
    direct = batch.temperature_mean_15m(spark, payload_timed_dir).collect()
    assert Counter(tuple(r) for r in replay) == Counter(tuple(r) for r in direct)
