"""Reports on built readings, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from thermotide.plans import batch

START = dt.datetime(2024, 3, 5, 22, 0)


@pytest.fixture()
def folder(table_dir):
    """Made-up messages of three devices: (device, minutes from the start, humidity, battery, millivolts)."""
    readings = [("a", 0, 40, 90, 3000), ("a", 60, 255, 80, 2900), ("a", 121, 50, 15, 2500), ("a", 121, 60, 15, 2400),
                ("b", 5, 255, 20, 2600), ("b", 500, 30, 101, 3100), ("lost", 10, 10, 5, 2000)]
    rows = []
    for i, (name, minute, humidity, battery, millivolts) in enumerate(readings):
        time = START + dt.timedelta(minutes=minute)
        frame = bytes([0xA4, 0xC1, 0x38, 0, 0, 1, 0, 200, humidity, battery, *millivolts.to_bytes(2, "big"), 7])
        millis = (time - dt.datetime(1970, 1, 1)).total_seconds() * 1000
        text = str({"epoch": millis, "devicename": name, "advertisement": frame})
        rows.append((f"m{i}", bytearray(text.encode()), {}, time))
    rows += [rows[0], ("m90", rows[0][1], {}, START + dt.timedelta(minutes=7)), ("m91", rows[0][1], {}, START),
             ("m92", bytearray(b"scrap"), {}, START), ("m93", bytearray(b"scrap"), {}, START)]
    table_dir("locations", [("a", "x"), ("b", "y")])
    return table_dir("messages", rows)


def at(minute: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def test_archive_keeps_line_breaks_in_one_pass(spark, table_dir):
    # Made-up payloads with line breaks and the archive's own escape character.
    texts = ["one\ntwo", "\r\n", "\x1bn \x1b\x1be", "plain \\n", ""]
    rows = [(str(i), bytearray(t.encode()), {}, START) for i, t in enumerate(texts)]
    archived = batch.raw_archive(spark, table_dir("messages", rows)).collect()
    assert Counter(r.value for r in archived) == Counter(texts)


def test_a_filter_needs_no_shuffle(spark, small_dir, capsys):
    batch.vendor_detections(spark, small_dir).explain()
    assert "Exchange" not in capsys.readouterr().out
