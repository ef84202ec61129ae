"""Typed archives and message relays keep every value, whatever the format.

The messages are made up for the test, with odd bytes, texts and times.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from thermotide.plans import batch
from thermotide.sources.tables import read_table
from thermotide.streaming.relay import Channel, relay

AT = dt.datetime(2024, 3, 5, 1, 2, 3, 456789)
NAMES = ["tab\tline\nbreak\r", " Küche \U0001f321 ", "'\"\\", "null", " ", ""]


def _record(name: str, **more) -> bytearray:
    record = {"epoch": 1709600523456.789, "devicename": name, "advertisement": bytes(range(250, 256)) + bytes(range(9)), **more}
    return bytearray(str(record).encode())


MESSAGES = [
    *[(f"m{i}", _record(name, device=name, RSSI=-i), {"epoch": str(1709600523456 + i)}, AT) for i, name in enumerate(NAMES)],
    ("m0", _record(NAMES[0], device=NAMES[0], RSSI=0), {"epoch": "1709600523456"}, AT),
    ("bare", _record(" "), {}, AT + dt.timedelta(microseconds=1)),
    ("not text", bytearray(b"\xff\x00\n"), {"hop": None, "": "x\ny"}, dt.datetime(1969, 12, 31, 23, 59, 59, 999999)),
    (None, bytearray(b""), {"epoch": ""}, AT),
    ("nothing", None, None, None),
]


def _bag(frame):
    def plain(v):
        return bytes(v) if isinstance(v, bytearray) else tuple(sorted(v.items())) if isinstance(v, dict) else v

    return Counter(tuple(map(plain, row)) for row in frame.collect())


@pytest.fixture()
def folder(table_dir):
    table_dir("locations", [(name, None if name == "null" else name * 2) for name in NAMES])
    return table_dir("messages", MESSAGES)


@pytest.mark.parametrize("file_format", ["parquet", "json", "orc"])
def test_typed_archive_keeps_readings(spark, folder, file_format):
    archived = batch.typed_archive(spark, folder, file_format)
    assert archived.columns == [*batch.schemas.LOCATED_COLUMNS, "window_start"]
    readings = _bag(batch.located_readings(spark, folder))
    assert _bag(archived.drop("window_start")) == readings and readings.total() == len(NAMES) + 2
    assert {r.window_start for r in archived.collect()} == {"20240305T0100"}


def test_relay_keeps_messages_through_any_format(spark, folder, tmp_path):
    """One relay feeds the next, each stopped half-way and started again."""
    here = Channel("parquet", {"path": str(tmp_path / "landing"), "maxFilesPerTrigger": "1"})
    messages = read_table(spark, folder, "messages")
    expected = _bag(messages)
    messages.repartition(4).write.parquet(here.options["path"])
    for i, name in enumerate(("json", "text", "orc", "parquet")):
        there = Channel(name, {"path": str(tmp_path / f"{i}-{name}")})
        first = relay(spark, here, there, str(tmp_path / f"checkpoint-{i}"))
        while not first.recentProgress:
            first.awaitTermination(0.1)
        first.stop()
        relay(spark, here, there, str(tmp_path / f"checkpoint-{i}"), {"availableNow": True}).awaitTermination()
        assert _bag(there.messages(spark)) == expected
        here = Channel(name, there.options | {"maxFilesPerTrigger": "1"})
