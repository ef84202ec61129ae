"""Lasting history and the replay of quarantined messages, against plain Python and full runs.

The messages are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from thermotide.plans import batch, history, replay
from thermotide.sources.store import TableStore
from thermotide.sources.tables import load_locations, read_table

MIDNIGHT = dt.datetime(2024, 3, 5)
DAY_US = 1_709_596_800_000_000
ROOMS = [("a", "Hall"), ("b", None), ("c", "Attic")]


def _message(number: int, name: str, minutes: float, warmth: int, humidity: int, device: str | None = "A4"):
    at = MIDNIGHT + dt.timedelta(minutes=minutes)
    epoch = (at - dt.datetime(1970, 1, 1)).total_seconds() * 1000
    record = {"epoch": epoch, "devicename": name, "advertisement": bytes([0] * 6 + [0, warmth, humidity, 90, 0, 0, number % 256])}
    if device:
        record["device"] = device
    return f"m{number}", bytearray(str(record).encode()), {"epoch": str(int(epoch))}, at


@pytest.fixture()
def folder(table_dir):
    rng = random.Random(3)
    rows = [
        _message(i, rng.choice("abcx"), rng.uniform(-200, 1700), rng.randrange(256), rng.randrange(256), rng.choice(["A4", None]))
        for i in range(400)
    ]
    far = 9.0e15 - 1e9  # A clock that is wrong by 285,000 years.
    lost = str({"epoch": far, "devicename": "a", "advertisement": bytes(13)})
    rows.append(("lost", bytearray(lost.encode()), {}, MIDNIGHT))
    # Redelivered, and sent again under another id.
    rows += [rows[0], rows[1], ("again", *rows[2][1:]), ("bad", bytearray(b"\xff"), {}, MIDNIGHT), ("cut", bytearray(b"{'a"), {}, MIDNIGHT)]
    table_dir("locations", ROOMS)
    return table_dir("messages", rows)


def _bag(frame):
    # Times as numbers, since Python's dates end with the year 9999.
    plain = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in frame.dtypes]
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in frame.select(*plain).collect())


def _expected_history(spark, folder):
    readings = {}
    located = batch.located_readings(spark, folder).withColumn("event_time", F.unix_micros("event_time"))
    for r in located.collect():
        readings[r.devicename, r.device, r.epoch, bytes(r.advertisement), r.event_time] = r
    windows = defaultdict(list)
    for r in readings.values():
        for minutes in history.HISTORY_MINUTES:
            length = minutes * 60_000_000
            start = r.event_time // length * length
            windows[minutes, r.devicename, r.location, start, start + length].append(r)
    result = Counter()
    for key, rs in windows.items():
        tenths = [round(r.temperature * 10) for r in rs]
        means = sum(tenths) / (len(rs) * 10), min(tenths) / 10, max(tenths) / 10, sum(r.humidity for r in rs) / len(rs)
        result[(*key, len(rs), *means)] += 1
    return result


def test_history_counts_each_reading_once(spark, folder):
    assert _bag(history.climate_history_job(spark, folder)) == _expected_history(spark, folder)


def test_a_day_is_replaced_alone(spark, folder, tmp_path):
    root = str(tmp_path / "history")
    before = _bag(history.climate_history_job(spark, folder, root=root))
    store = TableStore(spark, root)
    folders = store.folders()
    assert _bag(history.climate_history_job(spark, folder, "2024-03-05", root)) == before
    changed = {f.part for f in set(folders) ^ set(store.folders())}
    assert changed == {"2024-03-05"}
    # Later the day turns out to hold nothing: its windows go, the others stay.
    nothing = batch.classified(spark, folder).where("false")
    history.write_climate_history(store, nothing, "2024-03-05")
    rest = Counter({row: n for row, n in before.items() if not 0 <= row[3] - DAY_US < 86_400_000_000})
    assert _bag(store.read("climate", history.schemas.CLIMATE)) == rest and rest


def test_a_failed_run_leaves_the_old_history(spark, folder, tmp_path):
    root = str(tmp_path / "history")
    before = _bag(history.climate_history_job(spark, folder, root=root))
    store = TableStore(spark, root)
    broken = batch.classified(spark, folder).withColumn("humidity", F.raise_error(F.lit("made up")).cast("int"))
    with pytest.raises(Exception, match="made up"):
        history.write_climate_history(store, broken)
    assert _bag(store.read("climate", history.schemas.CLIMATE)) == before


@pytest.mark.parametrize("known", [[], ["a"], ["a", "b", "c"]])
def test_replay_equals_a_full_run(spark, folder, tmp_path, known):
    store = TableStore(spark, str(tmp_path / "store"))
    locations = load_locations(spark, folder)
    replay.add_messages(store, read_table(spark, folder, "messages"), locations.where(F.col("devicename").isin(known)))
    first_lines = _bag(replay.processed_archive(store))
    replay.replay_quarantine(store, locations)

    def state():
        return [_bag(f(store)) for f in (replay.processed_archive, replay.quarantine, replay.sliding_means)]

    after = state()
    full = [f(spark, folder) for f in (batch.processed_archive, batch.rejected_readings, batch.sliding_means_all)]
    assert after == [_bag(f) for f in full]
    assert not first_lines - after[0]
    folders = store.folders()
    replay.replay_quarantine(store, locations)
    assert store.folders() == folders and state() == after


def test_nothing_to_add(spark, table_dir, tmp_path):
    table_dir("locations", ROOMS)
    folder = table_dir("messages", [])
    assert history.climate_history_job(spark, folder).count() == 0
    store = TableStore(spark, str(tmp_path / "store"))
    replay.add_messages(store, read_table(spark, folder, "messages"), load_locations(spark, folder))
    replay.replay_quarantine(store, load_locations(spark, folder))
    assert replay.processed_archive(store).count() == replay.quarantine(store).count() == replay.sliding_means(store).count() == 0
