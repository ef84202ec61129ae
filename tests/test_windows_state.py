"""Sliding means and device state against a brute-force version on built rows.

The readings are made up for the test: a few devices, a skewed one, repeated
messages, a name shared by two addresses and readings on window edges.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermotide import schemas
from thermotide.operators import state, windows
from thermotide.plans import batch

UTC = dt.timezone.utc
BASE_MS = 1710590400000  # 2024-03-16 12:00 UTC, a whole minute
NAMES = {"A4:C1:38:00:00:01": "hot", "A4:C1:38:00:00:02": "cold", "A4:C1:38:00:00:03": "cold",
         "A4:C1:38:00:00:04": "lonely"}


def _frame(t_hi, t_lo, hum):
    return bytes([0xA4, 0xC1, 0x38, 0, 0, 1, t_hi, t_lo, hum, 90, 0x0B, 0xB8, 7])


def _readings():
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        addr = "A4:C1:38:00:00:01" if i % 3 else rnd.choice(list(NAMES)[1:])  # 'hot' holds 2/3 of rows
        ms = BASE_MS + rnd.randrange(0, 3 * 3600 * 1000) + rnd.random()
        rows.append((ms, addr, rnd.randrange(0, 3), rnd.randrange(0, 256), rnd.randrange(20, 90)))
    rows.append((BASE_MS + 60_000.0, "A4:C1:38:00:00:04", 0, 200, 50))  # exactly on a minute
    rows.append((BASE_MS + 59_999.999, "A4:C1:38:00:00:04", 0, 201, 51))  # just before it
    return rows


def _messages():
    out = []
    for i, (ms, addr, hi, lo, hum) in enumerate(_readings()):
        text = str({"epoch": ms, "device": addr, "devicename": NAMES[addr], "RSSI": -60,
                    "advertisement": _frame(hi, lo, hum)})
        row = (f"r{i}", bytearray(text.encode()), {}, dt.datetime(2024, 3, 16, 15, 0, tzinfo=UTC))
        out.append(row)
        if i % 50 == 0:
            out.append(row)  # redelivered
    return out


def _brute_means(minutes, measure):
    sums, counts = defaultdict(int), defaultdict(int)
    for mid, value, _, _ in _messages():
        d = eval(bytes(value).decode())  # the test's own payloads
        minute = int(d["epoch"] // 1000) // 60
        adv = d["advertisement"]
        v = adv[6] + adv[7] if measure == "temperature" else adv[8]
        for start in range(minute - minutes + 1, minute + 1):
            sums[(d["devicename"], start)] += v
            counts[(d["devicename"], start)] += 1
    div = 10.0 if measure == "temperature" else 1.0
    return {k: (counts[k], sums[k] / counts[k] / div) for k in counts}


@pytest.fixture()
def readings_dir(table_dir):
    table_dir("locations", [("hot", "Attic"), ("cold", "Cellar"), ("lonely", "Shed")])
    table_dir("device_docs", [("hot", 99.0, dt.datetime(2030, 1, 1)), ("cold", 1.0, None),
                              ("gone", 5.0, dt.datetime(2024, 1, 1))])
    return table_dir("messages", _messages())


def _minute(ts):
    return int(ts.replace(tzinfo=UTC).timestamp()) // 60


@pytest.mark.parametrize("measure,minutes", [("temperature", 15), ("humidity", 60)])
def test_sliding_mean_matches_brute_force(spark, readings_dir, measure, minutes):
    fn = getattr(batch, f"{measure}_mean_{minutes}m")
    got = {(r.devicename, _minute(r.window_start)): (r.n, r.mean, _minute(r.window_end) - _minute(r.window_start))
           for r in fn(spark, readings_dir).collect()}
    want = _brute_means(minutes, measure)
    assert set(got) == set(want)
    for k, (n, mean) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(mean, abs=1e-9) and got[k][2] == minutes


def test_sliding_means_all_holds_six_tables(spark, readings_dir):
    allm = batch.sliding_means_all(spark, readings_dir)
    located = batch.located_readings(spark, readings_dir).count()
    totals = {(r.measure, r.minutes): r.total for r in allm.groupBy("measure", "minutes").sum("n")
              .withColumnRenamed("sum(n)", "total").collect()}
    assert totals == {(m, k): k * located for m in ("temperature", "humidity") for k in (15, 30, 60)}


def test_device_state_is_latest_window(spark, readings_dir):
    want = {}
    for (name, start), (n, mean) in _brute_means(15, "temperature").items():
        if name not in want or start > want[name][0]:
            want[name] = (start, mean)
    got = {r.devicename: r for r in batch.device_state(spark, readings_dir).collect()}
    assert set(got) == set(want)
    for name, (start, mean) in want.items():
        assert _minute(got[name].window_end) == start + 15
        assert got[name].trailing_15_min_temperature == pytest.approx(mean)


def test_state_as_of_ignores_later_readings(spark, readings_dir):
    as_of = "2024-03-16 13:00:00"
    cut = int(dt.datetime(2024, 3, 16, 13, tzinfo=UTC).timestamp()) // 60
    want = {}
    for (name, start), (n, mean) in _brute_means(15, "temperature").items():
        if start + 15 <= cut and (name not in want or start > want[name][0]):
            want[name] = (start, mean)
    got = {r.devicename: r for r in batch.device_state_as_of(spark, readings_dir, as_of).collect()}
    assert {k: (_minute(v.window_end) - 15, pytest.approx(v.trailing_15_min_temperature)) for k, v in got.items()} \
        == {k: (s, m) for k, (s, m) in want.items()}


def test_upsert_rules_and_replay(spark, readings_dir):
    merged = {r.devicename: r for r in batch.device_docs_upsert(spark, readings_dir).collect()}
    fresh = {r.devicename: r for r in batch.device_state(spark, readings_dir).collect()}
    assert merged["hot"].trailing_15_min_temperature == 99.0  # the document is newer
    assert merged["cold"].window_end == fresh["cold"].window_end  # null end is replaced
    assert merged["lonely"].window_end == fresh["lonely"].window_end  # new device
    assert merged["gone"].trailing_15_min_temperature == 5.0  # nothing is deleted
    docs = spark.createDataFrame([(r.devicename, r.trailing_15_min_temperature, r.window_end) for r in merged.values()],
                                 "devicename string, trailing_15_min_temperature double, window_end timestamp")
    new = batch.device_state(spark, readings_dir)
    again = sorted(state.merge_documents(docs, new).collect())
    assert again == sorted(docs.collect())


def test_merge_prefers_new_state_on_equal_end(spark):
    end = dt.datetime(2024, 3, 16, 12, 15)
    docs = spark.createDataFrame([("a", 1.0, end), ("b", 2.0, end)], "devicename string, trailing_15_min_temperature double, window_end timestamp")
    new = spark.createDataFrame([("a", 3.0, end), ("b", 4.0, end - dt.timedelta(minutes=1))],
                                "devicename string, trailing_15_min_temperature double, window_end timestamp")
    got = {r.devicename: r.trailing_15_min_temperature for r in state.merge_documents(docs, new).collect()}
    assert got == {"a": 3.0, "b": 2.0}


def test_open_windows_count_each_reading_once_in_each_window():
    # Two batches and a late reading, closed step by step, against all windows counted one by one.
    window = windows.OpenWindows(5, -100, np.empty((0, 3), dtype=np.int64))
    window.add(np.array([[3, 1, 10], [3, 1, 20], [9, 1, 7]]))
    runs = [window.close(2)]
    # A reading of minute 2 is of no more use; one of minute 4 still enters the windows from 3 on.
    window.add(np.array([[2, 1, 99], [4, 1, 5]]))
    assert window.sums[:, 0].tolist() == [3, 4, 9] and window.next_end() == 8
    runs += [window.close(6), window.close(20)]
    got = {start: (n, s) for first, end, n, s in np.concatenate(runs).tolist() for start in range(first, end)}
    want = {s: (2, 30) for s in (-1, 0, 1, 2)} | {3: (3, 35), 4: (1, 5)} | {s: (1, 7) for s in range(5, 10)}
    assert got == want and not len(window.sums)
    assert len(np.concatenate(runs)) < len(want)


def test_runs_of_windows_end_at_midnight(spark):
    rows = [("a", 1440 * 5 - 3, 1, 200, 50), ("a", 1440 * 5 + 2, 2, 500, 90), ("a", 1440 * 5 + 2, 1, 100, 10)]
    runs = windows.mean_runs(spark.createDataFrame(rows, schemas.MINUTE_SUMS))
    assert runs.where("date(window_start) <> date(window_end - make_dt_interval(0, 0, minutes))").isEmpty()
    want = {}
    for _, minute, n, tenths, _ in rows:
        for length in (15, 30, 60):
            for start in range(minute - length + 1, minute + 1):
                have = want.get((length, start), (0, 0))
                want[length, start] = (have[0] + n, have[1] + tenths)
    each = windows.each_window(runs).where("measure = 'temperature'").withColumn("at", F.unix_seconds("window_start") / 60)
    assert {(r.minutes, int(r["at"])): (r.n, r["mean"]) for r in each.collect()} == {k: (n, s / (n * 10.0)) for k, (n, s) in want.items()}
    assert (runs.count(), each.count()) == (24, 120)


def test_more_sums_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(windows, "SUMS_PER_TASK", 1, raising=False)
    at = dt.datetime(2024, 3, 16, 12, 0, tzinfo=UTC)
    rows = [(f"sensor {i}", at, 200 + i, 40) for i in range(40)]
    readings = spark.createDataFrame(rows, "devicename string, event_time timestamp, temperature_tenths int, humidity int")
    batch.write_mean_tables(readings, f"{tmp_path}/means")
    tasks = {path.name.split("-")[1] for path in tmp_path.glob("means/*/*/part-*.parquet")}
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert batch.read_mean_tables(spark, f"{tmp_path}/means").count() == len(rows) * 2 * (15 + 30 + 60)


def test_more_stored_runs_are_compared_by_more_tasks(spark, tmp_path, monkeypatch):
    start = dt.datetime(2024, 3, 5)
    rows = [(f"d{i}", start, start + dt.timedelta(minutes=16), 1 + k, float(k), 15, "humidity") for i in range(60) for k in range(2)]
    windows.by_day(spark.createDataFrame(rows, schemas.MEANS)).write.parquet(str(tmp_path / "runs"))
    monkeypatch.setattr(windows, "RUNS_PER_TASK", 4)
    fullest = windows.fullest_windows(spark.read.parquet(str(tmp_path / "runs")))
    assert fullest.rdd.getNumPartitions() == 30
    assert {(r.devicename, r.n) for r in fullest.collect()} == {(f"d{i}", 2) for i in range(60)} and fullest.count() == 120
