"""Means that a stream appends as windows close.  All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from thermotide import schemas
from thermotide.operators import messages as msg
from thermotide.operators import windows
from thermotide.streaming.closed_means import ClosedMeans, read_runs

START = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)


def _message(minute: int, name: str, humidity: int) -> tuple:
    at = START + dt.timedelta(minutes=minute)
    frame = bytes([0, 0, 0, 0, 0, 0, 0, 200, humidity, 90, 0, 0, 1])
    record = {"epoch": at.timestamp() * 1000, "devicename": name, "advertisement": frame}
    return f"m{minute}", bytearray(str(record).encode()), {}, at


def test_only_open_minutes_are_kept_between_batches(spark, tmp_path):
    rooms = spark.createDataFrame([("a", "hall")], schemas.TABLES["locations"])
    root, state = str(tmp_path / "means"), str(tmp_path / "open")
    sink = ClosedMeans(15, "2 minutes", rooms, root, state)

    def arrive(batch_id, *rows):
        parsed = msg.decode_frames(msg.parse_messages(spark.createDataFrame(list(rows), schemas.MESSAGES)))
        sink(parsed.select(*schemas.PARSED_COLUMNS).coalesce(1), batch_id)

    # A device without a room moves the watermark to minute 102.
    first = [*[_message(i, "a", i) for i in range(0, 100, 2)], _message(104, "unknown", 1)]
    arrive(0, *first)
    kept = spark.read.parquet(f"{state}/version=000000000001")
    assert {r["_minute"] - int(START.timestamp()) // 60 for r in kept.collect()} == {88, 90, 92, 94, 96, 98, 104}
    # Minute 50 is too late for all windows, minute 95 for those that ended by 102.
    second = [_message(50, "a", 7), _message(95, "a", 9), _message(130, "a", 3)]
    arrive(1, *second)
    arrive(1, *second)
    want = {}
    for readings, closed in (([(i, i) for i in range(0, 100, 2)], 0), ([(95, 9), (130, 3)], 102)):
        for minute, humidity in readings:
            for end in range(max(minute + 1, closed + 1), min(minute + 15, 128) + 1):
                n, total = want.get(end, (0, 0))
                want[end] = n + 1, total + humidity
    means = windows.each_window(read_runs(spark, root)).where("measure = 'humidity'")
    ends = means.select((F.unix_seconds("window_end") / 60).cast("int").alias("end"), "n", "mean").collect()
    assert len(ends) == len(want)
    assert {r.end - int(START.timestamp()) // 60: (r.n, r["mean"]) for r in ends} == {e: (n, s / n) for e, (n, s) in want.items()}
    assert all(f.name.endswith(".zstd.parquet") for f in Path(root).glob("batch-*/part-*"))


def test_a_micro_batch_is_summed_once(spark, tmp_path):
    rooms = spark.createDataFrame([("a", "hall")], schemas.TABLES["locations"])
    rows = [_message(i, "a", i) for i in range(50)]
    parsed = msg.decode_frames(msg.parse_messages(spark.createDataFrame(rows, schemas.MESSAGES))).select(*schemas.PARSED_COLUMNS)
    parsed.write.parquet(str(tmp_path / "staged"))
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def read(humidity):
        seen.add(1)
        return humidity

    staged = spark.read.schema(schemas.PARSED).parquet(str(tmp_path / "staged"))
    batch = staged.withColumn("humidity", read("humidity"))
    ClosedMeans(15, "2 minutes", rooms, str(tmp_path / "means"), str(tmp_path / "open"))(batch, 0)
    assert seen.value == len(rows)
    assert windows.each_window(read_runs(spark, str(tmp_path / "means"))).count() > 0
