"""Reports for running the sensors, against plain Python over the smallest tables and built rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from thermotide.plans import batch, current


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root.rstrip('/')}/{request.param}"


@pytest.mark.parametrize("as_of", [None, "2024-03-08 12:34:00"])
def test_current_climate(spark, folder, as_of):
    readings = batch.located_readings(spark, folder).collect()
    end = dt.datetime.fromisoformat(as_of) if as_of else max(r.event_time for r in readings).replace(second=0, microsecond=0)
    means = {
        (r.devicename, r.minutes, r.measure): r["mean"]
        for r in batch.sliding_means_all(spark, folder).where(F.col("window_end") == F.lit(end)).collect()
    }
    seen = defaultdict(list)
    for r in readings:
        if r.event_time < end:
            seen[r.devicename, r.location].append(r.event_time)
    want = {
        (*key, max(times), *[means.get((key[0], m, measure)) for measure in ("temperature", "humidity") for m in (15, 30, 60)])
        for key, times in seen.items()
    }
    got = [tuple(r) for r in current.current_climate_job(spark, folder, as_of).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_documents_are_replaced_as_a_whole(spark, small_dir, tmp_path):
    root = str(tmp_path / "documents")
    first = current.current_climate_job(spark, small_dir, "2024-03-08 00:00:00", root).collect()
    second = current.current_climate_job(spark, small_dir, "2024-03-12 00:00:00", root)
    assert sorted(second.collect()) != sorted(first) and second.count() == second.select("devicename").distinct().count()
