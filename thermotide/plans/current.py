"""The climate at this moment, for a live display."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide import schemas
from thermotide.config import WINDOW_MINUTES, new_run_dir
from thermotide.operators import messages as msg
from thermotide.operators import windows
from thermotide.plans.batch import classified
from thermotide.sources import snapshots
from thermotide.sources.tables import load_locations, written_once


def current_climate(sums: DataFrame, locations: DataFrame, until: int) -> DataFrame:
    """One document per device with readings before minute ``until`` (counted from 1970).

    ``sums`` are minute sums with the latest event time.  A mean
    without readings in its time is null, so old weather never stays on display.
    """
    means = [
        windows.trailing_mean(measure, minutes, F.lit(until)).alias(f"trailing_{minutes}_min_{measure}")
        for measure in windows.MEASURES
        for minutes in WINDOW_MINUTES
    ]
    devices = sums.where(F.col("_minute") < until).groupBy("devicename").agg(F.max("last_seen").alias("last_seen"), *means)
    return devices.join(locations, "devicename").select("devicename", "location", *devices.columns[1:])


def current_climate_job(spark: SparkSession, data_dir: str, as_of: str | None = None, root: str | None = None) -> DataFrame:
    """Serve each device's room and its current means of 15, 30 and 60 minutes.

    ``as_of`` is a whole UTC minute; without it, the last one that the readings
    reach.  The documents are written below ``root`` as a new version, which
    readers see once it is complete.
    """
    readings = msg.located(classified(spark, data_dir))
    last_seen = F.max("event_time").alias("last_seen")
    sums = written_once(windows.minute_sums(readings, tuple(windows.MEASURES), last_seen), "current-climate-minutes")
    if as_of is None:
        until = sums.agg(F.max("_minute")).first()[0] or 0
    else:
        until = spark.range(1).select(F.unix_micros(F.lit(as_of).cast("timestamp"))).first()[0] // 60_000_000
    root = root or new_run_dir(spark, "current-climate")
    latest = snapshots.latest_version(spark, root)
    snapshots.write_version(current_climate(sums, load_locations(spark, data_dir), until), root, 0 if latest is None else latest + 1)
    return snapshots.read_latest(spark, root, schemas.CURRENT_CLIMATE)
