"""Lasting history: how warm and humid it was, per device and five minutes, hour and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide import schemas
from thermotide.config import new_run_dir
from thermotide.operators import messages as msg
from thermotide.plans.batch import classified
from thermotide.sources.store import TableStore

HISTORY_MINUTES = (5, 60, 1440)
# What makes two deliveries the same reading; the room and the measures follow from these.
_READING = ["devicename", "device", "epoch", "advertisement", "event_time"]
_SHORTEST_US = HISTORY_MINUTES[0] * 60_000_000


def climate_averages(located: DataFrame) -> DataFrame:
    """Averages and extremes per device and window of each of HISTORY_MINUTES, every reading counted once.

    Readings are summed up to the shortest windows first, and the longer ones
    from these, so a busy device sends few rows to the task that adds them up.
    """
    once = located.select(*_READING, "location", "temperature_tenths", "humidity").distinct()
    tenths, humidity = F.col("temperature_tenths"), F.col("humidity")
    short = once.groupBy("devicename", "location", F.floor(F.unix_micros("event_time") / F.lit(_SHORTEST_US)).alias("at")).agg(
        F.count("*").alias("n"),
        F.sum(tenths).alias("warmth"),
        F.min(tenths).alias("coldest"),
        F.max(tenths).alias("warmest"),
        F.sum(humidity).alias("humidity"),
    )
    lengths = F.explode(F.array(*[F.lit(m) for m in HISTORY_MINUTES])).alias("minutes")
    number = F.floor(F.col("at") * HISTORY_MINUTES[0] / F.col("minutes")).cast("long")
    windows = short.select("*", lengths).groupBy("minutes", "devicename", "location", number.alias("number")).agg(
        F.sum("n").alias("n"),
        F.sum("warmth").alias("warmth"),
        F.min("coldest").alias("coldest"),
        F.max("warmest").alias("warmest"),
        F.sum("humidity").alias("humidity"),
    )

    def minute(number):
        return F.timestamp_micros(number * F.col("minutes") * F.lit(60_000_000))

    return windows.select(
        "minutes",
        "devicename",
        "location",
        minute(F.col("number")).alias("window_start"),
        minute(F.col("number") + 1).alias("window_end"),
        "n",
        (F.col("warmth") / (F.col("n") * 10)).alias("temperature"),
        (F.col("coldest") / 10).alias("temperature_min"),
        (F.col("warmest") / 10).alias("temperature_max"),
        (F.col("humidity") / F.col("n")).alias("humidity"),
    )


def write_climate_history(store: TableStore, located: DataFrame, day: str | None = None) -> None:
    """Bring the stored history up to date with the readings.

    With ``day`` (a UTC date such as '2024-03-05') only that day's windows are
    computed, and they replace that day in the store; other days stay as they are.
    """
    date = F.date_format("event_time", "yyyy-MM-dd")
    averages = climate_averages(located if day is None else located.where(date == day))
    dated = averages.withColumn("part", F.date_format("window_start", "yyyy-MM-dd")).hint("rebalance", "part")
    before = store.folders("climate", None if day is None else [day])
    store.publish(add=store.write(dated, "climate"), drop=before)


def climate_history_job(spark: SparkSession, data_dir: str, day: str | None = None, root: str | None = None) -> DataFrame:
    """Five-minute, hourly and daily averages of every located device; returns the whole stored history.

    ``root`` names the store of earlier runs; without it a new one is made.
    """
    store = TableStore(spark, root or new_run_dir(spark, "climate-history"))
    write_climate_history(store, msg.located(classified(spark, data_dir)), day)
    return store.read("climate", schemas.CLIMATE)
