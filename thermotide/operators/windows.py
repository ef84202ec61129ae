"""Per-device sliding means in event time.

Windows are ``[start, start + L minutes)`` with ``start`` any whole minute
since the epoch, so a reading falls into exactly L windows.  Means are exact:
temperature is carried as integer tenths and humidity as an integer, the sums
are integers, and only the final division is floating point, so results do not
depend on row order or partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from thermotide.config import WINDOW_MINUTES

# measure name -> (integer column summed, divisor that turns the sum into units)
MEASURES = {"temperature": ("temperature_tenths", 10.0), "humidity": ("humidity", 1.0)}
_MINUTE_US = 60_000_000
# Windows that start on the same day are computed together.
_BLOCK_MINUTES = 1440
# Sums per device and minute that one task turns into runs; each may give a dozen rows.
SUMS_PER_TASK = 200_000
# Runs that one task compares with others of the same device and day.
RUNS_PER_TASK = 500_000
# What the runs of one device and day have in common.
DEVICE_DAY = ["part", "measure", "minutes", "devicename"]
# A minute before all others.
NEVER = -(1 << 53)


def minute_index(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_MINUTE_US)).cast("long")


def _minute_ts(minute: Column) -> Column:
    return F.timestamp_micros(minute * F.lit(_MINUTE_US))


def _block(minute: Column) -> Column:
    return F.floor(minute / F.lit(_BLOCK_MINUTES)).cast("long")


def minute_sums(readings: DataFrame, measures: tuple[str, ...] = tuple(MEASURES), *others: Column) -> DataFrame:
    """Per device and minute with readings: their number ``n``, the sum of each measure, and ``others``."""
    sums = {name: MEASURES[name][0] for name in measures}
    return readings.groupBy("devicename", minute_index(F.col("event_time")).alias("_minute")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(col).cast("long")).alias(f"_s_{name}") for name, col in sums.items()],
        *others,
    )


def latest_mean(readings: DataFrame, minutes: int) -> DataFrame:
    """Each device's mean temperature in its latest window of ``minutes``, as a state table.

    The latest window starts with the last minute that has readings, so it
    holds that minute alone and no window needs to be expanded.
    """
    _, unit = MEASURES["temperature"]
    last = F.max(F.struct("_minute", "n", "_s_temperature"))
    return minute_sums(readings, ("temperature",)).groupBy("devicename").agg(last.alias("_last")).select(
        "devicename",
        (F.col("_last._s_temperature") / (F.col("_last.n") * F.lit(unit))).alias("trailing_15_min_temperature"),
        _minute_ts(F.col("_last._minute") + minutes).alias("window_end"),
    )


def trailing_mean(measure: str, minutes: int, until: Column) -> Column:
    """Aggregate over minute sums: the mean of the ``minutes`` before minute ``until``, null if they hold no reading."""
    inside = (F.col("_minute") >= until - minutes) & (F.col("_minute") < until)
    n = F.sum(F.when(inside, F.col("n")))
    return F.sum(F.when(inside, F.col(f"_s_{measure}"))) / (n * F.lit(MEASURES[measure][1]))


def sliding_means(
    readings: DataFrame,
    minutes: tuple[int, ...] = WINDOW_MINUTES,
    measures: tuple[str, ...] = ("temperature", "humidity"),
) -> DataFrame:
    """Batch sliding means for several window lengths in one aggregation.

    Readings are summed per device and minute first, see :func:`mean_runs`.
    """
    return means_of_sums(minute_sums(readings, measures), minutes, measures)


def means_of_sums(
    sums: DataFrame,
    minutes: tuple[int, ...] = WINDOW_MINUTES,
    measures: tuple[str, ...] = ("temperature", "humidity"),
) -> DataFrame:
    """Sliding means from sums per device and minute, of which a minute may have several.

    Output columns: measure, minutes, devicename, window_start, window_end, n, mean.
    """
    return each_window(mean_runs(sums, minutes, measures))


def tasks_for(stored: DataFrame, rows_per_task: int | None = None) -> int:
    """The number of tasks that keeps the memory of each the same, however many sums for :func:`mean_runs` are stored."""
    usual = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-stored.count() // (rows_per_task or SUMS_PER_TASK)))


def mean_runs(
    sums: DataFrame,
    minutes: tuple[int, ...] = WINDOW_MINUTES,
    measures: tuple[str, ...] = ("temperature", "humidity"),
    tasks: int | None = None,
) -> DataFrame:
    """Sliding means as runs, see :func:`each_window`, from sums per device and minute.

    As a window slides, a minute's sums enter it once and leave it once.  Adding
    up these changes in order gives every run, so the work follows the number of
    minutes with readings and not the number of windows.  The sums are dealt out
    by device and day, those near midnight to both days; no run crosses midnight.
    For sums that are stored, :func:`tasks_for` tells the number of ``tasks``.
    """
    minute, longest = F.col("_minute"), max(minutes)
    names = ["n", *[f"_s_{name}" for name in measures]]
    blocks = F.array_distinct(F.array(_block(minute - (longest - 1)), _block(minute)))
    # A fixed number of tasks: the sums are small, what they expand to is not.
    tasks = tasks or int(sums.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = sums.withColumn("_block", F.explode(blocks)).repartition(tasks, "devicename", "_block")
    midnight = F.col("_block") * _BLOCK_MINUTES
    changes = F.array(*[
        F.struct(
            F.lit(m).alias("minutes"),
            F.least(F.greatest(at, midnight), midnight + _BLOCK_MINUTES).alias("_start"),
            F.lit(sign).alias("sign"),
        )
        for m in minutes
        for at, sign in ((minute - (m - 1), 1), (minute + 1, -1))
    ])
    changed = dealt.select("devicename", "_block", *names, F.inline(changes)).groupBy(
        "devicename", "_block", "minutes", "_start"
    ).agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in names])
    order = Window.partitionBy("devicename", "_block", "minutes").orderBy("_start")
    runs = changed.select(
        "devicename", "minutes", "_start", F.lead("_start").over(order).alias("_next"),
        *[F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in names],
    ).where("n > 0")
    return _long_form(runs, measures)


def each_window(runs: DataFrame) -> DataFrame:
    """One row for each window of ``runs``.

    A run stands for neighbouring windows that hold the same readings: all
    windows of ``minutes`` between its ``window_start`` and its ``window_end``.
    A single window is a run of its own.
    """
    length = F.col("minutes").cast("bigint") * _MINUTE_US
    starts = F.sequence(F.unix_micros("window_start"), F.unix_micros("window_end") - length, F.lit(_MINUTE_US).cast("bigint"))
    return runs.select("measure", "minutes", "devicename", F.explode(starts).alias("_start"), "n", "mean").select(
        "measure",
        "minutes",
        "devicename",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + length).alias("window_end"),
        "n",
        "mean",
    )


def by_day(runs: DataFrame) -> DataFrame:
    """Runs cut at midnight, with ``part``, the UTC day on which their windows start."""
    length = F.make_dt_interval(mins=F.col("minutes"))
    days = F.sequence(F.to_date("window_start"), F.to_date(F.col("window_end") - length))
    day, last = F.to_timestamp("_day"), F.expr("_day + INTERVAL 1 DAY - INTERVAL 1 MINUTE").cast("timestamp")
    return runs.withColumn("_day", F.explode(days)).withColumns({
        "window_start": F.greatest("window_start", day),
        "window_end": F.least(F.col("window_end"), last + length),
        "part": F.date_format("_day", "yyyy-MM-dd"),
    }).drop("_day")


def closed_runs(runs: DataFrame, until: Column) -> DataFrame:
    """Runs without the windows that end after ``until``."""
    end = F.least(F.col("window_end"), F.date_trunc("minute", until))
    return runs.withColumn("window_end", end).where(
        F.col("window_start") + F.make_dt_interval(mins=F.col("minutes")) <= F.col("window_end")
    )


def runs_ended_between(runs: DataFrame, since: int, until: int) -> DataFrame:
    """Runs without the windows that had ended by minute ``since`` or end after minute ``until``."""
    length = F.col("minutes").cast("bigint")
    start = F.greatest(minute_index(F.col("window_start")), F.lit(since) - length + 1)
    end = F.least(minute_index(F.col("window_end")), F.lit(until))
    return runs.withColumns({"window_start": _minute_ts(start), "window_end": _minute_ts(end)}).where(
        F.col("window_start") + F.make_dt_interval(mins=F.col("minutes")) <= F.col("window_end")
    )


def fuller_days(runs: DataFrame, known: DataFrame) -> DataFrame:
    """The runs of those devices' days on which the windows of ``runs`` count more readings than those of ``known``.

    Both are runs by day; no window of ``known`` holds more than the same one of ``runs``.
    """
    count = (F.unix_micros("window_end") - F.unix_micros("window_start")) / _MINUTE_US - F.col("minutes") + 1
    total = F.sum(F.col("n") * count.cast("bigint"))
    counted = known.groupBy(*DEVICE_DAY).agg(total.alias("known"))
    fuller = runs.groupBy(*DEVICE_DAY).agg(total.alias("all")).join(counted, DEVICE_DAY, "left").where(
        F.col("all") > F.coalesce("known", F.lit(0))
    )
    return runs.join(fuller.select(*DEVICE_DAY), DEVICE_DAY, "left_semi")


def fullest_windows(runs: DataFrame) -> DataFrame:
    """Of several means of a window, the one with the most readings; ``runs`` are stored, and by day.

    Only where a device's runs of a day overlap are they taken apart into windows.
    """
    runs = runs.repartition(tasks_for(runs, RUNS_PER_TASK), *DEVICE_DAY)
    length = F.make_dt_interval(mins=F.col("minutes"))
    device_day = Window.partitionBy(*DEVICE_DAY)
    before = F.max("window_end").over(device_day.orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1))
    told = runs.withColumn("_meets", F.coalesce(F.col("window_start") + length <= before, F.lit(False)))
    told = told.withColumn("_apart", F.max("_meets").over(device_day))
    one = F.expr("INTERVAL 1 MINUTE")
    starts = F.when(F.col("_apart"), F.sequence(F.col("window_start"), F.col("window_end") - length, one)).otherwise(
        F.array("window_start")
    )
    single = told.withColumn("window_start", F.explode(starts)).withColumn(
        "window_end", F.when(F.col("_apart"), F.col("window_start") + length).otherwise(F.col("window_end"))
    )
    return single.groupBy(*DEVICE_DAY, "window_start", "window_end").agg(F.max(F.struct("n", "mean")).alias("_b")).select(
        *DEVICE_DAY, "window_start", "window_end", "_b.*"
    )


def _long_form(runs: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """A row for each measure of runs whose first window starts at minute ``_start`` and the next run's at ``_next``."""
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("measure"), (F.col(f"_s_{name}") / (F.col("n") * F.lit(MEASURES[name][1]))).alias("mean"))
            for name in measures
        ]
    )
    return runs.select(
        F.inline(rows),
        F.col("minutes").cast("int").alias("minutes"),
        "devicename",
        _minute_ts(F.col("_start")).alias("window_start"),
        _minute_ts(F.col("_next") - 1 + F.col("minutes")).alias("window_end"),
        "n",
    ).select("measure", "minutes", "devicename", "window_start", "window_end", "n", "mean")


class OpenWindows:
    """What one device's windows of ``minutes`` hold that the watermark has not passed.

    ``sums`` has a row for each minute with readings: the minute, their number and
    the sum of each measure.  Windows that start up to minute ``closed`` are done.
    """

    def __init__(self, minutes: int, closed: int, sums: np.ndarray):
        self.minutes, self.closed, self.sums = minutes, closed, sums

    def close(self, until: int) -> np.ndarray:
        """Runs (first start, next start, n, sums) of the open windows that start up to minute ``until``."""
        minute, held = self.sums[:, 0], self.sums[:, 1:]
        enters, leaves = np.maximum(minute - self.minutes, self.closed) + 1, np.minimum(minute, until) + 1
        some = enters < leaves
        starts, at = np.unique(np.concatenate([enters[some], leaves[some]]), return_inverse=True)
        changes = np.zeros((len(starts), held.shape[1]), dtype=np.int64)
        np.add.at(changes, at, np.concatenate([held[some], -held[some]]))
        content = changes.cumsum(axis=0)
        self.closed = until
        self.sums = self.sums[minute > until]
        return np.column_stack([starts[:-1], starts[1:], content[:-1]])[content[:-1, 0] > 0]

    def add(self, readings: np.ndarray) -> None:
        """Add rows like those of ``sums``; what belongs to closed windows only is left out."""
        both = np.concatenate([self.sums, readings[readings[:, 0] > self.closed]])
        minute, at = np.unique(both[:, 0], return_inverse=True)
        self.sums = np.zeros((len(minute), both.shape[1]), dtype=np.int64)
        np.add.at(self.sums, at, both)
        self.sums[:, 0] = minute

    def next_end(self) -> int:
        """The minute at which the first open window with readings ends."""
        return max(int(self.sums[0, 0]), self.closed + self.minutes) + 1


def stream_mean_runs(
    readings: DataFrame, minutes: int, measures: tuple[str, ...] = ("temperature", "humidity")
) -> DataFrame:
    """Sliding means of one window length on a stream, as runs (see :func:`each_window`).

    The stream's watermark must be ``minutes`` later than the one that closes
    windows: a reading is of use until the last window that holds it has ended.
    Each window is emitted once, when the watermark has passed its end.  The state
    has the sums of each minute, which are far fewer than the windows.
    """
    width = 2 + len(measures)
    sums = [f"_s_{name}" for name in measures]

    def update(key, batches, state):
        passed = state.getCurrentWatermarkMs()
        # Before the first watermark no window is closed.
        until = passed // 60_000 if passed > 0 else NEVER
        closed, held = state.get if state.exists else (until, b"")
        windows = OpenWindows(minutes, closed, np.frombuffer(held, dtype=np.int64).reshape(-1, width))
        runs = windows.close(until)
        if not state.hasTimedOut:
            for rows in batches:
                ones = np.ones(len(rows), dtype=np.int64)
                windows.add(np.column_stack([rows["_minute"], ones, *[rows[c] for c in sums]]).astype(np.int64))
        if len(windows.sums):
            state.update((windows.closed, windows.sums.tobytes()))
            state.setTimeoutTimestamp(max((windows.next_end() - minutes) * 60_000 - 1, 1))
        elif state.exists:
            state.remove()
        if len(runs):
            yield pd.DataFrame(runs, columns=["_start", "_next", "n", *sums]).assign(devicename=key[0])

    columns = [F.col(MEASURES[name][0]).cast("long").alias(f"_s_{name}") for name in measures]
    runs = (
        readings.select("devicename", "event_time", minute_index(F.col("event_time")).alias("_minute"), *columns)
        .groupBy("devicename")
        .applyInPandasWithState(
            update,
            ", ".join(f"{c} bigint" for c in ("_start", "_next", "n", *sums)) + ", devicename string",
            "closed bigint, sums binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return _long_form(runs.withColumn("minutes", F.lit(minutes)), measures)


def single_mean(means: DataFrame, measure: str, minutes: int) -> DataFrame:
    """One of the six mean tables out of the long form."""
    return means.where((F.col("measure") == measure) & (F.col("minutes") == minutes)).select(
        "devicename", "window_start", "window_end", "n", "mean"
    )
