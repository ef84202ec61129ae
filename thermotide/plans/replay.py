"""Readings kept so that late knowledge can be added: the replay of quarantined messages.

A message whose device has no room in the mapping waits in the quarantine.  Once
the mapping knows the device, a replay reads the waiting messages only, and adds
their readings to the archive and the sliding means.  Everything that a run
changes is published in one step, so it counts exactly once.

The store holds, each in folders by day: ``processed`` (record text in five-minute
folders), ``sums`` (readings summed per device and minute) and ``means`` (runs of windows
with the same readings); and
``quarantine`` by reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide import schemas
from thermotide.operators import messages as msg
from thermotide.operators import windows
from thermotide.plans.batch import processed_lines
from thermotide.sources import archive
from thermotide.sources.store import Folder, TableStore

_WAITING = "unknown_device"


def _day(minute: Column) -> Column:
    """Number of the UTC day, as a folder's name; clocks can be wrong by more than dates can hold."""
    return F.floor(minute / 1440).cast("string")


def _days_apart(days: set[str], distance: int) -> set[str]:
    return {str(int(d) + distance) for d in days}


def _write_means(store: TableStore, sums: list[Folder]) -> list[Folder]:
    """The means of all days that the new ``sums`` have a part in, from these and the published sums."""
    new_days = {f.part for f in sums}
    # A window belongs to the day it starts on and may end on the next.
    days = new_days | _days_apart(new_days, -1)
    known = store.folders("sums", days | _days_apart(days, 1))
    both = store.read_folders(known + sums, "sums", schemas.MINUTE_SUMS)
    means = windows.mean_runs(both, tasks=windows.tasks_for(both))
    dated = means.withColumn("part", _day(F.unix_micros("window_start") / 60_000_000))
    return store.write(dated.where(F.col("part").isin(*days)).hint("rebalance", "part"), "means")


def add_messages(store: TableStore, messages: DataFrame, locations: DataFrame, instead_of: list[Folder] | None = None) -> None:
    """Archive the readings of ``messages``, bring the means up to date, and quarantine the rest.

    ``instead_of`` are quarantine folders that held these messages until now.
    If none of their devices is known yet, the store stays as it is.
    """
    rows = msg.classify(msg.decode_frames(msg.parse_messages(messages)), locations)
    staged = store.write(rows.select(*schemas.STAGED_COLUMNS, "attributes", F.lit("all").alias("part")), "staged")
    if not staged:
        return
    rows = store.read_folders(staged, "staged", f"{schemas.STAGED}, attributes map<string,string>")
    good = msg.located(rows)
    if instead_of and good.isEmpty():
        return
    lines = processed_lines(good).withColumn("part", F.substring_index("window_start", "T", 1))
    sums = windows.minute_sums(good).withColumn("part", _day(F.col("_minute")))
    waiting = msg.rejected(rows).select("message_id", "value", "attributes", "publish_time", F.col("reason").alias("part"))
    new_sums = store.write(sums.hint("rebalance", "part"), "sums") if not good.isEmpty() else []
    new_means = _write_means(store, new_sums) if new_sums else []
    store.publish(
        add=[
            *store.write(lines.hint("rebalance", "window_start"), "processed", "text", ("window_start",)),
            *new_sums,
            *new_means,
            *store.write(waiting, "quarantine"),
        ],
        drop=[*store.folders("means", {f.part for f in new_means}), *(instead_of or [])],
    )


def replay_quarantine(store: TableStore, locations: DataFrame) -> None:
    """Add the readings of waiting messages whose device ``locations`` now knows.

    Only these messages are read.  A second replay with the same mapping finds
    no known device and changes nothing.
    """
    waiting = store.folders("quarantine", [_WAITING])
    if waiting:
        add_messages(store, store.read_folders(waiting, "quarantine", schemas.MESSAGES), locations, instead_of=waiting)


def processed_archive(store: TableStore) -> DataFrame:
    """(value, window_start): each record's text and its five-minute folder."""
    return archive.records(store.read("processed", archive.LINES, "text"))


def quarantine(store: TableStore) -> DataFrame:
    """The messages without a located reading, and why."""
    rows = store.read("quarantine", f"{schemas.MESSAGES}, part string")
    return rows.select("message_id", "value", "publish_time", F.col("part").alias("reason"))


def sliding_means(store: TableStore) -> DataFrame:
    """All six sliding means of the archived readings."""
    return windows.each_window(store.read("means", schemas.MEANS))
