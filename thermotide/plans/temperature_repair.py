"""Correcting the temperatures of a processed archive that was written with byte sums.

The sensor sends a signed big-endian number of tenths.  Each archived record holds
its frame, so the archive alone is enough to put the temperature right.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.functions import pyliteral as lit
from thermotide.functions.sensor import temperature_tenths
from thermotide.sources import archive
from thermotide.sources.store import TableStore

TABLE = "processed"
_LINES = "value string, part string"


def _pairs_before(key: str) -> str:
    """All pairs up to ``key``; keys are told from quoted text that looks like one, since whole literals are matched."""
    value = rf"(?:{lit.BYTES_LITERAL}|{lit.STR_LITERAL}|[^'\",]++)"
    return rf"(?:(?!'{key}': ){lit.STR_LITERAL}: {value}, )*+'{key}': "


_RECORD = (
    rf"(?s)^(\{{{_pairs_before('advertisement')}({lit.BYTES_LITERAL}), {_pairs_before('temperature')})([^,}}]++)(.*)$"
)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def corrected_record(record: Column) -> Column:
    """The record's text with the temperature that its frame holds; all else stays as it is."""
    before, literal, after = (F.regexp_extract(record, _RECORD, group) for group in (1, 2, 4))
    temperature = _once(
        F.hex(lit.decode_bytes_literal(literal)),
        lambda frame: _once(temperature_tenths(frame, "int16") / F.lit(10.0), lit.repr_float),
    )
    return F.when(record.rlike(_RECORD), F.concat(before, temperature, after)).otherwise(record)


def add_lines(store: TableStore, lines: DataFrame) -> None:
    """Add processed archive lines (value, window_start) to the store, a part for each five-minute folder."""
    parts = lines.select("value", F.col("window_start").alias("part")).hint("rebalance", "part")
    store.publish(add=store.write(parts, TABLE, "text"))


def correct_temperatures(store: TableStore) -> None:
    """Put every temperature right, reading nothing but the archive.

    Only folders with a wrong line are written again, and all are exchanged in one
    step: a run that fails leaves the old archive, and a second run changes nothing.
    """
    folders = store.folders(TABLE)
    lines = store.read_folders(folders, TABLE, _LINES, "text")
    corrected = corrected_record(F.col("value"))
    wrong = {row.part for row in lines.where(corrected != F.col("value")).select("part").distinct().collect()}
    if not wrong:
        return
    before = [f for f in folders if f.part in wrong]
    after = lines.where(F.col("part").isin(wrong)).select(corrected.alias("value"), "part").hint("rebalance", "part")
    store.publish(add=store.write(after, TABLE, "text"), drop=before)


def archived_records(store: TableStore) -> DataFrame:
    """(value, window_start) of every record."""
    lines = store.read(TABLE, _LINES, "text").withColumnRenamed("part", "window_start")
    return archive.records(lines)
