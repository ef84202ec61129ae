"""Column expressions for sensor frames, clocks and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotide.config import ARCHIVE_BUCKET_SECONDS

# Epoch milliseconds whose microseconds still fit a Spark timestamp.
_MAX_ABS_MILLIS = 9.0e15


def frame_byte(frame_hex: Column, index: int) -> Column:
    """Unsigned value 0-255 of byte ``index`` (from 0) given the frame's hex text."""
    return F.conv(F.substring(frame_hex, 2 * index + 1, 2), 16, 10).cast("int")


def temperature_tenths(frame_hex: Column, mode: str) -> Column:
    """Temperature in whole tenths from bytes 6 and 7.

    ``byte_sum`` adds the two bytes, as the original job does; ``int16`` reads
    them as the signed big-endian tenths the sensor sends.  Carrying tenths as
    integers keeps every sum exact and order-independent.
    """
    hi, lo = frame_byte(frame_hex, 6), frame_byte(frame_hex, 7)
    if mode == "byte_sum":
        return hi + lo
    if mode == "int16":
        return hi * 256 + lo - F.when(hi >= 128, F.lit(65536)).otherwise(F.lit(0))
    raise ValueError(f"unknown temperature mode {mode!r}")


def millis_to_timestamp(millis: Column) -> Column:
    """Timestamp of floor(millis) milliseconds since 1970 UTC; null out of range."""
    return F.when(F.abs(millis) < _MAX_ABS_MILLIS, F.timestamp_millis(F.floor(millis).cast("long")))


def utc_text(epoch_ms: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00`` of epoch/1000 seconds.

    Microseconds are rounded half to even from the fractional seconds, and the
    fraction is left out when it is zero, as Python's ``str(datetime)`` does.
    """
    seconds = epoch_ms / 1000.0
    whole = F.floor(seconds)
    micros = whole * 1_000_000 + F.rint((seconds - whole) * 1e6).cast("long")
    text = F.date_format(F.timestamp_micros(micros), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    text = F.regexp_replace(text, r"\.000000$", "")
    return F.when(F.abs(epoch_ms) < _MAX_ABS_MILLIS, F.concat(text, F.lit("+00:00")))


def bucket_start(ts: Column, seconds: int = ARCHIVE_BUCKET_SECONDS) -> Column:
    """Start of the epoch-aligned tumbling bucket of ``seconds`` holding ts."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width).cast("long") * width)


def bucket_name(ts: Column, seconds: int = ARCHIVE_BUCKET_SECONDS) -> Column:
    """Archive folder name ``yyyyMMddTHHmm`` (UTC session) of ts's bucket."""
    return F.date_format(bucket_start(ts, seconds), "yyyyMMdd'T'HHmm")


def attribute_millis(attributes: Column) -> Column:
    """The 'epoch' attribute when it is decimal text of milliseconds, else null."""
    raw = F.try_element_at(attributes, F.lit("epoch"))
    return F.when(
        raw.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), F.floor(raw.try_cast("decimal(38,9)")).try_cast("long")
    )
