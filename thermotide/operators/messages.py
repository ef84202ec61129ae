"""From bus messages to typed, located readings and a quarantine.

Every step is a column expression over the message table, so the same code
serves a stored table and a stream.  Each message row ends in exactly one of
two places: a located reading, or the quarantine with the first reason that
applies (``invalid_utf8``, ``malformed_record``, ``short_frame``,
``unknown_device``).  Repeated messages are kept: a redelivery counts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.config import MIN_FRAME_BYTES
from thermotide.functions import pyliteral as lit
from thermotide.functions.nested import flattened
from thermotide.functions.sensor import (
    attribute_millis,
    frame_byte,
    millis_to_timestamp,
    temperature_tenths,
    utc_text,
)
from thermotide.operators.enrich import lookup_join

REASONS = ("invalid_utf8", "malformed_record", "short_frame", "unknown_device")


def utf8_text(value: Column) -> Column:
    """Strict UTF-8 decode: the text, or null when any byte sequence is invalid."""
    return F.try_validate_utf8(value.cast("string"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add payload text, the parsed reading fields and the event time.

    Added columns: ``text``, ``valid`` (UTF-8), ``epoch``, ``device``,
    ``devicename``, ``rssi``, ``advertisement``, ``ok`` (a well-formed
    record), ``has_device``/``has_rssi`` (the keys were present),
    ``event_time`` and ``event_source``.

    Event time is the whole-millisecond 'epoch' attribute when there is one,
    else floor of the parsed payload epoch, else the publish time.
    """
    df = messages.withColumn("text", utf8_text(F.col("value"))).withColumn("_usual", lit.usual_literals(F.col("text")))
    # Few records are laid out in another way, and fewer hold more than plain values; only these take the longer ways.
    other = F.when(F.col("_usual").isNull(), F.col("text"))
    flat = F.when(other.rlike(lit.DICT_LITERAL), other).otherwise(flattened(other))
    df = df.withColumn("_flat", flat).withColumns(lit.parse_reading_columns(F.col("_flat")))
    df = df.withColumns(lit.raw_reading_columns()).withColumns(lit.typed_reading_columns()).drop("_flat", *lit.PARSE_TEMP_COLUMNS)
    p = {c: F.col(f"_p_{c}") for c in ("epoch", "device", "devicename", "rssi", "advertisement", "has_device", "has_rssi")}
    df = df.withColumn("_ok", p["epoch"].isNotNull() & p["devicename"].isNotNull() & p["advertisement"].isNotNull())
    ok = F.col("_ok")
    fields = {c: F.when(ok, p[c]) for c in ("epoch", "device", "devicename", "rssi", "advertisement")}
    fields["ok"] = ok
    fields["has_device"] = ok & p["has_device"]
    fields["has_rssi"] = ok & p["has_rssi"]
    # The parsed fields come out of a one-row generator.  Catalyst cannot push
    # a filter on them below it, so a later ``where(ok)`` never inlines (and
    # repeats) the regular-expression parse.
    parsed = F.inline(F.array(F.struct(*[v.alias(k) for k, v in fields.items()])))
    df = df.select(*messages.columns, "text", F.col("text").isNotNull().alias("valid"), parsed)
    attr_ms = attribute_millis(F.col("attributes"))
    attr_ts = millis_to_timestamp(attr_ms)
    payload_ts = millis_to_timestamp(F.col("epoch"))
    return df.withColumns(
        {
            "event_time": F.coalesce(attr_ts, payload_ts, F.col("publish_time")),
            "event_source": F.when(attr_ts.isNotNull(), F.lit("attribute"))
            .when(payload_ts.isNotNull(), F.lit("payload"))
            .otherwise(F.lit("publish_time")),
        }
    )


def decode_frames(parsed: DataFrame, temperature_mode: str = "byte_sum") -> DataFrame:
    """Add ``utc``, ``temperature`` (and integer ``temperature_tenths``),
    ``humidity``, ``battery``, ``packet_counter`` and ``frame_ok``.

    Bytes count from 0 and are unsigned; bytes past 12 are ignored.
    """
    frame_hex = F.hex(F.col("advertisement"))
    frame_ok = F.coalesce(F.length(F.col("advertisement")) >= MIN_FRAME_BYTES, F.lit(False))
    df = parsed.withColumn("_frame", F.when(frame_ok, frame_hex))
    fh = F.col("_frame")
    tenths = temperature_tenths(fh, temperature_mode)
    return df.withColumns(
        {
            "frame_ok": frame_ok,
            "utc": F.when(frame_ok, utc_text(F.col("epoch"))),
            "temperature_tenths": tenths,
            "temperature": tenths / F.lit(10.0),
            "humidity": frame_byte(fh, 8),
            "battery": frame_byte(fh, 9),
            "packet_counter": frame_byte(fh, 12),
        }
    ).drop("_frame")


def classify(decoded: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach each reading's room and the first quarantine reason (null if none).

    The room lookup is exact on devicename; a reading whose name is not a key
    of the mapping is quarantined as ``unknown_device``.
    """
    rooms = locations.select("devicename", "location", F.lit(True).alias("_known"))
    joined = lookup_join(decoded, rooms, "devicename", "left")
    reason = (
        F.when(~F.col("valid"), F.lit("invalid_utf8"))
        .when(~F.col("ok"), F.lit("malformed_record"))
        .when(~F.col("frame_ok"), F.lit("short_frame"))
        .when(F.col("_known").isNull(), F.lit("unknown_device"))
    )
    return joined.withColumn("reason", reason).drop("_known")


def fail_on_rejects(classified: DataFrame) -> DataFrame:
    """Under the fail policy: stop the job at the first quarantined row."""
    check = F.assert_true(
        F.col("reason").isNull(),
        F.concat(F.lit("message rejected: "), F.coalesce(F.col("reason"), F.lit("")), F.lit(" id="),
                 F.coalesce(F.col("message_id"), F.lit(""))),
    )
    return classified.where(check.isNull())


def located(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def processed_record_text() -> Column:
    """The eleven-field record as Python's ``str(dict)`` would write it.

    'device' and 'RSSI' appear only when the message carried them.
    """
    c = F.col
    return lit.dict_literal(
        [
            ("epoch", lit.repr_float(c("epoch")), None),
            ("device", lit.repr_str(c("device")), c("has_device")),
            ("devicename", lit.repr_str(c("devicename")), None),
            ("RSSI", lit.repr_int(c("rssi")), c("has_rssi")),
            ("advertisement", lit.repr_bytes(c("advertisement")), None),
            ("utc", lit.repr_str(c("utc")), None),
            ("temperature", lit.repr_float(c("temperature")), None),
            ("humidity", lit.repr_int(c("humidity")), None),
            ("battery", lit.repr_int(c("battery")), None),
            ("packet_counter", lit.repr_int(c("packet_counter")), None),
            ("location", lit.repr_str(c("location")), None),
        ]
    )
