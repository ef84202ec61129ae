"""What the bus delivered more than once, and what producers published again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermotide.functions.sensor import bucket_name
from thermotide.operators import messages as msg


def delivered_ids(messages: DataFrame) -> DataFrame:
    """One row per message id and five minutes of publish time, with the digest of a readable value."""
    digest = F.when(F.col("ok"), F.sha2("value", 256)).alias("digest")
    rows = msg.parse_messages(messages).where("publish_time is not null")
    return rows.select("message_id", "publish_time", digest).groupBy(
        bucket_name(F.col("publish_time")).alias("window_start"), "message_id", "digest"
    ).agg(F.count("*").alias("copies"), F.min("publish_time").alias("publish_time"))


def delivery_report(ids: DataFrame) -> DataFrame:
    """Per five minutes: deliveries, redeliveries of an id, and retries of a value under another id.

    The first message of a value is its original.  Ids are counted per value and
    five minutes first, so a value that is sent over and over costs few rows.
    """
    values = ids.groupBy("digest", "window_start").agg(
        F.sum("copies").alias("deliveries"), F.count("*").alias("ids"), F.min("publish_time").alias("first")
    )
    original = (F.col("first") == F.min("first").over(Window.partitionBy("digest"))).cast("int")
    retries = F.when(F.col("digest").isNull(), 0).otherwise(F.col("ids") - original)
    return values.withColumn("retries", retries).groupBy("window_start").agg(
        F.sum("deliveries").alias("deliveries"),
        (F.sum("deliveries") - F.sum("ids")).alias("redeliveries"),
        F.sum("retries").alias("retries"),
    )
