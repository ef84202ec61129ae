"""The redelivery report, kept current by a stream of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide import schemas
from thermotide.config import WATERMARK_DELAY, new_run_dir, prepare_session
from thermotide.operators import deliveries
from thermotide.sources.tables import read_stream, table_path
from thermotide.streaming.merged import MergedSummary


def _hourly(messages: DataFrame) -> DataFrame:
    return deliveries.delivered_ids(messages).withColumn("part", F.substring("window_start", 1, 11))


def _merged(ids: DataFrame) -> DataFrame:
    return ids.groupBy("part", "window_start", "message_id", "digest").agg(
        F.sum("copies").alias("copies"), F.min("publish_time").alias("publish_time")
    )


def delivered(root: str) -> MergedSummary:
    """The sink: message ids with the digests of their values, by hour of publishing.

    A micro-batch rewrites only the hours that it has messages of, and what
    it stores of a message is a few dozen bytes.
    """
    return MergedSummary(f"{root}/delivered", "ids", schemas.DELIVERED_IDS, _hourly, _merged)


def watch_bus(spark: SparkSession, messages_path: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Take in the messages that have arrived since the last run with the same ``root``."""
    prepare_session(spark)
    messages = read_stream(spark, messages_path, "messages", max_files_per_trigger)
    query = messages.writeStream.foreachBatch(delivered(root)).option("checkpointLocation", f"{root}/_checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()


def closed_buckets(spark: SparkSession, root: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The report of the five-minute buckets that ended ``delay`` before the latest publish time.

    Messages that come later still count, also in buckets shown before.
    """
    ids = delivered(root).read(spark)
    watermark = ids.agg(F.max("publish_time") - F.expr(f"INTERVAL {delay}")).scalar()
    end = F.to_timestamp("window_start", "yyyyMMdd'T'HHmm") + F.expr("INTERVAL 5 minutes")
    return deliveries.delivery_report(ids).where(end <= watermark)


def stream_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The redelivery report as the stream keeps it, for the buckets that are closed."""
    root = new_run_dir(spark, "bus-watch")
    watch_bus(spark, table_path(data_dir, "messages"), root)
    return closed_buckets(spark, root)
