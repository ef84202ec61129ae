"""Relaying bus messages from any stream source to any message sink.

The other jobs read messages from files.  A relay brings them there from the bus
at hand, or takes published messages to another one.  Source and sink are named
by their Spark format and options; what a format cannot hold is packed without
loss, see :mod:`thermotide.sources.formats`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from thermotide import schemas
from thermotide.config import new_run_dir, prepare_session
from thermotide.sources import formats
from thermotide.sources.tables import stream_location, table_path

# Readers of files take the columns to expect; other sources have columns of their own.
FILE_FORMATS = (*formats.TYPED, *formats.PACKED, "text")


def _messages() -> StructType:
    return StructType.fromDDL(schemas.MESSAGES)


@dataclass(frozen=True)
class Channel:
    """One end of a relay: a Spark stream format and its options, among them ``path`` for files."""

    format: str
    options: dict[str, str] = field(default_factory=dict)

    def _reader(self, reader):
        reader = reader.format(self.format).options(**self.options)
        return reader.schema(formats.stored_schema(_messages(), self.format)) if self.format in FILE_FORMATS else reader

    def stream(self, spark: SparkSession) -> DataFrame:
        """The channel's messages as a stream."""
        return formats.from_stored(self._reader(spark.readStream).load(), _messages(), self.format)

    def messages(self, spark: SparkSession) -> DataFrame:
        """The messages that the channel holds now."""
        return formats.from_stored(self._reader(spark.read).load(), _messages(), self.format)


def relay(spark: SparkSession, source: Channel, sink: Channel, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start to pass on every message of ``source``, unparsed and unfiltered, to ``sink``.

    Started again with the same checkpoint, it goes on where it stopped.  File
    sinks then hold each message once; a bus may get those of the last
    micro-batch again, as its own delivery promises allow.
    """
    messages = formats.to_stored(source.stream(spark), sink.format)
    writer = messages.writeStream.format(sink.format).options(**sink.options).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()


def stream_message_relay(spark: SparkSession, data_dir: str, sink_format: str = "json") -> DataFrame:
    """Relay the stored messages as a stream to files of ``sink_format``, and read these as messages."""
    prepare_session(spark)
    root = new_run_dir(spark, "message-relay")
    source = Channel("parquet", stream_location(spark, table_path(data_dir, "messages")))
    sink = Channel(sink_format, {"path": f"{root}/messages"})
    relay(spark, source, sink, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    return sink.messages(spark)
