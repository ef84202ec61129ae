"""Text archives in five-minute event-time folders, and reading them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotide.functions.sensor import bucket_name
from thermotide.sources import formats

# Lines per output file; a busy bucket is split over several files.
DEFAULT_SHARD_ROWS = 1_000_000
LINES = "value string, window_start string"
# A record is one line, so line breaks within it are written as an escape character and a letter.
_ESCAPE = "\x1b"
_ESCAPED = ((_ESCAPE, "e"), ("\n", "n"), ("\r", "r"))


def _one_line(text: Column) -> Column:
    for char, letter in _ESCAPED:
        text = F.replace(text, F.lit(char), F.lit(_ESCAPE + letter))
    return text


def _record(line: Column) -> Column:
    for char, letter in reversed(_ESCAPED):
        line = F.replace(line, F.lit(_ESCAPE + letter), F.lit(char))
    return line


def archive_lines(df: DataFrame, text_col: str = "text") -> DataFrame:
    """(value, window_start) rows: the record as one line and its bucket name 'yyyyMMddTHHmm'."""
    return df.select(_one_line(F.col(text_col)).alias("value"), bucket_name(F.col("event_time")).alias("window_start"))


def _write_folders(rows: DataFrame, path: str, file_format: str, shard_rows: int) -> None:
    rebalanced = rows.hint("rebalance", "window_start").write.format(file_format).mode("errorifexists")
    rebalanced.option("maxRecordsPerFile", shard_rows).partitionBy("window_start").save(path)


def write_archive(lines: DataFrame, path: str, shard_rows: int = DEFAULT_SHARD_ROWS) -> None:
    """Write lines as text under ``window_start=<bucket>/`` folders, in one pass.

    The rebalancing shuffle brings a bucket's lines together and, from the
    sizes it sees, splits busy buckets over several tasks and joins quiet ones.
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` sets the size of a task.
    """
    _write_folders(lines, path, "text", shard_rows)


def records(lines: DataFrame, *others: str) -> DataFrame:
    """Archive lines with the records as they were before they were written."""
    return lines.select(_record(F.col("value")).alias("value"), "window_start", *others)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The whole archive: one row per record, as it was written, with its folder's bucket name."""
    return records(spark.read.format("text").option("basePath", path).schema(LINES).load(path))


def write_typed_archive(readings: DataFrame, path: str, file_format: str, shard_rows: int = DEFAULT_SHARD_ROWS) -> None:
    """Write readings with all their columns in the folders that their text would go to."""
    stored = formats.to_stored(readings.withColumn("window_start", bucket_name(F.col("event_time"))), file_format)
    _write_folders(stored, path, file_format, shard_rows)


def read_typed_archive(spark: SparkSession, path: str, schema: str, file_format: str) -> DataFrame:
    """The readings of a typed archive, of the columns in ``schema``, each with its folder's bucket name."""
    wanted = StructType.fromDDL(schema).add("window_start", "string")
    files = spark.read.format(file_format).option("basePath", path).schema(formats.stored_schema(wanted, file_format))
    return formats.from_stored(files.load(path), wanted, file_format)
