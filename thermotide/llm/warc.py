"""Web archives: writing pages as WARC, normalising gzip files, reading by index.

Archives are often written as one gzip stream for the whole file, which can
only be read from its start.  The normaliser inflates such a file once, writes
each record as a gzip member of its own, and notes where each member begins in
an index file beside the archive.  Readers then open any record directly.
Archive files are read and written through Arrow's file systems, so they may
lie in any store that Arrow knows and all executors reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import count
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset bigint, size bigint"
RECORD_SCHEMA = (
    "record_id string, record_type string, url string, refers_to string,"
    " payload binary, payload_bytes bigint, payload_digest string"
)
COMPRESSION_LEVEL = 4
# Compressed bytes that one reading task opens, and records it hands on at a time.
BYTES_PER_TASK = 128 << 20
RECORDS_AT_ONCE = 200
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, forty bits at a time."""
    parts = [
        F.lpad(F.conv(F.substring(F.sha1(payload), first, 10), 16, 32), 8, "0") for first in range(1, 41, 10)
    ]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def warc_records(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_bytes: int = 0
) -> DataFrame:
    """One column ``record``: the text of a WARC record for each page.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the
    largest id is a response and the others are revisits that refer to it and
    carry no payload.  Repeats of the same id and payload are responses each,
    and so are pages with equal payloads of which none has an id.  Null
    payloads are empty; control characters in URLs are left out.
    """
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    pages = pages.select(
        F.col(id_col).cast("string").alias("id"),
        F.col(id_col).alias("order"),
        F.regexp_replace(F.coalesce(url_col, F.lit("")), r"[\x00-\x1F\x7F]", "").alias("url"),
        F.coalesce(payload_col, F.lit("")).alias("payload"),
        F.length(payload).alias("bytes"),
        payload_digest(payload).alias("digest"),
    )
    # Only payloads that occur again are joined, so unlike pages stay where they are.
    shared = (
        pages.where(F.col("bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("order").alias("latest"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    revisits = (F.col("bytes") >= min_bytes) & ~F.col("order").eqNullSafe(F.col("latest")) & F.col("latest").isNotNull()
    end = "\r\n"
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}Content-Length: "), "bytes", F.lit(end * 2)
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    refers = F.concat(
        F.lit(f"{end}WARC-Profile: {REVISIT_PROFILE}{end}WARC-Refers-To: <{ID_PREFIX}"), "latest", F.lit(">")
    )
    block = F.concat("http", F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    return (
        pages.join(shared, "digest", "left")
        .withColumns({"revisit": F.coalesce(revisits, F.lit(False)), "http": http})
        .select(
            F.concat(
                F.lit(f"WARC/1.1{end}WARC-Type: "),
                F.when(F.col("revisit"), "revisit").otherwise("response"),
                F.lit(f"{end}WARC-Record-ID: <{ID_PREFIX}"),
                F.coalesce("id", F.lit("")),
                F.lit(f">{end}WARC-Date: {date}{end}WARC-Target-URI: "),
                "url",
                F.lit(f"{end}WARC-Payload-Digest: sha1:"),
                "digest",
                F.when(F.col("revisit"), refers).otherwise(""),
                F.lit(f"{end}Content-Type: application/http;msgtype=response{end}Content-Length: "),
                F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("bytes")),
                F.lit(end * 2),
                block,
            ).alias("record")
        )
    )


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records as gzip files of one stream each; two line ends close a record."""
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """The records of an inflated archive one by one, each with its closing line ends."""
    while line := stream.readline():
        if not line.strip():
            continue
        head, size = [line], 0
        while (line := stream.readline()).strip():
            head.append(line)
            name, _, value = line.partition(b":")
            if name.strip().lower() == b"content-length":
                size = int(value)
        yield b"".join([*head, b"\r\n", stream.read(size), b"\r\n\r\n"])


def normalise_archive(source: str, target: str) -> str:
    """Rewrite one archive with a member per record; returns the URI of its index file."""
    store, path = open_store(source)
    out_store, out_path = open_store(target)
    offset = 0
    with store.open_input_stream(path, compression=None) as packed, out_store.open_output_stream(
        out_path, compression=None
    ) as out, out_store.open_output_stream(f"{out_path}.index.csv") as index_file:
        for record in split_records(gzip.GzipFile(fileobj=packed)):
            member = zlib.compress(record, COMPRESSION_LEVEL, wbits=31)
            out.write(member)
            index_file.write(f"{target},{offset},{len(member)}\n".encode())
            offset += len(member)
    return f"{target}.index.csv"


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Normalise every gzip archive of a folder; returns the index (archive, offset, size).

    A repeated task writes files of its own, and the index names only those of
    the task that counted.
    """
    store, path = open_store(target)
    store.create_dir(path, recursive=True)

    def rewrite(batches):
        attempt = TaskContext.get().taskAttemptId()
        # Names may be alike up to their first dot, so a task numbers its archives.
        numbers = count()
        for batch in batches:
            names = [
                f"{target}/{os.path.basename(p).split('.')[0]}-{attempt}-{next(numbers)}.warc.gz" for p in batch["path"]
            ]
            yield pd.DataFrame({"index": [normalise_archive(p, n) for p, n in zip(batch["path"], names)]})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    # One name for each archive file, as a listing of the folder would give.
    indexes = [row["index"] for row in archives.mapInPandas(rewrite, "index string").collect()]
    if not indexes:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).csv(indexes)


def parse_record(record: bytes) -> dict:
    """The fields of one record; a revisit has no payload but tells its size and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    if revisit:
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "url": fields["WARC-Target-URI"],
        "refers_to": fields["WARC-Refers-To"].strip("<>") if revisit else None,
        "payload": None if revisit else payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def read_records(index: DataFrame) -> DataFrame:
    """Every record that an index names, opened at its own place in its archive.

    Sizes and digests of responses are those of the payload as read.
    """
    spark = index.sparkSession
    total = index.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, total // BYTES_PER_TASK)

    def read(batches):
        for batch in batches:
            for archive, members in batch.groupby("archive"):
                store, path = open_store(archive)
                with store.open_input_file(path) as file:
                    for first in range(0, len(members), RECORDS_AT_ONCE):
                        some = members.iloc[first : first + RECORDS_AT_ONCE]
                        yield pd.DataFrame(
                            [
                                parse_record(gzip.decompress(file.read_at(size, offset)))
                                for offset, size in zip(some["offset"], some["size"])
                            ]
                        )

    return index.repartitionByRange(tasks, "archive", "offset").mapInPandas(read, RECORD_SCHEMA)
