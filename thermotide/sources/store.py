"""Stored tables made of folders, which are exchanged in one step.

A write puts its rows into new folders, which no reader sees yet.  The store's
catalog lists the folders that its tables consist of; publishing a new catalog
adds and drops folders of any of its tables at once.  So readers always find a
whole state, a job that fails leaves the old one, and what is published together
counts exactly once.  A catalog has one row for each folder and is small; one
writer may publish at a time.

Folders are kept by *part* (a day, or another value of column ``part``), so that a
job can replace one part and leave the others alone.  Dropped folders stay on
disk for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotide.sources import snapshots

CATALOG = "table string, part string, run string"


class Folder(NamedTuple):
    table: str
    part: str
    run: str


class TableStore:
    """The tables below ``root``, a folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folders(self, table: str | None = None, parts: Iterable[str] | None = None) -> list[Folder]:
        """The folders that count now, of one table and of some of its parts if these are named."""
        catalog = snapshots.read_latest(self.spark, f"{self.root}/catalog", CATALOG)
        wanted = None if parts is None else set(parts)
        rows = [] if catalog is None else [Folder(*row) for row in catalog.collect()]
        return sorted(f for f in rows if table in (None, f.table) and (wanted is None or f.part in wanted))

    def write(self, rows: DataFrame, table: str, file_format: str = "parquet", partitions: tuple[str, ...] = ()) -> list[Folder]:
        """Write rows, which have a column ``part``, into new folders; they count once published."""
        run = uuid.uuid4().hex[:12]
        path = f"{self.root}/{table}/run={run}"
        rows.write.format(file_format).partitionBy("part", *partitions).save(path)
        names = snapshots.folder_names(self.spark, path)
        return [Folder(table, name.removeprefix("part="), run) for name in names if name.startswith("part=")]

    def publish(self, add: Iterable[Folder] = (), drop: Iterable[Folder] = ()) -> None:
        """Let the folders ``add`` count from now on, and ``drop`` no longer."""
        before = set(self.folders())
        after = (before - set(drop)) | set(add)
        if after == before:
            return
        root = f"{self.root}/catalog"
        version = snapshots.latest_version(self.spark, root)
        catalog = self.spark.createDataFrame(sorted(after), CATALOG).coalesce(1)
        if not snapshots.write_version(catalog, root, 0 if version is None else version + 1):
            raise RuntimeError(f"{self.root} was changed by another job; run this one again")

    def read(self, table: str, schema: str, file_format: str = "parquet", parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts.

        ``schema`` names the columns wanted; ``part`` may be among them, and
        ``file``, the path of the file that holds the row.
        """
        return self.read_folders(self.folders(table, parts), table, schema, file_format)

    def read_folders(self, folders: list[Folder], table: str, schema: str, file_format: str = "parquet") -> DataFrame:
        """The rows of given folders of one table, published or not."""
        wanted = StructType.fromDDL(schema)
        if not folders:
            return self.spark.createDataFrame([], wanted)
        stored = StructType([f for f in wanted if f.name not in ("part", "file")])
        rows = self._load(folders, table, stored, file_format)
        return rows.select(*[F.col("_metadata.file_path").alias("file") if c == "file" else F.col(c) for c in wanted.names])

    def files(self, table: str, partitions: str) -> DataFrame:
        """(part, length, ...) of each file of a table, with the columns that its folders are named by; no file is opened."""
        folders, names = self.folders(table), StructType.fromDDL(partitions)
        if not folders:
            return self.spark.createDataFrame([], f"part string, length bigint, {partitions}")
        columns = StructType.fromDDL("path string, modificationTime timestamp, length bigint, content binary")
        listed = self._load(folders, table, StructType([*columns, *names]), "binaryFile")
        return listed.select("part", "length", *names.names)

    def _load(self, folders: list[Folder], table: str, columns: StructType, file_format: str) -> DataFrame:
        base = f"{self.root}/{table}"
        stored = StructType([*columns]).add("run", "string").add("part", "string")
        paths = [f"{base}/run={f.run}/part={f.part}" for f in folders]
        return self.spark.read.format(file_format).option("basePath", base).schema(stored).load(paths)
