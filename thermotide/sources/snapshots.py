"""A keyed table kept as numbered, complete Parquet snapshots.

Writers never touch the snapshot being read: each merge writes a new folder
``version=<n>``, and Spark's ``_SUCCESS`` marker tells readers the folder is
complete.  Readers take the highest complete version.  A writer that finds
its version already complete does nothing, so a replayed batch changes
nothing.  Paths go through Hadoop's FileSystem, so any shared store works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:012d}"


def is_complete(spark: SparkSession, root: str, version: int) -> bool:
    fs, p = _fs(spark, f"{version_path(root, version)}/_SUCCESS")
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below path; none if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The highest complete version; only the newest folders are looked into."""
    numbers = [int(n[len(_PREFIX):]) for n in folder_names(spark, root) if n.startswith(_PREFIX)]
    return next((v for v in sorted(numbers, reverse=True) if is_complete(spark, root, v)), None)


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    v = latest_version(spark, root)
    if v is None:
        return None
    return spark.read.schema(schema).parquet(version_path(root, v))


def write_version(df: DataFrame, root: str, version: int) -> bool:
    """Write df as snapshot ``version`` unless that version is already complete."""
    spark = df.sparkSession
    if is_complete(spark, root, version):
        return False
    df.write.mode("overwrite").parquet(version_path(root, version))
    return True


def remove_version(spark: SparkSession, root: str, version: int) -> None:
    """Remove a snapshot that the calling job itself has written."""
    fs, p = _fs(spark, version_path(root, version))
    fs.delete(p, True)
