"""Reading the stored tables, as batches or as streams, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermotide import schemas
from thermotide.config import new_run_dir

INPUT_PARTITIONS = "spark.thermotide.inputPartitions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def input_partitions(spark: SparkSession) -> int | None:
    """The number of tasks to deal an input to before it is parsed, if one is set.

    Off by default.  Parquet splits at row groups, so a small table stored as
    one row group is parsed by one task; setting ``spark.thermotide.inputPartitions``
    deals its rows to that many, at the price of a shuffle.
    """
    number = spark.conf.get(INPUT_PARTITIONS, "")
    return int(number) if number else None


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table that is about to be parsed, dealt out if the session asks for it."""
    table, tasks = read_table(spark, data_dir, name), input_partitions(spark)
    return table.repartition(tasks) if tasks else table


def written_once(df: DataFrame, job: str) -> DataFrame:
    """df, written under the shared folder and read back, for jobs that use it more than once."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_location(spark: SparkSession, path: str) -> dict[str, str]:
    """Options by which a file stream source reads ``path``.

    Such a source lists folders; a table stored as one file is read as its
    folder, filtered to that file's name.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if "*" not in path and fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return {"path": str(hpath.getParent()), "pathGlobFilter": hpath.getName()}
    return {"path": path}


def read_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder (or file) of Parquet rows of table ``name`` as a stream."""
    reader = spark.readStream.schema(schemas.TABLES[name]).options(**stream_location(spark, path))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format("parquet").load()


def checked_locations(locations: DataFrame) -> DataFrame:
    """The name-to-room mapping, failing the job if a devicename occurs twice.

    Names and rooms stay exactly as stored: no trimming, case folding or
    normalization, and a null room stays null.  The check is part of the plan,
    so it runs wherever the mapping is used, including each micro-batch of a
    stream that joins against it.
    """
    per_name = F.count(F.lit(1)).over(Window.partitionBy("devicename"))
    return (
        locations.select("devicename", "location")
        .withColumn("_names", per_name)
        .where(F.assert_true(F.col("_names") == 1, F.lit("locations: a devicename occurs twice")).isNull())
        .drop("_names")
    )


def load_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_locations(read_table(spark, data_dir, "locations"))
