"""Whole files in a folder, as a table or as a stream.

Files can't be split, so each is one row with its bytes. ``path`` is the part
below the folder, which stays the same when the folder is mounted elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
#: Size of the files that a stream takes in one batch.
BATCH_BYTES = 128 * 2**20


def _rows(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toString()
    return files.select(
        F.expr(f"substring(path, {len(root) + 1})").alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def folder_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """All files below ``folder`` whose name fits ``pattern``, such as ``*.csv``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
    return _rows(spark, reader.load(folder), folder)


def folder_file_stream(spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """The same files as a stream in the order of their times; old files may arrive late.

    A batch takes so many files, or by default files of ``BATCH_BYTES`` in all, so
    that a backlog of small files doesn't cost a batch for every few of them.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
    # Files older than the newest one by more than maxFileAge would be passed over.
    reader = reader.option("maxFileAge", "36500d")
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return _rows(spark, reader.load(folder), folder)


def number_files(files: DataFrame, order: list[str], column: str) -> DataFrame:
    """Add each file's place in ``order``, from 1. ``path`` tells the files apart.

    Only the order columns are sorted, in ranges; the contents meet their numbers by path.
    """
    spark = files.sparkSession
    ids = new_run_dir(spark, "file_order")
    files.select(*order).orderBy(*order).select("path", F.monotonically_increasing_id().alias("id")).write.parquet(ids)
    placed = spark.read.parquet(ids).select("path", F.shiftright("id", 33).alias("range"), F.col("id").bitwiseAND(2**33 - 1).alias("at"))
    starts, before = [], 0
    for r in placed.groupBy("range").count().orderBy("range").collect():  # one row per range
        starts.append((r["range"], before))
        before += r["count"]
    offsets = spark.createDataFrame(starts, "range long, before long")
    numbers = placed.join(F.broadcast(offsets), "range").select("path", (F.col("before") + F.col("at") + 1).cast("int").alias(column))
    return files.join(numbers, "path").select(*files.columns, column)
