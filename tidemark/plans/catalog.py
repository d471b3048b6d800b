"""Product-list jobs over ``catalog_files`` (path, content of each CSV file)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import ts_literal
from tidemark.operators.scd2 import scd2_apply
from tidemark.plans.store import VersionedTable
from tidemark.session import new_run_dir, read_table
from tidemark.sources import catalog as C
from tidemark.sources.folders import folder_files, number_files


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_catalog_files(read_table(spark, data_dir, "catalog_files"))


def catalog_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every file once, write loaded records to the product table and
    the rest to the quarantine table, and return the product table."""
    run = new_run_dir(spark, "catalog_csv_load")
    parsed_path = os.path.join(run, "parsed")
    _parsed(spark, data_dir).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    C.loaded_records(parsed).write.parquet(os.path.join(run, "products"))
    C.rejected_records(parsed).write.parquet(os.path.join(run, "quarantine"))
    return spark.read.parquet(os.path.join(run, "products"))


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rejected_records(_parsed(spark, data_dir))


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_ids(C.loaded_records(_parsed(spark, data_dir)))


def apply_price_lists(
    history: DataFrame, folder: str, run: str, first: str = "2025-04-01 00:01:00", step: str = "INTERVAL 1 MINUTE"
) -> DataFrame:
    """Bring a price history up to date from the ``.csv`` product lists of a folder.

    Each file is one update: the first in path order at ``first``, the next ones a
    ``step`` later each. A title takes the price of its last record in the file.
    Records without a title are versions of their own that nothing closes.
    Rejected records go to a quarantine table below ``run``, the result to a new
    version of the history table there. New versions say which record they come from.
    """
    spark = history.sparkSession
    files = folder_files(spark, folder, "*.csv")
    C.parse_catalog_files(C.as_text(files)).write.parquet(os.path.join(run, "parsed"))
    parsed = spark.read.parquet(os.path.join(run, "parsed"))
    C.rejected_records(parsed).write.parquet(os.path.join(run, "quarantine"))
    loaded = C.loaded_records(parsed).select("path", "title", "line_no", "price")
    last = loaded.where("title is not null").groupBy("path", "title").agg(F.max(F.struct("line_no", "price")).alias("last"))
    changes = last.select("path", "title", "last.*").unionByName(loaded.where("title is null"))
    numbered = number_files(files.select("path"), ["path"], "file_no").join(changes, "path")
    log = numbered.select(
        "path", "line_no", "price", F.col("title").alias("name"),
        (ts_literal(first) + F.expr(step) * (F.col("file_no") - 1)).alias("ts"),
        (F.col("file_no").cast("long") * 2**32 + F.col("line_no")).alias("change_id"),  # a number for each record
    )
    stored = history.select("name", "price", "start_dt", "end_dt", F.lit(None).cast("string").alias("path"), F.lit(None).cast("int").alias("line_no"))
    table = VersionedTable(spark, os.path.join(run, "history"))
    table.commit(stored, "stored history")
    table.commit(scd2_apply(table.read(), log, attrs=("price", "path", "line_no")), "price lists applied")
    return table.read().select("path", "line_no", "name", "price", "start_dt", "end_dt")
