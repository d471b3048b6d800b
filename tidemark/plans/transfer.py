"""Table <-> workbook transfer jobs over ``keyed_rows`` and ``workbooks``
(incoming ``.xlsx`` files as a binary-file read returns them)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.prices import prices_current
from tidemark.plans.store import VersionedTable
from tidemark.session import new_run_dir, read_table
from tidemark.sources import xlsx as X


def workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incoming workbooks, dealt to tasks by path: as stored, thousands of small ones would be decoded by one task."""
    return read_table(spark, data_dir, "workbooks").repartition("path")


def xlsx_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of cell texts of sheet1 of every workbook."""
    return X.read_workbooks(workbooks(spark, data_dir)).select("path", "row_num", "cells")


def workbook_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.rejected_workbooks(X.check_workbooks(workbooks(spark, data_dir)))


def import_workbooks(spark: SparkSession, files: DataFrame, table: VersionedTable, run: str) -> DataFrame:
    """Check every workbook once, append the accepted rows to ``table`` as a
    new version, write rejected workbooks with their reason to a side table,
    and return the accepted rows."""
    checked_path = os.path.join(run, "checked")
    X.check_workbooks(files).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    X.rejected_workbooks(checked).write.parquet(os.path.join(run, "rejected_workbooks"))
    accepted = X.accepted_rows(checked)
    table.commit(table.read().unionByName(accepted.select("id", "val")), "workbooks appended")
    return accepted


def _keyed_table(spark: SparkSession, data_dir: str, run: str) -> VersionedTable:
    table = VersionedTable(spark, os.path.join(run, "keyed"))
    table.register(os.path.join(data_dir, "keyed_rows.parquet"), "starting table")
    return table


def keyed_import_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "keyed_import_xlsx")
    return import_workbooks(spark, workbooks(spark, data_dir), _keyed_table(spark, data_dir, run), run)


def export_and_read_back(df: DataFrame, folder: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Write ``df`` to workbooks, then read their data rows back typed."""
    X.export_to_xlsx(df, folder)
    files = X.load_workbook_files(df.sparkSession, folder)
    return X.typed_rows(X.read_workbooks(files, keep_blank=True), columns)


def keyed_export_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = os.path.join(new_run_dir(spark, "keyed_export_xlsx"), "workbooks")
    table = read_table(spark, data_dir, "keyed_rows").select("id", "val")
    return export_and_read_back(table, folder, [("id", "int"), ("val", "string")])


def current_prices_export_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = os.path.join(new_run_dir(spark, "current_prices_export_xlsx"), "workbooks")
    return export_and_read_back(prices_current(spark, data_dir), folder, [("name", "string"), ("price", "int")])


def keyed_workbook_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table as it stands, then append the incoming workbooks."""
    run = new_run_dir(spark, "keyed_workbook_transfer")
    table = _keyed_table(spark, data_dir, run)
    X.export_to_xlsx(table.read().select("id", "val"), os.path.join(run, "exported"))
    import_workbooks(spark, workbooks(spark, data_dir), table, run)
    return table.read().select("id", "val")
