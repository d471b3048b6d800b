"""Table definition and maintenance: scans, creation, defaults, type checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def insert_defaults(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill the columns left out of an insert with their defaults.

    Only absent columns are filled; an explicit NULL in a given column stays
    NULL, as in ``INSERT INTO t (a, b) VALUES ...``.
    """
    missing = {c: v for c, v in defaults.items() if c not in rows.columns}
    return rows.withColumns(missing)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of the catalog table ``name`` (never pasted into SQL)."""
    return spark.table(name)


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create the namespace ``name`` unless it exists."""
    if not spark.catalog.databaseExists(name):
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": name})


def create_table(spark: SparkSession, name: str, columns: str, if_absent: bool = False) -> None:
    """Create an empty Parquet table with the declared ``columns``.

    With ``if_absent`` an existing table is left alone, its schema not
    compared. The table name is bound as an identifier, never pasted.
    """
    guard = "IF NOT EXISTS " if if_absent else ""
    spark.sql(f"CREATE TABLE {guard}IDENTIFIER(:name) ({columns}) USING parquet", args={"name": name})


def bag_difference(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose number of copies differs between two versions of a table.

    ``change`` is ``added`` or ``removed`` and ``copies`` says how many copies
    of the row were added or removed; NULLs compare equal. Both sides go
    through one aggregate of signed counts (combined map-side), so a row
    repeated a million times costs one aggregate row and no join is needed.
    """
    columns = list(columns)
    signed = before.select(*columns, F.lit(-1).alias("_sign")).unionByName(
        after.select(*columns, F.lit(1).alias("_sign"))
    )
    delta = signed.groupBy(*columns).agg(F.sum("_sign").cast("bigint").alias("_delta"))
    return delta.where(F.col("_delta") != 0).select(
        *columns,
        F.when(F.col("_delta") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs("_delta").alias("copies"),
    )
