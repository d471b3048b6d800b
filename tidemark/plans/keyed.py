"""Keyed-table jobs over ``keyed_rows`` (the table) and ``key_requests``
(insert, get-or-create and delete requests)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import keyed as K
from tidemark.operators.tables import bag_difference, create_table, ensure_database, table_scan
from tidemark.plans.store import VersionedTable
from tidemark.session import new_run_dir, read_table

KEYED_COLUMNS = "id int, val varchar(10)"
KEYED_TABLE = "st.keyed"


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_rows")


def key_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_requests")


def keyed_table_scan(spark: SparkSession, data_dir: str, name: str = "keyed_rows") -> DataFrame:
    """Every row and column of the table chosen by ``name``."""
    return read_table(spark, data_dir, name)


def create_keyed_if_absent(spark: SparkSession, name: str = KEYED_TABLE) -> DataFrame:
    """Ensure the keyed table ``name`` exists with ``id int, val varchar(10)``.

    An existing table and its rows stay as they are and its schema is not
    compared; on a catalog without it, an empty table is created. Returns a
    scan of the table."""
    if "." in name:
        ensure_database(spark, name.rsplit(".", 1)[0])
    create_table(spark, name, KEYED_COLUMNS, if_absent=True)
    return table_scan(spark, name)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.conform_types(key_requests(spark, data_dir))


def _valid(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return K.valid_requests(key_requests(spark, data_dir)).where(F.col("kind") == kind)


def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _valid(spark, data_dir, "insert").select(F.col("key").alias("id"), F.col("value").alias("val"))
    return K.insert_rows(keyed_rows(spark, data_dir), rows)


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _valid(spark, data_dir, "delete").select(F.col("key").alias("id"))
    return K.delete_by_key(keyed_rows(spark, data_dir), keys)


def get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.get_or_create(keyed_rows(spark, data_dir), key_requests(spark, data_dir))


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    table = keyed_rows(spark, data_dir)
    cond = F.col("id").isNotNull() & (F.col("id") % 3 == 0)
    return K.update_where(table, cond, {"val": F.lit("UPDATED")})


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.lookup_by_key(keyed_rows(spark, data_dir), key_requests(spark, data_dir).select("id"))


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.first_match(key_requests(spark, data_dir), "id", K.ORDER, ["request_id", "op", "val"])


def keyed_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.duplicate_keys(keyed_rows(spark, data_dir))


def key_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.rejected_requests(key_requests(spark, data_dir))


def key_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.request_outcomes(keyed_rows(spark, data_dir), key_requests(spark, data_dir))


def key_requests_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all requests, write the rejects to a side table, apply the
    valid ones and commit the final table as a new version."""
    requests = key_requests(spark, data_dir)
    run = new_run_dir(spark, "key_requests_apply")
    table = VersionedTable(spark, os.path.join(run, "keyed"))
    if not table.exists():
        table.register(os.path.join(data_dir, "keyed_rows.parquet"), "starting table")
    K.rejected_requests(requests).write.parquet(os.path.join(run, "rejected_requests"))
    table.commit(K.apply_requests(table.read(), requests), "requests applied")
    return table.read()


def keyed_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added and removed by applying the requests: the bag difference
    between the first and the last committed version of the keyed table,
    with the number of copies of each row that changed."""
    requests = key_requests(spark, data_dir)
    table = VersionedTable(spark, os.path.join(new_run_dir(spark, "keyed_table_diff"), "keyed"))
    table.register(os.path.join(data_dir, "keyed_rows.parquet"), "starting table")
    table.commit(K.apply_requests(table.read(), requests), "requests applied")
    first, last = table.versions()[0], table.versions()[-1]
    return bag_difference(table.read(first), table.read(last), ["id", "val"])
