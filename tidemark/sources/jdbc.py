"""JDBC tables: parallel keyed reads, validated appends, history copies.

Reads are split into ``num_partitions`` slices of the key range; Spark adds
``key IS NULL`` to the first slice, so rows with a NULL key are read exactly
once. Appends validate every row against the declared column types before
the first write, then write in batches, binding columns by position.
Timestamps are read as ``TIMESTAMP_NTZ`` so no value shifts with the session
time zone.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.keyed import fits_int, fits_varchar

_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")


def _checked_identifier(name: str) -> str:
    if not _IDENT.fullmatch(name):
        raise ValueError(f"not a plain table or column name: {name!r}")
    return name


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel slices of ``key``.

    The key's bounds come from the database itself (one aggregate query),
    so the slices cover every value; NULL keys fall into the first slice.
    """
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    t, k = _checked_identifier(table), _checked_identifier(key)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({k}) AS lo, MAX({k}) AS hi FROM {t}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, t, properties=props)
    return spark.read.jdbc(
        url, t, column=k, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=max(1, num_partitions), properties=props,
    )


def check_keyed_rows(df: DataFrame, key: str = "id", value: str = "val", limit: int = 10) -> None:
    """Raise unless every row fits ``(key int, value varchar(limit))``."""
    bad = df.where(~(fits_int(F.col(key)) & fits_varchar(F.col(value), limit))).limit(1).count()
    if bad:
        raise ValueError(f"rows do not fit ({key} int, {value} varchar({limit})); nothing was written")


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    columns: Sequence[str],
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append ``df`` to ``table``, binding its columns to ``columns`` by
    position, in batches of ``batch_size`` rows per statement."""
    if len(df.columns) != len(columns):
        raise ValueError(f"{len(df.columns)} columns given for {len(columns)} table columns")
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.toDF(*columns).write.jdbc(url, _checked_identifier(table), mode="append", properties=props)


def append_keyed_rows(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Validate all rows as ``(id int, val varchar(10))``, then append."""
    check_keyed_rows(df, df.columns[0], df.columns[1])
    conformed = df.select(F.col(df.columns[0]).cast("int"), F.col(df.columns[1]).cast("string"))
    jdbc_append(conformed, url, table, ["id", "val"], properties)


def copy_history(history: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Write a versioned table over JDBC and return a read of it."""
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    history.write.jdbc(url, _checked_identifier(table), mode="append", properties=props)
    return history.sparkSession.read.jdbc(url, table, properties=props)
