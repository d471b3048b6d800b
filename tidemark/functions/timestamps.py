"""Timestamp columns: the open-version marker, the one-second shift, text forms.

All timestamps are ``TIMESTAMP_NTZ`` (no time zone). Literals are built from
text and cast, never from Python ``datetime`` objects, which Spark binds as
zoned timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Marker of a version that is still valid: the declared default of end_dt.
OPEN_TEXT = "2999-12-31 23:59:59"


def ts_literal(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from its text form."""
    return F.lit(text).cast("timestamp_ntz")


def open_ts() -> Column:
    """The open-version marker as a ``TIMESTAMP_NTZ`` literal."""
    return ts_literal(OPEN_TEXT)


def is_open(end_dt: Column | str) -> Column:
    """``end_dt`` equals the open marker; NULL for a NULL end, so filters drop it and still reach the scan."""
    c = F.col(end_dt) if isinstance(end_dt, str) else end_dt
    return c == open_ts()


def is_closed(end_dt: Column | str) -> Column:
    """True exactly when ``is_open`` isn't; a NULL end is not open."""
    c = F.col(end_dt) if isinstance(end_dt, str) else end_dt
    return (c != open_ts()) | c.isNull()


def plus_one_second(ts: Column | str) -> Column:
    """``ts + INTERVAL 1 SECOND``, microseconds kept."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.expr("INTERVAL 1 SECOND")


def minus_one_second(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return c - F.expr("INTERVAL 1 SECOND")


def ts_to_text(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' plus '.fraction' only when the fraction is not
    zero, trailing zeros dropped. Spark's string cast already renders this."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("string")


def text_to_ts(text: Column | str) -> Column:
    """Read text as ``TIMESTAMP_NTZ``; text that is no timestamp gives NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast("timestamp_ntz")


def clock_reading(spark: SparkSession) -> str:
    """Read the local clock once, as text, for use as one literal per job."""
    row = spark.range(1).select(F.localtimestamp().cast("string").alias("t")).first()
    return row["t"]


def batch_timestamp(df: DataFrame, column: str = "loaded_at", at: str | None = None) -> DataFrame:
    """Stamp every row with one load time.

    The clock is read once on the driver (``at`` overrides it) and attached as
    a literal, so re-execution of any task keeps the same value.
    """
    stamp = at if at is not None else clock_reading(df.sparkSession)
    return df.withColumn(column, ts_literal(stamp))


def valid_at(start_dt: Column | str, end_dt: Column | str, at: Column) -> Column:
    """``start_dt <= at <= end_dt``; never true with a NULL bound."""
    s = F.col(start_dt) if isinstance(start_dt, str) else start_dt
    e = F.col(end_dt) if isinstance(end_dt, str) else end_dt
    return (s <= at) & (e >= at)
