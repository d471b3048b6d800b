"""A history that remembers which load batch opened and which one closed each version.

It holds the state after every batch at once, so a table version per batch needs
the data only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import is_open, open_ts, plus_one_second
from tidemark.operators.ordering import with_neighbor
from tidemark.operators.scd2 import HISTORY_COLUMNS

BATCH_COLUMNS = ["opened_by", "closed_by"]


def apply_by_batch(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The history after all changes, applied in ``(ts, batch_no, change_id)`` order.

    ``changes`` has each change once. ``opened_by`` is null for stored versions,
    ``closed_by`` for those that no batch has closed.
    """
    order = ["ts", "batch_no", "change_id"]
    firsts = changes.where("name is not null").groupBy("name").agg(F.min(F.struct(*order)).alias("next"))
    stored = history.select(F.lit(None).cast("bigint").alias("change_id"), "name", "price", "start_dt", "end_dt", F.lit(None).cast("int").alias("opened_by"))
    closed = stored.join(firsts, "name", "left").withColumns({
        "closed_by": F.when(is_open("end_dt"), F.col("next.batch_no")),
        "end_dt": F.when(is_open("end_dt"), F.coalesce("next.ts", "end_dt")).otherwise(F.col("end_dt")),
    })
    chained = with_neighbor(changes.select("change_id", "name", "price", "ts", "batch_no"), ["name"], order, out="next", spread=["change_id"])
    opened = chained.select(
        "change_id", "name", "price", plus_one_second("ts").alias("start_dt"), F.coalesce("next.ts", open_ts()).alias("end_dt"),
        F.col("batch_no").alias("opened_by"), F.col("next.batch_no").alias("closed_by"),
    )
    return opened.unionByName(closed.select(*opened.columns))


def after_batch(replayed: DataFrame, batch: int) -> DataFrame:
    """The history as it stood right after ``batch``."""
    there = replayed.where(F.col("opened_by").isNull() | (F.col("opened_by") <= batch))
    return there.withColumn("end_dt", F.when(F.col("closed_by") > batch, open_ts()).otherwise(F.col("end_dt"))).select(*HISTORY_COLUMNS)
