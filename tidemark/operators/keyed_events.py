"""The keyed table as the outcome of events that may arrive in any order.

Starting rows, requests and imported workbook rows become events with a place in
time: ``at``, then requests before workbooks, then request id, path and row. What
stands in the table follows from each id's last delete and the events after it,
so older events are dropped, and merging events is the same in any order, in any
batches, and when some are merged again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keyed import valid_requests

START, REQUEST, WORKBOOK = 0, 1, 2
PLACE = ["at", "feed", "request_id", "path", "row_num"]
EVENT_COLUMNS = ["id", "val", "kind", *PLACE]
#: Events that always add a row.
ADDS = ("start", "insert", "import")


def place() -> Column:
    """An event's place in time; nulls, as of starting rows, come first."""
    return F.struct(*PLACE)


def _event(rows: DataFrame, feed: int, kind: str | Column, **columns: Column) -> DataFrame:
    kinds = {"id": "int", "val": "string", "at": "timestamp_ntz", "request_id": "bigint", "path": "string", "row_num": "int"}
    values = {c: columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in kinds.items()}
    values |= {"kind": (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), "feed": F.lit(feed).alias("feed")}
    return rows.select(*[values[c] for c in EVENT_COLUMNS])


def start_events(table: DataFrame) -> DataFrame:
    """The rows that the table starts with."""
    return _event(table, START, "start", id=F.col("id"), val=F.col("val"))


def request_events(requests: DataFrame) -> DataFrame:
    """The valid requests."""
    columns = {"id": F.col("key"), "val": F.col("value"), "at": F.col("requested_at"), "request_id": F.col("request_id")}
    return _event(valid_requests(requests), REQUEST, F.col("kind"), **columns)


def import_events(rows: DataFrame) -> DataFrame:
    """Accepted workbook rows: ``path, row_num, id, val`` and the workbook's ``modification_time``."""
    columns = {c: F.col(c) for c in ("id", "val", "path", "row_num")}
    return _event(rows, WORKBOOK, "import", at=F.col("modification_time"), **columns)


def merge_events(known: DataFrame, fresh: DataFrame) -> DataFrame:
    """``known`` and what it doesn't hold yet of ``fresh``, each event once. Starting rows must be known already."""
    ids = ["feed", "request_id", "path", "row_num"]
    same = [F.coalesce(c, F.lit("" if c == "path" else -1)).alias(f"_{c}") for c in ids]
    held = known.where(F.col("feed") != START).select(*same)
    # Keys without nulls let the join be an ordinary equi-join, and one shuffle serves it and the search for copies.
    keys = [f"_{c}" for c in ids]
    fresh = fresh.select(*EVENT_COLUMNS, *same).dropDuplicates(keys).join(held, keys, "left_anti")
    return known.select(*EVENT_COLUMNS).unionByName(fresh.select(*EVENT_COLUMNS))


def settle_events(events: DataFrame) -> DataFrame:
    """Drop what each id's last delete removes, and add ``present``: whether the event has a row in the table.

    A get-or-create has one if it is its id's first event since the last delete.
    Null ids match nothing: all their rows stay.
    """
    keyed, unkeyed = events.where("id is not null"), events.where("id is null")
    deletes = keyed.where("kind = 'delete'").groupBy("id").agg(F.max(place()).alias("_deleted"))
    left = keyed.join(deletes, "id", "left").where(F.col("_deleted").isNull() | (place() >= F.col("_deleted"))).drop("_deleted")
    firsts = left.where("kind <> 'delete'").groupBy("id").agg(F.min(place()).alias("_first"))
    creates = (F.col("kind") == "get_or_create") & (place() == F.col("_first"))
    marked = left.join(firsts, "id", "left").withColumn("present", F.col("kind").isin(*ADDS) | F.coalesce(creates, F.lit(False))).drop("_first")
    return marked.unionByName(unkeyed.where("kind <> 'delete'").withColumn("present", F.lit(True)))


def present_rows(events: DataFrame) -> DataFrame:
    """The table that settled events make."""
    return events.where("present").select("id", "val")
