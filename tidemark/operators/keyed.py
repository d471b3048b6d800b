"""Keyed-table maintenance: insert, delete, update, lookup, get-or-create.

The keyed table ``(id int, val varchar(10))`` declares no key: ids repeat,
whole rows repeat and ids may be NULL. Requests ``(request_id, op, id, val,
requested_at)`` act in ``(requested_at, request_id)`` order:

* ``insert`` adds ``(id, val)``;
* ``get_or_create`` adds ``(id, val)`` when ``id`` is NULL or no row with
  that id exists at that moment, and never overwrites;
* ``delete`` removes every row with that id, and nothing for a NULL id.

A request is valid when its op, trimmed and lower-cased, is one of those
three; its id is NULL or fits an ``int``; and for inserts and
get-or-creates its val is NULL, at most 10 characters, or longer only
through trailing spaces, which are cut.

Requests of different ids never interact, so the final table is a set of
per-id aggregates: rows survive unless their id has a delete, and after the
id's last delete only inserts and at most one creating get-or-create add
rows. No request is replayed one at a time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import with_neighbor, with_running_sums

VAL_LIMIT = 10
INT_MIN, INT_MAX = -2147483648, 2147483647
OPS = ("insert", "get_or_create", "delete")
ORDER = ["requested_at", "request_id"]


def fits_varchar(val: Column, limit: int = VAL_LIMIT) -> Column:
    """NULL, at most ``limit`` characters, or longer only through spaces."""
    beyond = F.substring(val, limit + 1, 1 << 30)
    return val.isNull() | (F.char_length(val) <= limit) | (F.rtrim(beyond) == F.lit(""))


def cut_varchar(val: Column, limit: int = VAL_LIMIT) -> Column:
    """Cut a value that fits ``varchar(limit)`` to its first ``limit`` characters."""
    return F.when(F.char_length(val) > limit, F.substring(val, 1, limit)).otherwise(val)


def fits_int(v: Column) -> Column:
    return v.isNull() | v.between(INT_MIN, INT_MAX)


def conform_types(requests: DataFrame) -> DataFrame:
    """Coerce request keys and values to ``id int, val varchar(10)``,
    keeping only the rows that fit."""
    ok = fits_int(F.col("id")) & fits_varchar(F.col("val"))
    return requests.where(ok).select(
        "request_id", F.col("id").cast("int").alias("id"), cut_varchar(F.col("val")).alias("val")
    )


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add ``kind`` (the normalised op, NULL when unknown), ``reason`` (the
    first rule a request breaks, NULL when valid), and the conformed
    ``key`` (int) and ``value``."""
    norm = F.lower(F.trim(F.col("op")))
    kind = F.when(norm.isin(*OPS), norm)
    adds = kind.isin("insert", "get_or_create")
    reason = (
        F.when(kind.isNull(), F.lit("bad_op"))
        .when(~fits_int(F.col("id")), F.lit("id_out_of_range"))
        .when(adds & ~fits_varchar(F.col("val")), F.lit("val_too_long"))
    )
    valid = reason.isNull()
    return requests.withColumns(
        {
            "kind": kind,
            "reason": reason,
            "key": F.when(valid, F.col("id").cast("int")),
            "value": F.when(valid & adds, cut_varchar(F.col("val"))),
        }
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    return classify_requests(requests).where(F.col("reason").isNull())


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot be applied, with the first reason that holds."""
    return classify_requests(requests).where(F.col("reason").isNotNull()).select(
        "request_id", "op", "id", "val", "reason"
    )


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows; nothing is de-duplicated."""
    return table.unionByName(rows.select(*table.columns))


def delete_by_key(table: DataFrame, keys: DataFrame, on: str = "id") -> DataFrame:
    """Remove every row whose key is in ``keys``; NULL keys are kept."""
    doomed = keys.where(F.col(on).isNotNull()).select(on).distinct()
    return table.join(doomed, on=on, how="left_anti")


def update_where(table: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows where ``cond`` is true (NULL counts as false)."""
    hit = F.coalesce(cond, F.lit(False))
    return table.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def lookup_by_key(table: DataFrame, keys: DataFrame, on: str = "id") -> DataFrame:
    """Rows whose key equals a key in ``keys``, each row once."""
    wanted = keys.where(F.col(on).isNotNull()).select(F.col(on).cast("long").alias("_key")).distinct()
    return table.join(wanted, table[on].cast("long") == wanted["_key"], "left_semi")


def first_match(requests: DataFrame, key: str = "id", order: list[str] = ORDER, columns: list[str] | None = None) -> DataFrame:
    """For every non-NULL key, its first request in ``order`` (an aggregate,
    so a hot key is combined map-side)."""
    columns = columns or [c for c in requests.columns if c != key]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in columns])
    first = requests.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(packed).alias("_first"))
    return first.select(key, *[F.col("_first")[f"_c_{c}"].alias(c) for c in columns])


def duplicate_keys(table: DataFrame, key: str = "id", value: str = "val") -> DataFrame:
    """Keys found in two or more rows, with the number of distinct values."""
    return (
        table.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(value).alias("distinct_vals"))
        .where(F.col("row_count") >= 2)
    )


def _as_row(df: DataFrame) -> DataFrame:
    return df.select(F.col("key").alias("id"), F.col("value").alias("val"))


def get_or_create(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Serve get-or-create requests: every table row (``created`` false) plus
    the rows added (``created`` true). For a non-NULL id only its first
    request can create, and only when the table has no row with that id;
    every NULL-id request adds a row."""
    gocs = valid_requests(requests).where(F.col("kind") == "get_or_create")
    firsts = first_match(gocs.where(F.col("key").isNotNull()), "key", ORDER, ["value"])
    present = table.where(F.col("id").isNotNull()).select(F.col("id").alias("key")).distinct()
    created = firsts.join(present, on="key", how="left_anti")
    null_ids = gocs.where(F.col("key").isNull())
    added = _as_row(created).unionByName(_as_row(null_ids))
    return table.select("id", "val", F.lit(False).alias("created")).unionByName(
        added.withColumn("created", F.lit(True))
    )


def apply_requests(table: DataFrame, requests: DataFrame) -> DataFrame:
    """The table after all valid requests, in time order, duplicates kept."""
    v = valid_requests(requests)
    keyed = v.where(F.col("key").isNotNull())
    order = F.struct(*[F.col(c) for c in ORDER])
    last_delete = keyed.where(F.col("kind") == "delete").groupBy("key").agg(F.max(order).alias("_last_del"))
    after = keyed.join(last_delete, on="key", how="left").where(
        F.col("_last_del").isNull() | (order > F.col("_last_del"))
    )
    inserts = after.where(F.col("kind") == "insert")
    packed = F.struct(*[F.col(c) for c in ORDER], F.col("kind").alias("_kind"), F.col("value").alias("_value"))
    first_after = after.groupBy("key").agg(F.min(packed).alias("_first"), F.max("_last_del").alias("_last_del"))
    counts = table.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("key")).agg(F.count(F.lit(1)).alias("_n"))
    creating = (
        first_after.where(F.col("_first")["_kind"] == "get_or_create")
        .join(counts, on="key", how="left")
        .where(F.col("_last_del").isNotNull() | F.col("_n").isNull())
        .select("key", F.col("_first")["_value"].alias("value"))
    )
    survivors = table.join(last_delete.select(F.col("key").alias("id")), on="id", how="left_anti")
    null_adds = v.where(F.col("key").isNull() & F.col("kind").isin("insert", "get_or_create"))
    return (
        survivors.select("id", "val")
        .unionByName(_as_row(inserts))
        .unionByName(_as_row(creating))
        .unionByName(_as_row(null_adds))
    )


def request_outcomes(table: DataFrame, requests: DataFrame) -> DataFrame:
    """What each request did: inserted, created, found, deleted or rejected,
    and how many rows it touched.

    The row count of an id just before a request is the starting count if no
    delete came earlier, plus the rows added since the last delete. A
    get-or-create adds a row only as the first request after a delete, or
    as the id's first request when the table has no row with it. Three
    ordered scans per id compute this: the previous request, running counts
    of deletes and additions, and the additions as of the last delete.
    """
    c = classify_requests(requests)
    rejected = c.where(F.col("reason").isNotNull()).select(
        "request_id", F.lit("rejected").alias("outcome"), F.lit(0).cast("bigint").alias("rows_affected")
    )
    v = c.where(F.col("reason").isNull())
    null_ids = v.where(F.col("key").isNull()).select(
        "request_id",
        F.when(F.col("kind") == "insert", "inserted").when(F.col("kind") == "get_or_create", "created")
        .otherwise("deleted").alias("outcome"),
        F.when(F.col("kind") == "delete", 0).otherwise(1).cast("bigint").alias("rows_affected"),
    )
    keyed = v.where(F.col("key").isNotNull()).select("request_id", "requested_at", "key", "kind")
    counts = table.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("key")).agg(F.count(F.lit(1)).alias("_n0"))
    keyed = keyed.join(counts, on="key", how="left").withColumn("_n0", F.coalesce("_n0", F.lit(0)))
    prev = with_neighbor(keyed, ["key"], ORDER, carry=["kind"], direction="prev", out="_prev")
    creates = (F.col("kind") == "get_or_create") & (
        (F.col("_prev")["kind"] == "delete") | (F.col("_prev").isNull() & (F.col("_n0") == 0))
    )
    flagged = prev.withColumn("_adds", (F.col("kind") == "insert") | creates).drop("_prev")
    counted = with_running_sums(
        flagged,
        ["key"],
        ORDER,
        {"_dels_before": F.col("kind") == "delete", "_adds_before": F.col("_adds")},
    )
    at_delete = F.when(F.col("kind") == "delete", F.col("_adds_before"))
    marked = with_running_sums(counted, ["key"], ORDER, {"_adds_at_del": at_delete}, how="max")
    before = F.when(F.col("_dels_before") == 0, F.col("_n0") + F.col("_adds_before")).otherwise(
        F.col("_adds_before") - F.col("_adds_at_del")
    )
    outcome = (
        F.when(F.col("kind") == "insert", "inserted")
        .when(F.col("kind") == "delete", "deleted")
        .when(F.col("_adds"), "created")
        .otherwise("found")
    )
    affected = F.when(F.col("kind") == "insert", 1).when(F.col("_adds"), 1).otherwise(before)
    keyed_out = marked.select("request_id", outcome.alias("outcome"), affected.cast("bigint").alias("rows_affected"))
    return rejected.unionByName(null_ids).unionByName(keyed_out)
