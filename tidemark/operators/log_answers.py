"""Current and as-of answers straight from the change log, without chaining it.

Which version answers depends on one change per name: its latest, or its latest
before the instant. So one aggregate per name, which tasks begin before the
shuffle, takes the place of ordering all changes. The results equal those read
from the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import is_open, open_ts, plus_one_second, ts_literal

LATEST = ["ts", "change_id", "price"]


def _latest(changes: DataFrame, *keys: str) -> DataFrame:
    """The change with the greatest ``(ts, change_id)`` of each group of named changes; copies don't matter."""
    return changes.where("name is not null").groupBy(*keys).agg(F.max(F.struct(*LATEST)).alias("last"))


def current_from_log(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Name and price of the versions still open once all changes are applied."""
    latest = _latest(changes, "name")
    stored = history.where(is_open("end_dt")).select("name", "price").join(latest.select("name"), "name", "left_anti")
    unnamed = changes.where("name is null").dropDuplicates(["change_id"])
    return stored.unionByName(latest.select("name", "last.price")).unionByName(unnamed.select("name", "price"))


def as_of_from_log(history: DataFrame, changes: DataFrame, at: str) -> DataFrame:
    """Name and price of the versions valid at one instant once all changes are applied.

    Only changes made before it count. A name whose latest one is under a
    second old has no valid version from the log.
    """
    instant = ts_literal(at)
    before = changes.where(F.col("ts") < instant)
    latest = _latest(before, "name")
    begun = history.where((F.col("start_dt") <= instant) & (F.col("end_dt") >= instant))
    stored = begun.where(~is_open("end_dt")).select("name", "price").unionByName(
        begun.where(is_open("end_dt")).select("name", "price").join(latest.select("name"), "name", "left_anti")
    )
    valid = (plus_one_second("last.ts") <= instant) & (instant <= open_ts())
    unnamed = before.where(F.col("name").isNull() & (plus_one_second("ts") <= instant) & (instant <= open_ts())).dropDuplicates(["change_id"])
    return stored.unionByName(latest.where(valid).select("name", "last.price")).unionByName(unnamed.select("name", "price"))


def current_by_batch(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The versions open after each load batch: ``batch_no, name, price, change_id, start_dt``.

    Each name's latest change so far is carried forward into the batches that
    bring it nothing newer. Beyond one row per name and batch nothing is ordered;
    the batch numbers, one per load, are the only thing that the driver reads.
    """
    batches = sorted(r[0] for r in changes.select("batch_no").distinct().collect())
    steps = _latest(changes, "name", "batch_no").groupBy("name").agg(F.sort_array(F.collect_list(F.struct("batch_no", "last"))).alias("steps"))
    # One entry per load at most: from which batch on it is the latest change.
    newest = F.aggregate(
        "steps",
        F.filter("steps", lambda s: F.lit(False)),
        lambda kept, s: F.when((F.size(kept) == 0) | (s["last"] > F.element_at(kept, -1)["last"]), F.concat(kept, F.array(s))).otherwise(kept),
    )
    spans = steps.select("name", newest.alias("steps")).select(
        "name",
        F.explode(F.transform("steps", lambda s, i: F.struct(s.alias("step"), F.get("steps", i + 1)["batch_no"].alias("until")))).alias("span"),
    )
    every = F.array(*[F.lit(b) for b in batches]).cast("array<int>")
    during = lambda first, until: F.explode(F.filter(every, lambda b: (b >= F.coalesce(first, b)) & (until.isNull() | (b < until)))).alias("batch_no")
    never = F.lit(None).cast("int")
    version = ["name", "price", "change_id", "start_dt"]
    changed = spans.select(
        during(F.col("span.step.batch_no"), F.col("span.until")), "name", "span.step.last.price", "span.step.last.change_id",
        plus_one_second("span.step.last.ts").alias("start_dt"),
    )
    unnamed = changes.where("name is null").groupBy("change_id").agg(F.min("batch_no").alias("first"), F.min(F.struct("price", "ts")).alias("c"))
    unnamed = unnamed.select(during(F.col("first"), never), F.lit(None).cast("string").alias("name"), "c.price", "change_id", plus_one_second("c.ts").alias("start_dt"))
    firsts = changes.where("name is not null").groupBy("name").agg(F.min("batch_no").alias("first"))
    stored = history.where(is_open("end_dt")).join(firsts, "name", "left").withColumn("change_id", F.lit(None).cast("bigint"))
    return changed.unionByName(unnamed).unionByName(stored.select(during(never, F.col("first")), *version))
