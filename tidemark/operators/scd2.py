"""Type 2 slowly changing dimension (SCD2) operators.

A versioned table holds one row per version, valid on the closed interval
``[start_dt, end_dt]``; ``end_dt`` equals the open marker while the version is
current. A change made at time ``T`` ends the key's open versions at ``T`` and
opens a new version from ``T + 1 second``. Both bounds are inclusive, so at
``T`` the old version answers and strictly between ``T`` and ``T + 1 s`` none
does. Two changes less than a second apart leave a version with
``start_dt > end_dt``; it is kept, but is never valid at any instant. A NULL
key matches nothing, so its versions are never closed.

``changes`` is a log of ``(seq, key, attrs..., ts)``; ``seq`` orders changes
with equal ``ts`` and identifies copies of one change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import (
    is_closed,
    is_open,
    open_ts,
    plus_one_second,
    ts_literal,
    ts_to_text,
    valid_at,
)
from tidemark.operators.ordering import with_neighbor

HISTORY_COLUMNS = ["change_id", "name", "price", "start_dt", "end_dt"]


def distinct_changes(changes: DataFrame, seq: str = "change_id") -> DataFrame:
    """One row per change; redelivered copies (equal ``seq``) are equal rows."""
    return changes.dropDuplicates([seq])


def scd2_open(
    changes: DataFrame, key: str = "name", attrs: Sequence[str] = ("price",), ts: str = "ts", seq: str = "change_id"
) -> DataFrame:
    """A new open version for every change: ``[ts + 1 s, OPEN]``, no chaining."""
    return distinct_changes(changes, seq).select(
        F.col(seq).alias("change_id"),
        F.col(key).alias("name"),
        *[F.col(a) for a in attrs],
        plus_one_second(ts).alias("start_dt"),
        open_ts().alias("end_dt"),
    )


def scd2_build(
    changes: DataFrame,
    key: str = "name",
    attrs: Sequence[str] = ("price",),
    ts: str = "ts",
    seq: str = "change_id",
    order: Sequence[str] | None = None,
) -> DataFrame:
    """The history a series of one-at-a-time updates leaves in an empty table.

    One version per distinct change: ``start_dt = ts + 1 s``, ``end_dt`` = the
    ``ts`` of the key's next change in ``order`` (default ``(ts, seq)``), or
    OPEN when there is none or the key is NULL. Copies are dropped inside the
    same shuffle that orders the changes.
    """
    order = list(order) if order else [ts, seq]
    cols = [seq, key, *attrs, ts] + [c for c in order if c not in (seq, key, ts, *attrs)]
    chained = with_neighbor(
        changes.select(*cols), [key], order, carry=[ts], direction="next", out="_next", dedup_on=[seq], spread=[seq]
    )
    return chained.select(
        F.col(seq).alias("change_id"),
        F.col(key).alias("name"),
        *[F.col(a) for a in attrs],
        plus_one_second(ts).alias("start_dt"),
        F.coalesce(F.col("_next")[ts], open_ts()).alias("end_dt"),
    )


def first_change_times(changes: DataFrame, key: str = "name", ts: str = "ts") -> DataFrame:
    """Earliest change time per non-NULL key (a partial aggregate)."""
    return changes.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(ts).alias("_first_ts"))


def scd2_close(history: DataFrame, changes: DataFrame, key: str = "name", ts: str = "ts") -> DataFrame:
    """The open versions of every key that has changes, each ended at the
    key's first change time. Only open rows take part in the join."""
    firsts = first_change_times(changes, key, ts)
    open_rows = history.where(is_open("end_dt") & F.col(key).isNotNull())
    closed = open_rows.join(firsts, on=key, how="inner")
    return closed.withColumn("end_dt", F.col("_first_ts")).drop("_first_ts")


def stored_with_closings(history: DataFrame, changes: DataFrame, key: str = "name", ts: str = "ts") -> DataFrame:
    """Every stored row once, with ``change_id`` NULL; open rows of keys
    that have changes end at the key's first change time."""
    firsts = first_change_times(changes, key, ts)
    cols = [c for c in history.columns]
    rest = history.where(is_closed("end_dt"))
    open_rows = (
        history.where(is_open("end_dt"))
        .join(firsts, on=key, how="left")
        .withColumn("end_dt", F.coalesce(F.col("_first_ts"), F.col("end_dt")))
        .select(*cols)
    )
    stored = rest.unionByName(open_rows)
    return stored.select(F.lit(None).cast("bigint").alias("change_id"), *cols)


def scd2_apply(
    history: DataFrame,
    changes: DataFrame,
    key: str = "name",
    attrs: Sequence[str] = ("price",),
    ts: str = "ts",
    seq: str = "change_id",
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Apply a change log to a stored history: close and open as one unit.

    Stored rows keep their values (``change_id`` NULL) except open rows of
    keys with changes, which end at the key's first change; every distinct
    change adds one version chained as in ``scd2_build``.
    """
    stored = stored_with_closings(history.select(key, *attrs, "start_dt", "end_dt"), changes, key, ts)
    built = scd2_build(changes, key, attrs, ts, seq, order)
    return stored.unionByName(built.select(*stored.columns))


def scd2_history(history: DataFrame) -> DataFrame:
    """All versions with both bounds rendered as text."""
    return history.select("name", "price", ts_to_text("start_dt").alias("start_dt"), ts_to_text("end_dt").alias("end_dt"))


def scd2_as_of(history: DataFrame, at: str, columns: Sequence[str] = ("name", "price")) -> DataFrame:
    """The versions valid at one instant, both bounds included."""
    return history.where(valid_at("start_dt", "end_dt", ts_literal(at))).select(*columns)


def scd2_latest_answer(answers: DataFrame, probe: str = "probe_id") -> DataFrame:
    """Of the versions that answer a probe (pairs from a point-in-interval
    join), keep the one with the latest ``start_dt``, then the greatest
    ``change_id`` (NULL ranks lowest), then price and ``end_dt``. A partial
    aggregate: a probe met by many versions never gathers them in one task."""
    best = F.max(F.struct("start_dt", "change_id", "price", "end_dt")).alias("_best")
    return answers.groupBy(probe).agg(best).select(
        probe, *[F.col("_best")[c].alias(c) for c in ("change_id", "price", "start_dt", "end_dt")]
    )


def scd2_current(history: DataFrame, columns: Sequence[str] = ("name", "price")) -> DataFrame:
    """The open versions; the clock is never read."""
    return history.where(is_open("end_dt")).select(*columns)


def scd2_during(history: DataFrame, period_start: str, period_end: str) -> DataFrame:
    """Versions in effect at some moment of ``[period_start, period_end]``."""
    s, e = F.col("start_dt"), F.col("end_dt")
    return history.where((s <= ts_literal(period_end)) & (e >= ts_literal(period_start)) & (s <= e))


def daily_instants_valid(history: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Pairs of (midnight, version) for every midnight from ``first_day`` to
    ``last_day`` inclusive at which the version is valid.

    Each version emits exactly the midnights inside it (an explode of a
    clamped date sequence), so no pairs are formed and filtered away.
    """
    first = ts_literal(f"{first_day} 00:00:00")
    last = ts_literal(f"{last_day} 00:00:00")
    s, e = F.col("start_dt"), F.col("end_dt")
    day_of_start = s.cast("date").cast("timestamp_ntz")  # no time zone takes part
    first_midnight = F.when(s == day_of_start, s).otherwise(day_of_start + F.expr("INTERVAL 1 DAY"))
    lo = F.greatest(first_midnight, first)
    hi = F.least(e, last).cast("date").cast("timestamp_ntz")
    valid = history.where(s.isNotNull() & e.isNotNull() & (s <= e)).withColumns({"_lo": lo, "_hi": hi})
    return valid.where(F.col("_lo") <= F.col("_hi")).withColumn(
        "at", F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 DAY")))
    ).drop("_lo", "_hi")


def price_at(history: DataFrame, at: str) -> tuple[Column, Column]:
    """Count of valid rows and the price of a valid row at ``at`` (aggregates)."""
    v = valid_at("start_dt", "end_dt", ts_literal(at))
    return F.count_if(v), F.first(F.when(v, F.col("price")), ignorenulls=True)
