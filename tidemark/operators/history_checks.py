"""Health checks of a versioned table and of its change log.

Every check is an aggregate or an ordered scan per key; none forms the pairs
of versions it counts, so a product with millions of versions costs a sort,
not a square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import is_open, minus_one_second, plus_one_second
from tidemark.operators.ordering import dealt, with_neighbor, with_running_sums
from tidemark.session import written_once


def open_conflicts(history: DataFrame, key: str = "name") -> DataFrame:
    """Keys with two or more open versions, which one update closes at once."""
    return (
        history.where(is_open("end_dt") & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("open_count"))
        .where(F.col("open_count") >= 2)
    )


def keys_without_open(history: DataFrame, key: str = "name") -> DataFrame:
    """Keys none of whose versions is open, so they have no current value."""
    return (
        history.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("version_count"),
            F.max("end_dt").alias("last_end_dt"),
            F.count_if(is_open("end_dt")).alias("_open"),
        )
        .where(F.col("_open") == 0)
        .drop("_open")
    )


def inverted_versions(history: DataFrame) -> DataFrame:
    """Versions that end before they start (never valid at any instant)."""
    return history.where(F.coalesce(F.col("start_dt") > F.col("end_dt"), F.lit(False)))


def overlap_pairs(history: DataFrame, key: str = "name") -> DataFrame:
    """Per key, the number of unordered pairs of versions valid at a common
    instant (bounds inclusive), for keys with at least one such pair.

    Of the C(n, 2) pairs of a key, a pair is disjoint exactly when one
    version ends strictly before the other starts. A sweep over start and end
    events, with starts ordered before ends at equal times, counts for every
    start the ends before it; the sum is the number of disjoint pairs.
    """
    valid = history.where(
        F.col(key).isNotNull()
        & F.col("start_dt").isNotNull()
        & F.col("end_dt").isNotNull()
        & (F.col("start_dt") <= F.col("end_dt"))
    )
    # Both events of a version come from one pass over the history.
    pair = F.array(
        F.struct(F.col("start_dt").alias("_t"), F.lit(0).alias("_kind")),
        F.struct(F.col("end_dt").alias("_t"), F.lit(1).alias("_kind")),
    )
    events = valid.select(key, F.explode(pair).alias("_e")).select(key, "_e._t", "_e._kind")
    swept = with_running_sums(events, [key], ["_t", "_kind"], {"_ends_before": F.col("_kind")})
    per_key = (
        swept.where(F.col("_kind") == 0)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_ends_before").alias("_disjoint"))
    )
    pairs = pair_count(F.col("_n")) - F.col("_disjoint")
    return per_key.select(key, pairs.alias("overlap_pairs")).where(F.col("overlap_pairs") > 0)


def pair_count(n: Column) -> Column:
    """Unordered pairs among ``n`` (bigint) things, in whole numbers: the even one of n and n - 1 is halved first."""
    return F.shiftright(n, 1) * (n - 1 + n % 2)


def chain_breaks(history: DataFrame, key: str = "name") -> DataFrame:
    """Consecutive versions of a key, ordered by (start_dt, end_dt, price,
    change_id) with NULLs first, whose next start is not the previous end
    plus one second: gaps, overlaps, inverted rows and second open rows."""
    rows = history.where(F.col(key).isNotNull() & F.col("start_dt").isNotNull() & F.col("end_dt").isNotNull())
    order = ["start_dt", "end_dt", "price", "change_id"]
    paired = with_neighbor(rows.select(key, *order), [key], order, direction="prev", out="_prev")
    gap = F.col("start_dt") != plus_one_second(F.col("_prev")["end_dt"])
    return paired.where(F.col("_prev").isNotNull() & gap).select(
        key, F.col("_prev")["end_dt"].alias("prev_end_dt"), F.col("start_dt").alias("next_start_dt")
    )


def previous_changes(changes: DataFrame, key: str = "name") -> DataFrame:
    """Every change of a non-NULL key with the key's preceding change in
    (ts, change_id) order: prev_change_id and prev_price (NULL for the first)."""
    rows = changes.where(F.col(key).isNotNull()).select("change_id", key, "price", "ts")
    paired = with_neighbor(
        rows, [key], ["ts", "change_id"], carry=["price"], direction="prev", out="_prev", dedup_on=["change_id"]
    )
    return paired.select(
        "change_id",
        key,
        "price",
        F.col("_prev")["change_id"].alias("prev_change_id"),
        F.col("_prev")["price"].alias("prev_price"),
    )


def unchanged_versions(changes: DataFrame, key: str = "name") -> DataFrame:
    """Changes that repeat the key's previous non-NULL price."""
    prev = previous_changes(changes, key)
    return prev.where(F.col("price").isNotNull() & (F.col("price") == F.col("prev_price"))).select(
        "change_id", key, "price", "prev_change_id"
    )


def late_change_bounds(history: DataFrame, changes: DataFrame, key: str = "name") -> DataFrame:
    """Distinct changes of non-NULL keys with ``bound_ts``: the larger of the
    latest ``ts`` of the key in earlier batches and the latest stored open
    ``start_dt`` minus one second (NULL when neither exists).

    The per-batch maxima, which copies of a change can't alter, are aggregated
    first, so the running maximum over batches scans one row per (key, batch),
    however hot the key, and the changes meet both bounds in one join. Copies are
    equal rows, so they are dropped inside the shuffle of that join.
    """
    named = changes.where(F.col(key).isNotNull())
    per_batch = named.groupBy(key, "batch_no").agg(F.max("ts").alias("_batch_max"))

    earlier = Window.partitionBy(key).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_batch.select(key, "batch_no", F.max("_batch_max").over(earlier).alias("_earlier_ts"))
    stored = (
        history.where(is_open("end_dt") & F.col(key).isNotNull())
        .groupBy(key)
        .agg(minus_one_second(F.max("start_dt")).alias("_stored_ts"))
    )
    both = bounds.join(stored, on=key, how="left").select(key, "batch_no", F.greatest("_earlier_ts", "_stored_ts").alias("bound_ts"))
    distinct = dealt(named, [key, "batch_no"], changes.count()).dropDuplicates([key, "batch_no", "change_id"])
    return distinct.join(both, on=[key, "batch_no"], how="left")


def late_changes(history: DataFrame, changes: DataFrame, key: str = "name") -> DataFrame:
    """Changes older than a change of the same key already loaded in an
    earlier batch, or than the stored open version."""
    bounded = late_change_bounds(history, changes, key)
    return bounded.where(F.coalesce(F.col("ts") < F.col("bound_ts"), F.lit(False))).select(
        "change_id", key, "ts", "batch_no", "bound_ts"
    )


def change_activity(history: DataFrame, changes: DataFrame, key: str = "name") -> DataFrame:
    """Per key and load batch: the distinct changes, how many of them were
    late (as in ``late_changes``) and how many repeated the key's previous
    price (as in ``unchanged_versions``), with both shares.

    Lateness comes from the per-(key, batch) bounds and the previous price
    from one skew-safe ordered scan. The bounded changes are written once, as
    that scan reads them several times.
    """
    bounded = late_change_bounds(history, changes, key).select("change_id", key, "price", "ts", "batch_no", "bound_ts")
    bounded = written_once(bounded, "change_activity")
    paired = with_neighbor(bounded, [key], ["ts", "change_id"], carry=["price"], direction="prev", out="_prev")
    late = F.coalesce(F.col("ts") < F.col("bound_ts"), F.lit(False))
    repeated = F.coalesce(F.col("price") == F.col("_prev")["price"], F.lit(False))
    per_batch = paired.groupBy(key, "batch_no").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(late).alias("late_changes"),
        F.count_if(repeated).alias("repeated_prices"),
    )
    return per_batch.withColumns(
        {
            "late_share": F.col("late_changes") / F.col("changes"),
            "repeated_share": F.col("repeated_prices") / F.col("changes"),
        }
    )
