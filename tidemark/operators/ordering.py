"""Skew-safe ordered scans per key: neighbours and running sums.

A window partitioned by a key sends all rows of that key to one task. When a
single key holds a large share of the rows (a hot product, a hot id), that
task becomes the whole job. These helpers cut every hot key into ordered
time slices, run the window per (key, slice), and stitch the slices together
through a small per-slice summary:

1. ``with_slices`` counts rows per key (a partial aggregate, so the hot key
   never meets in one task). Keys above ``tidemark.hotKeyRows`` rows are cut at
   quantiles of their times, so a sale week or a far-off end date does not fill
   one slice; very hot keys get equal-width slices between two quantiles. Their
   slices count from 1; all other keys get slice 0. The cuts of at most ``MAX_BROADCAST_HOT_KEYS`` keys
   with names of at most ``MAX_BROADCAST_KEY_CHARS`` characters in all are read
   on the driver and broadcast; beyond that they join as an ordinary shuffle
   join, which adaptive execution splits when skewed.
2. The window runs per (key, slice), which are balanced by construction.
3. The first/last row (for neighbours) or the total (for running sums) of
   every slice of a hot key is aggregated, scanned across the slices of a key (one row per
   slice, so tiny even for a hot key), and joined back on (key, slice). The
   window output is already hash partitioned on (key, slice), so the join
   does not shuffle the big side again. When no key was cut, there is
   nothing to stitch and this step is left out of the plan.

The window's tasks get at most about ``TASK_ROWS`` rows each, so a task's memory doesn't
grow with the log. Their number is set here, as adaptive execution would join small
partitions by their compressed size, which says little about the rows to sort.

Rows with a NULL key never chain to each other; their slice is spread by a
hash so they do not pile up either.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import hot_key_rows

SLICE = "_slice"
MAX_BROADCAST_HOT_KEYS = 2_000
MAX_BROADCAST_KEY_CHARS = 8_000_000
# Parts of a hot key with about equally many rows. The outermost cuts leave out
# one row in 10,000 at either end, which would stretch the slices between them.
PARTS = 64
QUANTILES = [0.0001, *[i / PARTS for i in range(1, PARTS)], 0.9999]
# Slices per hot key relative to its row count; time is rarely uniform.
OVERSPLIT = 4
NULL_KEY_SPREAD = 256
TASK_ROWS = 250_000


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def with_slices(df: DataFrame, keys: Sequence[str], ts: str, spread: Sequence[str] = ()) -> DataFrame:
    """Add ``_slice``: ordered time slices from 1 within each hot key, 0 otherwise.

    All rows of a slice precede all rows of the next slice in ``ts`` order,
    and rows with equal ``ts`` always share a slice. ``spread`` names columns
    hashed to spread rows with a NULL key (rows that must stay together, such
    as copies of one change, must agree on them).
    """
    return _sliced(df, keys, ts, spread)[0]


def _sliced(df: DataFrame, keys: Sequence[str], ts: str, spread: Sequence[str]) -> tuple[DataFrame, bool, int]:
    """``with_slices``, whether any key was cut into several slices, and the
    number of rows. When no key was cut, the per-slice summaries would stitch
    nothing and are skipped."""
    spark = df.sparkSession
    limit = hot_key_rows(spark)
    keys = list(keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    is_hot = ~_any_null(keys) & (F.col("_n") > limit)
    counts = per_key.where(is_hot)
    # There are at most as many hot keys as the limit goes into the rows.
    found = F.slice(F.collect_list(F.when(is_hot, F.struct(*keys, "_n"))), 1, MAX_BROADCAST_HOT_KEYS + 1)
    rows, hot = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)), found).first()
    if not hot:
        null_only = F.when(_any_null(keys), _null_slice(spread)).otherwise(F.lit(0))
        return df.withColumn(SLICE, null_only.cast("int")), False, rows
    small = len(hot) <= MAX_BROADCAST_HOT_KEYS and sum(len(str(r[k])) for r in hot for k in keys) <= MAX_BROADCAST_KEY_CHARS
    if small:
        counts = F.broadcast(spark.createDataFrame(hot, counts.schema))
    cuts = df.select(*keys, ts).join(counts, on=keys).groupBy(*keys).agg(
        F.percentile_approx(ts, QUANTILES, 20_000).alias("_cuts"),
        F.ceil(F.max("_n") * OVERSPLIT / limit / PARTS).alias("_k"),
    ).withColumn("_inner", F.slice("_cuts", 2, PARTS - 1))
    if small:
        cuts = F.broadcast(spark.createDataFrame(cuts.collect(), cuts.schema))
    joined = df.join(cuts, on=keys, how="left")
    # The part is the number of inner cuts at or before the row; rows of other keys have none to compare.
    passed = F.size(F.filter("_inner", lambda cut: cut <= F.col(ts)))
    joined = joined.withColumn("_part", F.when(F.col("_k").isNotNull(), passed))
    joined = joined.withColumns({"_lo": F.col("_cuts")[F.col("_part")], "_hi": F.col("_cuts")[F.col("_part") + 1]})
    span = F.timestamp_diff("MICROSECOND", F.col("_lo"), F.col("_hi")).cast("double") + 1.0
    offset = F.timestamp_diff("MICROSECOND", F.col("_lo"), F.col(ts)).cast("double")
    within = F.greatest(F.lit(0), F.least(F.floor(offset * F.col("_k") / span), F.col("_k") - 1))
    slice_col = (
        F.when(_any_null(keys), _null_slice(spread))
        .when(F.col("_k").isNull(), F.lit(0))
        .when(F.col(ts).isNull(), F.lit(1))
        .otherwise(F.col("_part") * F.col("_k") + within + 1)
        .cast("int")
    )
    return joined.withColumn(SLICE, slice_col).drop("_cuts", "_inner", "_k", "_part", "_lo", "_hi"), True, rows


def dealt(df: DataFrame, by: Sequence[str], rows: int) -> DataFrame:
    """Deal the rows by these columns to as many tasks as their number needs, and to all cores."""
    spark = df.sparkSession
    cores = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(max(math.ceil(rows / TASK_ROWS), cores), *by)


def _in_hot_keys(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of keys with several slices, the only ones that there is anything to stitch for."""
    return sliced.where(~_any_null(keys) & (F.col(SLICE) > 0))


def _null_slice(spread: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*spread), F.lit(NULL_KEY_SPREAD)) if spread else F.lit(0)


def with_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    direction: str = "next",
    out: str = "nb",
    dedup_on: Sequence[str] | None = None,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Add struct ``out`` holding ``order`` + ``carry`` of the following
    (``direction='next'``) or preceding (``'prev'``) row of the same key in
    ``order`` (ascending, NULLs first). NULL keys get NULL.

    ``order[0]`` must be a timestamp; it drives the slicing. ``dedup_on``
    drops rows that repeat those columns (copies), inside the same shuffle.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    fields = order + [c for c in carry if c not in order]
    pre, split, rows = _sliced(df, keys, order[0], spread)
    part = keys + [SLICE]
    # A slice that is 0 everywhere is no column to deal by: the window would not see it and shuffle again.
    by = part if split or spread else keys
    sliced = dealt(pre, by, rows)
    if dedup_on is not None:
        sliced = sliced.dropDuplicates(part + list(dedup_on))
    packed = F.struct(*[F.col(c).alias(c) for c in fields])
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    step = F.lead if direction == "next" else F.lag
    inner = sliced.withColumn("_in", step(packed).over(w))
    if not split:
        value = F.when(_any_null(keys), F.lit(None)).otherwise(F.col("_in"))
        return inner.withColumn(out, value).drop("_in", SLICE)
    edge_agg = F.min if direction == "next" else F.max
    # Copies cannot change a slice's first or last row, so the summary is
    # taken before the shuffle and combined map-side.
    edges = (
        _in_hot_keys(pre, keys)
        .groupBy(*part)
        .agg(edge_agg(packed).alias("_edge"))
        .withColumn("_cross", step("_edge").over(Window.partitionBy(*keys).orderBy(SLICE)))
        .select(*part, "_cross")
    )
    joined = inner.join(edges, on=part, how="left")
    value = F.when(_any_null(keys), F.lit(None)).otherwise(F.coalesce("_in", "_cross"))
    return joined.withColumn(out, value).drop("_in", "_cross", SLICE)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    inclusive: bool = False,
    spread: Sequence[str] = (),
    how: str = "sum",
) -> DataFrame:
    """Add, for each ``out -> expr`` in ``values``, the sum (``how='sum'``)
    or maximum (``how='max'``) of ``expr`` over the rows of the same key
    before this row in ``order`` (and the row itself when ``inclusive``).
    Sums start at 0; a maximum over no rows is NULL. Rows with a NULL key
    are only scanned within their slice; callers give them their own meaning.
    """
    keys, order = list(keys), list(order)
    sliced, split, rows = _sliced(df, keys, order[0], spread)
    part = keys + [SLICE]
    tmp = {out: f"_v_{i}" for i, out in enumerate(values)}
    if how == "sum":
        agg, zero = F.sum, F.lit(0)
        sliced = sliced.withColumns({tmp[o]: F.coalesce(e.cast("long"), zero) for o, e in values.items()})
    elif how == "max":
        agg, zero = F.max, None
        sliced = sliced.withColumns({tmp[o]: e for o, e in values.items()})
    else:
        raise ValueError(f"unknown scan {how!r}")
    frame_end = Window.currentRow if inclusive else -1
    w = (
        Window.partitionBy(*part)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    across = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    inner = dealt(sliced, part if split or spread else keys, rows).withColumns({f"_in{t}": agg(t).over(w) for t in tmp.values()})
    if not split:
        no_offset = {f"_off{t}": F.lit(None).cast(sliced.schema[t].dataType) for t in tmp.values()}
        joined = inner.withColumns(no_offset)
        return _combine(joined, tmp, how, zero)
    totals = _in_hot_keys(sliced, keys).groupBy(*part).agg(*[agg(t).alias(f"_tot{t}") for t in tmp.values()])
    offsets = totals.select(*part, *[agg(f"_tot{t}").over(across).alias(f"_off{t}") for t in tmp.values()])
    joined = inner.join(offsets, on=part, how="left")
    return _combine(joined, tmp, how, zero)


def _combine(joined: DataFrame, tmp: dict[str, str], how: str, zero: Column | None) -> DataFrame:
    """Running value = within-slice value + offset of the earlier slices."""
    if how == "sum":
        combined = {
            o: F.coalesce(F.col(f"_in{t}"), zero) + F.coalesce(F.col(f"_off{t}"), zero) for o, t in tmp.items()
        }
    else:
        combined = {o: F.greatest(F.col(f"_in{t}"), F.col(f"_off{t}")) for o, t in tmp.items()}
    drop = [SLICE] + [c for t in tmp.values() for c in (t, f"_in{t}", f"_off{t}")]
    return joined.withColumns(combined).drop(*drop)
