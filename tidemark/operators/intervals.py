"""Point-in-interval join without comparing all pairs of a key.

Each interval is put on a level whose bucket width (one second times a power
of two) is at least its duration, so it covers at most two buckets of that
level. Each point is copied to the levels its key uses and falls in exactly
one bucket per level. An equi-join on (key, level, bucket) followed by the
bound check then only meets intervals near the point: a hot key is spread
over many small buckets instead of one huge group, and a long open-ended
version sits alone on a coarse level instead of being copied everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import with_running_sums
from tidemark.session import written_once

LEVEL_ZERO_US = 1_000_000
ORIGIN = "1900-01-01 00:00:00"


def _width(level: str) -> Column:
    return F.expr(f"shiftleft({LEVEL_ZERO_US}L, `{level}`)")


def _bucket(ts: str) -> Column:
    """Bucket number of ``ts`` at level ``_lvl`` (exact integer division)."""
    return F.expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'{ORIGIN}', `{ts}`) div shiftleft({LEVEL_ZERO_US}L, _lvl)"
    )


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Pairs of a point and an interval of the same key (NULL keys match
    nothing) with ``start <= at <= end``. Intervals with a NULL bound or
    ``start > end`` never match. Column names of the two sides must differ
    except for ``key``.
    """
    keys = [key]
    iv = intervals.where(
        F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
    )
    pts = points.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    duration = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    rough = F.when(duration <= LEVEL_ZERO_US, F.lit(0)).otherwise(
        F.ceil(F.log2(duration.cast("double") / LEVEL_ZERO_US)).cast("int")
    )
    iv = iv.withColumn("_lvl", rough)
    iv = iv.withColumn("_lvl", F.when(_width("_lvl") < duration, F.col("_lvl") + 1).otherwise(F.col("_lvl")))
    iv = iv.withColumn("_bkt", F.explode(F.sequence(_bucket(start), _bucket(end))))
    levels = iv.select(*keys, "_lvl").distinct()
    pts = pts.join(levels, on=keys, how="inner")
    pts = pts.withColumn("_bkt", _bucket(at))
    matched = pts.join(iv, on=keys + ["_lvl", "_bkt"], how="inner").where(
        (F.col(start) <= F.col(at)) & (F.col(at) <= F.col(end))
    )
    return matched.drop("_lvl", "_bkt")


def intervals_at(points: DataFrame, intervals: DataFrame, at: str, start: str, end: str) -> DataFrame:
    """Pairs of a point and an interval that holds it, whatever their keys.

    The join is the one above with a single key: points still meet only
    intervals of nearby buckets, never all of them.
    """
    everything = F.lit(0).alias("_all")
    pairs = point_in_interval_join(points.select("*", everything), intervals.select("*", everything), "_all", at, start, end)
    return pairs.drop("_all")


def summary_at(points: DataFrame, intervals: DataFrame, at: str, start: str, end: str, value: str) -> DataFrame:
    """For each distinct instant, the intervals that hold it, summed up: ``at,
    version_count, value_sum, value_min, value_max``. Pairs are never formed.

    Time is halved again and again. At the largest piece that an interval's bounds
    still share, its start lies in the left half and its end in the right one. An
    instant in the left half is inside once the start has passed, one in the
    right half until the end has. So each interval counts in two pieces, each
    instant looks at one piece per level, and running totals over a piece in
    time order (backwards in right halves) give the answer. Pieces with very
    many rows are cut into slices like any hot key. The intervals are read once.
    """
    origin = F.lit(ORIGIN).cast("timestamp_ntz")
    micros = lambda c: F.timestamp_diff("MICROSECOND", origin, F.col(c))
    iv = intervals.where(F.col(start) <= F.col(end)).select(micros(start).alias("s"), micros(end).alias("e"), F.col(value).alias("v"))
    level = F.length(F.bin(F.col("s").bitwiseXOR(F.col("e")))) - 1
    iv = iv.withColumn("lvl", F.when(F.col("s") == F.col("e"), 0).otherwise(level))
    ends = F.when(F.col("s") == F.col("e"), F.array("s")).otherwise(F.array("s", "e"))
    written = lambda df: written_once(df, "summary_at")

    # Bounds at one instant count as one row, such as the far-off end of all open versions.
    v = F.col("v")
    sums = {"n": F.count("*"), "known": F.count(v), "total": F.sum(v.cast("long")), "high": F.max(v), "low": F.max(-v.cast("long"))}
    marks = written(iv.select("lvl", F.explode(ends).alias("x"), "v").groupBy("lvl", "x").agg(*[c.alias(f"at_{k}") for k, c in sums.items()]))
    instants = points.where(F.col(at).isNotNull()).select(F.col(at).alias("at")).distinct()
    levels = F.broadcast(marks.select("lvl").distinct())  # at most one per bit of a long
    asked = instants.select(micros("at").alias("x"), F.lit(0).alias("one")).join(levels.withColumn("one", F.lit(0)), "one").drop("one")
    rows = marks.withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    rows = rows.withColumn("piece", F.expr("shiftright(x, lvl)"))
    # Right halves, which have odd numbers, run backwards.
    rows = rows.withColumn("t", F.timestamp_add("MICROSECOND", F.when(F.col("piece") % 2 == 0, F.col("x")).otherwise(-F.col("x")), origin))
    rows = written(with_running_sums(rows, ["lvl", "piece"], ["t", "asks"], {k: F.col(f"at_{k}") for k in ("n", "known", "total")}))
    rows = with_running_sums(rows, ["lvl", "piece"], ["t", "asks"], {k: F.col(f"at_{k}") for k in ("high", "low")}, how="max")
    found = rows.where("asks = 1").groupBy("x").agg(*[F.sum(c).alias(c) for c in ("n", "known", "total")], F.max("high").alias("high"), F.max("low").alias("low"))
    kind = intervals.schema[value].dataType
    return instants.withColumn("x", micros("at")).join(found, "x", "left").select(
        "at",
        F.coalesce("n", F.lit(0)).alias("version_count"),
        F.when(F.col("known") > 0, F.col("total")).alias("value_sum"),
        (-F.col("low")).cast(kind).alias("value_min"),
        F.col("high").alias("value_max"),
    )
