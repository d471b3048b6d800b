"""Repair of a versioned table whose versions overlap, repeat or leave gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import minus_one_second, open_ts, plus_one_second
from tidemark.operators.ordering import with_neighbor
from tidemark.operators.scd2 import HISTORY_COLUMNS
from tidemark.session import written_once


def repair_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give every name one unbroken chain of versions with one open version.

    Of versions with the same start the one with the greatest change_id, then end,
    then price stays; one that another follows within a second goes; so does one
    without a start. The others keep their start, and each ends a second before
    the next. Versions without a name stay as they are. Returns the repaired
    history, and the dropped versions with the reason and the number of copies.
    Repairing the result again changes nothing.
    """
    named = history.where("name is not null")
    started = named.where("start_dt is not null")
    best = F.max(F.struct("change_id", "end_dt", "price")).alias("best")
    kept = started.groupBy("name", "start_dt").agg(best, F.count("*").alias("n"))
    kept = written_once(kept.select("best.change_id", "name", "best.price", "start_dt", "best.end_dt", "n"), "repair_history")
    followed = written_once(with_neighbor(kept, ["name"], ["start_dt"], out="next"), "repair_history")
    hasty = F.coalesce(F.col("next.start_dt") < plus_one_second("start_dt"), F.lit(False))
    chained = with_neighbor(followed.where(~hasty).drop("next"), ["name"], ["start_dt"], out="next")
    end = F.coalesce(minus_one_second("next.start_dt"), open_ts())
    repaired = chained.withColumn("end_dt", end).select(*HISTORY_COLUMNS)

    copies = lambda df, n: df.select(*HISTORY_COLUMNS, F.lit(n).cast("long").alias("copies"))
    # Only starts that several versions share have any to drop.
    shared = kept.where("n > 1")
    several = started.join(shared.select("name", "start_dt"), ["name", "start_dt"], "left_semi")
    repeated = copies(several, 1).unionByName(copies(shared, -1)).groupBy(*HISTORY_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies > 0")
    dropped = (
        copies(named.where("start_dt is null"), 1).withColumn("reason", F.lit("no_start"))
        .unionByName(repeated.withColumn("reason", F.lit("same_start")))
        .unionByName(copies(followed.where(hasty), 1).withColumn("reason", F.lit("under_a_second")))
    )
    return history.where("name is null").select(*HISTORY_COLUMNS).unionByName(repaired), dropped
