"""Steps that several outputs share run once, and their work is spread over tasks."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators import keyed_events as E
from tidemark.operators.repair import repair_history
from tidemark.plans import prices as P
from tidemark.plans import transfer as TP

HISTORY = "name string, price int, start_dt timestamp_ntz, end_dt timestamp_ntz"
CHANGES = "change_id bigint, name string, price int, ts timestamp_ntz, received_at timestamp_ntz, batch_no int"


def day(n):
    return dt.datetime(2025, 1, n)


def plan_of(df, kind):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_replay_reads_the_change_log_once(spark, tmp_path):
    log = [(1, "a", 5, day(5), day(5), 1), (1, "a", 5, day(5), day(5), 1), (2, "a", 6, day(3), day(6), 2), (3, "a", 7, day(7), day(7), 2)]
    spark.createDataFrame(log, CHANGES).write.parquet(str(tmp_path / "log"))
    stored = spark.createDataFrame([("a", 1, day(1), dt.datetime(2999, 12, 31, 23, 59, 59))], HISTORY)
    replayed, late = P.replayed_history(stored, spark.read.parquet(str(tmp_path / "log")))
    assert [(r.change_id, r.bound_ts) for r in late.collect()] == [(2, day(5))]
    assert sorted(r.change_id or 0 for r in replayed.collect()) == [0, 1, 3]
    assert not [f for f in late.inputFiles() if "/log/" in f]


def stored_tables(spark, folder):
    log = [(1, "a", 5, day(5), day(5), 1), (1, "a", 5, day(5), day(5), 1), (2, "a", 5, day(3), day(6), 2), (3, "b", 7, day(7), day(7), 2)]
    stored = [("a", 1, day(1), day(4)), ("a", 2, day(2), day(3))]
    spark.createDataFrame(log, CHANGES).write.parquet(str(folder / "price_changes.parquet"))
    spark.createDataFrame(stored, HISTORY).write.parquet(str(folder / "price_history.parquet"))
    return str(folder)


def reads_log(df):
    return any("price_changes" in f for f in df.inputFiles())


def test_chain_breaks_build_the_history_once(spark, tmp_path):
    breaks = P.history_chain_breaks(spark, stored_tables(spark, tmp_path))
    assert [(r.prev_end_dt, r.next_start_dt) for r in breaks.collect()] == [(day(4), day(2))]
    assert not reads_log(breaks)


def test_overlaps_build_the_history_once(spark, tmp_path):
    overlaps = P.history_overlaps(spark, stored_tables(spark, tmp_path))
    assert [tuple(r) for r in overlaps.collect()] == [("a", 2)]
    assert not reads_log(overlaps)


def test_change_activity_bounds_the_changes_once(spark, tmp_path):
    activity = P.price_change_activity(spark, stored_tables(spark, tmp_path))
    found = {(r.name, r.batch_no): (r.changes, r.late_changes, r.repeated_prices) for r in activity.collect()}
    assert found == {("a", 1): (1, 0, 1), ("a", 2): (1, 1, 0), ("b", 2): (1, 0, 0)}
    assert not reads_log(activity)


def test_repair_builds_the_chain_once(spark):
    second = dt.timedelta(seconds=1)
    rows = [(1, "a", 5, day(1), day(2)), (2, "a", 6, day(1), day(3)), (2, "a", 6, day(1), day(3)), (3, "a", 7, day(4), day(5))]
    repaired, dropped = repair_history(spark.createDataFrame(rows, "change_id bigint, " + HISTORY))
    assert {(r.change_id, r.end_dt) for r in repaired.collect()} == {(2, day(4) - second), (3, dt.datetime(2999, 12, 31, 23, 59, 59))}
    assert {(r.change_id, r.copies, r.reason) for r in dropped.collect()} == {(1, 1, "same_start"), (2, 1, "same_start")}
    assert "Aggregate" not in plan_of(repaired, "optimizedPlan")


def test_workbooks_of_one_file_go_to_several_tasks(spark, tmp_path):
    # Random bytes made up for the test stand for workbooks.
    rows = [(f"/{i}.xlsx", bytearray(os.urandom(200_000))) for i in range(40)]
    spark.createDataFrame(rows, "path string, content binary").coalesce(1).write.parquet(str(tmp_path / "workbooks.parquet"))
    sizes = TP.workbooks(spark, str(tmp_path)).rdd.glom().map(len).collect()
    assert sum(sizes) == 40 and max(sizes) < 40


def test_merging_events_shuffles_them_once(spark, tmp_path):
    requests = spark.range(100).select(
        F.col("id").alias("request_id"), F.lit("insert").alias("op"), "id", F.lit("x").alias("val"), F.lit(day(1)).alias("requested_at")
    )
    E.request_events(requests).write.parquet(str(tmp_path / "events"))
    events = spark.read.parquet(str(tmp_path / "events"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = E.merge_events(events.where("request_id < 50"), events.unionByName(events))
        assert merged.count() == 100
        # One shuffle of the events known already and one of the fresh ones.
        assert plan_of(merged, "executedPlan").count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
