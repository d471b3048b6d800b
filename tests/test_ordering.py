"""Ordered scans over made-up rows."""

import datetime as dt

from tidemark.operators import ordering


def test_tasks_of_a_window_get_no_more_rows_as_the_log_grows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 10)
    day = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([(f"k{i % 100}", day + dt.timedelta(i)) for i in range(200)], "k string, t timestamp_ntz")
    paired = ordering.with_neighbor(rows, ["k"], ["t"])
    assert paired.rdd.getNumPartitions() == 20  # the session has 8 shuffle partitions
    assert sorted((r.t - day).days for r in paired.where("nb is null").collect()) == list(range(100, 200))
    summed = ordering.with_running_sums(rows, ["k"], ["t"], {"n": ordering.F.lit(1)})
    assert summed.rdd.getNumPartitions() == 20
    assert sorted(r.n for r in summed.collect()) == [0] * 100 + [1] * 100


def test_small_partitions_of_a_window_are_not_joined(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 10)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        rows = spark.range(200).selectExpr("concat('k', id % 100) as k", "timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, id) as t", "id")
        paired = ordering.with_neighbor(rows, ["k"], ["t"], dedup_on=["id"])
        assert paired.rdd.getNumPartitions() == 20
        assert paired.where("nb is null").count() == 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_only_hot_keys_are_stitched(spark):
    spark.conf.set("tidemark.hotKeyRows", "50")
    try:
        day = "timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, id)"
        rows = spark.range(200).selectExpr("if(id < 100, 'hot', concat('k', id % 10)) as k", f"if(id = 7, null, {day}) as t", "id")
        stitched = ordering._in_hot_keys(ordering.with_slices(rows, ["k"], "t"), ["k"])
        assert [tuple(r) for r in stitched.groupBy("k").count().collect()] == [("hot", 100)]
        paired = ordering.with_neighbor(rows, ["k"], ["t", "id"], direction="prev").where("k = 'hot'")
        order = [7, *range(7), *range(8, 100)]  # the row without a time comes first
        assert {r.id: r.nb and r.nb.id for r in paired.collect()} == dict(zip(order, [None, *order]))
    finally:
        spark.conf.unset("tidemark.hotKeyRows")
