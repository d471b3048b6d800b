"""Keyed-table jobs against DuckDB SQL and a one-request-at-a-time model."""

import datetime as dt
import os
import tempfile

import pytest

from tests.conftest import data_dir
from tests.helpers import assert_same_bag, duck_rows, spark_rows
from tests.models import replay
from collections import Counter

from tidemark.operators import keyed as K
from tidemark.operators.tables import bag_difference
from tidemark.plans import keyed as P
from tidemark.plans import keyed_sql as S

ORACLE = [
    (P.conform_types, S.CONFORM_TYPES),
    (P.key_request_rejects, S.KEY_REQUEST_REJECTS),
    (P.insert_rows, S.INSERT_ROWS),
    (P.delete_by_key, S.DELETE_BY_KEY),
    (P.get_or_create, S.GET_OR_CREATE),
    (P.update_where, S.UPDATE_WHERE),
    (P.lookup_by_key, S.LOOKUP_BY_KEY),
    (P.first_match, S.FIRST_MATCH),
    (P.keyed_duplicate_ids, S.KEYED_DUPLICATE_IDS),
    (P.keyed_table_scan, S.TABLE_SCAN),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
def test_matches_reference_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert_same_bag(spark_rows(job(spark, d)), duck_rows(sql, d))


def _existing_keyed_table(spark, d):
    spark.sql("CREATE DATABASE IF NOT EXISTS st")
    spark.sql("DROP TABLE IF EXISTS st.keyed")
    location = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "st_keyed")
    rows = spark.read.parquet(os.path.join(d, "keyed_rows.parquet")).select("id", "val")
    rows.write.format("parquet").option("path", location).saveAsTable("st.keyed")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_create_if_absent_leaves_existing_rows(spark, scale):
    d = data_dir(scale)
    _existing_keyed_table(spark, d)
    first = spark_rows(P.create_keyed_if_absent(spark))
    assert_same_bag(first, duck_rows(S.TABLE_SCAN, d))
    spark.sql("INSERT INTO st.keyed VALUES (-1, 'kept')")
    again = spark_rows(P.create_keyed_if_absent(spark))
    assert len(again) == len(first) + 1 and (-1, "kept") in again


def test_create_if_absent_creates_an_empty_table(spark):
    spark.sql("DROP TABLE IF EXISTS st.fresh_keyed")
    table = P.create_keyed_if_absent(spark, "st.fresh_keyed")
    assert table.count() == 0 and table.columns == ["id", "val"]
    spark.sql("DROP TABLE st.fresh_keyed")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("hot", [None, "15"])
def test_apply_and_outcomes_equal_the_model(spark, scale, hot):
    d = data_dir(scale)
    table = duck_rows("select id, val from keyed_rows", d)
    requests = duck_rows("select request_id, op, id, val, requested_at from key_requests", d)
    final, outcomes = replay(table, requests)
    if hot:
        spark.conf.set("tidemark.hotKeyRows", hot)
    try:
        assert_same_bag(spark_rows(P.key_requests_apply(spark, d)), final)
        got = spark_rows(P.key_request_outcomes(spark, d))
    finally:
        spark.conf.unset("tidemark.hotKeyRows")
    assert_same_bag(got, [(k,) + v for k, v in outcomes.items()])


def at(minute):
    return dt.datetime(2025, 1, 6, 12, minute)


@pytest.fixture()
def small_table(spark):
    return spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id int, val string")


def test_delete_keeps_null_ids_and_is_idempotent(spark, small_table):
    keys = spark.createDataFrame([(1,), (9,), (None,)], "id int")
    once = K.delete_by_key(small_table, keys)
    assert sorted(spark_rows(once), key=str) == sorted([(2, "c"), (None, "d")], key=str)
    assert sorted(spark_rows(K.delete_by_key(once, keys)), key=str) == sorted(spark_rows(once), key=str)


def test_get_or_create_never_overwrites(spark, small_table):
    reqs = spark.createDataFrame(
        [(1, "get_or_create", 2, "x", at(1)), (2, "get_or_create", 3, "y", at(2)), (3, "get_or_create", 3, "z", at(3)),
         (4, "get_or_create", None, "p", at(4)), (5, "get_or_create", None, "q", at(5))],
        "request_id bigint, op string, id bigint, val string, requested_at timestamp_ntz",
    )
    added = sorted(((r["id"], r["val"]) for r in K.get_or_create(small_table, reqs).collect() if r["created"]), key=str)
    assert added == sorted([(3, "y"), (None, "p"), (None, "q")], key=str)


def test_values_only_cut_through_trailing_spaces(spark):
    # Made-up requests: 10 Cyrillic letters; 10 letters and 3 spaces; 11 letters.
    reqs = spark.createDataFrame(
        [(1, "insert", 1, "ДДДДДДДДДД", at(1)), (2, "insert", 2, "ДДДДДДДДДД   ", at(2)),
         (3, "insert", 3, "ДДДДДДДДДДД", at(3)), (4, " Delete ", 4, "far too long value", at(4))],
        "request_id bigint, op string, id bigint, val string, requested_at timestamp_ntz",
    )
    rejected = {r["request_id"]: r["reason"] for r in K.rejected_requests(reqs).collect()}
    assert rejected == {3: "val_too_long"}
    vals = {r["request_id"]: r["val"] for r in K.conform_types(reqs).collect()}
    assert vals == {1: "ДДДДДДДДДД", 2: "ДДДДДДДДДД"}


def test_requests_split_in_batches_give_the_same_table(spark):
    d = data_dir("sf0.01")
    table = P.keyed_rows(spark, d)
    reqs = P.key_requests(spark, d)
    cut = "2025-02-10 00:00:00"
    first = K.apply_requests(table, reqs.where(f"requested_at < '{cut}'"))
    both = K.apply_requests(first, reqs.where(f"requested_at >= '{cut}'"))
    assert_same_bag(spark_rows(both), spark_rows(K.apply_requests(table, reqs)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_diff_equals_the_model(spark, scale):
    d = data_dir(scale)
    table = duck_rows("select id, val from keyed_rows", d)
    requests = duck_rows("select request_id, op, id, val, requested_at from key_requests", d)
    final, _ = replay(table, requests)
    before, after = Counter(table), Counter(final)
    expected = [(i, v, "added", n) for (i, v), n in (after - before).items()]
    expected += [(i, v, "removed", n) for (i, v), n in (before - after).items()]
    assert_same_bag(spark_rows(P.keyed_table_diff(spark, d)), expected)


def test_bag_difference_counts_copies_and_matches_nulls(spark):
    schema = "id int, val string"
    before = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (None, None), (2, "b")], schema)
    after = spark.createDataFrame([(1, "a"), (None, None), (None, None), (3, None)], schema)
    got = spark_rows(bag_difference(before, after, ["id", "val"]))
    assert_same_bag(got, [(1, "a", "removed", 2), (None, None, "added", 1), (2, "b", "removed", 1), (3, None, "added", 1)])
