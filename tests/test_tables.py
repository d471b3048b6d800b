"""Table creation, defaults, load times, lookups and history checks on small rows with results worked out by hand."""

import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidemark.functions.timestamps import OPEN_TEXT, batch_timestamp
from tidemark.operators.history_checks import chain_breaks, keys_without_open
from tidemark.operators.keyed import first_match, lookup_by_key
from tidemark.operators.tables import create_table, insert_defaults, table_scan


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_defaults_fill_only_absent_columns(spark):
    rows = spark.createDataFrame([(1, None), (2, "b")], "id int, val string")
    filled = insert_defaults(rows, {"val": F.lit("unused"), "level": F.lit(7)})
    assert found(filled, "id", "val", "level") == [(1, None, 7), (2, "b", 7)]


def test_all_rows_get_one_load_time(spark):
    stamped = batch_timestamp(spark.range(0, 1000, 1, 8))
    assert stamped.select("loaded_at").distinct().count() == 1
    fixed = batch_timestamp(spark.range(1), "at", "2024-03-05 06:07:08").select(F.col("at").cast("string"))
    assert found(fixed, "at") == [("2024-03-05 06:07:08",)]


def test_an_existing_table_is_only_left_alone_if_asked(spark):
    name = f"made_{uuid.uuid4().hex}"
    create_table(spark, name, "id int, val string")
    with pytest.raises(AnalysisException):
        create_table(spark, name, "id int, val string")
    create_table(spark, name, "other long", if_absent=True)
    assert table_scan(spark, name).columns == ["id", "val"]


def test_lookup_and_first_match(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "id int, val string")
    keys = spark.createDataFrame([(1,), (1,), (3,), (None,)], "id int")
    assert found(lookup_by_key(table, keys), "id", "val") == [(1, "a"), (1, "a")]
    requests = spark.createDataFrame([(1, 5, "late"), (1, 3, "early"), (2, 9, None), (None, 1, "x")], "id int, n int, val string")
    assert found(first_match(requests, "id", ["n"], ["val"]), "id", "val") == [(1, "early"), (2, None)]


def test_history_checks_name_gaps_and_closed_keys(spark):
    day = "2024-01-0{} 00:00:0{}".format
    rows = [
        ("whole", day(1, 0), day(2, 0), 1, 1),
        ("whole", day(2, 1), OPEN_TEXT, 2, 2),
        ("gap", day(1, 0), day(2, 0), 1, 3),
        ("gap", day(3, 0), day(4, 0), 2, 4),
        (None, day(1, 0), day(2, 0), 1, 5),
    ]
    history = spark.createDataFrame(rows, "name string, start_dt string, end_dt string, price int, change_id long")
    history = history.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("start_dt", "end_dt")})
    text = lambda *columns: [F.col(c).cast("string") for c in columns]
    assert found(keys_without_open(history), "name", "version_count", *text("last_end_dt")) == [("gap", 2, day(4, 0))]
    assert found(chain_breaks(history), "name", *text("prev_end_dt", "next_start_dt")) == [("gap", day(2, 0), day(3, 0))]
