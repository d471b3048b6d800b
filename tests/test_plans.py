"""Physical plans: pushdown, no pair explosions, no Python in SQL paths."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import spark_rows
from tidemark.plans import keyed as K
from tidemark.plans import prices as P
from tidemark.plans.store import BUCKET, VersionedTable
from tidemark.session import new_run_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_open_filter_reaches_the_scan(spark):
    text = plan(P.scd2_close_job(spark, data_dir("sf0.01")))
    assert "EqualTo(end_dt" in text


def test_probe_join_forms_no_cartesian_product(spark):
    text = plan(P.probe_answers(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_history_plans_stay_in_the_jvm(spark):
    d = data_dir("sf0.01")
    for df in [P.maintained_history(spark, d), P.history_overlaps(spark, d), K.key_request_outcomes(spark, d)]:
        text = plan(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scans_read_only_needed_columns(spark):
    text = plan(P.prices_as_of(spark, data_dir("sf0.01")))
    assert "received_at" not in text.split("price_changes")[-1].split("ReadSchema")[-1].split("\n")[0]


def test_bucketed_commit_rewrites_only_replaced_buckets(spark):
    table = VersionedTable(spark, new_run_dir(spark, "bucket_test"))
    rows = spark.createDataFrame([(i, f"v{i}") for i in range(12)], "id int, val string")
    table.commit_buckets(rows.withColumn(BUCKET, F.col("id") % 4), [], "first")
    first = table.bucket_folders()
    # Bucket 1 gets new rows; bucket 2 is replaced by nothing, so it empties.
    fresh = spark.createDataFrame([(1, "new"), (101, "added")], "id int, val string")
    table.commit_buckets(fresh.withColumn(BUCKET, F.lit(1)), [1, 2], "second")
    second = table.bucket_folders()
    assert second[0] == first[0] and second[3] == first[3]
    assert 2 not in second and second[1] != first[1]
    expected = [(i, f"v{i}") for i in range(12) if i % 4 in (0, 3)] + [(1, "new"), (101, "added")]
    assert sorted(spark_rows(table.read())) == sorted(expected)
    assert sorted(spark_rows(table.read_buckets([1, 2]))) == [(1, "new"), (101, "added")]
    table.restore(1)
    assert sorted(spark_rows(table.read())) == [(i, f"v{i}") for i in range(12)]
