"""A price history brought up to date from CSV files, against one file after another. The files are made up for the test."""

import datetime as dt

from tests.helpers import assert_same_bag, spark_rows
from tidemark.operators.intervals import summary_at
from tidemark.plans.catalog import apply_price_lists

OPEN = dt.datetime(2999, 12, 31, 23, 59, 59)
HEADER = "id,category_id,title,price\n"
FILES = {
    "b/2.csv": HEADER + "1,1,tea,5\n2,1,tea,6\n3,1,,7\n4,1,,8\n5,1,Tea,x\n",
    "a/1.csv": HEADER + "1,1,tea,3\n2,1,\"\",4\n3,1,jam,\n",
    "a/3.csv": HEADER,
    "b/é.csv": HEADER + "1,1,tea,6\n2,1,jam,9\n",
}


def test_each_file_is_one_update(spark, tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "lists" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    old, start = dt.datetime(2024, 5, 1), dt.datetime(2024, 1, 1)
    stored = [("tea", 1, start, OPEN), ("tea", 2, start, OPEN), ("tea", 1, start, old), ("TEA", 1, start, OPEN), (None, 1, start, OPEN), ("jam", 1, None, None)]
    table = [[None, None, *row] for row in stored]
    records = {"/a/1.csv": [(2, "tea", 3), (3, "", 4), (4, "jam", None)], "/b/2.csv": [(3, "tea", 6), (4, None, 7), (5, None, 8)], "/b/é.csv": [(2, "tea", 6), (3, "jam", 9)]}
    for k, path in enumerate(["/a/1.csv", "/a/3.csv", "/b/2.csv", "/b/é.csv"], 1):
        at = dt.datetime(2025, 4, 1) + dt.timedelta(minutes=k)
        for line, title, price in records.get(path, []):
            for version in table:
                if title is not None and version[2] == title and version[5] == OPEN:
                    version[5] = at
            table.append([path, line, title, price, at + dt.timedelta(seconds=1), OPEN])
    history = spark.createDataFrame(stored, "name string, price int, start_dt timestamp_ntz, end_dt timestamp_ntz")
    found = apply_price_lists(history, str(tmp_path / "lists"), str(tmp_path / "run"))
    assert_same_bag(spark_rows(found), [tuple(v) for v in table])
    assert spark_rows(spark.read.parquet(str(tmp_path / "run" / "quarantine"))) == [("/b/2.csv", 6, "bad_int")]


def test_intervals_are_read_once(spark):
    """A history is costly to build, so no pass over its bounds may build it again. The rows are made up."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    schema = "s timestamp_ntz, e timestamp_ntz, v int"
    rows = spark.sql("select timestamp_ntz'2025-01-01' + make_dt_interval(id) s, timestamp_ntz'2999-12-31' e, cast(id as int) v from range(50)")
    asked = spark.sql("select timestamp_ntz'2025-01-11' at")
    found = summary_at(asked, rows.mapInArrow(counted, schema), "at", "s", "e", "v").collect()
    assert [tuple(r)[1:] for r in found] == [(11, 55, 0, 10)]
    assert seen.value == 50
