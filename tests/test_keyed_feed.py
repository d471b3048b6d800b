"""The keyed table kept current from requests and workbooks. All rows and files are made up for the test."""

import os
import random

import pytest
from tests.helpers import assert_same_bag, spark_rows
from tests.models import replay

from tidemark.operators import keyed_events as E
from tidemark.sources.xlsx_codec import write_workbook

REQUESTS = "request_id long, op string, id long, val string, requested_at string"


def at(second):
    return f"2025-01-06 10:{second // 60:02}:{second % 60:02}"


def made_up(seed, n=120):
    """Starting rows, requests over few ids and seconds, and imported files of rows by second."""
    rng = random.Random(seed)
    ids = [1, 1, 1, 2, 3, None]
    start = [(rng.choice(ids), f"s{k}") for k in range(6)]
    ops = ["insert", "get_or_create", "delete", " Insert ", "upsert"]
    requests = [(k, rng.choice(ops), rng.choice(ids), f"r{k}", at(rng.randrange(60))) for k in range(n)]
    files = {f"/f{k}.xlsx": (rng.randrange(60), [(rng.choice(ids), f"w{k}-{j}") for j in range(3)]) for k in range(8)}
    return start, requests, files


def one_at_a_time(start, requests, files):
    events = [((r[4], 0, r[0], ""), [r]) for r in requests]
    events += [((at(second), 1, 0, path), [(0, "insert", i, v, None) for i, v in rows]) for path, (second, rows) in files.items()]
    steps = [step for _, steps in sorted(events, key=lambda e: e[0]) for step in steps]
    return replay(start, [(n, op, i, v, n) for n, (_, op, i, v, _) in enumerate(steps)])[0]


def request_frame(spark, requests):
    df = spark.createDataFrame(requests, REQUESTS)
    return df.withColumn("requested_at", df["requested_at"].cast("timestamp_ntz"))


@pytest.mark.parametrize("seed", range(4))
def test_events_merge_in_any_order_and_more_than_once(spark, seed):
    start, requests, files = made_up(seed)
    imported = [(path, row, i, v, at(second)) for path, (second, rows) in files.items() for row, (i, v) in enumerate(rows, 2)]
    rows = spark.createDataFrame(imported, "path string, row_num int, id int, val string, modification_time string")
    fresh = E.request_events(request_frame(spark, requests)).unionByName(E.import_events(rows)).collect()
    random.Random(seed).shuffle(fresh)
    known = E.settle_events(E.start_events(spark.createDataFrame(start, "id int, val string")))
    schema = known.drop("present").schema
    for part in (fresh[:70], fresh[50:], fresh[:20]):
        known = spark.createDataFrame(E.settle_events(E.merge_events(known, spark.createDataFrame(part, schema))).collect(), known.schema)
    assert_same_bag(spark_rows(E.present_rows(known)), one_at_a_time(start, requests, files))


def land(folder, files, names):
    os.makedirs(folder, exist_ok=True)
    for path in names:
        second, rows = files[path]
        with open(folder + path, "wb") as out:
            out.write(write_workbook("sheet1", ["id", "val"], rows))
        os.utime(folder + path, (1736157600 + second,) * 2)  # 2025-01-06 10:00:00 and so many seconds
