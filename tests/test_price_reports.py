"""Price reports against DuckDB reference SQL and plain versions."""

import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import assert_same_bag, duck_rows, spark_rows
from tidemark.operators.intervals import intervals_at, summary_at
from tidemark.operators.log_answers import as_of_from_log, current_from_log
from tidemark.operators.repair import repair_history
from tidemark.operators.scd2 import HISTORY_COLUMNS
from tidemark.plans import price_reports as R
from tidemark.plans import price_reports_sql as S
from tidemark.plans import prices as P
from tidemark.plans import prices_sql as PS
from tidemark.session import HOT_KEY_ROWS_CONF

SCALES = ["sf0.01", "odd"]
EXACT = [
    (R.price_current_by_batch, S.CURRENT_BY_BATCH),
    (R.price_list_at_instants, S.PRICE_LIST_AT_INSTANTS),
    (R.price_history_repair, S.PRICE_HISTORY_REPAIR),
    (P.prices_as_of, PS.PRICES_AS_OF),
    (P.prices_current, PS.PRICES_CURRENT),
    (P.prices_as_of_known, PS.PRICES_AS_OF_KNOWN),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same_bag(spark_rows(job(spark, data_dir(scale))), duck_rows(sql, data_dir(scale)))


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_report(spark, scale):
    found = {(r.name, r.month): r for r in R.price_monthly_report(spark, data_dir(scale)).collect()}
    expected = {(r[0], r[1]): r[2:] for r in duck_rows(S.PRICE_MONTHLY_REPORT, data_dir(scale))}
    assert found.keys() == expected.keys()
    for key, (avg, *rest) in expected.items():
        assert found[key].avg_price == pytest.approx(avg, rel=1e-12) and list(found[key])[3:] == rest


def test_current_prices_need_one_aggregate_and_push_the_time_filter(spark):
    history, changes = P.stored_history(spark, data_dir()), P.change_log(spark, data_dir())
    for df in (current_from_log(history, changes), as_of_from_log(history, changes, P.AS_OF)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan
    assert "LessThan(ts,2025-02-14T12:00)" in plan


def test_last_batch_equals_the_current_prices(spark):
    by_batch = R.price_current_by_batch(spark, data_dir()).where("batch_no = 84").select("name", "price")
    assert_same_bag(spark_rows(by_batch), spark_rows(P.prices_current(spark, data_dir())))


def test_a_second_repair_changes_nothing(spark):
    repaired = R.price_history_repair(spark, data_dir("odd"))
    again, dropped = repair_history(repaired)
    assert_same_bag(spark_rows(again), spark_rows(repaired))
    assert dropped.isEmpty()


def test_repaired_and_dropped_versions_are_all_there(spark):
    history = P.maintained_history(spark, data_dir("odd"))
    repaired, dropped = repair_history(history)
    assert repaired.count() + dropped.agg(F.sum("copies")).first()[0] == history.count()
    assert {r.reason for r in dropped.select("reason").distinct().collect()} == {"no_start", "same_start", "under_a_second"}


VERSIONS = [  # made-up: start and end second, price
    (0, 9, 5), (0, 9, 5), (3, 3, None), (4, 7, -2), (8, 2, 100), (9, 20, 7), (None, 5, 1), (5, None, 1), (15, 16, None), (31, 64, 3),
]


def timed(df, *columns):
    return df.withColumns({c: F.timestamp_add("SECOND", c, F.lit("2025-01-06").cast("timestamp_ntz")) for c in columns})


@pytest.mark.parametrize("hot_rows", [2, 1000])
def test_any_instants_without_a_key(spark, hot_rows):
    versions = timed(spark.createDataFrame(VERSIONS, "s int, e int, price int"), "s", "e")
    points = timed(spark.createDataFrame([(k,) for k in [*range(-2, 70), 5, 5]] + [(None,)], "at int").withColumn("k", F.col("at")), "at")
    spark.conf.set(HOT_KEY_ROWS_CONF, hot_rows)
    try:
        found = {r.at: tuple(r)[1:] for r in summary_at(points, versions, "at", "s", "e", "price").collect()}
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    inside = {k: [p for s, e, p in VERSIONS if s is not None and e is not None and s <= k <= e] for k in range(-2, 70)}
    times = {r.k: r.at for r in points.where("k is not null").collect()}
    some = {k: [p for p in v if p is not None] for k, v in inside.items()}
    assert found == {times[k]: (len(v), *((sum(some[k]), min(some[k]), max(some[k])) if some[k] else (None,) * 3)) for k, v in inside.items()}
    pairs = intervals_at(points, versions, "at", "s", "e")
    assert "NestedLoop" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert_same_bag([(r.k, r.price) for r in pairs.collect()], [(k, p) for k, v in inside.items() for p in v * (3 if k == 5 else 1)])


def plain_variants(names):
    """Spellings grouped character by character, independently of the operator's pattern."""
    white = {chr(c) for c in [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]}
    groups = defaultdict(set)
    for name in names:
        text = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
        words = "".join("\n" if c in white else c for c in text).split("\n")
        groups[" ".join(w for w in words if w)].add(name)
    mains = [(g, min(g, key=lambda n: (-names[n], n))) for g in groups.values() if len(g) > 1]
    return {(n, main, names[n]) for g, main in mains for n in g}


@pytest.mark.parametrize("scale", SCALES)
def test_name_variants(spark, scale):
    names = dict(duck_rows(f"select name, count(*) from ({PS.MAINTAINED_HISTORY}) where name is not null group by name", data_dir(scale)))
    found = spark_rows(R.product_name_variants(spark, data_dir(scale)))
    assert found and set(found) == plain_variants(names) and len(found) == len(set(found))


def test_unified_names_leave_no_variants_and_whole_chains(spark):
    d = data_dir("odd")
    unified = R.price_history_unify_names(spark, d)
    names = {r.name: 1 for r in unified.where("name is not null").select("name").distinct().collect()}
    assert not plain_variants(names)
    again, dropped = repair_history(unified)
    assert_same_bag(spark_rows(again), spark_rows(unified))
    variants = R.product_name_variants(spark, d).select("name")
    others = lambda df: spark_rows(df.where("name is not null").join(variants, "name", "left_anti").select(*HISTORY_COLUMNS))
    assert_same_bag(others(unified), others(R.price_history_repair(spark, d)))
