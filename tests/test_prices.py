"""Price-history jobs against DuckDB reference SQL, and the SCD2 rules on
small made-up inputs."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import assert_same_bag, duck_rows, spark_rows
from tidemark.operators import history_checks as checks
from tidemark.operators.intervals import point_in_interval_join
from tidemark.operators.ordering import with_slices
from tidemark.operators.scd2 import HISTORY_COLUMNS, scd2_apply, scd2_as_of, scd2_build, scd2_current, scd2_latest_answer
from tidemark.plans import prices as P
from tidemark.plans import prices_sql as S
from tidemark.plans.store import VersionedTable
from tidemark.session import new_run_dir

ORACLE = [
    (P.price_history_build, S.PRICE_HISTORY_BUILD),
    (P.maintained_history, S.MAINTAINED_HISTORY),
    (P.price_history_listing, S.PRICE_HISTORY_LISTING),
    (P.prices_as_of, S.PRICES_AS_OF),
    (P.prices_current, S.PRICES_CURRENT),
    (P.prices_during_period, S.PRICES_DURING_PERIOD),
    (P.scd2_close_job, S.SCD2_CLOSE),
    (P.scd2_open_job, S.SCD2_OPEN),
    (P.daily_snapshots, S.DAILY_SNAPSHOTS),
    (P.probe_answers, S.PROBE_ANSWERS),
    (P.price_probe_misses, S.PRICE_PROBE_MISSES),
    (P.price_history_of_names, S.PRICE_HISTORY_OF_NAMES),
    (P.price_diff_between_instants, S.PRICE_DIFF_BETWEEN_INSTANTS),
    (P.history_open_conflicts, S.HISTORY_OPEN_CONFLICTS),
    (P.history_keys_without_open, S.HISTORY_KEYS_WITHOUT_OPEN),
    (P.history_inverted_versions, S.HISTORY_INVERTED_VERSIONS),
    (P.history_overlaps, S.HISTORY_OVERLAPS),
    (P.history_chain_breaks, S.HISTORY_CHAIN_BREAKS),
    (P.price_previous_change, S.PRICE_PREVIOUS_CHANGE),
    (P.unchanged_price_versions, S.UNCHANGED_PRICE_VERSIONS),
    (P.late_changes, S.LATE_CHANGES),
    (P.history_as_known, S.HISTORY_AS_KNOWN),
    (P.ts_text_roundtrip, S.TS_TEXT_ROUNDTRIP),
    (P.price_latest_answer, S.PRICE_LATEST_ANSWER),
    (P.price_change_activity, S.PRICE_CHANGE_ACTIVITY),
    (P.history_version_restore, S.HISTORY_AS_KNOWN),
    (P.prices_as_of_known, S.PRICES_AS_OF_KNOWN),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
def test_matches_reference_sql(spark, job, sql):
    d = data_dir("sf0.01")
    assert_same_bag(spark_rows(job(spark, d)), duck_rows(sql, d))


@pytest.mark.parametrize("job,sql", ORACLE[:3] + ORACLE[9:10] + ORACLE[16:20], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql_on_odd_rows(spark, job, sql):
    d = data_dir("odd")
    assert_same_bag(spark_rows(job(spark, d)), duck_rows(sql, d))


@pytest.mark.parametrize("job,sql", ORACLE[-4:], ids=[j.__name__ for j, _ in ORACLE[-4:]])
def test_latest_answer_activity_restore_and_known_as_of_on_odd_rows(spark, job, sql):
    d = data_dir("odd")
    assert_same_bag(spark_rows(job(spark, d)), duck_rows(sql, d))


@pytest.mark.parametrize(
    "job,sql",
    [ORACLE[0], ORACLE[1], ORACLE[9], ORACLE[16], ORACLE[17], ORACLE[18], (P.price_change_activity, S.PRICE_CHANGE_ACTIVITY)],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_hot_key_slicing_keeps_results(spark, job, sql):
    """Forcing every product above a tiny threshold to be cut into time
    slices must not change any result."""
    d = data_dir("sf0.01")
    spark.conf.set("tidemark.hotKeyRows", "25")
    try:
        assert_same_bag(spark_rows(job(spark, d)), duck_rows(sql, d))
    finally:
        spark.conf.unset("tidemark.hotKeyRows")


def T(text):
    return dt.datetime.fromisoformat(f"2024-05-16 {text}") if len(text) <= 15 else dt.datetime.fromisoformat(text)


OPEN = dt.datetime(2999, 12, 31, 23, 59, 59)

# Made-up change log exercising every versioning rule.
CHANGES = [
    (1, "plum", 520, T("18:00:00")),
    (2, None, 1, T("18:00:00")),
    (3, None, 2, T("18:01:00")),
    (4, "coffee", 900, T("18:05:00")),
    (5, "coffee", 950, T("18:05:00.400000")),
    (6, "plum", 550, T("18:10:00")),
    (7, "cocoa", None, T("18:15:00")),
    (8, "cocoa", 300, T("18:15:00")),
    (9, "plum", 550, T("18:20:00")),
]
EXPECTED_BOUNDS = {
    1: (T("18:00:01"), T("18:10:00")),
    2: (T("18:00:01"), OPEN),
    3: (T("18:01:01"), OPEN),
    4: (T("18:05:01"), T("18:05:00.400000")),
    5: (T("18:05:01.400000"), OPEN),
    6: (T("18:10:01"), T("18:20:00")),
    7: (T("18:15:01"), T("18:15:00")),
    8: (T("18:15:01"), OPEN),
    9: (T("18:20:01"), OPEN),
}


@pytest.fixture()
def changes(spark):
    return spark.createDataFrame(CHANGES, "change_id bigint, name string, price int, ts timestamp_ntz")


def test_build_follows_every_rule(spark, changes):
    # Copies of a change (equal rows) count once.
    log = changes.unionByName(changes.where("change_id = 6"))
    got = {r["change_id"]: (r["start_dt"], r["end_dt"]) for r in scd2_build(log).collect()}
    assert got == EXPECTED_BOUNDS


@pytest.mark.parametrize(
    "at,expected",
    [
        ("2024-05-16 18:00:00", set()),
        ("2024-05-16 18:00:01", {1, 2}),
        ("2024-05-16 18:05:00.2", {1, 2, 3}),
        ("2024-05-16 18:10:00", {1, 2, 3, 5}),
        ("2024-05-16 18:10:00.5", {2, 3, 5}),
        ("2024-05-16 18:10:01", {2, 3, 5, 6}),
        ("2999-12-31 23:59:59", {2, 3, 5, 8, 9}),
        ("3000-01-01 00:00:00", set()),
    ],
)
def test_as_of_bounds_are_inclusive_with_a_gap(spark, changes, at, expected):
    history = scd2_build(changes)
    got = {r["change_id"] for r in scd2_as_of(history, at, ["change_id"]).collect()}
    assert got == expected


def test_current_ignores_the_clock(spark, changes):
    got = {r["change_id"] for r in scd2_current(scd2_build(changes), ["change_id"]).collect()}
    assert got == {2, 3, 5, 8, 9}


def test_apply_closes_every_open_row_of_a_key(spark, changes):
    stored = spark.createDataFrame(
        [("plum", 400, T("2024-01-01 00:00:00"), OPEN), ("plum", 410, T("2024-02-01 00:00:00"), OPEN),
         (None, 5, T("2024-01-01 00:00:00"), OPEN), ("milk", 70, None, OPEN)],
        "name string, price int, start_dt timestamp_ntz, end_dt timestamp_ntz",
    )
    h = scd2_apply(stored, changes).where(F.col("change_id").isNull()).collect()
    ends = sorted((r["name"] or "", r["price"], r["end_dt"]) for r in h)
    assert ends == [("", 5, OPEN), ("milk", 70, OPEN), ("plum", 400, T("18:00:00")), ("plum", 410, T("18:00:00"))]


def model_history(rows):
    """One update at a time, as the table statements would apply them."""
    table = []
    for cid, name, price, ts in sorted(rows, key=lambda r: (r[3], r[0])):
        for v in table:
            if name is not None and v[1] == name and v[4] == OPEN:
                v[4] = ts
        table.append([cid, name, price, ts + dt.timedelta(seconds=1), OPEN])
    return sorted(tuple(v) for v in table)


def test_build_equals_one_change_at_a_time_model(spark):
    import random

    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 6)
    rows = []
    for cid in range(1, 400):
        name = rnd.choice(["a", "b", "B", "b ", None, "hot", "hot", "hot"])
        ts = base + dt.timedelta(seconds=rnd.choice([0, 0.5, 1, 2, 3600]) * rnd.randint(0, 40))
        rows.append((cid, name, rnd.choice([1, 2, None]), ts))
    df = spark.createDataFrame(rows, "change_id bigint, name string, price int, ts timestamp_ntz")
    spark.conf.set("tidemark.hotKeyRows", "20")
    try:
        got = sorted(tuple(r) for r in scd2_build(df).collect())
    finally:
        spark.conf.unset("tidemark.hotKeyRows")
    assert got == model_history(rows)


def test_slices_of_a_hot_key_are_even(spark):
    """Most rows in one week, some spread over years, and one far-off end."""
    week = "timestamp_ntz'2025-01-06' + make_interval(0, 0, 0, 0, 0, 0, id * 30)"
    years = "timestamp_ntz'2015-01-01' + make_interval(0, 0, 0, id % 3650)"
    ts = f"case when id = 0 then timestamp_ntz'2999-12-31 23:59:59' when id % 10 = 0 then {years} else {week} end"
    df = spark.range(20_000).selectExpr("'hot' as name", f"{ts} as ts").union(spark.sql("select 'cold', timestamp_ntz'2025-01-06'"))
    for limit in (1000, 100):
        spark.conf.set("tidemark.hotKeyRows", str(limit))
        try:
            sliced = with_slices(df, ["name"], "ts")
            slices = sliced.where("name = 'hot'").groupBy("_slice").agg(F.count("*").alias("n"), F.min("ts").alias("a"), F.max("ts").alias("b"))
            rows = slices.orderBy("_slice").collect()
            assert [r["_slice"] for r in sliced.where("name = 'cold'").collect()] == [0]
        finally:
            spark.conf.unset("tidemark.hotKeyRows")
        assert sum(r["n"] for r in rows) == 20_000 and max(r["n"] for r in rows) <= 2 * 20_000 / 64
        assert all(x["b"] < y["a"] for x, y in zip(rows, rows[1:]))


def test_replay_equals_batch_by_batch_model(spark):
    d = data_dir("odd")
    stored = duck_rows("select name, price, start_dt, end_dt from price_history", d)
    log = duck_rows("select distinct change_id, name, price, ts, batch_no from price_changes", d)
    table = [[None, n, p, s, e] for n, p, s, e in stored]
    late, states = set(), {-1: [tuple(v) for v in table]}
    for b in sorted({r[4] for r in log}):
        batch = sorted((r for r in log if r[4] == b), key=lambda r: (r[3], r[0]))
        bounds = {}
        for v in table:
            if v[1] is not None and v[4] == OPEN and v[3] is not None:
                bounds[v[1]] = max(bounds.get(v[1], v[3]), v[3])
        for cid, name, price, ts, _ in batch:
            if name is not None and name in bounds and ts < bounds[name] - dt.timedelta(seconds=1):
                late.add(cid)
                continue
            for v in table:
                if name is not None and v[1] == name and v[4] == OPEN:
                    v[4] = ts
            table.append([cid, name, price, ts + dt.timedelta(seconds=1), OPEN])
        states[b] = [tuple(v) for v in table]
    replayed, late_df = P.replayed_history(P.stored_history(spark, d), P.change_log(spark, d))
    assert_same_bag(spark_rows(replayed.select(*HISTORY_COLUMNS)), [tuple(v) for v in table])
    assert {r["change_id"] for r in late_df.collect()} == late
    # The state after every batch can be read, and all of them share their data.
    versions = P.replay_batches(P.stored_history(spark, d), P.change_log(spark, d), new_run_dir(spark, "replay_test"))
    assert len({versions.path_of(v) for v in versions.versions()}) == 1
    assert [versions.batch_of(v) for v in versions.versions()] == sorted(states)
    for version in versions.versions()[::12]:
        assert_same_bag(spark_rows(P.history_after_batch(versions, version)), states[versions.batch_of(version)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_vs_rebuild_diff_equals_a_count_per_name(spark, scale):
    d = data_dir(scale)
    replayed, _ = P.replayed_history(P.stored_history(spark, d), P.change_log(spark, d))
    sides = [spark_rows(replayed.select("name", "price", "start_dt", "end_dt")),
             spark_rows(P.maintained_history(spark, d).select("name", "price", "start_dt", "end_dt"))]
    per_name = [{}, {}]
    for side, rows in zip(per_name, sides):
        for name, *rest in rows:
            if name is not None:
                side.setdefault(name, Counter())[tuple(rest)] += 1
    expected = []
    for name in set(per_name[0]) | set(per_name[1]):
        r, h = per_name[0].get(name, Counter()), per_name[1].get(name, Counter())
        if r != h:
            expected.append((name, r.total(), h.total()))
    assert_same_bag(spark_rows(P.replay_vs_rebuild_diff(spark, d)), expected)


def test_overlap_pairs_on_made_up_versions(spark):
    rows = [
        ("x", T("18:00:00"), T("18:10:00")),
        ("x", T("18:05:00"), T("18:06:00")),
        ("x", T("18:10:00"), T("18:20:00")),
        ("x", T("18:10:00"), T("18:20:00")),
        ("x", T("18:30:00"), T("18:29:00")),
        ("y", T("18:00:00"), T("18:01:00")),
        ("y", T("18:01:01"), OPEN),
    ]
    df = spark.createDataFrame(rows, "name string, start_dt timestamp_ntz, end_dt timestamp_ntz")
    got = {r["name"]: r["overlap_pairs"] for r in checks.overlap_pairs(df).collect()}
    assert got == {"x": 4}


def test_latest_answer_prefers_latest_start_then_change(spark):
    # Made-up overlapping versions of one product, and one probe with no answer.
    versions = [
        (None, "x", 100, T("18:00:00"), OPEN),
        (11, "x", 200, T("18:05:00"), OPEN),
        (12, "x", 300, T("18:05:00"), T("18:30:00")),
        (13, "x", 400, T("18:20:00"), T("18:10:00")),
        (None, "y", 7, T("18:00:00"), OPEN),
        (None, "y", 8, T("18:00:00"), OPEN),
    ]
    probes = [(1, "x", T("18:04:00")), (2, "x", T("18:06:00")), (3, "x", T("18:25:00")), (4, "y", T("19:00:00")),
              (5, "z", T("18:00:00"))]
    history = spark.createDataFrame(versions, "change_id bigint, name string, price int, start_dt timestamp_ntz, end_dt timestamp_ntz")
    asked = spark.createDataFrame(probes, "probe_id bigint, name string, at timestamp_ntz")
    answers = point_in_interval_join(asked, history, "name", "at", "start_dt", "end_dt")
    got = {r["probe_id"]: (r["change_id"], r["price"]) for r in scd2_latest_answer(answers).collect()}
    assert got == {1: (None, 100), 2: (12, 300), 3: (12, 300), 4: (None, 8)}


def test_change_activity_counts_late_and_repeated_prices(spark):
    # Made-up log: batch 2 brings a change older than batch 1's; repeats are
    # judged in (ts, change_id) order over the whole log, so the late change
    # 3 sits between 1 and 2.
    rows = [
        (0, "plum", 520, T("17:30:00"), 1),
        (1, "plum", 520, T("18:00:00"), 1),
        (2, "plum", 520, T("18:10:00"), 1),
        (3, "plum", 600, T("18:05:00"), 2),
        (3, "plum", 600, T("18:05:00"), 2),
        (4, "plum", 520, T("18:20:00"), 2),
        (5, None, 1, T("18:00:00"), 2),
    ]
    log = spark.createDataFrame(rows, "change_id bigint, name string, price int, ts timestamp_ntz, batch_no int")
    stored = spark.createDataFrame([("plum", 400, T("17:00:00"), OPEN)], "name string, price int, start_dt timestamp_ntz, end_dt timestamp_ntz")
    got = {(r["name"], r["batch_no"]): tuple(r)[2:] for r in checks.change_activity(stored, log).collect()}
    assert got == {("plum", 1): (3, 0, 1, 0.0, 1 / 3), ("plum", 2): (2, 1, 1, 0.5, 0.5)}


def test_restore_commits_an_earlier_version_without_copying(spark):
    d = data_dir("sf0.001")
    table = VersionedTable(spark, new_run_dir(spark, "restore_test"))
    table.register(f"{d}/price_history.parquet", "stored")
    table.commit(P.maintained_history(spark, d), "applied")
    table.restore(1)
    assert table.versions() == [1, 2, 3]
    assert table.path_of(3) == table.path_of(1)
    assert_same_bag(spark_rows(table.read()), spark_rows(P.stored_history(spark, d)))
    assert table.read(2).count() > table.read().count()


def test_pairs_are_counted_in_whole_numbers(spark):
    from tidemark.operators.history_checks import pair_count

    sizes = [0, 1, 2, 3, 200_000_003, 4_000_000_000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n long").select("n", pair_count(F.col("n")).alias("pairs")).collect()
    assert {r.n: r.pairs for r in rows} == {n: n * (n - 1) // 2 for n in sizes}


def test_snapshots_are_taken_at_midnight_in_any_session_time_zone(spark):
    from tidemark.operators.scd2 import daily_instants_valid

    text = spark.createDataFrame([("a", "2025-03-29 12:00:00", "2025-03-31 12:00:00")], "name string, start_dt string, end_dt string")
    history = text.withColumns({c: text[c].cast("timestamp_ntz") for c in ("start_dt", "end_dt")})
    spark.conf.set("spark.sql.session.timeZone", "Asia/Beirut")  # its clocks skip a midnight in these days
    try:
        found = sorted(str(r["at"]) for r in daily_instants_valid(history, "2025-03-01", "2025-04-01").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == ["2025-03-30 00:00:00", "2025-03-31 00:00:00"]
