"""Price-history jobs over ``price_history`` (stored versions),
``price_changes`` (the change log) and ``price_probes`` (point-in-time
questions).

``maintained_history`` is the stored history with the whole change log
applied (the result of ``price_change_apply``, called H in the job notes);
most reports read it as a lazy plan so that their filters and projections
reach the scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import (
    batch_timestamp,
    clock_reading,
    open_ts,
    plus_one_second,
    text_to_ts,
    ts_literal,
    ts_to_text,
)
from tidemark.operators import history_checks as checks
from tidemark.operators.batch_versions import after_batch, apply_by_batch
from tidemark.operators.intervals import point_in_interval_join
from tidemark.operators.log_answers import as_of_from_log, current_from_log
from tidemark.operators.scd2 import (
    HISTORY_COLUMNS,
    daily_instants_valid,
    distinct_changes,
    price_at,
    scd2_apply,
    scd2_build,
    scd2_close,
    scd2_during,
    scd2_history,
    scd2_latest_answer,
    scd2_open,
)
from tidemark.operators.tables import insert_defaults as fill_defaults
from tidemark.plans.store import VersionedTable
from tidemark.session import new_run_dir, read_table, written_once

AS_OF = "2025-02-14 12:00:00"
PERIOD = ("2025-02-01 00:00:00", "2025-02-28 23:59:59.999999")
SNAPSHOT_DAYS = ("2025-01-06", "2025-04-01")
DIFF_INSTANTS = ("2025-01-31 00:00:00", "2025-03-01 00:00:00")
KNOWN_AFTER_BATCH = 42


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_changes")


def maintained_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history with the whole change log applied (lazy)."""
    return scd2_apply(stored_history(spark, data_dir), change_log(spark, data_dir)).select(*HISTORY_COLUMNS)


def price_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole change log as a type 2 history, one version per change."""
    return scd2_build(change_log(spark, data_dir)).select(*HISTORY_COLUMNS)


def price_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log to the stored history and commit the result as a
    new version of the history table; the stored input stays version 1."""
    table = VersionedTable(spark, new_run_dir(spark, "price_history"))
    table.register(os.path.join(data_dir, "price_history.parquet"), "stored history")
    table.commit(maintained_history(spark, data_dir), "price_changes applied")
    return table.read()


def price_history_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2_history(maintained_history(spark, data_dir))


def prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_of_from_log(stored_history(spark, data_dir), change_log(spark, data_dir), AS_OF)


def prices_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_from_log(stored_history(spark, data_dir), change_log(spark, data_dir))


def prices_during_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2_during(maintained_history(spark, data_dir), *PERIOD).select(*HISTORY_COLUMNS)


def scd2_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored open versions of changed products, ended at the first change."""
    closed = scd2_close(stored_history(spark, data_dir), change_log(spark, data_dir))
    return closed.select("name", "price", "start_dt", "end_dt")


def scd2_open_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2_open(change_log(spark, data_dir)).select(*HISTORY_COLUMNS)


def daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions valid at midnight of every day of the change period."""
    pairs = daily_instants_valid(maintained_history(spark, data_dir), *SNAPSHOT_DAYS)
    return pairs.select("at", "change_id", "name", "price")


def history_of(history: DataFrame, changes: DataFrame, names: DataFrame) -> DataFrame:
    """The history with all changes applied, of the given names only. No name's
    versions depend on another's, so the rest is left out before anything is chained."""
    asked = names.where(F.col("name").isNotNull()).select("name").distinct()
    stored, log = (df.join(asked, "name", "left_semi") for df in (history, changes))
    return scd2_apply(stored, log).select(*HISTORY_COLUMNS)


def _probe_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    probes = read_table(spark, data_dir, "price_probes").select("probe_id", "name", "at")
    versions = history_of(stored_history(spark, data_dir), change_log(spark, data_dir), probes)
    return point_in_interval_join(probes, versions, "name", "at", "start_dt", "end_dt")


def probe_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (probe, version) with the same name valid at the probe instant."""
    return _probe_answers(spark, data_dir).select("probe_id", "change_id", "price", "start_dt", "end_dt")


def price_latest_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one answer a reader expects when stored versions overlap: per
    probe, the valid version with the latest start, then the greatest
    change_id (a stored row, whose change_id is NULL, ranks below changes).
    Probes that no version answers are left out."""
    return scd2_latest_answer(_probe_answers(spark, data_dir))


def price_probe_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    probes = read_table(spark, data_dir, "price_probes").select("probe_id", "name", "at")
    answered = _probe_answers(spark, data_dir).select("probe_id")
    return probes.join(answered, on="probe_id", how="left_anti")


def price_history_of_names(spark: SparkSession, data_dir: str) -> DataFrame:
    asked = read_table(spark, data_dir, "price_probes")
    return history_of(stored_history(spark, data_dir), change_log(spark, data_dir), asked)


def price_diff_between_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    h = maintained_history(spark, data_dir).where(F.col("name").isNotNull())
    n1, p1 = price_at(h, DIFF_INSTANTS[0])
    n2, p2 = price_at(h, DIFF_INSTANTS[1])
    per_name = h.groupBy("name").agg(n1.alias("_n1"), p1.alias("price_t1"), n2.alias("_n2"), p2.alias("price_t2"))
    differs = ~F.col("price_t1").eqNullSafe(F.col("price_t2"))
    return per_name.where((F.col("_n1") == 1) & (F.col("_n2") == 1) & differs).select("name", "price_t1", "price_t2")


def history_open_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.open_conflicts(stored_history(spark, data_dir))


def history_keys_without_open(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.keys_without_open(stored_history(spark, data_dir))


def history_inverted_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.inverted_versions(maintained_history(spark, data_dir))


def history_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history is written once, as the sweep reads it several times."""
    return checks.overlap_pairs(written_once(maintained_history(spark, data_dir), "history_overlaps"))


def history_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history is written once, as the ordered scan reads it several times."""
    return checks.chain_breaks(written_once(maintained_history(spark, data_dir), "history_chain_breaks"))


def price_previous_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.previous_changes(change_log(spark, data_dir))


def unchanged_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.unchanged_versions(change_log(spark, data_dir))


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.late_changes(stored_history(spark, data_dir), change_log(spark, data_dir))


def price_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per product and load batch with the share of late and of
    repeated prices, to watch the feeds."""
    return checks.change_activity(stored_history(spark, data_dir), change_log(spark, data_dir))


def replayed_history(history: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history left by applying the change log one batch at a time, with
    the batches that opened and closed each version, and the late changes.

    A change is late when it is older than the newest open version of its
    name before its batch. That bound only grows, and equals the latest
    ``ts`` of the name in earlier batches or the stored open start minus one
    second, so lateness is a per-(name, batch) running maximum. Changes that
    are applied then arrive in ``(ts, batch_no, change_id)`` order, which is
    the order of batch-by-batch application, so the replay is one chaining
    pass over the applied changes. The changes are written with their bounds,
    as several steps read them.
    """
    cols = ["change_id", "name", "price", "ts", "batch_no"]
    bounded = written_once(checks.late_change_bounds(history, changes).select(*cols, "bound_ts"), "replayed_history")
    is_late = F.coalesce(F.col("ts") < F.col("bound_ts"), F.lit(False))
    late = bounded.where(is_late)
    applied = bounded.where(~is_late).select(*cols).unionByName(
        distinct_changes(changes.where(F.col("name").isNull())).select(*cols)
    )
    return apply_by_batch(history, applied), late


def replay_batches(history: DataFrame, changes: DataFrame, run: str) -> VersionedTable:
    """Replay all batches and commit a table version after each of them.

    The data is written once; ``history_after_batch`` reads the state after any
    batch from it. Late changes go to a side table."""
    replayed, late = replayed_history(history, changes)
    late.select("change_id", "name", "ts", "batch_no", "bound_ts").write.parquet(os.path.join(run, "late_changes"))
    table = VersionedTable(history.sparkSession, os.path.join(run, "history"))
    batches = sorted(r[0] for r in changes.select("batch_no").distinct().collect())  # one per load
    path = table.commit(replayed, "stored history", batch=-1)
    for batch in batches:
        table.register(path, f"batch {batch} applied", batch=batch)
    return table


def history_after_batch(table: VersionedTable, version: int | None = None) -> DataFrame:
    """The history in a version that ``replay_batches`` committed, the latest by default."""
    return after_batch(table.read(version), table.batch_of(version))


def price_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the batches onto the stored history, with a commit after each."""
    run = new_run_dir(spark, "price_batch_replay")
    return history_after_batch(replay_batches(stored_history(spark, data_dir), change_log(spark, data_dir), run))


def replay_vs_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose bag of (price, start_dt, end_dt) differs between the
    batch replay and the full rebuild."""
    replayed, _ = replayed_history(stored_history(spark, data_dir), change_log(spark, data_dir))
    rebuilt = maintained_history(spark, data_dir)
    cols = ["name", "price", "start_dt", "end_dt"]
    # One aggregate of both sides (combined map-side) instead of two
    # aggregates and a null-safe outer join.
    both = replayed.select(*cols, F.lit(1).alias("_r"), F.lit(0).alias("_h")).unionByName(
        rebuilt.select(*cols, F.lit(0).alias("_r"), F.lit(1).alias("_h"))
    )
    per_row = both.where(F.col("name").isNotNull()).groupBy(*cols).agg(F.sum("_r").alias("_r"), F.sum("_h").alias("_h"))
    per_name = per_row.groupBy("name").agg(
        F.sum("_r").cast("bigint").alias("replay_rows"),
        F.sum("_h").cast("bigint").alias("rebuild_rows"),
        F.count_if(F.col("_r") != F.col("_h")).alias("_diff"),
    )
    return per_name.where(F.col("_diff") > 0).select("name", "replay_rows", "rebuild_rows")


def history_as_known(spark: SparkSession, data_dir: str, batch: int = KNOWN_AFTER_BATCH) -> DataFrame:
    """The maintained history as it could be known right after ``batch``."""
    changes = change_log(spark, data_dir).where(F.col("batch_no") <= batch)
    return scd2_apply(stored_history(spark, data_dir), changes).select(*HISTORY_COLUMNS)


def prices_as_of_known(spark: SparkSession, data_dir: str, batch: int = KNOWN_AFTER_BATCH) -> DataFrame:
    """Prices valid at ``AS_OF`` as they were known right after ``batch``:
    what a report run then showed, before later and late changes arrived."""
    return as_of_from_log(stored_history(spark, data_dir), change_log(spark, data_dir).where(F.col("batch_no") <= batch), AS_OF)


def history_version_restore(spark: SparkSession, data_dir: str, batch: int = KNOWN_AFTER_BATCH) -> DataFrame:
    """Roll back a bad load: the history table holds the stored history
    (version 1), the history known after ``batch`` (version 2) and the
    whole log applied (version 3); version 2 is restored as version 4,
    without copying data, and read back."""
    table = VersionedTable(spark, new_run_dir(spark, "price_history"))
    table.register(os.path.join(data_dir, "price_history.parquet"), "stored history")
    good = table.versions()[-1] + 1
    table.commit(history_as_known(spark, data_dir, batch), f"changes up to batch {batch} applied")
    table.commit(maintained_history(spark, data_dir), "whole change log applied")
    table.restore(good, f"roll back to the history after batch {batch}")
    return table.read()


def insert_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each change giving only name and price; both bounds take their
    declared defaults (the load's clock reading, read once, and OPEN)."""
    rows = distinct_changes(change_log(spark, data_dir)).select("change_id", "name", "price")
    defaults = {"start_dt": ts_literal(clock_reading(spark)), "end_dt": open_ts()}
    return fill_defaults(rows, defaults).select(*HISTORY_COLUMNS)


def ts_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = distinct_changes(change_log(spark, data_dir)).select("change_id", plus_one_second("ts").alias("shifted"))
    rows = rows.withColumn("shifted_text", ts_to_text("shifted"))
    return rows.withColumn("parsed", text_to_ts("shifted_text"))


def keyed_batch_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp every keyed row with one load time read once from the clock."""
    return batch_timestamp(read_table(spark, data_dir, "keyed_rows"), "loaded_at")
