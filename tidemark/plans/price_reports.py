"""Reports on the price history and its upkeep, over the tables of ``tidemark.plans.prices``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import ts_literal
from tidemark.operators.intervals import summary_at
from tidemark.operators.log_answers import current_by_batch
from tidemark.operators.names import name_variants
from tidemark.operators.repair import repair_history
from tidemark.operators.scd2 import HISTORY_COLUMNS, distinct_changes, scd2_apply
from tidemark.plans.prices import change_log, maintained_history, stored_history
from tidemark.plans.store import VersionedTable
from tidemark.session import new_run_dir, read_table

#: First day of the first month of the report, and of the month after the last one.
MONTHS = ("2024-06-01", "2025-04-01")


def price_current_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current prices as they stood after each load batch."""
    return current_by_batch(stored_history(spark, data_dir), change_log(spark, data_dir))


def price_list_at_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, total, lowest and highest price of the whole price list at every instant asked about."""
    found = summary_at(read_table(spark, data_dir, "price_probes"), maintained_history(spark, data_dir), "at", "start_dt", "end_dt", "price")
    return found.withColumnsRenamed({"value_sum": "price_sum", "value_min": "min_price", "value_max": "max_price"})


def _repaired(spark: SparkSession, history: DataFrame, run: str) -> DataFrame:
    """Write the history once, repair it, write what was dropped to a side table and commit the rest."""
    table = VersionedTable(spark, os.path.join(run, "history"))
    table.commit(history, "before the repair")
    repaired, dropped = repair_history(table.read())
    dropped.write.parquet(os.path.join(run, "dropped_versions"))
    table.commit(repaired, "repaired")
    return table.read()


def price_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maintained history with one unbroken chain of versions per product."""
    return _repaired(spark, maintained_history(spark, data_dir), new_run_dir(spark, "price_history_repair"))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names that differ only in case, white space or Unicode form.

    The maintained history has a row per stored version and per change, so names are counted without building it.
    """
    names = stored_history(spark, data_dir).select("name").unionByName(distinct_changes(change_log(spark, data_dir).select("change_id", "name")).select("name"))
    return name_variants(names.withColumn("n", F.lit(1)))


def price_history_unify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give all spellings of a product its main name, apply the changes and repair the joined history."""
    run = new_run_dir(spark, "price_history_unify_names")
    product_name_variants(spark, data_dir).where("name <> main_name").select("name", "main_name").write.parquet(os.path.join(run, "replaced_names"))
    replaced = spark.read.parquet(os.path.join(run, "replaced_names"))

    def renamed(df: DataFrame) -> DataFrame:
        return df.join(replaced, "name", "left").withColumn("name", F.coalesce("main_name", "name")).select(*df.columns)

    history = scd2_apply(renamed(stored_history(spark, data_dir)), renamed(change_log(spark, data_dir)))
    return _repaired(spark, history.select(*HISTORY_COLUMNS), run)


def monthly_prices(history: DataFrame, first: str, end: str) -> DataFrame:
    """Each name's average, lowest and highest price per month, weighted by how long each was in effect.

    Versions are cut at the bounds of the months from ``first`` to before
    ``end``. Prices times microseconds don't fit a long, so they are summed as decimals.
    """
    complete = history.dropna(subset=["name", "price", "start_dt", "end_dt"]).where(F.col("start_dt") < F.col("end_dt"))
    complete = complete.withColumns({"s": F.greatest("start_dt", ts_literal(first)), "e": F.least("end_dt", ts_literal(end))}).where("s < e")
    month_of = lambda c: F.trunc(F.col(c).cast("date"), "month")
    months = complete.withColumn("month", F.explode(F.sequence(month_of("s"), month_of("e"), F.expr("INTERVAL 1 MONTH"))))
    begin, until = F.col("month").cast("timestamp_ntz"), F.add_months("month", 1).cast("timestamp_ntz")
    time = F.timestamp_diff("MICROSECOND", F.greatest("s", begin), F.least("e", until))
    weighed = months.withColumn("time", time).where("time > 0").withColumn("weight", F.col("time").cast("decimal(14,0)"))
    return weighed.groupBy("name", "month").agg(
        (F.sum(F.col("price").cast("decimal(10,0)") * F.col("weight")).cast("double") / F.sum("weight").cast("double")).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count("*").alias("version_count"),
    )


def price_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_prices(maintained_history(spark, data_dir), *MONTHS)
