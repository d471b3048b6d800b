"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import new_run_dir, read_table, ship_package

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = " \t\n\x0b\x0c\r"
#: One or more of them, as a pattern for SQL functions.
BREAK_PATTERN = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents: their id and whole text."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later reads need neither the plan so far nor the executors that ran it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package made importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(task, schema)


def words_of(text: Column) -> Column:
    """The text's words in order; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BREAK_PATTERN), lambda w: w != "")


def id_remainder(doc_id: int | None, divisor: int) -> int:
    """Remainder of the CRC-32 of an id written as text; a null id counts as empty text."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % divisor


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
