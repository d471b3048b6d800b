"""Product-list CSV files: load with the declared schema, quarantine the rest.

Declared schema: ``id int, category_id int, title string, price int``. The
first record of a file is its header and is skipped whatever it says. A
record loads when it has exactly four fields and each int field, quotes
removed, is empty (NULL) or an optional minus sign and digits within the
int range; otherwise it is quarantined with reason ``field_count`` or
``bad_int``. Titles are kept exactly; an empty unquoted title is NULL and
a quoted empty title is ''.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package
from tidemark.sources.csv_records import split_records

INT_MIN, INT_MAX = -2147483648, 2147483647
FIELDS = 4
_INT = re.compile(r"-?[0-9]+")

PARSED_SCHEMA = (
    "path string, line_no int, id int, category_id int, title string, price int, reason string"
)
_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("line_no", pa.int32()),
        ("id", pa.int32()),
        ("category_id", pa.int32()),
        ("title", pa.string()),
        ("price", pa.int32()),
        ("reason", pa.string()),
    ]
)


def parse_int(text: str) -> tuple[bool, int | None]:
    """(ok, value): empty is NULL; else an optional minus and digits in range."""
    if text == "":
        return True, None
    if not _INT.fullmatch(text):
        return False, None
    v = int(text)
    return (INT_MIN <= v <= INT_MAX), (v if INT_MIN <= v <= INT_MAX else None)


def parse_catalog_file(path: str, text: str) -> Iterator[tuple]:
    """Rows of ``PARSED_SCHEMA`` for one file: loaded records have
    ``reason`` NULL, quarantined ones carry the reason and no values."""
    records = split_records(text)
    next(records, None)
    for line_no, fields, quoted in records:
        if len(fields) != FIELDS:
            yield (path, line_no, None, None, None, None, "field_count")
            continue
        parsed = [parse_int(fields[k]) for k in (0, 1, 3)]
        if not all(ok for ok, _ in parsed):
            yield (path, line_no, None, None, None, None, "bad_int")
            continue
        title = fields[2] if (fields[2] != "" or quoted[2]) else None
        yield (path, line_no, parsed[0][1], parsed[1][1], title, parsed[2][1], None)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        rows = []
        for path, content in zip(paths, contents):
            rows.extend(parse_catalog_file(path, content or ""))
            if len(rows) >= 50_000:
                yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_SCHEMA.names, r)) for r in rows], _ARROW_SCHEMA)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_SCHEMA.names, r)) for r in rows], _ARROW_SCHEMA)


def as_text(files: DataFrame) -> DataFrame:
    """Files read as bytes, with ``content`` as UTF-8 text; bytes that aren't UTF-8 become U+FFFD."""
    return files.withColumn("content", F.make_valid_utf8(F.col("content").cast("string")))


def parse_catalog_files(files: DataFrame) -> DataFrame:
    """Parse ``(path, content)`` rows into records, one task per group of
    files, with a ``reason`` for quarantined records."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_parse_batches, PARSED_SCHEMA)


def loaded_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "reason")


def duplicate_ids(loaded: DataFrame) -> DataFrame:
    """Ids in two or more loaded records, with the number of files."""
    return (
        loaded.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("record_count"), F.countDistinct("path").alias("file_count"))
        .where(F.col("record_count") >= 2)
    )
