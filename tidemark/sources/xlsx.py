"""Spark jobs over ``.xlsx`` workbooks.

Workbooks arrive as rows ``(path, content)`` (for instance from the
``binaryFile`` source). A workbook cannot be split, so parallelism comes from
the number of files: each task decodes whole workbooks with
``tidemark.sources.xlsx_codec`` through ``mapInArrow``, and the import checks,
which are all-or-nothing per workbook, run in the task that holds it, with
no shuffle. Writing runs one or more workbooks per partition on the
executors.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ship_package
from tidemark.sources.xlsx_codec import MAX_SHEET_ROWS, iter_sheet, read_sheet
from tidemark.sources.xlsx_sink import WorkbookSink

SHEET = "sheet1"
#: Sheet rows that a task hands on at once.
BATCH_ROWS = 10_000
INT_MIN, INT_MAX = -2147483648, 2147483647
VAL_LIMIT = 10
_TEXT_INT = re.compile(r" *([+-]?[0-9]+) *")

RAW_SCHEMA = "path string, row_num int, is_header boolean, cells array<string>, numeric array<boolean>"
_RAW_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("row_num", pa.int32()),
        ("is_header", pa.bool_()),
        ("cells", pa.list_(pa.string())),
        ("numeric", pa.list_(pa.bool_())),
    ]
)
IMPORT_SCHEMA = "path string, row_num int, id int, val string, reason string"
_IMPORT_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("row_num", pa.int32()),
        ("id", pa.int32()),
        ("val", pa.string()),
        ("reason", pa.string()),
    ]
)


def _batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        cols = list(zip(*rows))
        yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)


def _each_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Only one workbook at a time is copied out of its batch."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            yield path.as_py(), content.as_py()


def _decode_batches(sheet: str, keep_blank: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in _each_file(batches):
            rows = iter_sheet(content, sheet, keep_blank) or iter(())
            while part := list(itertools.islice(rows, BATCH_ROWS)):
                yield from _batches([(path, n, n == 1, cells, numeric) for n, cells, numeric in part], _RAW_ARROW)

    return decode


def read_workbooks(files: DataFrame, sheet: str = SHEET, keep_blank: bool = False) -> DataFrame:
    """Every non-blank row of the sheet named exactly ``sheet`` of every
    workbook: ``path, row_num, is_header, cells, numeric``. ``cells`` holds
    text from column A to the sheet's widest used column (NULL for blank);
    number cells give their shortest plain decimal text. Workbooks without
    the sheet give no rows. ``keep_blank`` also returns written rows whose
    cells are all blank, as a table read-back needs."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_decode_batches(sheet, keep_blank), RAW_SCHEMA)


def import_id(text: str | None, numeric: bool) -> tuple[bool, int | None]:
    """(ok, id) of an id cell: blank is NULL; numbers round half away from
    zero; text may hold only spaces, a sign and digits; within int range."""
    if text is None:
        return True, None
    if numeric:
        try:
            value = int(Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        except InvalidOperation:
            return False, None
    else:
        m = _TEXT_INT.fullmatch(text)
        if not m:
            return False, None
        value = int(m.group(1))
    return (INT_MIN <= value <= INT_MAX), value


def import_workbook(path: str, content: bytes, sheet: str = SHEET) -> list[tuple]:
    """Rows ``(path, row_num, id, val, reason)`` for one workbook: all data
    rows with ``reason`` NULL when accepted, else a single row with the first
    reason that holds (no_sheet1, column_count, bad_id, val_too_long)."""
    rows = read_sheet(content, sheet)
    if rows is None:
        return [(path, None, None, None, "no_sheet1")]
    width = len(rows[0][1]) if rows else 0
    if width != 2:
        return [(path, None, None, None, "column_count")]
    out, bad_id, too_long = [], False, False
    for row_num, cells, numeric in rows:
        if row_num == 1:  # the header, also when it is blank and so not among the rows
            continue
        ok, key = import_id(cells[0], numeric[0])
        bad_id = bad_id or not ok
        val = cells[1]
        if val is not None and len(val) > VAL_LIMIT:
            if val[VAL_LIMIT:].rstrip(" ") != "":
                too_long = True
            val = val[:VAL_LIMIT]
        out.append((path, row_num, key, val, None))
    if bad_id:
        return [(path, None, None, None, "bad_id")]
    if too_long:
        return [(path, None, None, None, "val_too_long")]
    return out


def _import_batches(sheet: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in _each_file(batches):
            yield from _batches(import_workbook(path, content, sheet), _IMPORT_ARROW)

    return run


def check_workbooks(files: DataFrame, sheet: str = SHEET) -> DataFrame:
    """Import check of every workbook in the task that decodes it:
    accepted rows (``reason`` NULL) and one row per rejected workbook."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_import_batches(sheet), IMPORT_SCHEMA)


def accepted_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select("path", "row_num", "id", "val")


def rejected_workbooks(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("path", "reason")


def typed_rows(raw: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Data rows (after each sheet's header) bound to ``columns`` by position
    and cast to their Spark types; blank cells are NULL."""
    data = raw.where(~F.col("is_header"))
    return data.select(
        *[
            (F.try_element_at("cells", F.lit(i + 1)).try_cast(t) if t != "string"
             else F.try_element_at("cells", F.lit(i + 1))).alias(name)
            for i, (name, t) in enumerate(columns)
        ]
    )


def load_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks in ``folder`` as ``(path, modification_time, length, content)``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
    return files.load(folder).select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def export_to_xlsx(df: DataFrame, folder: str, sheet: str = SHEET, max_rows: int = MAX_SHEET_ROWS - 1) -> None:
    """Add ``df`` to ``folder`` as workbooks, which all appear once every task is done."""
    ship_package(df.sparkSession)
    df.sparkSession.dataSource.register(WorkbookSink)
    df.write.format(WorkbookSink.name()).mode("append").options(sheet=sheet, maxRows=max_rows).save(folder)
