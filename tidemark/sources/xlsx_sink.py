"""``.xlsx`` workbooks as a sink of ``DataFrame.write``, with a final commit.

    spark.dataSource.register(WorkbookSink)
    df.write.format("xlsx").mode("append").save(folder)

Tasks write their workbooks to a hidden folder of the job. Only when all of them
are done are the workbooks moved to where readers look, so a job that fails
shows none, and a task that ran twice adds its rows once. A task that is still
being stopped when its job fails may leave a file in the hidden folder.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from tidemark.plans.store import filesystem
from tidemark.sources.xlsx_codec import MAX_SHEET_ROWS, stream_workbook


@dataclass
class StagedWorkbooks(WriterCommitMessage):
    """Names of the workbooks that one task wrote."""

    names: list[str]


class WorkbookSink(DataSource):
    """Options: ``sheet`` (default sheet1) and ``maxRows``, the data rows after
    which a task starts a new workbook (default: as many as a sheet can hold)."""

    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("workbooks are only added: use mode 'append'")
        rows = int(self.options.get("maxRows", MAX_SHEET_ROWS - 1))
        return WorkbookWriter(self.options["path"], self.options.get("sheet", "sheet1"), schema.names, rows)


class WorkbookWriter(DataSourceArrowWriter):
    """Each sheet has the column names as its header row and no index column."""

    def __init__(self, folder: str, sheet: str, header: list[str], max_rows: int):
        self.folder, self.sheet, self.header, self.max_rows = folder, sheet, header, max_rows
        self.job = uuid.uuid4().hex

    def _places(self) -> tuple[pafs.FileSystem, str, str]:
        """The file system, the folder for readers and the hidden one of this job."""
        files, root = filesystem(self.folder)
        return files, root, f"{root}/_writing-{self.job}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> StagedWorkbooks:
        files, _, staging = self._places()
        files.create_dir(staging, recursive=True)
        attempt = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        names: list[str] = []
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for first in rows:
            names.append(f"part-{attempt}-{len(names):04d}.xlsx")
            with files.open_output_stream(f"{staging}/{names[-1]}") as out:
                stream_workbook(out, self.sheet, self.header, itertools.chain([first], itertools.islice(rows, self.max_rows - 1)))
        return StagedWorkbooks(names)

    def commit(self, messages: list[StagedWorkbooks | None]) -> None:
        files, root, staging = self._places()
        for name in [n for m in messages if m for n in m.names]:
            files.move(f"{staging}/{name}", f"{root}/{name}")
        self._clear(files, staging)

    def abort(self, messages: list[StagedWorkbooks | None]) -> None:
        """Drop what this job wrote, also workbooks that a broken commit had moved."""
        files, root, staging = self._places()
        for name in [n for m in messages if m for n in m.names]:
            if files.get_file_info(f"{root}/{name}").type == pafs.FileType.File:
                files.delete_file(f"{root}/{name}")
        self._clear(files, staging)

    def _clear(self, files: pafs.FileSystem, staging: str) -> None:
        if files.get_file_info(staging).type == pafs.FileType.Directory:
            files.delete_dir(staging)
