"""Token ids stored as ORC files in document order.

Documents are sorted by id, encoded, and written with their ids as integer
arrays. ORC keeps integers in run-length encoding, with row indexes per
stripe and a Bloom filter on the document id, so readers take stripes in
parallel and skip those that can't hold the document they look for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import documents, map_arrow, tokenizer_file
from tidemark.llm.token_cache import encoder
from tidemark.session import new_run_dir

#: part: number of the file in document order; first: ids of earlier documents in the same file.
STORED = "doc_id long, part int, first long, n_ids long, ids array<int>"
DOCS_AT_ONCE = 128


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` of every row and write the ids, ``end_id`` last, as ORC.

    Rows are in ascending ``doc_id`` order across the files (null ids first,
    equal ids by text). Null and empty texts hold only ``end_id``. Other
    columns are left out.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, first = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(at, DOCS_AT_ONCE)
                texts = batch.column("text").to_pylist()
                ids = [x + end for x in words.encode_all(texts)]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                ends = first + np.cumsum(counts)
                edges = pa.array(np.concatenate([[0], ends - first]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").cast(pa.int64()),
                        pa.array(np.full(len(ids), part, np.int32)),
                        pa.array(ends - counts),
                        pa.array(counts),
                        pa.ListArray.from_arrays(edges, pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                    ],
                    ["doc_id", "part", "first", "n_ids", "ids"],
                )
                first = int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        map_arrow(ordered, encode, STORED)
        .write.option("orc.compress", "ZSTD")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", "1000")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it) and ids."""
    rows = spark.read.schema(STORED).orc(path)
    files = rows.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")  # one row per file
    return rows.join(F.broadcast(files.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "ids"
    )


def ids_digest(tokens: DataFrame) -> DataFrame:
    """Per document: start, number of ids and the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, edges = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(edges).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return map_arrow(tokens, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents and report, from the files, what each one holds."""
    path = new_run_dir(spark, "token_files")
    write_tokens(documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return ids_digest(read_tokens(spark, path))
