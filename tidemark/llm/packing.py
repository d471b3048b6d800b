"""Packing of token sequences by shortest-pack-first over the length histogram.

Documents are cut into pieces of at most one sequence. Only the number of
pieces of each length decides how they are packed: lengths are placed longest
first, each into the packs that hold least so far. The outcome is a short list
of places, which the pieces then take by their rank among those of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import documents, map_arrow, stored, tokenizer_file
from tidemark.llm.token_cache import encoder

DOCS_AT_ONCE = 128
#: task and nth: the piece is the nth of its length (from 0) that this task made.
PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long, task int, nth long"
PLACES = "length int, from_rank long, to_rank long, first_sequence long, offset long"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Encode every text, add ``end_id``, and cut the ids into whole sequences and a rest.

    A null or empty text is one piece with only ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, made = encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch, rows = whole.slice(at, DOCS_AT_ONCE), []
                texts = batch.column("text").to_pylist()
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode_all(texts), strict=True):
                    ids += end
                    for start in range(0, len(ids), 4 * size):
                        piece = ids[start : start + 4 * size]
                        length = len(piece) // 4
                        rows.append((doc_id, start // 4, length, zlib.crc32(piece), len(ids) // 4, task, made[length]))
                        made[length] += 1
                names = [c.split()[0] for c in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if n in ("length", "task") else pa.int64()) for n, c in zip(names, zip(*rows), strict=True)], names
                )

    return map_arrow(docs.select("doc_id", "text"), cut, PIECES)


def place_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given the number of pieces of each length.

    Each place says: pieces of this length with ranks in ``[from_rank, to_rank)``
    go to consecutive sequences from ``first_sequence`` on, at this offset.
    """
    packs: list[tuple[int, int, int]] = []  # tokens held, first sequence, sequences: shortest packs on top
    places, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left, filled = 0, histogram[length], []
        while left:
            if packs and packs[0][0] + length <= size:
                held, first, count = heapq.heappop(packs)
            else:
                held, first, count = 0, sequences, left
                sequences += left
            taken = min(left, count)
            places.append((length, rank, rank + taken, first, held))
            if count > taken:
                heapq.heappush(packs, (held, first + taken, count - taken))
            if held + length < size:
                filled.append((held + length, first, taken))
            rank, left = rank + taken, left - taken
            if not packs or packs[0][0] + length > size:
                for pack in filled:  # these may take further pieces of the same length
                    heapq.heappush(packs, pack)
                filled = []
        for pack in filled:
            heapq.heappush(packs, pack)
    return places


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, start, length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset.
    Each id lies in exactly one piece. Rows with equal or null ids are packed
    as documents of their own; an empty table gives no pieces.
    """
    pieces = stored(cut_documents(docs, tokenizer, end_id, size), "packing_pieces")
    counts = pieces.groupBy("length", "task").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``size`` rows
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    ranked = pieces.join(counts.select("length", "task", earlier.alias("earlier")), ["length", "task"]).withColumn(
        "rank", F.col("earlier") + F.col("nth")
    )
    places = docs.sparkSession.createDataFrame(place_lengths(histogram, size), PLACES)  # a few for each length
    at = (ranked["length"] == places["length"]) & ranked["rank"].between(places["from_rank"], places["to_rank"] - 1)
    return ranked.join(F.broadcast(places), at).select(
        "doc_id",
        "start",
        ranked["length"].cast("long").alias("length"),
        "ids_crc32",
        "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"),
        "offset",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all stored documents into training sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)
