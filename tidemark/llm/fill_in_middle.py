"""Fill-in-the-middle rearrangement of whole texts.

A text is cut at two random code points, and the middle part moves behind the
other two, each part led by a marker. Cuts are found without decoding: a rolling
hash splits the UTF-8 bytes into chunks by content, so passages that texts share
give equal chunks. What a chunk adds to a text (its code points, whether it
holds a marker, its edges) is worked out once per worker and remembered by the
chunk's bytes; sums of these counts lead to the chunk that a cut falls in.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, map_arrow

#: Markers before the first part, the last part and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

#: Bytes that the rolling hash looks back on, and of a chunk on average.
WINDOW, CHUNK = 16, 512
BLOCK = 1 << 22
#: Chunks that a worker remembers at most, and the length up to which it does.
REMEMBERED, LONG_CHUNK = 200_000, 4096
BYTES_AT_ONCE = 1 << 25
_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 32, 256, np.uint32)
_BASE = 0x9E3779B1


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places after which the rolling hash of the last ``WINDOW`` bytes ends a chunk."""
    found = []
    for start in range(0, len(data), BLOCK):
        hashes = _WEIGHTS[data[max(0, start - WINDOW + 1) : start + BLOCK]]
        step = 1
        while step < WINDOW:
            hashes[step:] += hashes[:-step] * np.uint32(pow(_BASE, step, 1 << 32))
            step *= 2
        ends = np.flatnonzero(hashes >> np.uint32(8) & np.uint32(CHUNK - 1) == 0) + max(0, start - WINDOW + 1) + 1
        found.append(ends[(ends > start) & (ends >= WINDOW)])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _starts(chunk: bytes) -> np.ndarray:
    """Where the code points in the chunk begin; bytes of one that began earlier don't count."""
    return np.flatnonzero((np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80)


def _holds_marker(part: bytes) -> bool:
    return PREFIX in part or SUFFIX in part or MIDDLE in part


class ChunkMemory:
    """Counts of chunks, looked up by hash and compared by content."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, bool]] = {}

    def summary(self, chunk: bytes) -> tuple[int, bool]:
        """The chunk's code points, and whether it holds a marker."""
        found = self.known.get(chunk)
        if found is None:
            found = len(_starts(chunk)), _holds_marker(chunk)
            if len(chunk) <= LONG_CHUNK:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[chunk] = found
        return found


class CutText:
    """A text's chunks with the code points before each of them."""

    def __init__(self, text: bytes, memory: ChunkMemory):
        self.text = text
        ends = chunk_ends(np.frombuffer(text, np.uint8)).tolist()
        self.edges = [0, *ends] if ends and ends[-1] == len(text) else [0, *ends, len(text)]
        chunks = [text[a:b] for a, b in pairwise(self.edges)]
        counts, marked = zip(*map(memory.summary, chunks))
        self.before = [0, *accumulate(counts)]
        self.n = self.before[-1]
        # A marker may also lie across the edge of two chunks.
        self.marked = any(marked) or any(_holds_marker(text[max(0, e - 2) : e + 2]) for e in self.edges[1:-1])

    def place(self, units: int) -> int:
        """The byte that the first ``units`` code points end before."""
        if units >= self.n:
            return len(self.text)
        at = bisect_right(self.before, units) - 1
        return self.edges[at] + int(_starts(self.text[self.edges[at] : self.edges[at + 1]])[units - self.before[at]])


def rearrange(doc_id: int | None, text: bytes, memory: ChunkMemory, seed: int, plain: int, spm: int) -> tuple:
    """The row of ``SCHEMA`` for one text; the digest of seed and id decides its form and cuts."""
    cut = CutText(text, memory)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or cut.marked or h3 % 100 >= 100 - plain:
        return doc_id, cut.n, "plain", None, None, text
    first, last = sorted((h1 % (cut.n + 1), h2 % (cut.n + 1)))
    a, b = cut.place(first), cut.place(last)
    before, middle, after = text[:a], text[a:b], text[b:]
    if h4 % 100 < spm:
        return doc_id, cut.n, "spm", first, last - first, b"".join((SUFFIX, after, PREFIX, before, MIDDLE, middle))
    return doc_id, cut.n, "psm", first, last - first, b"".join((PREFIX, before, SUFFIX, after, MIDDLE, middle))


def _rearranger(seed: int, plain: int, spm: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, rows, size = ChunkMemory(), [], 0

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                rows.append(rearrange(doc_id, text.as_buffer().to_pybytes() if text.is_valid else b"", memory, seed, plain, spm))
                size += len(rows[-1][-1])
                if size >= BYTES_AT_ONCE:
                    yield made()
                    rows, size = [], 0
        if rows:
            yield made()

    return run


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """Rearrange the whole text of every document for fill-in-the-middle training.

    ``plain`` percent of the texts stay as they are, as do empty texts and those
    that already hold a marker. Of the others, ``spm`` percent start with the
    suffix, the rest with the prefix. Returns a row per row of ``docs``: doc_id,
    n (code points), form (plain, psm or spm), prefix_chars, middle_chars (null
    for plain) and output. Null texts count as empty, a null id as an empty one;
    equal rows give equal rows. Other columns are left out.
    """
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_arrow(columns, _rearranger(seed, plain, spm), SCHEMA)


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that was rearranged, rebuilt from the output and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def rearranged_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all stored documents; digests of the outputs and of the texts rebuilt from them."""
    found = fill_in_middle(documents(spark, data_dir))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )
