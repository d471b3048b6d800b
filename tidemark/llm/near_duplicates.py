"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles. Each of 256 hash functions keeps the
smallest hash of the set in a register of 16 bits: the number of leading zeros
and the ten bits after them. Documents with four equal registers in a row, among
the first 128, are compared: by an estimate from all registers, then on their
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, map_arrow, stored

REGISTERS, BANDED, BAND = 256, 128, 4
MANTISSA = 10
#: Estimates this far below the wanted similarity, over four standard errors, aren't compared in full.
MARGIN = 0.105
MAX_WORDS = 500_000
#: Documents and shingles that a block of a band's members has on average.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 500_000
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = "doc_id long, n_shingles long, low long, high long, registers array<short>, bands array<long>"


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes; remembers hashes of up to ``MAX_WORDS`` words."""

    def __init__(self, width: int):
        self.width = width
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        for word in set(words):
            if word not in self.known:
                self.known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words)) or 1
        found = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for i in range(width):
            found = found * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(found) + i]
            found ^= found >> np.uint64(31)
        return np.unique(found * np.uint64(0xD6E8FEB86659FD93))


def smallest(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a non-empty set under each hash function."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        part = shingles[at : at + 1024, None] * _MULTIPLIERS
        part ^= part >> np.uint64(32)
        part *= np.uint64(0xD6E8FEB86659FD93)
        np.minimum(least, part.min(axis=0), out=least)
    return least


def compress(least: np.ndarray) -> np.ndarray:
    """Registers: leading zeros of each hash, and the bits after its first one."""
    top = np.frexp(least.astype(np.float64))[1]  # bits in use; rounding up near a power of two is the same for equal hashes
    bits = np.where(top > MANTISSA + 1, least >> np.maximum(top - MANTISSA - 1, 0).astype(np.uint64), least) & np.uint64(2**MANTISSA - 1)
    return ((64 - np.minimum(top, 64)) << MANTISSA | bits.astype(np.int64)).astype(np.uint16).view(np.int16)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per row: the set's size, a 128-bit key of the whole set, its registers and one key per band."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                found = shingler(text.as_py())
                if not len(found):
                    rows.append((doc_id, 0, 0, 0, None, None))
                    continue
                whole = xxhash.xxh3_128_intdigest(found.tobytes())
                registers = compress(smallest(found))
                bands = [xxhash.xxh3_64_intdigest(bytes([i]) + b.tobytes()) for i, b in enumerate(registers[:BANDED].reshape(-1, BAND))]
                low, high, *keys = np.array([whole & (2**64 - 1), whole >> 64, *bands], np.uint64).view(np.int64).tolist()
                rows.append((doc_id, len(found), low, high, registers, keys))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int16()), pa.list_(pa.int64())]
            names = [c.split()[0] for c in SKETCH.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds, strict=True)], names)

    return map_arrow(docs.select("doc_id", "text"), sketch, SKETCH)


def confirm(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets share at least ``percent`` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, last, first = Shingler(width), None, None
        for batch in batches:
            kept = []
            for a, b, one, other in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "one", "other")), strict=True):
                if a != last or first is None:
                    last, first = a, shingler(one)
                second = shingler(other)
                shared = len(np.intersect1d(first, second, assume_unique=True))
                if 100 * shared >= percent * (len(first) + len(second) - shared):
                    kept.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in kept], pa.int64()) for i in (0, 1)], ["a", "b"])

    texts = lambda key, name: docs.select(F.col("doc_id").alias(key), F.col("text").alias(name))
    return map_arrow(pairs.join(texts("a", "one"), "a").join(texts("b", "other"), "b"), compare, "a long, b long").distinct()


def _equal_share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal registers of each row of ``a`` with each row of ``b``."""
    parts = [(a[k : k + 8, None] == b).sum(2) for k in range(0, len(a), 8)]
    return np.concatenate(parts) / REGISTERS if parts else np.zeros((0, len(b)))


def links_between_parts(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within each band between members of different parts: columns a and b.

    ``members`` has band, at (the band's number), first, n_shingles, registers and
    label (the part). A band's members are dealt to blocks of a bounded size,
    and each pair of blocks meets in a task of its own with its texts. So
    no rows are made for pairs that turn out not to be linked. A pair that shares
    several bands is compared in the first of them.
    """
    sizes = members.groupBy("band").agg(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("size"))
    blocks = F.ceil("size").cast("int")
    dealt = members.join(sizes, "band").withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("first"), blocks).cast("int")})
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least("block", k).alias("i"), F.greatest("block", k).alias("j")))
    texts = docs.select(F.col("doc_id").alias("first"), "text")
    cells = dealt.select("band", "at", "first", "n_shingles", "registers", "label", "block", F.inline(meetings)).join(texts, "first")

    def link(cell: pa.Table) -> pa.Table:
        number = {c: cell[c].to_numpy() for c in ("at", "first", "n_shingles", "label", "block", "i", "j")}
        registers = np.stack(cell["registers"].to_numpy())
        left, right = (np.flatnonzero(number["block"] == number[side][0]) for side in ("i", "j"))
        estimate = (_equal_share(registers[left], registers[right]) - 2.0**-MANTISSA) / (1 - 2.0**-MANTISSA)
        x, y = np.nonzero(estimate >= percent / 100 - MARGIN)
        x, y = left[x], right[y]
        n, first = number["n_shingles"], number["first"]
        fits = (number["label"][x] != number["label"][y]) & (100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y]))
        if number["i"][0] == number["j"][0]:
            fits &= first[x] < first[y]
        x, y = x[fits], y[fits]
        bands = registers[:, :BANDED].reshape(len(registers), -1, BAND)
        new = np.array([(bands[p] == bands[q]).all(1).argmax() == number["at"][0] for p, q in zip(x, y)], bool)
        shingler, known, found = Shingler(width), {}, []
        for p, q in zip(x[new].tolist(), y[new].tolist()):
            for k in (p, q):
                if k not in known:
                    known[k] = shingler(cell["text"][k].as_py())
            shared = len(np.intersect1d(known[p], known[q], assume_unique=True))
            if 100 * shared >= percent * (len(known[p]) + len(known[q]) - shared):
                found.append((min(first[p], first[q]), max(first[p], first[q])))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return stored(cells.groupBy("band", "i", "j").applyInArrow(link, "a long, b long").distinct(), "links_between_parts")


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (a, b): columns node and label."""
    both = stored(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("via"))
        further = labels.select(F.col("node").alias("via"), F.col("label").alias("jump"))
        after = stored(lower.join(further, "via").select("node", F.least("via", "jump").alias("new"), "label"), "labels")
        changed = after.where("new < label").limit(1).count()
        labels = after.select("node", F.col("new").alias("label"))
        if not changed:
            return labels


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link all documents whose shingle sets share ``percent`` of their union, and group what is linked.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable by links, itself included) and kept (it is that
    one). A text with fewer words than a shingle is one shingle; null, empty and
    blank texts link with nothing. A row without an id has no component but
    itself and is kept; equal sets count as copies whatever their ids.
    """
    sketches = stored(sketch_documents(docs, width), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    copies = filled.groupBy("low", "high").agg(F.min("doc_id").alias("first"))
    # From here on one document stands for all with the same set.
    firsts = stored(filled.join(copies, ["low", "high"]).where("doc_id = first").select("first", "n_shingles", "registers", "bands").dropDuplicates(["first"]), "firsts")
    members = firsts.select("first", F.posexplode("bands").alias("at", "band"))
    shared = stored(members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "band"), "bands")

    def compare(pairs: DataFrame) -> DataFrame:
        side = lambda key, p: firsts.select(F.col("first").alias(key), F.col("registers").alias(p + "r"), F.col("n_shingles").alias(p + "n"))
        joined = pairs.distinct().join(side("a", "a"), "a").join(side("b", "b"), "b")
        equal = F.aggregate(F.zip_with("ar", "br", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x) / F.lit(float(REGISTERS))
        by_chance = 2.0**-MANTISSA  # registers that agree though their hashes differ
        near = (equal - by_chance) / (1 - by_chance) >= percent / 100 - MARGIN
        sizes = 100 * F.least("an", "bn") >= percent * F.greatest("an", "bn")
        return stored(confirm(stored(joined.where(sizes & near).select("a", "b"), "candidates"), docs, width, percent), "near_links")

    # Each document with the first of its band; most groups hold together by that alone.
    heads = shared.groupBy("band").agg(F.min("first").alias("a"))
    links = compare(shared.join(heads, "band").where("a < first").select("a", F.col("first").alias("b")))
    labels = components(links)
    # What these links left apart within a band is compared across the parts.
    placed = stored(shared.join(labels.withColumnRenamed("node", "first"), "first", "left").select("band", "at", "first", F.coalesce("label", "first").alias("label")), "placed")
    split = placed.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most").select("band")
    rest = placed.join(split, "band").join(firsts.select("first", "n_shingles", "registers"), "first")
    labels = components(links.union(links_between_parts(rest, docs, width, percent)))
    found = filled.join(copies, ["low", "high"]).select("doc_id", "low", "high", "first").distinct()
    found = found.join(labels.withColumnRenamed("node", "first"), "first", "left").select("doc_id", "low", "high", F.coalesce("label", "first").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles", "low", "high").join(found, ["doc_id", "low", "high"], "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents, on shingles of four words."""
    return near_duplicates(documents(spark, data_dir), width=4)
