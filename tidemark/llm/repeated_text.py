"""Removal of passages that occur more than once anywhere, by a hash-compared suffix sort.

Sorting every suffix of a corpus would move each byte many times over. Instead,
the starts of all strings of the wanted length are cut into short runs by their
content: neighbours that contain the same smallest gram hash. Equal strings fall
into runs with equal gram hashes, so only runs that share one need a look. Runs
that are equal as a whole, by two independent hashes, repeat as a whole. The others are sorted as suffixes:
prefix polynomial hashes and a binary search give the common extension of two
suffixes, which decides each comparison of a mergesort. Neighbours in the order
that agree over the whole length are repeats, after a check of their bytes.
"""


from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, map_arrow, stored

#: Base of the prefix hashes, its inverse modulo 2**64, and a random number for each byte.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64, endpoint=False)
#: Other numbers for the bytes, for a second hash that confirms the first.
CHECK_BYTES = np.random.default_rng(12).integers(0, 2**64, 256, np.uint64, endpoint=False)
#: Bytes hashed at once, of long texts or of many runs together.
SLICE = 1 << 20
#: Bytes of the grams that choose the runs.
GRAM = 80
#: So many different runs with one gram (about 3 MB) are sorted in a task; the strings of more are counted by hash in Spark.
SORTED_RUNS = 10_000
BATCH = 256
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of INVERSE, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE + 4096)
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64) for b in (BASE, INVERSE)]
    return _powers[0][:n], _powers[1][:n]


class PrefixHashes:
    """Polynomial hashes of all prefixes of a byte array; any stretch's hash is one subtraction away."""

    def __init__(self, text: np.ndarray, codes: np.ndarray = BYTES):
        up, self.down = powers(len(text) + 1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(codes[text] * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.down[starts]


def scatter(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each ``width`` neighbours."""
    n = len(x) - width + 1
    padded = np.concatenate([x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def cut_runs(text: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut all starts of ``length``-byte strings into runs that contain the same gram, the one with the smallest hash.

    Of equal grams in a string the last one counts. Returns the gram's hash, a
    hash of all bytes of the run's strings, a second one that confirms it, the
    first start, and the number of starts. ``text`` is no longer than SLICE and a string.
    """
    hashes = PrefixHashes(text)
    at = np.arange(len(text) - gram + 1, dtype=np.uint64)
    grams = scatter((hashes.sums[gram:] - hashes.sums[:-gram]) * hashes.down[: len(at)])
    places = np.uint64(2 * SLICE - 1)
    chosen = places - (window_minimum(grams & ~places | places - at, length - gram + 1) & places)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    starts = np.diff(np.append(first, len(chosen)))
    run = scatter(hashes.of(first, starts + length - 1) + starts.astype(np.uint64))
    check = scatter(PrefixHashes(text, CHECK_BYTES).of(first, starts + length - 1)) >> np.uint64(32)
    return grams[chosen[first]], run, check.astype(np.uint32), first, starts


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` have in common, up to ``length``."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length + 1)
    while (high - low > 1).any():
        middle = (low + high) // 2
        same = hashes.of(a, middle) == hashes.of(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle)
    return low


def suffix_order(text: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, length: int) -> np.ndarray:
    """``starts`` sorted by the ``length`` bytes that follow each; there must be so many.

    The first eight bytes give a rough order. Suffixes that agree in these are
    merged in runs of doubling width, each finding its place by binary search.
    """
    head = np.zeros(len(starts), np.uint64)
    for i in range(8):
        head = head << np.uint64(8) | text[starts + i]
    rough = np.argsort(head, kind="stable")
    starts, head = starts[rough], head[rough]
    edge = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1]]))
    size = np.diff(np.append(edge, len(starts)))
    first, last = np.repeat(edge, size), np.repeat(edge + size, size)
    width = 1
    while width < size.max():
        at = np.flatnonzero(last - first > width)
        base = first[at] + (at - first[at]) // (2 * width) * 2 * width
        middle = np.minimum(base + width, last[at])
        left = at < middle
        low = np.where(left, middle, base)
        begin, high = low.copy(), np.where(left, np.minimum(middle + width, last[at]), middle)
        while (open_ := np.flatnonzero(low < high)).size:
            probe = (low[open_] + high[open_]) // 2
            other, own = starts[probe], starts[at[open_]]
            same = common_extension(hashes, other, own, length)
            within = np.minimum(same, length - 1)
            before = np.where(same < length, text[other + within] < text[own + within], ~left[open_])
            low[open_], high[open_] = np.where(before, probe + 1, low[open_]), np.where(before, high[open_], probe)
        merged = starts.copy()
        merged[np.where(left, at, base + at - middle) + low - begin] = starts[at]
        starts, width = merged, 2 * width
    return starts


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose ``length`` bytes also follow another one."""
    hashes = PrefixHashes(text)
    order = suffix_order(text, hashes, starts, length)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero(hashes.of(a, length) == hashes.of(b, length))
    offsets = np.arange(length)
    for at in range(0, len(near), 8192):  # equal hashes are checked byte by byte
        part = near[at : at + 8192]
        near[at : at + 8192] = np.where((text[a[part, None] + offsets] == text[b[part, None] + offsets]).all(axis=1), part, -1)
    near = near[near >= 0]
    return np.union1d(a[near], b[near])


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


#: What names a run's bytes: runs that agree in all three count as equal.
RUN = ["gram", "run", "check"]
RUNS = "key long, gram long, run long, check int, first int, starts int"


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of every text: see ``cut_runs``. ``first`` counts bytes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch, found = whole.slice(at, BATCH), []
                for key, value in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                    text = _bytes(value.as_py())
                    for begin in range(0, len(text) - length + 1, SLICE):
                        gram, run, check, first, starts = cut_runs(text[begin : begin + SLICE + length - 1], length, GRAM)
                        found.append((np.full(len(gram), key), gram.view(np.int64), run.view(np.int64), check.view(np.int32), (first + begin).astype(np.int32), starts.astype(np.int32)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", *RUN, "first", "starts"])

    return map_arrow(docs.select("key", "text"), find, RUNS)


STRINGS = "gram long, run long, check int, starts int, many boolean, bytes binary"


def cut_strings(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of the runs listed in ``wanted``; from a gram with many runs, two hashes for each string instead."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                rows = []
                for row in whole.slice(at, BATCH).to_pylist():
                    text = _bytes(row["text"])
                    for w in row["wanted"]:
                        part = text[w["first"] : w["first"] + w["starts"] + length - 1]
                        if w["many"]:
                            part = np.stack([PrefixHashes(part, codes).of(np.arange(w["starts"]), length) for codes in (BYTES, CHECK_BYTES)], axis=1)
                        rows.append((*[w[c] for c in RUN], w["starts"], w["many"], part.tobytes()))
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds, strict=True)], [*RUN, "starts", "many", "bytes"])

    return map_arrow(texts, cut, STRINGS)


FOUND = "gram long, run long, check int, repeats array<int>"


def sort_runs(strings: DataFrame, length: int) -> DataFrame:
    """For each run, which of its starts (counted from its first) repeat in a run with the same gram."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def flush(rows: list[dict]) -> pa.RecordBatch:
            sizes = np.array([len(r["bytes"]) for r in rows])
            first = np.cumsum(sizes) - sizes
            counts = np.array([r["starts"] for r in rows])
            starts = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            again = repeated_starts(np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8), starts, length)
            edges = np.searchsorted(again, np.append(first, sizes.sum()))
            inside = (again - np.repeat(first, np.diff(edges))).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], kind) for c, kind in zip(RUN, [pa.int64(), pa.int64(), pa.int32()], strict=True)]
                + [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(inside))],
                [*RUN, "repeats"],
            )

        total = 0
        for batch in batches:
            for row in batch.to_pylist():
                if total > SLICE and row["gram"] != held[-1]["gram"]:
                    yield flush(held)
                    held, total = [], 0
                held.append(row)
                total += len(row["bytes"])
        if held:
            yield flush(held)

    return map_arrow(strings.select(*RUN, "starts", "bytes").repartition("gram").sortWithinPartitions("gram"), sort, FOUND)


def count_strings(strings: DataFrame) -> DataFrame:
    """As ``sort_runs``, by counting the hashes of single strings: no gram's runs meet in one task."""
    hashes = strings.select(*RUN, F.posexplode(F.sequence(F.lit(0), F.col("starts") - 1)).alias("at", "_"), F.col("bytes"))
    hashes = hashes.select(*RUN, "at", F.substring("bytes", F.col("at") * 16 + 1, F.lit(16)).alias("string"))
    again = hashes.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return hashes.join(again, "string").groupBy(*RUN).agg(F.collect_list("at").alias("repeats"))


OUT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remove_repeats(docs: DataFrame, length: int = 200, keep_text: bool = False) -> DataFrame:
    """Remove each byte that lies in a ``length``-byte string which also starts elsewhere in ``docs``.

    Texts are judged as UTF-8 bytes, as they came in; strings never reach over
    a text's end, and overlapping ones count. Returns all columns of ``docs``
    but text, and n_bytes, n_removed, n_spans (maximal removed stretches) and
    kept_sha256 (of the bytes that are left). With ``keep_text`` text follows,
    as what is left of it; characters cut in two are dropped. Null texts count
    as empty. Rows that are equal in text remove each other if long enough.
    A column of ``docs`` that has the name of a new one gives way to it.
    """
    new = [c.split()[0] for c in OUT.split(", ")]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", *new)]
    keyed = docs.select(F.struct(*others).alias("row"), "text", F.xxhash64("text", F.lit(1)).alias("key"))  # equal texts lose equal stretches
    runs = stored(find_runs(keyed, length), "text_runs")
    differ = (F.min("run") != F.max("run")) | (F.min("check") != F.max("check"))
    grams = runs.groupBy("gram").agg(F.count("*").alias("n"), differ.alias("mixed")).where("n > 1")
    shared = stored(runs.join(grams.select("gram", "mixed"), "gram"), "shared_runs")
    mixed = shared.where("mixed").groupBy(*RUN).agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "starts")).alias("at"))
    mixed = stored(mixed, "mixed_runs")
    many = mixed.groupBy("gram").agg((F.count("*") > SORTED_RUNS).alias("many"))
    wanted = mixed.join(many, "gram").groupBy(F.col("at.key").alias("key")).agg(F.collect_list(F.struct(*RUN, "at.first", "at.starts", "many")).alias("wanted"))
    texts = keyed.select("key", "text").join(wanted, "key").dropDuplicates(["key"])
    strings = stored(cut_strings(texts, length), "run_strings")
    found = sort_runs(strings.where("not many"), length).union(count_strings(strings.where("many")))
    # A run that occurs twice repeats as a whole; of the others, the starts just found do.
    partly = mixed.join(found, RUN, "left").select(*RUN, F.when(F.col("n") == 1, F.coalesce("repeats", F.array().cast("array<int>"))).alias("repeats"))
    whole = shared.where("not mixed").select("key", "first", "starts", F.lit(None).cast("array<int>").alias("repeats"))
    rest = shared.where("mixed").join(partly, RUN).select("key", "first", "starts", "repeats").where("repeats is null or size(repeats) > 0")
    spans = whole.union(rest).dropDuplicates(["key", "first"]).groupBy("key").agg(F.collect_list(F.struct("first", "starts", "repeats")).alias("spans"))
    joined = keyed.join(spans, "key", "left").select("row", "text", "spans")
    schema = "row " + joined.schema["row"].dataType.simpleString() + ", " + OUT + (", text string" if keep_text else "")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch, rows = whole.slice(at, BATCH), []
                for value, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                    text = _bytes(value.as_py())
                    step = np.zeros(len(text) + 1, np.int64)
                    for s in spans.as_py() or []:
                        if s["repeats"] is None:
                            step[s["first"]] += 1
                            step[s["first"] + s["starts"] + length - 1] -= 1
                        else:
                            np.add.at(step, s["first"] + np.array(s["repeats"]), 1)
                            np.add.at(step, s["first"] + np.array(s["repeats"]) + length, -1)
                    gone = np.cumsum(step[:-1]) > 0
                    kept = text[~gone].tobytes()
                    begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    rows.append((len(text), int(gone.sum()), begins, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore") if keep_text else None))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2, strict=True)]
                names = ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"][: 6 if keep_text else 5]
                yield pa.RecordBatch.from_arrays([batch.column("row"), *columns][: len(names)], names)

    return map_arrow(joined, remove, schema).select("row.*", *new, *["text"] * keep_text)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte repeats from the stored documents and report what is left of each."""
    return remove_repeats(documents(spark, data_dir))
