"""Language-model scores from a log-frequency Bloom filter.

The model holds counts of all words and of all neighbouring word pairs, quantised
on a log scale. An n-gram with the quantised count q is put into the filter q
times, as (n-gram, 1) to (n-gram, q); membership probes find the largest of these
and so the count. What a pair says is smoothed by the word's own share; words that
the filter lacks share one probability.

The filter grows with the documents. It is split into segments by n-gram hash. Each
is built and probed in one task, so no machine has to hold the whole filter. Such
a task also counts its words exactly, for the plain score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, id_remainder, map_arrow, stored

#: Documents whose id leaves this remainder are not learnt from.
FOLDS, HELD_OUT = 5, 1
#: Filter bits per entry at least, and probes per entry.
ENTRY_BITS, PROBES = 16, 4
#: There is one filter segment for so many tokens.
SEGMENT_TOKENS = 3_000_000
#: Each step on the count scale is this much larger; there are at most LEVELS.
STEP, LEVELS = 1.25, 128
PRIOR, DISCOUNT = 200.0, 0.75
#: Bytes of text whose n-grams are looked up together.
BLOCK_BYTES = 8_000_000
#: Bits of an n-gram's key: wrong matches are far rarer than the filter's own.
KEY_BITS = 48
END = b""


def tokens(texts: pa.Array) -> pa.ListArray:
    """Words between white space with A-Z in lower case, then the end token."""
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), " ", "")  # the last space leaves an empty word behind it
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_ltrim_whitespace(ended)))


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices with about BLOCK_BYTES of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = [*np.unique(ends // BLOCK_BYTES, return_index=True)[1].tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)


def held_out(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([id_remainder(i, FOLDS) == HELD_OUT for i in batch.column("doc_id").to_pylist()], bool)


def level(counts: np.ndarray) -> np.ndarray:
    """Quantised counts: 1 for a count of one, then one more per STEP."""
    return np.minimum(1 + np.floor(np.log(np.maximum(counts, 1)) / math.log(STEP) + 1e-9), LEVELS - 1).astype(np.int64)


def mix(keys: np.ndarray) -> np.ndarray:
    """Scatter 64-bit keys."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


class CountFilter:
    """Quantised n-gram counts in a bit array, whose size is a power of two."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def positions(keys: np.ndarray, at: int, size: int) -> Iterator[np.ndarray]:
        """The filter bits of entries (n-gram, level), one array per probe."""
        first = mix(keys + np.uint64(at * 0x9E3779B97F4A7C15 % 2**64))
        second = mix(first) | np.uint64(1)
        for i in range(PROBES):
            yield (first + np.uint64(i) * second) & np.uint64(size - 1)

    @classmethod
    def build(cls, keys: np.ndarray, levels: np.ndarray) -> CountFilter:
        """A filter with room for all entries."""
        size = 1 << (ENTRY_BITS * max(int(levels.sum()), 1) - 1).bit_length()
        bits = np.zeros(size, bool)
        for n in range(1, LEVELS):
            kept = levels >= n
            keys, levels = keys[kept], levels[kept]
            if not len(keys):
                break
            for spots in cls.positions(keys, n, size):
                bits[spots] = True
        return cls(np.packbits(bits, bitorder="little"))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level up to which the filter holds each n-gram; 0 where it is unknown.

        Going up from 1, a wrong hit adds one level at most times, whereas a search by halves could end far up.
        """
        found, open_ = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        for n in range(1, LEVELS):
            for i, spots in enumerate(self.positions(keys[open_], n, 8 * len(self.bits))):
                held = (self.bits[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 == 1
                all_held = held if i == 0 else all_held & held
            open_ = open_[all_held]
            if not len(open_):
                break
            found[open_] = n
        return found

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return count_of(self.levels(keys))


def count_of(levels: np.ndarray) -> np.ndarray:
    """The middle of each level's counts, 0 for level 0."""
    return np.where(levels > 0, STEP ** (levels - 0.5), 0.0)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers, all first bytes before all second ones and so on."""
    parts = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(parts.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, kind)
    parts = np.frombuffer(pa.decompress(packed[8:], n * width, "zstd"), np.uint8).reshape(width, n)
    return np.ascontiguousarray(parts.T).view(kind).ravel()


def pack_words(words: list[bytes]) -> bytes:
    """Compress words; they hold no line feeds."""
    return pack(np.frombuffer(b"\n".join([*words, b""]), np.uint8))


def unpack_words(packed: bytes) -> list[bytes]:
    return unpack(packed, np.uint8).tobytes().split(b"\n")[:-1]


def code_texts(docs: DataFrame) -> DataFrame:
    """Blocks of documents: their different words, and each token as a place among these."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in blocks(whole):
                texts = tokens(batch.column("text"))
                coded = texts.flatten().dictionary_encode()
                words = pack_words(coded.dictionary.cast(pa.binary()).to_pylist())
                columns = [batch.column("doc_id"), pa.array(held_out(batch)), texts.value_lengths().cast(pa.int64())]
                rows = pa.StructArray.from_arrays(columns, ["doc_id", "held_out", "n_tokens"])
                yield pa.RecordBatch.from_pydict(
                    {"block": [name], "words": [words], "places": [pack(coded.indices.to_numpy())], "docs": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)}
                )
                name += 1

    schema = "block long, words binary, places binary, docs array<struct<doc_id long, held_out boolean, n_tokens long>>"
    return stored(map_arrow(docs.select("doc_id", "text"), code, schema), "coded_texts")


class Block:
    """One row of the coded texts."""

    def __init__(self, batch: pa.RecordBatch, at: int):
        self.name = batch.column("block")[at].as_py()
        self.doc_ids, self.held_out, lengths = batch.column("docs")[at].values.flatten()
        self.lengths = lengths.to_numpy()
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.words = unpack_words(batch.column("words")[at].as_py())
        self.places = unpack(batch.column("places")[at].as_py(), np.int32)
        self.keys = np.array([xxhash.xxh3_64_intdigest(w) for w in self.words], np.uint64)
        #: The words in the order of their keys, as the filter segments take them.
        self.order = np.argsort(self.keys, kind="stable")

    def before(self, values: np.ndarray) -> np.ndarray:
        """For each token, the value of the word before it; the first of a text follows an end token."""
        found = np.roll(values[self.places], 1)
        found[self.firsts] = values[self.words.index(END)]
        return found

    def ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted keys of all words and pairs; where in them each word, then each token's pair is."""
        pairs = mix(self.before(mix(self.keys)) + self.keys[self.places])
        return np.unique(np.concatenate([self.keys, pairs]) >> np.uint64(64 - KEY_BITS), return_inverse=True)


def block_ngrams(coded: DataFrame, segments: int) -> DataFrame:
    """Each block's n-grams and words by filter segment, with their counts in documents that are learnt from."""
    bounds = np.array([(i << KEY_BITS) // segments for i in range(1, segments)], np.uint64)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = Block(batch, at)
                keys, back = block.ngrams()
                learnt = np.repeat(~block.held_out.to_numpy(zero_copy_only=False), block.lengths)
                times = np.bincount(block.places[learnt], minlength=len(block.words))
                counts = np.bincount(back, np.concatenate([times, learnt]), len(keys)).astype(np.uint32)
                cuts = np.searchsorted(keys, bounds)
                word_cuts = np.searchsorted(block.keys[block.order] >> np.uint64(64 - KEY_BITS), bounds)
                yield pa.RecordBatch.from_pydict(
                    {
                        "segment": pa.array(range(segments), pa.int32()),
                        "block": [block.name] * segments,
                        "keys": [pack(np.diff(x, prepend=np.uint64(0))) for x in np.split(keys, cuts)],
                        "counts": [pack(x) for x in np.split(counts, cuts)],
                        "words": [pack_words([block.words[i] for i in x.tolist()]) for x in np.split(block.order, word_cuts)],
                        "times": [pack(x) for x in np.split(times[block.order], word_cuts)],
                    }
                )

    return map_arrow(coded, split, "segment int, block long, keys binary, counts binary, words binary, times binary")


def look_up_ngrams(ngrams: DataFrame, segments: int) -> DataFrame:
    """Build each filter segment and look up the n-grams of all blocks in it.

    Returns block, segment, levels, the exact counts of the words (times), and
    in one row of each task the number of different words (distinct).
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        if not rows:
            return
        numbers, names, keys, counts, words, times = zip(*rows)
        exact: Counter[bytes] = Counter()
        for some, n in zip(words, times, strict=True):
            for word, more in zip(unpack_words(some), unpack(n, np.int64).tolist(), strict=True):
                if more:
                    exact[word] += more
        keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in keys]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        keys, back = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(back, np.concatenate([unpack(n, np.uint32) for n in counts]), len(keys))
        held = CountFilter.build(keys[counts > 0], level(counts[counts > 0]))
        yield pa.RecordBatch.from_pydict(
            {
                "block": list(names),
                "segment": pa.array(numbers, pa.int32()),
                "levels": [pack(x) for x in np.split(held.levels(keys)[back], ends)],
                "times": [pack(np.array([exact.get(w, 0) for w in unpack_words(some)], np.int64)) for some in words],
                "distinct": [len(exact)] + [0] * (len(rows) - 1),
            }
        )

    found = map_arrow(ngrams.repartitionById(segments, F.col("segment")), look_up, "block long, segment int, levels binary, times binary, distinct long")
    return stored(found, "ngram_levels")


def log_chances(block: Block, counts: np.ndarray, total: int, rest: float) -> np.ndarray:
    """log10 of each token's probability after the one before it."""
    back = block.ngrams()[1]
    words, pairs = counts[back[: len(block.words)]], counts[back[len(block.words) :]]
    alone = np.where(words > 0, np.minimum(np.maximum(words - DISCOUNT, 0) / max(total, 1), 1.0), rest)
    return np.log10(np.minimum((pairs + PRIOR * alone[block.places]) / (block.before(words) + PRIOR), 1.0))


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from ``docs`` and score each of its rows.

    Returns doc_id, held_out, n_tokens, n_known (tokens that the documents
    learnt from contain), train_tokens, base_score (word frequencies with half
    an occurrence added to each) and score (the model), both as log10 of the
    text's probability. Null and empty texts hold just the end token. All words
    and pairs are counted, however rare.
    """
    coded = code_texts(docs)
    tokens_of = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("n_tokens"))), F.lit(0))
    total, everywhere = coded.select(F.inline("docs")).agg(tokens_of(~F.col("held_out")), tokens_of(F.lit(True))).first()
    segments = max(1, math.ceil(everywhere / SEGMENT_TOKENS))
    levels = look_up_ngrams(block_ngrams(coded, segments), segments)
    distinct = levels.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    below = math.log10(total + 0.5 * (distinct + 1))
    rest = min((DISCOUNT * distinct + 1) / (total + 1), 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block, found = Block(batch, at), batch.column("found")[at].as_py()
                counts = count_of(np.concatenate([unpack(x["levels"], np.uint8) for x in found]))
                times = np.zeros(len(block.words), np.int64)
                times[block.order] = np.concatenate([unpack(x["times"], np.int64) for x in found])
                columns = [(times > 0).astype(np.int64)[block.places], (np.log10(times + 0.5) - below)[block.places], log_chances(block, counts, total, rest)]
                sums = [pa.array(np.add.reduceat(c, block.firsts)) for c in columns]
                yield pa.RecordBatch.from_arrays([block.doc_ids, block.held_out, pa.array(block.lengths), *sums], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    found = levels.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("segment", "levels", "times"))).alias("found"))
    scored = map_arrow(coded.join(found, "block"), score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored documents with a model learnt from four fifths of them."""
    return score_texts(documents(spark, data_dir))
