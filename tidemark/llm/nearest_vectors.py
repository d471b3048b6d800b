"""Approximate nearest neighbours by multi-index hashing.

A learned rotation turns each vector into a binary code whose differing bits
follow the angle between vectors. Codes are split into substrings, each with an
index of its own. Two codes within a radius of each other must be close in at
least one substring, so probing the indexes retrieves every code within it.
Only the vectors behind these codes are compared as such.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import map_arrow, stored
from tidemark.session import read_table

#: Bits of a code and of its substrings.
BITS, PART = 128, 32
PARTS = BITS // PART
#: Vectors that the rotation is fitted on, at most, and of them those whose neighbours set the radius.
SAMPLE, SAMPLE_QUERIES = 20_000, 500
#: Share of the true neighbours in the sample that the radius must reach.
REACHED = 0.99
#: Queries that a task holds at a time, and parts that the vectors are dealt to for each such block.
QUERY_BLOCK, SLICES = 20_000, 32
#: Queries compared at once, and pairs of vectors.
GROUP, PAIRS_AT_ONCE = 128, 50_000
#: Rows whose vector can take part: finite numbers, not all zero.
USABLE = (
    "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0) "
    "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
)


class Coder(NamedTuple):
    """What turns vectors into codes, and the radius that their neighbours lie in."""

    centre: np.ndarray
    length: float
    turn: np.ndarray
    radius: int

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of indexed vectors. One more component gives all the same length, so that
        the angle to a query falls as the inner product grows."""
        moved = vectors - self.centre
        rest = np.sqrt(np.maximum(0, self.length**2 - (moved**2).sum(1)))
        return self._codes(np.column_stack([moved, rest]))

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(np.column_stack([vectors, np.zeros(len(vectors))]))

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.turn > 0, axis=1).view(f"<u{PART // 8}")


def learned_rotation(vectors: np.ndarray, rounds: int = 20, seed: int = 1) -> np.ndarray:
    """Directions whose signs are the bits: main axes of the vectors, turned until the signs lose least.

    With more bits than dimensions, several differently turned sets are put side by side.
    """
    random, turns, left = np.random.default_rng(seed), [], BITS
    axes = np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]
    while left:
        width = min(left, vectors.shape[1])
        flat = vectors @ axes[:, :width]
        turn = np.linalg.qr(random.normal(size=(width, width)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.sign(flat @ turn).T @ flat)
            turn = (u @ v).T
        turns.append(axes[:, :width] @ turn)
        left -= width
    return np.hstack(turns)


def fit_coder(vectors: DataFrame, k: int = 20) -> Coder | None:
    """Fit codes on at most ``SAMPLE`` of the vectors, chosen by a hash of their ids; None without vectors.

    The radius holds ``REACHED`` of the ``k`` nearest in the sample. Among more vectors the nearest are nearer.
    """
    usable = vectors.where(USABLE)
    chosen = usable.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(SAMPLE).toArrow()
    rows = chosen["embedding"].to_pylist()
    if not rows:
        return None
    lengths = [len(r) for r in rows]
    width = max(sorted(set(lengths)), key=lengths.count)
    sample = np.array([r for r in rows if len(r) == width], float)
    centre = sample.mean(0)
    squares = F.zip_with("embedding", F.lit(centre.tolist()), lambda x, c: (x - c) * (x - c))
    longest = usable.where(F.size("embedding") == width).select(F.max(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b))).first()[0]
    coder = Coder(centre, float(np.sqrt(longest)), np.zeros(0), BITS)
    moved = sample - centre
    rest = np.sqrt(np.maximum(0, longest - (moved**2).sum(1)))
    coder = coder._replace(turn=learned_rotation(np.column_stack([moved, rest])))
    asked = sample[:SAMPLE_QUERIES]
    order = np.argsort(-(asked @ sample.T), axis=1, kind="stable")[:, : k + 1]
    bits = np.bitwise_count(coder.queries(asked)[:, None] ^ coder.rows(sample)[order]).sum(2)
    return coder._replace(radius=int(np.quantile(bits, REACHED, method="higher")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def add_codes(vectors: DataFrame, coder: Coder, queries: bool = False) -> DataFrame:
    """``vec_id``, ``embedding`` and ``code`` of all usable vectors as long as the coder's; other columns are left out."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["embedding"])
                codes = coder.queries(vectors) if queries else coder.rows(vectors)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(map(bytes, codes), pa.binary())], ["vec_id", "embedding", "code"])

    usable = vectors.where(USABLE).where(F.size("embedding") == len(coder.centre))
    columns = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return map_arrow(columns, encode, "vec_id long, embedding array<double>, code binary")


class SubstringIndexes:
    """For each substring of the codes its distinct values, and which of them each row has."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = [np.unique(codes[:, i], return_inverse=True) for i in range(PARTS)]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a query and a row whose codes differ in at most ``radius`` bits.

        If every substring differed in more bits than it is allowed here, all of them together would in over ``radius``.
        """
        near = np.zeros((len(queries), len(self.codes)), bool)
        spare = radius - PARTS + 1
        for i, (values, place) in enumerate(self.parts):
            allowed = spare // PARTS + (i < spare % PARTS)
            if allowed >= 0:
                near |= (np.bitwise_count(queries[:, i, None] ^ values) <= allowed)[:, place]
        asked, found = np.nonzero(near)
        close = np.bitwise_count(queries[asked] ^ self.codes[found]).sum(1) <= radius
        return asked[close], found[close]


def inner_products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``i`` of ``a`` with the rows ``j`` of ``b``, in parts of PAIRS_AT_ONCE."""
    scores = np.empty(len(i))
    for start in range(0, len(i), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        scores[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]])
    return scores


class Nearest:
    """The ``k`` best rows so far of each query in a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, k: int):
        self.ids, self.vectors, self.codes, self.k = ids, vectors, codes, k
        self.found = np.full((len(ids), k), -1, np.int64)
        self.scores = np.full((len(ids), k), -np.inf)

    def compare(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, radius: int) -> None:
        index = SubstringIndexes(codes)
        for start in range(0, len(self.ids), GROUP):
            group = slice(start, start + GROUP)
            asked, found = index.within(self.codes[group], radius)
            scores = inner_products(self.vectors[group], vectors, asked, found)
            good = (scores >= self.scores[group, -1][asked]) & (self.ids[group][asked] != ids[found])
            self._keep(group, asked[good], ids[found[good]], scores[good])

    def _keep(self, group: slice, asked: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new rows into the best ones; equal scores go by id."""
        old_asked, old_at = np.nonzero(self.scores[group] > -np.inf)
        asked = np.concatenate([old_asked, asked])
        ids = np.concatenate([self.found[group][old_asked, old_at], ids])
        scores = np.concatenate([self.scores[group][old_asked, old_at], scores])
        order = np.lexsort((ids, -scores, asked))
        asked = asked[order]
        rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
        best = rank < self.k
        self.found[group][asked[best], rank[best]] = ids[order][best]
        self.scores[group][asked[best], rank[best]] = scores[order][best]

    def batch(self) -> pa.RecordBatch:
        asked, at = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[asked]), pa.array(self.found[asked, at]), pa.array(self.scores[asked, at])], ["query_id", "vec_id", "score"]
        )


def _searcher(k: int, radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows come sorted by cell, in each the queries first; the vectors pass by them batch by batch."""

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], tuple]]:
        kinds = np.column_stack([batch["cell"].to_numpy(), batch["is_row"].to_numpy(zero_copy_only=False)])
        edges = [0, *(np.flatnonzero((kinds[1:] != kinds[:-1]).any(1)) + 1), len(kinds)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                part = batch.slice(a, b - a)
                codes = np.frombuffer(b"".join(part["code"].to_pylist()), f"<u{PART // 8}").reshape(-1, PARTS)
                yield tuple(kinds[a]), (part["vec_id"].to_numpy(), _matrix(part["embedding"]), codes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, queries, best = None, [], None
        for batch in batches:
            for (here, is_row), rows in runs(batch):
                if here != cell:
                    if best:
                        yield best.batch()
                    cell, queries, best = here, [], None
                if not is_row:
                    queries.append(rows)
                elif queries:
                    best = best or Nearest(*map(np.concatenate, zip(*queries)), k)
                    best.compare(*rows, radius)
        if best:
            yield best.batch()

    return search


def _within_radius(queries: DataFrame, index: DataFrame, k: int, radius: int) -> DataFrame:
    """The ``k`` nearest of the rows within the radius of each query, as ``query_id, rank, vec_id, score``.

    Blocks of queries meet all rows, dealt to ``SLICES`` tasks each.
    """
    blocks = -(-queries.count() // QUERY_BLOCK)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))).cast("int")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = queries.withColumn("block", deal(blocks)).withColumn("slice", numbers(SLICES)).withColumn("is_row", F.lit(False))
    asked = index.withColumn("slice", deal(SLICES)).withColumn("block", numbers(max(1, blocks))).withColumn("is_row", F.lit(True))
    both = asking.unionByName(asked).withColumn("cell", F.col("block") * SLICES + F.col("slice")).drop("block", "slice")
    dealt = both.repartition(max(1, blocks) * SLICES, "cell").sortWithinPartitions("cell", "is_row")
    found = map_arrow(dealt, _searcher(k, radius), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Find for each query the ``k`` vectors with the largest inner product among all others.

    Both have ``vec_id`` and ``embedding``. Null, zero and non-finite vectors, those
    of an unusual length and those without an id take no part. Rows with the
    query's id are never its neighbours; queries that share an id are asked once, with the
    least vector; repeated rows of ``vectors`` are found repeatedly. Equal scores go by id.
    The search is exact within the coder's radius; a query that has fewer than ``k``
    rows there is compared with all. Returns query_id, rank from 1, vec_id and score.
    """
    coder = fit_coder(vectors, k)
    if coder is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = stored(add_codes(vectors, coder), "vector_codes")
    asked = stored(add_codes(queries.where(USABLE).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), coder, queries=True), "vector_queries")
    near = stored(_within_radius(asked, index, k, coder.radius), "vectors_near")
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    left = stored(asked.join(full, "vec_id", "left_anti"), "vector_queries_left")
    if left.isEmpty():
        return near
    return near.join(full, F.col("query_id") == full["vec_id"], "left_semi").unionByName(_within_radius(left, index, k, BITS))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all stored embeddings for those whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.where(F.col("vec_id") % 20 == 0), vectors)
