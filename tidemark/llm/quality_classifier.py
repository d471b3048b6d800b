"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics of a text are computed in Arrow batches. Trees are grown on the
driver from a bounded sample of labelled documents, over binned values, and
flattened into arrays that numpy traverses for a whole batch at once.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, id_remainder, map_arrow
from tidemark.session import read_table

#: Labelled documents used for training at most; at a few dozen numbers each they fit any driver.
SAMPLE_ROWS = 20_000
TREES, DEPTH, RATE, BINS, LEAST_ROWS, SMOOTHING = 80, 4, 0.15, 64, 10, 1.0
ACCEPT = 0.7
#: ``labels.quality`` is learnt from documents whose id leaves another remainder than HELD_OUT.
FOLDS, HELD_OUT = 4, 2
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text's form; its language and topic hardly matter to them."""
    text = text or ""
    words = _WORD.findall(text)
    n, chars = max(len(words), 1), max(len(text), 1)
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    pairs = set(zip(words, words[1:]))
    ends = Counter(w[-1] for w in words)
    letters = sum(map(str.isalpha, text))
    marks = Counter(text)
    symbols = sum(marks[c] for c in "#*$%&|<>{}[]\\^~=+_@")
    return [
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        max(map(len, words), default=0),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        len(pairs) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        letters / chars,
        sum(map(str.isupper, text)) / max(letters, 1),
        sum(w.isupper() for w in words) / n,
        symbols / n,
        marks["|"] / n,
        marks["!"] / n,
        (marks["."] + marks["?"]) / n,
        marks[","] / n,
        sum(map(str.isdigit, text)) / chars,
        sum(v for c, v in ends.items() if not c.isalnum()) / n,
        len(lines) / n,
        1 - len(set(lines)) / max(len(lines), 1),
        sum(len(x) for x in lines) / max(len(lines), 1),
        len(zlib.compress(text.encode(), 1)) / max(len(text.encode()), 1),
    ]


@dataclass
class Trees:
    """Complete binary trees, level by level: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``values``."""
        total, rows = np.full(len(values), self.base), np.arange(len(values))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(values), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (values[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def train(values: np.ndarray, labels: np.ndarray) -> Trees:
    """Grow the trees on logistic loss. Without both labels, all scores are the share of label 1 (0.5 without rows)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inner, grown = 2**DEPTH - 1, []
    base = float(np.log(share / (1 - share)))
    total = np.full(len(labels), base)
    if 0 < labels.sum() < len(labels):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in values.T]
        binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, values.T, strict=True)], 1)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-total))
            gradient, weight = labels - chance, chance * (1 - chance)
            feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
            node = np.zeros(len(labels), np.int64)
            for at in range(inner):
                if not (here := np.flatnonzero(node == at)).size:
                    continue
                best = 1e-6
                for f in range(values.shape[1]):
                    sums = [np.bincount(binned[here, f], x, BINS).cumsum()[:-1] for x in (gradient[here], weight[here], np.ones(len(here)))]
                    (g, w, n), (all_g, all_w) = sums, (gradient[here].sum(), weight[here].sum())
                    gain = g**2 / (w + SMOOTHING) + (all_g - g) ** 2 / (all_w - w + SMOOTHING) - all_g**2 / (all_w + SMOOTHING)
                    gain[(n < LEAST_ROWS) | (len(here) - n < LEAST_ROWS)] = 0
                    gain = gain[: len(cuts[f])]
                    if gain.size and gain.max() > best:
                        best, feature[at], threshold[at] = gain.max(), f, cuts[f][gain.argmax()]
                node[here] = 2 * at + 1 + (values[here, feature[at]] > threshold[at])
            spot = node - inner
            leaf = RATE * np.bincount(spot, gradient, inner + 1) / (np.bincount(spot, weight, inner + 1) + SMOOTHING)
            total += leaf[spot]
            grown.append((feature, threshold, leaf))
    shapes = (np.int64, inner), (float, inner), (float, inner + 1)
    return Trees(base, *(np.array([g[i] for g in grown], kind).reshape(-1, n) for i, (kind, n) in enumerate(shapes)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Train on at most ``sample_rows`` documents with a quality label, taken by a hash of their id.

    Only ids outside the held-out fold are learnt from. Labels that are null,
    or whose document is missing, are left out.
    """
    known = labels.where(F.col("quality").isin(0, 1) & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS != HELD_OUT))
    sample = known.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by sample_rows

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [text_statistics(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(numbers, pa.list_(pa.float64()))], ["quality", "numbers"])

    found = map_arrow(rows.select("text", F.col("quality").cast("int").alias("quality")), describe, "quality int, numbers array<double>").toArrow()
    width = len(text_statistics(""))
    values = found["numbers"].combine_chunks().values.to_numpy() if found.num_rows else np.empty(0)
    return train(values.reshape(-1, width), found["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, trees: Trees, keep_text: bool = True) -> DataFrame:
    """Every row of ``docs`` with held_out, score (0 to 1) and predicted (1 from a score of 0.7).

    Null texts are scored as empty ones. Columns of these names in ``docs`` are
    replaced; ``text`` is left out unless ``keep_text``.
    """
    added = {"held_out": "boolean", "score": "double", "predicted": "integer"}
    rows = docs.drop(*added)
    kept = [c for c in rows.columns if c != "text" or keep_text]
    schema = rows.select(kept).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.array([text_statistics(t) for t in batch.column("text").to_pylist()]).reshape(batch.num_rows, -1)
            scores = trees.scores(numbers) if batch.num_rows else np.empty(0)
            held_out = [id_remainder(i, FOLDS) == HELD_OUT for i in batch.column("doc_id").to_pylist()]
            found = [pa.array(held_out, pa.bool_()), pa.array(scores), pa.array((scores >= ACCEPT).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found], [*kept, *added])

    return map_arrow(rows, score, schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored documents with trees grown on the stored quality labels."""
    docs = documents(spark, data_dir)
    return score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")), keep_text=False)
