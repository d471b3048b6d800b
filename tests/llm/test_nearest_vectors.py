"""Vector search against a comparison with all rows. The vectors are made up for the test."""

import numpy as np

from tidemark.llm.nearest_vectors import SubstringIndexes, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, code string"


def brute_force(ids, vectors, query, k):
    scores = vectors @ vectors[query]
    return [ids[j] for j in np.lexsort((ids, -scores)) if ids[j] != ids[query]][:k]


def test_recall_with_odd_and_repeated_vectors(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(1500, 24)).astype(np.float32) * random.uniform(0.5, 3, (1500, 1)).astype(np.float32) + 0.5
    vectors[100:500] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, "x"), (-2, [0.0] * 24, "x"), (-3, [float("nan")] * 24, "x"), (-4, [None] + [1.0] * 23, "x"), (-5, [float("inf")] * 24, "x"), (-6, [1.0], "x"), (-7, [], "x"), (None, [1.0] * 24, "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    found = {}
    for r in nearest_vectors(table.where("vec_id % 10 = 0 or vec_id < 0"), table, 10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 1500, 10))
    ids, wide, hits = np.arange(1500), vectors.astype(float), 0
    for q, best in found.items():
        assert sorted(best) == list(range(1, 11))
        assert all(abs(s - wide[v] @ wide[q]) < 1e-9 for v, s in best.values())
        hits += len({v for v, _ in best.values()} & set(brute_force(ids, wide, q, 10)))
    assert hits >= 0.95 * 1500
    # Of the 400 equal vectors the smallest ids come first.
    assert [found[100][k][0] for k in range(1, 11)] == brute_force(ids, wide, 100, 10)


def test_few_rows_are_all_found(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [-1.0, 0.0], "x"), (3, [0.0, 2.0], "x")], SCHEMA)
    found = sorted(tuple(r) for r in nearest_vectors(table, table).collect())
    assert found == [(1, 1, 3, 0.0), (1, 2, 2, -1.0), (2, 1, 3, 0.0), (2, 2, 1, -1.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    assert nearest_vectors(table, table.limit(0)).collect() == []


def test_indexes_find_every_code_within_the_radius():
    codes = np.random.default_rng(1).integers(0, 1 << 32, (300, 4), np.uint32)
    index = SubstringIndexes(codes)
    distances = np.bitwise_count(codes[:50, None] ^ codes).sum(2)
    for radius in (0, 2, 47, 60, 128):
        assert set(zip(*index.within(codes[:50], radius))) == set(zip(*np.nonzero(distances <= radius)))
