"""Nearest neighbours of vectors made up for these tests, compared with all distances."""

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score string, rank string"


def found(spark, rows, count=10, every=10):
    vectors = spark.createDataFrame([(i, v, "", "") for i, v in rows], SCHEMA)
    out: dict = {}
    for r in sorted(neighbours.nearest_neighbours(vectors, F.col("vec_id") % every == 0, count).collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def exact(rows, query, count=10):
    vectors = {i: np.array(np.float32(v), float) for i, v in rows}
    away = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)
    return [(rank, i, d) for rank, (d, i) in enumerate(away[:count], 1)]


def test_few_vectors_are_ranked_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)]
    rows += [(100 + i, [1.0] * 8) for i in range(15)]  # ties
    odd = [(200, None), (210, []), (220, [0.0] * 8), (230, [1.0] * 7 + [None]), (240, [float("nan")] * 8), (250, [float("inf")] + [1.0] * 7), (260, [1.0] * 9)]
    got = found(spark, rows + rows[:30] + odd)
    assert sorted(got) == [0, 10, 20, 30, 40, 50, 100, 110]
    for query, listed in got.items():
        want = exact(rows, query)
        assert [x[:2] for x in listed] == [x[:2] for x in want]
        np.testing.assert_allclose([x[2] for x in listed], [x[2] for x in want], rtol=1e-12)


def test_small_and_empty_tables(spark):
    assert found(spark, []) == {}
    assert found(spark, [(0, None)]) == {}
    assert found(spark, [(0, [1.0, 2.0])]) == {}
    assert found(spark, [(0, [1.0, 2.0]), (1, [1e30, 1.0]), (2, [1.0, 3.0])])[0][0] == (1, 2, 1.0)


def test_recall_with_a_crowd_of_similar_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 32))
    rows = [(i, (centres[i % 20] + rng.normal(size=32)).tolist()) for i in range(4000)]
    rows += [(4000 + i, (centres[0] + rng.normal(size=32) / 50).tolist()) for i in range(2000)]
    got = found(spark, rows, every=100)
    hits = sum(len({x[1] for x in listed} & {x[1] for x in exact(rows, query)}) for query, listed in got.items())
    assert len(got) == 60
    assert hits >= 0.9 * 600
