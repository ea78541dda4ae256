"""The search against all inner products, over made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm import exact_search as es


def brute_force(rows, queries, k):
    def whole(vector):
        if vector is None or any(x is None or not math.isfinite(x) for x in vector):
            return None
        return [math.floor(1024 * x) for x in vector]

    held = [(i, whole(v)) for i, v in rows if i is not None and whole(v) is not None]
    out = []
    for query, vector in held:
        if query in queries:
            scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in held if i != query)
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def made_up(n, size):
    """Clusters, a third of all rows with the same vector, and odd rows."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, size))
    rows = [(i, (centres[i % 9] + rng.normal(size=size) * 0.2 if i % 3 else centres[0]).astype(np.float32).tolist())
            for i in range(n)]
    return rows + [(n + 10, None), (n + 11, [math.nan] * size), (n + 12, [math.inf] * size), (n + 13, [None] * size),
                   (n + 14, [0.0] * size), (n + 15, [2.0]), (n + 16, []), (None, [1.0] * size)]


@pytest.mark.parametrize("shard_vectors", [4096, 20])
def test_results_equal_a_full_scan(spark, monkeypatch, shard_vectors):
    monkeypatch.setattr(es, "SHARD_VECTORS", shard_vectors)
    rows = made_up(900, 12)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("shard", F.lit("x")).withColumn("id", F.lit(1))
    queries = {i for i, _ in rows if i is not None and i % 7 == 0}
    got = es.exact_top(table, table.where("vec_id % 7 = 0"))
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, queries, 10)


def test_few_or_no_vectors_and_large_numbers(spark):
    schema = "vec_id long, embedding array<double>"
    none = spark.createDataFrame([], schema)
    assert es.exact_top(none, none).collect() == []
    rows = [(1, [3e5, -2e5, 1.0]), (2, [1e6, 1e6, -7.0]), (3, [1e15, 1.0, 1.0])]
    table = spark.createDataFrame(rows, schema)
    assert sorted(map(tuple, es.exact_top(table, table).collect())) == brute_force(rows[:2], {1, 2}, 10)


def test_a_tree_skips_leaves_that_cannot_matter():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-900, 900, (16, 8)), 64, axis=0) + rng.integers(-3, 4, (1024, 8))
    tree = es.BallTree(np.arange(1024), vectors)
    looked = []
    tree._runs = lambda leaf: looked.append(len(leaf)) or es.BallTree._runs(leaf)
    tree.search(vectors[:100], np.arange(100), np.full(100, -1 << 62), 10)
    assert sum(looked) < 100 * (len(tree.edges) - 1) / 2
