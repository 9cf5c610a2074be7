import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hazelens.operators.recommend import cluster_exact, optimal_partition


def brute_force(values, weights, k):
    m = len(values)
    best = None
    for cuts in itertools.combinations(range(1, m), min(k, m) - 1):
        bounds = [0, *cuts, m]
        sse = 0.0
        for i, j in zip(bounds, bounds[1:]):
            v, w = values[i:j], weights[i:j]
            mean = np.average(v, weights=w)
            sse += float(np.sum(w * (v - mean) ** 2))
        key = (round(sse, 9), cuts)
        if best is None or key < best:
            best = key
    return list(best[1])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 200), min_size=1, max_size=9, unique=True), st.integers(1, 4))
def test_partition_is_the_brute_force_optimum(points, k):
    values = np.array(sorted(points), dtype=float)
    weights = np.ones(len(values))
    assert optimal_partition(values, weights, k) == brute_force(values, weights, k)


def _clusters(spark, means, k=3):
    df = spark.createDataFrame([(f"p{i}", float(m)) for i, m in enumerate(means)], "province string, avg_aqi double")
    return {r.avg_aqi: r.cluster for r in cluster_exact(df, k).collect()}


def test_best_cluster_examples(spark):
    got = _clusters(spark, [5, 6, 7, 8, 9, 10, 50, 52, 120])
    assert sorted(v for v, c in got.items() if c == 0) == [5, 6, 7, 8, 9, 10]
    got = _clusters(spark, [5, 6, 50, 52, 54, 120, 125])
    assert sorted(v for v, c in got.items() if c == 0) == [5, 6]


def test_few_distinct_means_and_empty(spark):
    assert _clusters(spark, [7, 7, 9]) == {7.0: 0, 9.0: 1}
    empty = spark.createDataFrame([], "province string, avg_aqi double")
    assert cluster_exact(empty).count() == 0
