"""K-means revenue cuts against the exact optimal one-dimensional partition.

In one dimension the best partition into k clusters is made of runs of the
sorted values, so a dynamic programme over prefix sums finds the true
optimum. The Spark cuts must each be within 1% of the optimum's cuts.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tierline.operators.calibration import kmeans_cuts
from tierline.plans import stored


def optimal_means(values: list[float], k: int) -> list[float]:
    """Cluster means of the partition of `values` into k runs with the least squared error."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    s1 = np.concatenate([[0.0], np.cumsum(x)])
    s2 = np.concatenate([[0.0], np.cumsum(x * x)])

    def cost(i, j):  # squared error of x[i:j], vectorised over i
        m = j - i
        return s2[j] - s2[i] - (s1[j] - s1[i]) ** 2 / m

    best = np.full((k + 1, n + 1), np.inf)
    arg = np.zeros((k + 1, n + 1), dtype=int)
    best[0, 0] = 0.0
    for c in range(1, k + 1):
        for j in range(c, n + 1):
            i = np.arange(c - 1, j)
            tot = best[c - 1, i] + cost(i, j)
            t = int(np.argmin(tot))
            best[c, j] = tot[t]
            arg[c, j] = i[t]
    means, j = [], n
    for c in range(k, 0, -1):
        i = arg[c, j]
        means.append((s1[j] - s1[i]) / (j - i))
        j = i
    return sorted(means)


def _within(got: list[int], want_means: list[float], tol: float = 0.01):
    want = [int(m) for m in sorted(want_means, reverse=True)[:4]]
    assert len(got) == 4
    for g, w in zip(got, want):
        assert abs(g - w) <= tol * abs(w) + 1, (got, want)


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "revenue_net double").repartition(4)


def test_too_few_values_give_no_cuts(spark):
    assert kmeans_cuts(_frame(spark, [5.0, 7.0, None, 9.0, 11.0]), "revenue_net") == []


def test_repeated_values_with_fewer_than_five_distinct_give_no_cuts(spark):
    assert kmeans_cuts(_frame(spark, [1.0] * 10 + [2.0] * 10 + [3.0] * 5 + [4.0] * 3), "revenue_net") == []


def test_five_distinct_values_are_their_own_centres(spark):
    vals = [100.7, 100.7, 250.2, 900.9, 900.9, 4000.5, 12000.25, None]
    assert kmeans_cuts(_frame(spark, vals), "revenue_net") == [12000, 4000, 900, 250]


def test_skewed_population_matches_optimum(spark):
    rnd = random.Random(11)
    vals = [round(rnd.lognormvariate(8, 1.1), 2) for _ in range(1500)] + [250000.0, 310000.0, 0.01]
    got = kmeans_cuts(_frame(spark, vals), "revenue_net")
    _within(got, optimal_means(vals, 5))


def test_stored_revenue_population_matches_optimum(spark, sf001):
    pop = stored._revenue(spark, sf001)
    vals = [float(r[0]) for r in pop.select("revenue_net").collect()]
    assert len(vals) >= 5
    got = stored.revenue_bands_kmeans(spark, sf001).orderBy("points", ascending=False).collect()
    _within([r["cut"] for r in got], optimal_means(vals, 5))
