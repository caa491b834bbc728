import numpy as np
import pytest

from smudge.operators.valuation import attach_source_values


def brute_force_values(train, test, k):
    """Values by the recursion from the farthest training row to the nearest; rows are (id, label, vector)."""
    total = dict.fromkeys((r[0] for r in train), 0.0)
    for _, label, v in test:
        near = sorted(train, key=lambda r: (round(float(((r[2] - v) ** 2).sum()), 6), r[0]))
        n = len(near)
        s = float(near[-1][1] == label) / n
        total[near[-1][0]] += s
        for i in range(n - 1, 0, -1):
            s += (float(near[i - 1][1] == label) - float(near[i][1] == label)) / k * min(k, i) / i
            total[near[i - 1][0]] += s
    return {i: t / len(test) for i, t in total.items()}


def test_first_valued_source_gives_the_value(spark):
    rows = spark.createDataFrame(
        [(1, [1, 5]), (2, [9, 7, 5]), (3, [8]), (4, []), (6, None), (7, [5, 5])], "id long, made_from array<long>")
    values = spark.createDataFrame([(5, 0.5), (7, -0.7), (1, 0.0)], "id long, shapley_value double")
    got = {r.id: r.shapley_value for r in attach_source_values(rows, values, "made_from", "id").collect()}
    assert got == {1: 0.0, 2: -0.7, 3: 0.0, 4: 0.0, 6: 0.0, 7: 0.5}
