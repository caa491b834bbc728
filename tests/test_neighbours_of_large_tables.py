"""Neighbour search and valuation without a row, or saved bytes, for each pair."""

import contextlib
import io

import numpy as np
import pytest

from smudge.operators.valuation import knn_shapley, nearest_neighbours
from smudge.plans.images import split_images


def _images(spark, vectors, kind, first=0):
    rows = [(first + i, v.tolist(), i % 2, 7 + 2 * (i % 2)) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"image_id long, pixels array<{kind}>, label int, category_id int")


@pytest.mark.parametrize("kind, top, decimals", [("int", 4, None), ("int", 100000, None), ("double", 3, 6)])
def test_nearest_neighbours_shuffle_no_pairs(spark, kind, top, decimals):
    rng = np.random.default_rng(5)
    train, test = (rng.integers(0, top, (n, 3)) / (7 if kind == "double" else 1) for n in (40, 9))
    train, test = (v if kind == "double" else v.astype(int) for v in (train, test))
    found = nearest_neighbours(_images(spark, train, kind), _images(spark, test, kind, 100), 5, block_rows=4, decimals=decimals)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert "hashpartitioning" not in plan.getvalue()
    squares = np.round(((test[:, None, :] - train[None, :, :]) ** 2).sum(2), decimals or 0)
    expected = {(100 + q, rank + 1, int(t)) for q, row in enumerate(squares) for rank, t in enumerate(np.argsort(row, kind="stable")[:5])}
    assert {(r.test_id, r.rank, r.train_id) for r in found.collect()} == expected


def test_truncated_values_need_no_row_for_each_neighbour(spark):
    train, test = (_images(spark, np.random.default_rng(8).integers(0, 9, (n, 3)), "int", first) for n, first in ((30, 0), (6, 100)))
    values = knn_shapley(train, test, 3, truncate=5)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        values.explain()
    assert "Window" not in plan.getvalue()
    exact = {r.image_id: r.shapley_value for r in knn_shapley(train, test, 3).collect()}
    assert all(abs(r.shapley_value - exact[r.image_id]) <= 1 / 5 for r in values.collect())


def test_images_are_decoded_once_for_the_split(spark, sf0001):
    split = split_images(spark, sf0001)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        split.explain()
    assert "InMemoryTableScan" in plan.getvalue()
