"""Limits that choose a route must not change results, and saved state must survive a stop."""

import datetime as dt
import os
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from smudge.operators.corruptions import PERMUTATION_INLINE, corrupt_scenarios
from smudge.operators.joins import fits_broadcast, join_dimension
from smudge.operators.models import ConvergenceWarning, fit_logistic_grouped
from smudge.operators.sampling import INLINE_GROUPS, select_exact
from smudge.operators.valuation import knn_shapley
from smudge.sources.images import PIXELS, classify
from smudge.sources.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA
from smudge.streaming.current_reviews import CurrentReviewTable


def test_category_shift_is_a_bijection_beyond_the_inline_limit(spark):
    n = PERMUTATION_INLINE + 1
    side = spark.range(n).select(F.col("id").alias("k"), F.concat(F.lit("v"), F.col("id")).alias("c"))
    rows = corrupt_scenarios(side, "k", "test", [("c", 1.0)], {"c": "shift"}, 3).collect()
    assert len(rows) == n and {r.c for r in rows} == {f"v{i}" for i in range(n)}
    assert sum(r.c != f"v{r.k}" for r in rows) > n // 2


def test_null_groups_get_their_rows_on_both_selection_routes(spark):
    for groups in (3, INLINE_GROUPS + 6):
        df = spark.range(groups * 10).select("id", F.when(F.col("id") % groups > 0, F.col("id") % groups).alias("g"))
        got = select_exact(df, "id", 1, "s", fraction=0.5, group_cols=["g"]).where("selected").groupBy("g").count().collect()
        assert len(got) == groups and {r["count"] for r in got} == {5}


@pytest.mark.parametrize("labels", [[1], [0, 1], [1, 0, 1], [1, 1, 0, 0, 1]])
@pytest.mark.parametrize("k", [3])
def test_shapley_values_with_fewer_rows_than_k(spark, labels, k):
    n = len(labels)
    train = spark.createDataFrame([(i, [i + 1], y) for i, y in enumerate(labels)], "image_id long, pixels array<int>, label int")
    test = spark.createDataFrame([(99, [0], 1)], "image_id long, pixels array<int>, label int")
    s = [0.0] * n
    s[-1] = labels[-1] / n
    for i in range(n - 2, -1, -1):
        s[i] = s[i + 1] + (labels[i] - labels[i + 1]) / max(k, i + 1)
    got = {r.image_id: r.shapley_value for r in knn_shapley(train, test, k).collect()}
    assert np.allclose([got[i] for i in range(n)], s)


def test_pixel_tokens_with_a_line_end_are_refused(spark):
    # Deliberately malformed image text.
    image = ":".join(["1"] * (PIXELS - 1) + ["1\n"])
    assert classify(spark.createDataFrame([(1, image)], "image_id long, image string")).first().reason == "token"


def test_broadcast_limit_counts_bytes(spark):
    wide = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("t"))
    assert fits_broadcast(wide, 20_000) and not fits_broadcast(wide, 9_000)
    assert join_dimension(spark.range(5), wide, "id", max_bytes=10).count() == join_dimension(spark.range(5), wide, "id").count() == 5


def test_unfinished_fits_are_reported(spark):
    df = spark.createDataFrame([([float(i)], int(i > 3)) for i in range(8)], "features array<double>, label int")
    with pytest.warns(ConvergenceWarning):
        fit_logistic_grouped(df, max_iter=2)
    with warnings.catch_warnings():
        warnings.simplefilter("error", ConvergenceWarning)
        fit_logistic_grouped(df, reg=0.1)


def _reviews(spark, day, body):
    # Made-up reviews.
    row = {f.name: None for f in REVIEW_SCHEMA.fields} | {"review_id": "R1", "loaded_at": dt.datetime(2020, 1, day), "review_body": body}
    return spark.createDataFrame([tuple(row[f.name] for f in REVIEW_SCHEMA.fields)], REVIEW_SCHEMA).select(*REVIEW_COLUMNS)


def test_half_written_snapshots_and_changes_are_ignored(spark, tmp_path):
    table = CurrentReviewTable(str(tmp_path / "table"))
    assert table.read(spark).count() == 0
    table.upsert_batch(_reviews(spark, 1, "first"), 0)
    table.compact(spark)
    table.upsert_batch(_reviews(spark, 2, "second"), 1)
    assert [r.review_body for r in table.read(spark).collect()] == ["second"]
    os.makedirs(f"{table.snapshots_path}/upto=1")  # as a stop in the middle of a compaction leaves it
    assert [r.review_body for r in table.read(spark).collect()] == ["second"]
    table.compact(spark)
    assert [r.review_body for r in table.read(spark).collect()] == ["second"]


def test_a_damaged_table_is_an_error_not_an_empty_table(spark, tmp_path):
    table = CurrentReviewTable(str(tmp_path / "table"))
    table.upsert_batch(_reviews(spark, 1, "first"), 0)
    folder = f"{table.changes_path}/batch=0"
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(f"{folder}/{name}", "wb") as f:  # deliberately damaged
                f.write(b"not a table")
            open(f"{folder}/.{name}.crc", "w").close()
    with pytest.raises(Exception, match="(?i)parquet|corrupt|checksum|footer"):
        table.read(spark).collect()
