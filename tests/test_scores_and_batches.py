"""Values of the scores, pixel functions, predictions and inspection batches on rows small enough to check by hand."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from smudge.functions.scalar import normalise_pixels, reshape_image
from smudge.operators.metrics import confusion_counts, group_error_rates
from smudge.operators.models import ConvergenceWarning, LinearModel, fit_logistic
from smudge.operators.sampling import select_exact
from smudge.plans.images import lowest_valued


def test_confusion_counts_per_scenario(spark):
    rows = [("a", 1, 1), ("a", 1, 1), ("a", 1, 0), ("a", 0, 1), ("b", 0, 0), ("b", 0, 0), ("b", 0, 0), ("b", None, 1)]
    df = spark.createDataFrame(rows, "scenario string, prediction int, label int")
    got = {r.scenario: (r.tp, r.fp, r.fn, r.tn, r.n) for r in confusion_counts(df, ["scenario"]).collect()}
    assert got == {"a": (2, 1, 1, 0, 4), "b": (0, 0, 0, 3, 4)}


def test_respondents_of_unknown_race_count_with_the_others(spark):
    rows = [(True, 1, 1), (True, 1, 0), (True, 0, 1), (False, 1, 1), (None, 1, 0), (None, 1, 0), (None, 0, 0)]
    got = group_error_rates(spark.createDataFrame(rows, "white boolean, prediction int, label int"), "white").first()
    assert (got.n, got.accuracy) == (7, pytest.approx(3 / 7))
    assert (got.non_protected_fdr, got.protected_fdr) == (0.5, pytest.approx(2 / 3))
    assert (got.non_protected_fnr, got.protected_fnr) == (0.5, 0.0)


def test_a_score_of_zero_predicts_the_negative_class(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.5, 0.0])], "id int, features array<double>")
    model = LinearModel([2.0, -1.0], -1.0)
    assert {r.id: r.p for r in df.select("id", model.predict(F.col("features")).alias("p")).collect()} == {1: 1, 2: 0, 3: 0}
    with pytest.raises(PySparkException, match="differs from the 1 model weights"):
        df.select(LinearModel([1.0], 0.0).predict(F.col("features"))).collect()


def test_pixels_are_scaled_and_shaped_row_by_row(spark):
    df = spark.createDataFrame([([0, 51, 102, 153, 204, 255],)], "pixels array<int>")
    scaled = normalise_pixels(F.col("pixels"))
    assert df.select(scaled).first()[0] == pytest.approx([0, 0.2, 0.4, 0.6, 0.8, 1])
    assert df.select(reshape_image(F.col("pixels"), 2, 3)).first()[0] == [[[0], [51], [102]], [[153], [204], [255]]]
    with pytest.raises(PySparkException, match="exactly 784 values"):
        df.select(reshape_image(scaled)).collect()


def test_lowest_values_come_first_and_ties_go_to_the_lower_id(spark):
    # Images 4 and 2 differ only by rounding noise, so the lower id comes first.
    rows = [(1, 0.3), (4, -0.1 - 1e-15), (2, -0.1), (3, -0.5), (5, 0.0)]
    got = lowest_valued(spark.createDataFrame(rows, "image_id long, shapley_value double").repartition(3), 4).collect()
    assert [(r["rank"], r.image_id) for r in got] == [(1, 3), (2, 2), (3, 4), (4, 5)]


def test_random_batches_are_exact_and_repeatable(spark):
    def batch(df, salt, n):
        return {r.image_id for r in select_exact(df, "image_id", 7, salt, k=n).where("selected").collect()}

    ids = spark.range(300).withColumnRenamed("id", "image_id")
    first = batch(ids, "inspect", 50)
    assert len(first) == 50 and first == batch(ids.repartition(7), "inspect", 50) != batch(ids, "other", 50)
    assert len(batch(ids.limit(20), "inspect", 50)) == 20


def test_a_fit_that_uses_up_its_passes_is_reported(spark):
    rows = [([float(i % 7), float(i % 5)], float((i * i) % 3 == 1)) for i in range(60)]
    with pytest.warns(ConvergenceWarning, match="after 2 passes"):
        fit_logistic(spark.createDataFrame(rows, "features array<double>, label double"), max_iter=2, tol=1e-12)
