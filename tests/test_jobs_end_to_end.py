"""The sweeps and baselines end to end on the odd-rows tables (NULLs, repeated rows and keys, malformed images):
they finish and their reports keep their shape and ranges."""

import math

from smudge.plans import images, income, reviews


def _in_unit_interval(v):
    return v is None or (0.0 <= v <= 1.0 and not math.isnan(v))


def test_income_sweep_report(spark, odd_dir):
    rows = income.income_corruption_sweep_job(spark, odd_dir).collect()
    assert len(rows) == 1 + 2 * len(income.SWEEP_FEATURES) * len(income.SWEEP_FRACTIONS)
    base = rows[0]
    assert (base.test_corruption, base.train_corruption, base.feature) == (False, False, None)
    both = [r for r in rows if r.train_corruption]
    assert len(both) == len(income.SWEEP_FEATURES) * len(income.SWEEP_FRACTIONS)
    assert all(r.test_corruption for r in both)
    assert {(r.feature, r.corruption_fraction) for r in both} == {
        (f, p) for f in income.SWEEP_FEATURES for p in income.SWEEP_FRACTIONS
    }
    for r in rows:
        assert _in_unit_interval(r.accuracy) and r.accuracy is not None
        assert _in_unit_interval(r.non_protected_fdr) and _in_unit_interval(r.protected_fdr)


def test_review_sweep_report(spark, odd_dir):
    rows = reviews.review_corruption_sweep_job(spark, odd_dir).collect()
    assert len(rows) == 1 + 2 * len(reviews.SWEEP_FEATURES) * len(reviews.SWEEP_FRACTIONS)
    assert sum(1 for r in rows if r.train_corruption) == len(reviews.SWEEP_FEATURES) * len(reviews.SWEEP_FRACTIONS)
    for r in rows:
        assert _in_unit_interval(r.roc_auc) and _in_unit_interval(r.roc_auc_swapped) and _in_unit_interval(r.f1)


def test_image_baseline_and_values(spark, odd_dir):
    base = images.image_baseline_job(spark, odd_dir).first()
    assert base.n_train > 0 and base.n_test == math.ceil(0.2 * (base.n_train + base.n_test))
    assert _in_unit_interval(base.accuracy)
    values = images.knn_shapley_job(spark, odd_dir).collect()
    assert len(values) == base.n_train
    assert len({r.image_id for r in values}) == len(values)
    # KNN-Shapley values of one test row sum to its K-nearest-neighbour utility, which lies in [0, 1].
    assert -1e-9 <= sum(r.shapley_value for r in values) <= 1 + 1e-9
