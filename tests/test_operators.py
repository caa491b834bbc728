"""Operators against worked examples, brute-force versions and their laws, on small rows built here."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from smudge.functions.scalar import safe_log
from smudge.functions.text import BROKEN_FROM, break_characters, ngrams_1_to, tokens
from smudge.operators.corruptions import corrupt_scenarios, swap_labels
from smudge.operators.encoders import BlockSpec, fit_blocks
from smudge.operators.ids import dense_ids
from smudge.operators.metrics import (
    accuracy_expr,
    f1_macro_expr,
    fdr_expr,
    fnr_expr,
    roc_auc_expr,
    roc_auc_swapped_expr,
)
from smudge.operators.models import fit_logistic, fit_logistic_grouped, log_loss_objective
from smudge.operators.sampling import select_exact, selection_count
from smudge.operators.valuation import knn_shapley, nearest_neighbours
from smudge.functions.text import hashed_ngram_vector
from smudge.sources.reviews import latest_where


def py_hash(seed, salt, key):
    return int(hashlib.md5(f"{seed}|{salt}|{key}".encode()).hexdigest()[:15], 16)


@pytest.mark.parametrize(
    "n,f,mode,k",
    [(7, 0.5, "feature", 3), (7, 0.5, "label", 4), (5, 0.5, "feature", 2), (5, 0.5, "label", 2),
     (100, 0.29, "feature", 28), (10, 0.0, "feature", 0), (10, 1.0, "label", 10), (11, 0.2, "ceil", 3)],
)
def test_selection_count_rules(n, f, mode, k):
    assert selection_count(n, f, mode) == k


def test_select_exact_matches_sorting_by_hash_under_any_partitioning(spark):
    keys = list(range(0, 3000, 3)) + [-5, 10**12]
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    want = sorted(keys, key=lambda k: (py_hash(7, "s", k), k))[: selection_count(len(keys), 0.37, "feature")]
    for parts in (1, 5):
        got = select_exact(df.repartition(parts), "id", 7, "s", fraction=0.37).where("selected").collect()
        assert sorted(r.id for r in got) == sorted(want)


def test_select_exact_per_group_counts(spark):
    df = spark.range(0, 500).withColumn("g", F.col("id") % 3)
    out = select_exact(df, "id", 1, "x", fraction=0.5, mode="label", group_cols=["g"])
    counts = {r.g: r.c for r in out.groupBy("g").agg(F.sum(F.col("selected").cast("int")).alias("c")).collect()}
    sizes = {r.g: r["count"] for r in df.groupBy("g").count().collect()}
    assert counts == {g: selection_count(n, 0.5, "label") for g, n in sizes.items()}


def test_metric_formulas_on_the_worked_example(spark):
    row = spark.createDataFrame([(3, 1, 2, 4)], "tp long, fp long, fn long, tn long").select(
        accuracy_expr().alias("acc"), roc_auc_expr().alias("auc"), roc_auc_swapped_expr().alias("auc_s"),
        f1_macro_expr().alias("f1"), fdr_expr().alias("fdr"), fnr_expr().alias("fnr"),
    ).first()
    assert row.acc == pytest.approx(0.7)
    assert row.auc == pytest.approx(0.7)
    assert row.auc_s == pytest.approx(0.708333, abs=1e-6)
    assert row.f1 == pytest.approx(0.696970, abs=1e-6)
    assert row.fdr == pytest.approx(0.25)
    assert row.fnr == pytest.approx(0.4)


def test_zero_denominators_give_null(spark):
    row = spark.createDataFrame([(0, 0, 0, 5)], "tp long, fp long, fn long, tn long").select(
        roc_auc_expr().alias("auc"), f1_macro_expr().alias("f1"), fdr_expr().alias("fdr")
    ).first()
    assert row.auc is None and row.f1 is None and row.fdr is None


def brute_shapley(train, test, k):
    """The recursion as stated, per test row, in plain Python."""
    values = {tid: 0.0 for tid, _, _ in train}
    for _, tx, ty in test:
        ranked = sorted(train, key=lambda r: (sum((a - b) ** 2 for a, b in zip(r[1], tx)), r[0]))
        n = len(ranked)
        m = [1.0 if r[2] == ty else 0.0 for r in ranked]
        s = [0.0] * n
        s[n - 1] = m[n - 1] / n
        for i in range(n - 2, -1, -1):
            s[i] = s[i + 1] + (m[i] - m[i + 1]) / max(k, i + 1)
        for r, v in zip(ranked, s):
            values[r[0]] += v / len(test)
    return values


def test_knn_shapley_worked_example(spark):
    train = spark.createDataFrame([(1, [0.0], 0), (2, [1.0], 0), (3, [2.0], 1), (4, [4.0], 1), (5, [7.0], 0)],
                                  "image_id long, pixels array<double>, label int")
    test = spark.createDataFrame([(11, [0.4], 0), (12, [5.0], 1)], "image_id long, pixels array<double>, label int")
    got = {r.image_id: r.shapley_value for r in knn_shapley(train, test, k=1, block_rows=2).collect()}
    want = {1: 0.225, 2: 0.225, 3: 0.141667, 4: 0.391667, 5: 0.016667}
    assert got == pytest.approx(want, abs=1e-6)


def test_knn_shapley_matches_brute_force_with_ties_and_blocks(spark):
    rnd = random.Random(3)
    # Made-up integer pixel vectors with many equal distances, to exercise the id tie rule.
    train = [(i, [rnd.randint(0, 3) for _ in range(4)], rnd.randint(0, 1)) for i in range(40)]
    test = [(100 + i, [rnd.randint(0, 3) for _ in range(4)], rnd.randint(0, 1)) for i in range(9)]
    schema = "image_id long, pixels array<int>, label int"
    tr, te = spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)
    want = brute_shapley(train, test, 3)
    got = {r.image_id: r.shapley_value for r in knn_shapley(tr, te, k=3, block_rows=7).collect()}
    assert got == pytest.approx(want, abs=1e-12)
    depth = 10
    approx = {r.image_id: r.shapley_value for r in knn_shapley(tr, te, k=3, truncate=depth, block_rows=7).collect()}
    assert all(abs(approx[i] - want[i]) <= 1.0 / depth + 1e-12 for i in want)
    nn = nearest_neighbours(tr, te, 3, block_rows=7).collect()
    for tid, tx, _ in test:
        order = sorted(train, key=lambda r: (sum((a - b) ** 2 for a, b in zip(r[1], tx)), r[0]))[:3]
        mine = sorted((r["rank"], r.train_id) for r in nn if r.test_id == tid)
        assert [t for _, t in mine] == [r[0] for r in order]


def test_tokens_and_ngrams(spark):
    row = spark.createDataFrame([("Gréat  gớớd a\tgame_1",)], "t string").select(
        tokens(F.col("t")).alias("tok"), ngrams_1_to(F.col("t")).alias("g")
    ).first()
    assert row.tok == ["gréat", "gớớd", "game_1"]
    assert row.g == ["gréat", "gớớd", "game_1", "gréat gớớd", "gớớd game_1", "gréat gớớd game_1"]


def test_hashed_vectors_laws(spark):
    df = spark.createDataFrame([(1, "Great game great"), (2, "GREAT game   great"), (3, ""), (4, None)], "id int, t string")
    rows = {r.id: r.v for r in hashed_ngram_vector(df, "t", "v").collect()}
    assert all(len(v) == 100 for v in rows.values())
    assert rows[1] == rows[2]
    assert math.isclose(sum(x * x for x in rows[1]), 1.0)
    assert sum(abs(x) for x in rows[3]) == 0 and sum(abs(x) for x in rows[4]) == 0


def test_broken_characters(spark):
    row = spark.createDataFrame([("aAeEoOuUi",), (None,)], "t string").select(break_characters(F.col("t")).alias("b")).collect()
    assert row[0].b == "áÁéÉớỚúÚi" and row[1].b is None
    assert len(BROKEN_FROM) == 8


def test_safe_log(spark):
    rows = spark.createDataFrame([(0.0,), (1.0,), (math.e,), (-1.0,), (None,)], "x double").select(
        safe_log(F.col("x")).alias("y")).collect()
    assert [r.y for r in rows][:3] == pytest.approx([0.0, 0.0, 1.0])
    assert rows[3].y is None and rows[4].y is None


def test_encoder_examples(spark):
    df = spark.createDataFrame(
        [("train", "b", 1.0), ("train", "a", 2.0), ("train", "b", 3.0), ("train", "a", None), ("train", None, None),
         ("test", "z", 5.0)], "split string, c string, x double")
    blocks = fit_blocks(df.where("split = 'train'"), [BlockSpec("c", ["mode", "onehot"]), BlockSpec("x", ["standard"])])
    assert blocks["c"].steps[0][1] == "a"
    assert blocks["c"].steps[1][1] == ["a", "b"]
    out = df.select("c", blocks["c"].expression().alias("v"), blocks["x"].expression().alias("s")).collect()
    assert [r.v for r in out] == [[0.0, 1.0], [1.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 0.0], [0.0, 0.0]]
    assert [r.s[0] for r in out[:3]] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_corruptions_follow_their_rules(spark):
    df = spark.range(0, 203).select(
        F.col("id").alias("k"), (F.col("id") % 90).cast("int").alias("age"),
        F.when(F.col("id") % 17 == 0, None).otherwise(F.concat(F.lit("w"), (F.col("id") % 5).cast("string"))).alias("wc"),
    )
    kinds = {"age": "scale", "wc": "shift"}
    out = corrupt_scenarios(df, "k", "test", [("age", 0.5), ("wc", 1.0)], kinds, 42).collect()
    scaled = [r for r in out if r.scenario == 0]
    assert sum(r.corrupted for r in scaled) == math.floor(203 * 0.5)
    factors = {r.age / (r.k % 90) for r in scaled if r.corrupted and r.k % 90}
    assert len(factors) == 1 and factors.pop() in (10, 100, 1000)
    shifted = [r for r in out if r.scenario == 1]
    before = {r.k: r.wc for r in df.collect()}
    mapping = {}
    for r in shifted:
        if before[r.k] is None:
            assert r.wc is None
        else:
            mapping.setdefault(before[r.k], set()).add(r.wc)
    assert all(len(v) == 1 for v in mapping.values())
    assert sorted(v.pop() for v in mapping.values()) == sorted(mapping)
    with pytest.raises(ValueError):
        corrupt_scenarios(df, "k", "test", [("unknown", 0.5)], kinds, 42)


def test_label_swap_count_and_inverse(spark):
    df = spark.createDataFrame([(i, 7 if i % 3 else 9) for i in range(21)] + [(100, 1), (101, None)], "id long, c int")
    out = swap_labels(df, "id", "c", (7, 9), 0.5, 5)
    flipped = [r.id for r in out.where("is_corrupted").collect()]
    assert len(flipped) == round(21 * 0.5)
    back = out.withColumn("c", F.when(F.col("is_corrupted"), 16 - F.col("c")).otherwise(F.col("c")))
    assert sorted(back.select("id", "c").collect()) == sorted(df.collect())


def test_dense_ids_are_gap_free(spark):
    df = spark.createDataFrame([(k,) for k in random.Random(1).sample(range(10**6), 500)], "image_id long")
    rows = dense_ids(df.repartition(7), ["image_id"]).collect()
    ordered = sorted(rows, key=lambda r: r.image_id)
    assert [r.row_id for r in ordered] == list(range(500))


def test_newton_fit_reaches_the_optimum(spark):
    rnd = np.random.default_rng(0)
    x = rnd.normal(size=(400, 5))
    y = (x @ np.array([1.0, -2.0, 0.5, 0.0, 0.3]) + rnd.normal(size=400) > 0).astype(float)
    df = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    newton = fit_logistic_grouped(df, reg=1e-4)[None]
    mllib = fit_logistic(df, reg=1e-4, max_iter=500, tol=1e-12)
    f_newton = log_loss_objective(x, y, np.array(newton.weights), newton.intercept, 1e-4, False)
    f_mllib = log_loss_objective(x, y, np.array(mllib.weights), mllib.intercept, 1e-4, False)
    assert f_newton <= f_mllib * (1 + 1e-6)


def test_grouped_fit_handles_groups_of_different_widths(spark):
    # Two groups whose feature vectors differ in length, as when a scenario's encoder sees other categories.
    rnd = np.random.default_rng(1)
    rows, data = [], {}
    for g, d in (("narrow", 3), ("wide", 6)):
        x = rnd.normal(size=(300, d))
        y = (x[:, 0] - x[:, 1] + rnd.normal(size=300) > 0).astype(float)
        data[g] = (x, y)
        rows += [(g, list(map(float, a)), float(b)) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "g string, features array<double>, label double")
    fitted = fit_logistic_grouped(df, reg=1e-4, group_col="g")
    for g, (x, y) in data.items():
        assert len(fitted[g].weights) == x.shape[1]
        alone = fit_logistic_grouped(df.where(F.col("g") == g), reg=1e-4)[None]
        f_group = log_loss_objective(x, y, np.array(fitted[g].weights), fitted[g].intercept, 1e-4, False)
        f_alone = log_loss_objective(x, y, np.array(alone.weights), alone.intercept, 1e-4, False)
        assert f_group == pytest.approx(f_alone, rel=1e-9)


def test_l1_fits_of_several_groups_reach_their_optimum(spark):
    # Two of the columns add up to 1 and one is constant, as one-hot blocks are; the rarer class weighs more.
    rnd = np.random.default_rng(2)
    rows, data = [], {}
    for g, d in (("few", 5), ("many", 12)):
        x = rnd.normal(size=(500, d))
        x[:, 0] = rnd.integers(0, 2, 500)
        x[:, 1], x[:, 2] = 1 - x[:, 0], 1.0
        y = (x[:, 3] - 2 * x[:, 0] + rnd.normal(size=500) > 0.5).astype(float)
        w = np.where(y == 1, 250 / y.sum(), 250 / (500 - y.sum()))
        data[g] = (x, y, w)
        rows += [(g, list(map(float, a)), float(b), float(c)) for a, b, c in zip(x, y, w)]
    df = spark.createDataFrame(rows, "g string, features array<double>, label double, w double")
    fitted = fit_logistic_grouped(df, reg=0.02, l1=True, group_col="g", weight_col="w")
    for g, (x, y, w) in data.items():
        b = np.array(fitted[g].weights)
        alone = fit_logistic(df.where(F.col("g") == g), reg=0.02, l1=True, weight_col="w", max_iter=1000, tol=1e-12)
        best = log_loss_objective(x, y, np.array(alone.weights), alone.intercept, 0.02, True, w)
        assert log_loss_objective(x, y, b, fitted[g].intercept, 0.02, True, w) <= best * (1 + 1e-9)
        # At the optimum the slope of the loss is the penalty where a weight is used, and no larger elsewhere.
        slope = x.T @ (w * (1 / (1 + np.exp(-(x @ b + fitted[g].intercept))) - y)) / w.sum()
        assert np.abs(slope[b != 0] + 0.02 * np.sign(b[b != 0])).max() < 1e-8
        assert np.abs(slope).max() < 0.02 + 1e-8 and (b == 0).any()


def test_condition_holds_for_the_last_load_only(spark):
    # "a" met the condition before its last edit, "b" only since then, and "c" was loaded twice at the same time.
    rows = [("a", "Y", 1), ("a", "N", 2), ("b", "N", 1), ("b", "Y", 3), ("c", "Y", 2), ("c", "Y", 2), (None, "Y", 1)]
    raw = spark.createDataFrame(rows, "review_id string, verified string, loaded_at int")
    got = latest_where(raw, F.col("verified") == "Y").collect()
    assert sorted((r.review_id, r.loaded_at) for r in got) == [("b", 3), ("c", 2)]
