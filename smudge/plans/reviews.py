"""The review job: predict whether a verified US video-game review gets no helpful vote, and measure how dirty
columns change its balanced accuracy and macro F1.

Preparation keeps the latest load of every review, then verified US reviews of one category written since a
start date, joined to their ratings, product and category. Reviews written up to the split date train the
model, later ones test it. The label is 1 when the review got no helpful vote.

Features, fitted on training rows only: standardised star rating; one-hot vine, verified_purchase and
category_id; the product title, headline and body joined by spaces as signed hashed word 1-3-grams in 100
buckets, L2-normalised. Model: L1 logistic regression with class-balanced row weights.

Plan shape: each review's last load time comes from two columns of the crawl; only rows that pass the marketplace,
purchase and date filters move with their text; the category filter reaches the reviews through the (small,
size-checked) product dimension before the ratings join; the ratings join is keyed like the reduction, so only the
ratings side moves. Corruptions happen after the split and before the
text is joined, so broken headlines change the hashed text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smudge.functions.scalar import concat_text, threshold_label
from smudge.functions.text import counted, hashed_ngram_vector, ngrams_1_to
from smudge.operators.corruptions import corrupt_scenarios
from smudge.operators.encoders import BlockSpec, fit_blocks
from smudge.operators.joins import join_dimension
from smudge.operators.metrics import confusion_counts, f1_macro_expr, review_scores, roc_auc_expr, roc_auc_swapped_expr
from smudge.operators.models import LinearModel, balanced_weight, fit_logistic_grouped
from smudge.plans.scenarios import label_scenarios, scenario_features, score_scenarios
from smudge.session import materialise
from smudge.sources.reviews import (
    catalog_with_categories,
    clean_ratings,
    distinct_ratings,
    latest_reviews,
    latest_where,
    read_categories,
    read_products,
    read_ratings,
    read_reviews,
)

# Job settings: the category, the first review date kept and the last training date.
CATEGORY = "Digital_Video_Games"
START_DATE = "2015-01-01"
SPLIT_DATE = "2015-07-31"
MARKETPLACE = "US"
VERIFIED = "Y"
TEXT_PARTS = ("product_title", "review_headline", "review_body")
TEXT_BUCKETS = 100
L1_PENALTY = 1e-4
# Largest relative change of the weights in the last step of a fit; the steps shrink quadratically.
FIT_TOLERANCE = 1e-7
DEFAULT_SEED = 42
KEY = "review_id"
# Kind of error injected into each review model column.
CORRUPTION_KINDS = {
    "star_rating": "scale",
    "vine": "shift",
    "verified_purchase": "shift",
    "category_id": "shift",
    "review_body": "missing",
    "product_title": "characters",
    "review_headline": "characters",
}
SWEEP_FEATURES = ("star_rating", "verified_purchase", "review_headline")
SWEEP_FRACTIONS = (0.2, 0.5, 0.9)
METRIC_COLUMNS = ["roc_auc", "roc_auc_swapped", "f1"]
BASE_COLUMNS = [
    "review_id", "split", "label", "star_rating", "vine", "verified_purchase", "category_id", *TEXT_PARTS,
]


def current_reviews(spark: SparkSession, data_dir: str, with_versions: bool = False) -> DataFrame:
    return latest_reviews(read_reviews(spark, data_dir), with_versions=with_versions)


def review_base(
    spark: SparkSession,
    data_dir: str,
    category: str = CATEGORY,
    start_date: str = START_DATE,
    split_date: str = SPLIT_DATE,
) -> DataFrame:
    """Prepared reviews with their raw text parts (before text is joined): ``BASE_COLUMNS``."""
    kept = latest_where(
        read_reviews(spark, data_dir),
        (F.col("marketplace") == F.lit(MARKETPLACE))
        & (F.col("verified_purchase") == F.lit(VERIFIED))
        & (F.col("review_date") >= F.lit(start_date).cast("date")),
    )
    cats = read_categories(spark, data_dir).where(F.col("category") == F.lit(category))
    products = read_products(spark, data_dir)
    in_category = join_dimension(products, cats, products["category_id"] == cats["id"], "inner").select(
        "product_id", "product_title", "category_id"
    )
    with_product = join_dimension(kept, in_category, "product_id")
    ratings = distinct_ratings(read_ratings(spark, data_dir))
    joined = with_product.join(ratings, KEY, "inner")
    split = F.when(F.col("review_date") <= F.lit(split_date).cast("date"), F.lit("train")).when(
        F.col("review_date") > F.lit(split_date).cast("date"), F.lit("test")
    )
    label = F.when(threshold_label(F.col("helpful_votes")), F.lit(0)).otherwise(F.lit(1))
    return joined.select(
        KEY,
        split.alias("split"),
        label.alias("label"),
        "star_rating",
        "vine",
        "verified_purchase",
        "category_id",
        *TEXT_PARTS,
    )


def with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", concat_text(*[F.col(c) for c in TEXT_PARTS]))


def with_text_vector(df: DataFrame, out: str = "text_vector") -> DataFrame:
    return hashed_ngram_vector(with_text(df), "text", out, buckets=TEXT_BUCKETS)


def block_specs() -> list:
    return [
        BlockSpec("star_rating", ["standard"]),
        BlockSpec("vine", ["onehot"]),
        BlockSpec("verified_purchase", ["onehot"]),
        BlockSpec("category_id", ["onehot"]),
        BlockSpec("text_vector", [("array", TEXT_BUCKETS)]),
    ]


def block_order() -> list:
    return ["star_rating", "vine", "verified_purchase", "category_id", "text_vector"]


def model_rows(base: DataFrame) -> DataFrame:
    """Rows the model sees: a NULL star rating is dropped; rows outside both splits are dropped."""
    return base.where(F.col("star_rating").isNotNull() & F.col("split").isNotNull())


@dataclass
class ReviewRun:
    base: DataFrame
    train: DataFrame
    test: DataFrame
    blocks: dict
    model: LinearModel
    balance: Column
    n_train: int
    n_test: int
    n_test_positive: int

    def release(self):
        self.base.unpersist()


def fit_review_models(train_feats: DataFrame, balance: Column, group_col: str | None = None) -> dict:
    """The class-balanced L1 model of every group (key None without groups), all fitted in the same passes."""
    weighted = train_feats.withColumn("_w", balance)
    return fit_logistic_grouped(weighted, reg=L1_PENALTY, l1=True, weight_col="_w", group_col=group_col, tol=FIT_TOLERANCE)


def review_features(df: DataFrame, blocks: dict) -> DataFrame:
    return df.select(KEY, "split", "label", score_vector(blocks).alias("features"))


def score_vector(blocks: dict):
    from smudge.operators.encoders import assemble

    return assemble([blocks[c] for c in block_order()])


def start_review(spark: SparkSession, data_dir: str) -> ReviewRun:
    # The clean text is hashed once here; scenarios hash only what they change.
    base = with_text_vector(model_rows(review_base(spark, data_dir))).drop("text").persist(StorageLevel.MEMORY_AND_DISK)
    train = base.where(F.col("split") == "train")
    test = base.where(F.col("split") == "test")
    blocks = fit_blocks(train, block_specs())
    feats = review_features(train, blocks).persist(StorageLevel.MEMORY_AND_DISK)
    n_train = feats.count()
    balance = balanced_weight(feats)
    model = fit_review_models(feats, balance)[None]
    feats.unpersist()
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    return ReviewRun(base, train, test, blocks, model, balance, n_train, int(counts["n"]), int(counts["pos"] or 0))


def score(df: DataFrame, blocks_by_scenario, model_by_scenario, scenario_col: str | None = None) -> DataFrame:
    return score_scenarios(df, block_order(), blocks_by_scenario, model_by_scenario, scenario_col)


def baseline_metrics(run: ReviewRun) -> DataFrame:
    preds = score(run.test, run.blocks, run.model)
    m = review_scores(preds)
    return m.select(
        F.lit(run.n_train).cast("bigint").alias("n_train"),
        F.lit(run.n_test).cast("bigint").alias("n_test"),
        F.lit(run.n_test_positive).cast("bigint").alias("n_test_positive"),
        *METRIC_COLUMNS,
    )


def check_columns(scenarios: Sequence[tuple]):
    for column, _ in scenarios:
        if column not in CORRUPTION_KINDS:
            raise ValueError(f"unknown review column {column!r}; corruptible columns: {sorted(CORRUPTION_KINDS)}")


def corrupted_side(df: DataFrame, side: str, scenarios: Sequence[tuple], seed) -> DataFrame:
    check_columns(scenarios)
    return corrupt_scenarios(df, KEY, side, scenarios, CORRUPTION_KINDS, seed)


def corrupted_inputs(df: DataFrame, side: str, scenarios: Sequence[tuple], seed) -> DataFrame:
    """The model's input columns of one side, once per scenario. Only changed texts are hashed again.

    ``df`` holds the clean ``text_vector``, which rows with unchanged text keep.
    """
    on_text = [i for i, (column, _) in enumerate(scenarios) if column in TEXT_PARTS]
    changed = F.col("corrupted") & F.col("scenario").isin(on_text)
    text = F.when(changed, concat_text(*[F.col(c) for c in TEXT_PARTS]))
    rows = corrupted_side(df, side, scenarios, seed).withColumn("_text", text)
    rows = hashed_ngram_vector(rows, "_text", "_changed_vector", buckets=TEXT_BUCKETS)
    vector = F.when(changed, F.col("_changed_vector")).otherwise(F.col("text_vector"))
    return rows.withColumn("text_vector", vector).select("scenario", "label", *block_order())


def test_only_metrics(run: ReviewRun, scenarios: Sequence[tuple], seed=DEFAULT_SEED,
                      variants: DataFrame | None = None) -> DataFrame:
    """Score the clean model on each scenario's test side; ``variants`` has these sides if they exist already."""
    variants = variants or corrupted_inputs(run.test, "test", scenarios, seed)
    blocks = {i: run.blocks for i in range(len(scenarios))}
    models = {i: run.model for i in range(len(scenarios))}
    m = review_scores(score(variants, blocks, models, "scenario"), ["scenario"])
    return label_scenarios(m, scenarios, name_col="column_name").select(
        "scenario", "column_name", "corruption_fraction", *METRIC_COLUMNS
    )


def train_and_test_metrics(run: ReviewRun, scenarios: Sequence[tuple], seed=DEFAULT_SEED,
                           variants: DataFrame | None = None) -> DataFrame:
    """Corrupt both sides per scenario, refit the affected block (text for text columns) and the model.

    ``variants`` has the scenarios' test sides if they exist already.
    """
    train_var = corrupted_inputs(run.train, "train", scenarios, seed).persist(StorageLevel.MEMORY_AND_DISK)
    block_of = {c: ("text_vector" if c in TEXT_PARTS else c) for c, _ in scenarios}
    specs = [s for s in block_specs() if s.column in set(block_of.values())]
    refit = fit_blocks(train_var, specs, group_col="scenario") if specs else {}
    blocks_by_scenario = {}
    for i, (column, _) in enumerate(scenarios):
        b = dict(run.blocks)
        b[block_of[column]] = refit[i][block_of[column]]
        blocks_by_scenario[i] = b
    vec = scenario_features(block_order(), blocks_by_scenario, "scenario")
    train_feats = train_var.select("scenario", "label", vec.alias("features"))
    # Every scenario has all training rows with their own labels, so the classes weigh what they weigh in the clean fit.
    models = {int(i): m for i, m in fit_review_models(train_feats, run.balance, "scenario").items()}
    train_var.unpersist()
    variants = variants or corrupted_inputs(run.test, "test", scenarios, seed)
    m = review_scores(score(variants, blocks_by_scenario, models, "scenario"), ["scenario"])
    return label_scenarios(m, scenarios, name_col="column_name").select(
        "scenario", "column_name", "corruption_fraction", *METRIC_COLUMNS
    )


def sweep_scenarios(features=SWEEP_FEATURES, fractions=SWEEP_FRACTIONS) -> list:
    return [(f, float(p)) for f in features for p in fractions]


def review_sweep(spark: SparkSession, data_dir: str, seed=DEFAULT_SEED, features=SWEEP_FEATURES,
                 fractions=SWEEP_FRACTIONS) -> DataFrame:
    """Baseline, then a test-only and a train-and-test row for every column and fraction (19 rows)."""
    scenarios = sweep_scenarios(features, fractions)
    check_columns(scenarios)
    run = start_review(spark, data_dir)
    variants = corrupted_inputs(run.test, "test", scenarios, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base = baseline_metrics(run).select(
            F.lit(False).alias("test_corruption"),
            F.lit(False).alias("train_corruption"),
            F.lit(None).cast("double").alias("corruption_fraction"),
            F.lit(None).cast("string").alias("feature"),
            F.lit(-1).alias("scenario"),
            *METRIC_COLUMNS,
        )
        rest = ["scenario", "corruption_fraction", F.col("column_name").alias("feature"), *METRIC_COLUMNS]
        t_only = test_only_metrics(run, scenarios, seed, variants).select(
            F.lit(True).alias("test_corruption"), F.lit(False).alias("train_corruption"), *rest
        )
        both = train_and_test_metrics(run, scenarios, seed, variants=variants).select(
            F.lit(True).alias("test_corruption"), F.lit(True).alias("train_corruption"), *rest
        )
        report = (
            base.withColumn("_o", F.lit(0))
            .unionByName(t_only.withColumn("_o", F.lit(1)))
            .unionByName(both.withColumn("_o", F.lit(2)))
        )
        out = materialise(report.coalesce(1), "review-sweep")
        return out.orderBy("_o", "scenario").drop("_o", "scenario")
    finally:
        variants.unpersist()
        run.release()


def corrupt_review_column(df: DataFrame, column: str, side: str, fraction: float, seed=DEFAULT_SEED) -> DataFrame:
    """One column of one side corrupted by its kind of error: ``review_id, column_name, value, corrupted``."""
    out = corrupted_side(df, side, [(column, fraction)], seed)
    return out.select(KEY, F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"), "corrupted")


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a folder of tables (product_reviews, review_ratings, catalog_products, review_categories).


def load_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-review table (latest load per review), written to the work folder and read back."""
    return materialise(current_reviews(spark, data_dir, with_versions=True), "current-reviews")


def load_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of existing reviews; orphan ratings are written to a quarantine folder beside them."""
    kept, orphans = clean_ratings(read_ratings(spark, data_dir), read_reviews(spark, data_dir))
    materialise(orphans, "ratings-quarantine")
    return materialise(kept, "ratings")


def load_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_with_categories(read_products(spark, data_dir), read_categories(spark, data_dir))


def review_text_concat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = current_reviews(spark, data_dir)
    products = read_products(spark, data_dir).select("product_id", "product_title")
    joined = join_dimension(reviews, products, "product_id", how="left")
    return with_text(joined).select(KEY, "text")


def helpful_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = distinct_ratings(read_ratings(spark, data_dir))
    helpful = threshold_label(F.col("helpful_votes"))
    return ratings.select(KEY, helpful.alias("helpful"), F.when(helpful, 0).otherwise(1).alias("label"))


def review_prepared_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = with_text(review_base(spark, data_dir))
    return materialise(
        base.select(KEY, "split", "label", "star_rating", "vine", "verified_purchase", "category_id", "text"),
        "review-prepared",
    )


def review_ngram_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review and distinct word 1-3-gram, its count (each text is counted on its own)."""
    base = with_text(review_base(spark, data_dir))
    return counted(base.select(KEY, ngrams_1_to(F.col("text"), 3).alias("ngrams")), "ngrams", "ngram")


def hash_ngrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_text_vector(review_base(spark, data_dir), "vector").select(KEY, "vector")


def review_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = with_text_vector(model_rows(review_base(spark, data_dir))).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = fit_blocks(base.where(F.col("split") == "train"), block_specs())
    features = materialise(review_features(base, blocks), "review-features")
    base.unpersist()
    return features


def fit_review_logistic_balanced_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = start_review(spark, data_dir)
    try:
        return run.model.table(spark)
    finally:
        run.release()


def review_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = start_review(spark, data_dir)
    try:
        return materialise(baseline_metrics(run), "review-baseline")
    finally:
        run.release()


def _scenario_predictions(spark, data_dir):
    """Predictions of the clean model on the clean test side and on each sweep scenario, named as text."""
    run = start_review(spark, data_dir)
    scenarios = sweep_scenarios()
    variants = corrupted_inputs(run.test, "test", scenarios, DEFAULT_SEED)
    both = run.test.withColumn("scenario", F.lit(-1)).select(variants.columns).unionByName(variants)
    blocks = {i: run.blocks for i in range(-1, len(scenarios))}
    models = {i: run.model for i in range(-1, len(scenarios))}
    preds = score(both, blocks, models, "scenario")
    name = F.when(F.col("scenario") == -1, F.lit("clean"))
    for i, (f, p) in enumerate(scenarios):
        name = name.when(F.col("scenario") == i, F.lit(f"test|{f}|{p}"))
    return run, preds.withColumn("scenario", name)


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run, preds = _scenario_predictions(spark, data_dir)
    try:
        c = confusion_counts(preds, ["scenario"])
        return materialise(c.select("scenario", roc_auc_expr().alias("roc_auc"),
                                    roc_auc_swapped_expr().alias("roc_auc_swapped")), "review-roc-auc")
    finally:
        run.release()


def f1_macro_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run, preds = _scenario_predictions(spark, data_dir)
    try:
        c = confusion_counts(preds, ["scenario"])
        return materialise(c.select("scenario", f1_macro_expr().alias("f1")), "review-f1")
    finally:
        run.release()


def corrupt_characters_job(spark: SparkSession, data_dir: str, side: str = "test", fraction: float = 0.5,
                           seed=DEFAULT_SEED) -> DataFrame:
    side_rows = review_base(spark, data_dir).where(F.col("split") == side)
    out = corrupted_side(side_rows, side, [("review_headline", fraction)], seed)
    return out.select(KEY, "review_headline", "corrupted")


def corrupt_review_column_job(spark: SparkSession, data_dir: str, column: str = "review_headline", side: str = "test",
                              fraction: float = 0.5, seed=DEFAULT_SEED) -> DataFrame:
    check_columns([(column, fraction)])
    side_rows = review_base(spark, data_dir).where(F.col("split") == side)
    return corrupt_review_column(side_rows, column, side, fraction, seed)


def review_scenario_test_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = start_review(spark, data_dir)
    try:
        return materialise(test_only_metrics(run, sweep_scenarios()).drop("scenario"), "review-test-only")
    finally:
        run.release()


def review_scenario_train_and_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = start_review(spark, data_dir)
    try:
        return materialise(train_and_test_metrics(run, sweep_scenarios()).drop("scenario"), "review-train-and-test")
    finally:
        run.release()


def review_corruption_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_sweep(spark, data_dir)
