"""The image job: tell Sneaker from Ankle boot product images, inject and find label errors.

Prepared rows are the valid, distinct images whose category is Sneaker or Ankle boot, with label 1 for Ankle
boot. The split puts exactly ceil(0.2 n) rows in test, chosen by a seeded hash of image_id, so it is the same on
any cluster. The classifier is a logistic regression over the 784 scaled pixels.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smudge.functions.scalar import normalise_pixels, reshape_image
from smudge.operators.corruptions import swap_labels
from smudge.operators.ids import dense_ids
from smudge.operators.joins import apply_corrections, difference, join_dimension, toggle_labels
from smudge.operators.models import fit_logistic
from smudge.operators.sampling import select_exact
from smudge.operators.valuation import knn_shapley, nearest_neighbours
from smudge.session import materialise, table_path
from smudge.sources.images import (
    decode_images,
    distinct_images,
    export_csv,
    image_quarantine,
    read_image_categories,
    read_images,
)

# The two classes of the job and their category ids in the catalog of image categories.
NEGATIVE_CLASS = "Sneaker"
POSITIVE_CLASS = "Ankle boot"
NEGATIVE_ID = 7
POSITIVE_ID = 9
SPLIT_SEED = 1337
TEST_SHARE = 0.2
DEFAULT_K = 10
DEFAULT_BATCH = 50
DEFAULT_FRACTION = 0.5
CORRUPTION_SEED = 42
L2_PENALTY = 1e-4


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_images(read_images(spark, data_dir))


def prepared_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid distinct Sneaker and Ankle boot images: ``image_id, pixels, category_id, label``."""
    cats = read_image_categories(spark, data_dir).where(F.col("category_name").isin(NEGATIVE_CLASS, POSITIVE_CLASS))
    # The category list is a handful of rows; it is broadcast once its size is checked.
    joined = join_dimension(decoded(spark, data_dir), cats, "category_id", "inner")
    return joined.select(
        "image_id", "pixels", "category_id", (F.col("category_name") == F.lit(POSITIVE_CLASS)).cast("int").alias("label")
    )


def with_split(df: DataFrame, seed=SPLIT_SEED, salt: str = "split", share: float = TEST_SHARE) -> DataFrame:
    """``split`` = 'test' for exactly ceil(share n) rows chosen by the seeded hash of image_id, else 'train'."""
    sel = select_exact(df, "image_id", seed, salt, fraction=share, mode="ceil", out="_test")
    return sel.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_test")


def split_images(spark: SparkSession, data_dir: str, seed=SPLIT_SEED) -> DataFrame:
    """The prepared images with their ``split``. They are kept, as the exact selection passes over them several times."""
    return with_split(prepared_images(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK), seed)


def scaled(df: DataFrame) -> DataFrame:
    return df.withColumn("features", normalise_pixels(F.col("pixels")))


def fit_and_predict(split_df: DataFrame, label: str = "label") -> DataFrame:
    """Fit the pixel classifier on train rows, predict test rows: ``image_id, label, prediction``."""
    data = scaled(split_df).withColumn("label", F.col(label))
    model = fit_logistic(data.where(F.col("split") == "train"), reg=L2_PENALTY, max_iter=50, tol=1e-4)
    test = data.where(F.col("split") == "test")
    return test.select("image_id", "label", model.predict(F.col("features")).alias("prediction"))


def classifier_accuracy(train: DataFrame, test: DataFrame) -> float | None:
    """Share of ``test`` rows whose label the classifier fitted on ``train`` predicts; both have ``pixels`` and ``label``."""
    sides = [side.select("image_id", "pixels", "label", F.lit(name).alias("split")) for side, name in ((train, "train"), (test, "test"))]
    return fit_and_predict(sides[0].unionAll(sides[1])).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def image_valuation(split_df: DataFrame, k: int = DEFAULT_K, truncate: int | None = None) -> DataFrame:
    train = split_df.where(F.col("split") == "train")
    test = split_df.where(F.col("split") == "test")
    return knn_shapley(train, test, k=k, truncate=truncate)


def lowest_valued(values: DataFrame, k: int = DEFAULT_BATCH) -> DataFrame:
    """The k lowest values (compared after rounding to 12 decimals, ties by image_id), ranked from 1.

    A top-k report: the ordered limit keeps k rows per task before merging, and the final numbering runs over
    those k rows only.
    """
    from pyspark.sql import Window

    top = values.withColumn("_v", F.round("shapley_value", 12)).orderBy("_v", "image_id").limit(k)
    w = Window.orderBy("_v", "image_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "image_id", "shapley_value")


def report_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "mislabel_reports")).select("image_id").distinct()


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a folder of tables (product_images, image_categories, mislabel_reports).


def load_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_images(spark, data_dir)
    materialise(image_quarantine(raw), "image-quarantine")
    return materialise(decode_images(raw), "images")


def image_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return image_quarantine(read_images(spark, data_dir))


def export_images_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_csv(decoded(spark, data_dir))


def assign_row_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_ids(decoded(spark, data_dir).select("image_id"), ["image_id"])


def image_random_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_images(spark, data_dir).select("image_id", "split")


def normalise_pixels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded(spark, data_dir)
    return d.select("image_id", reshape_image(normalise_pixels(F.col("pixels"))).alias("image"))


def fit_image_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_images(spark, data_dir)
    return materialise(fit_and_predict(split), "image-predictions")


def image_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_images(spark, data_dir)
    materialise(image_quarantine(raw), "image-quarantine")
    split = split_images(spark, data_dir)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    preds = fit_and_predict(split)
    acc = preds.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return materialise(
        acc.select(
            F.lit(counts.get("train", 0)).cast("bigint").alias("n_train"),
            F.lit(counts.get("test", 0)).cast("bigint").alias("n_test"),
            "accuracy",
        ),
        "image-baseline",
    )


def image_label_corruption_job(spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION,
                               seed=CORRUPTION_SEED) -> DataFrame:
    """Swap 7 and 9 on round-half-even(n f) of the n distinct rows labelled 7 or 9; also write the flipped ids."""
    rows = distinct_images(read_images(spark, data_dir))
    out = swap_labels(rows, "image_id", "category_id", (NEGATIVE_ID, POSITIVE_ID), fraction, seed, salt="label-swap")
    table = materialise(out.select("image_id", "image", "category_id", "is_corrupted"), "images-corrupted")
    materialise(table.where("is_corrupted").select("image_id"), "corrupted-ids")
    return table


def corrupted_train_labels(spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION, seed=CORRUPTION_SEED) -> DataFrame:
    """Every distinct row with its side and with 7 and 9 swapped on an exact share of the training rows that have them."""
    rows = with_split(distinct_images(read_images(spark, data_dir)), seed, salt="split")
    out = swap_labels(rows, "image_id", "category_id", (NEGATIVE_ID, POSITIVE_ID), fraction, seed,
                      salt="train-label-swap", eligible=F.col("split") == "train")
    return materialise(out.select("image_id", "image", "split", "category_id", "is_corrupted"), "images-split")


def image_train_label_corruption_job(spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION,
                                     seed=CORRUPTION_SEED) -> DataFrame:
    """Split every distinct row 80/20, then swap 7 and 9 on round-half-even(m f) of the m training rows of 7 or 9.

    Writes the corrupted training table and the clean test table, both with their images, and the flipped ids.
    """
    table = corrupted_train_labels(spark, data_dir, fraction, seed)
    for split in ("train", "test"):
        materialise(table.where(F.col("split") == split).select("image_id", "image", "category_id"), f"images-{split}")
    materialise(table.where("is_corrupted").select("image_id"), "corrupted-train-ids")
    return table.drop("image")


def _binary_images(spark, data_dir):
    return decoded(spark, data_dir).where(F.col("category_id").isin(NEGATIVE_ID, POSITIVE_ID))


def apply_label_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    images = _binary_images(spark, data_dir).select("image_id", "category_id")
    reported = report_ids(spark, data_dir)
    patch = images.join(reported, "image_id", "left_semi").select(
        "image_id", (F.lit(NEGATIVE_ID + POSITIVE_ID) - F.col("category_id")).alias("_new")
    )
    return apply_corrections(images, patch, "image_id", "category_id").select("image_id", "category_id", "corrected")


def toggle_binary_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    images = prepared_images(spark, data_dir).select("image_id", "label")
    return toggle_labels(images, report_ids(spark, data_dir), "image_id", "label")


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported image_ids that are valid Sneaker or Ankle boot images."""
    return report_ids(spark, data_dir).join(prepared_images(spark, data_dir).select("image_id"), "image_id", "left_semi")


def sample_n_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_BATCH, seed=CORRUPTION_SEED) -> DataFrame:
    train = split_images(spark, data_dir).where(F.col("split") == "train").select("image_id")
    return select_exact(train, "image_id", seed, "inspect", k=n).where("selected").select("image_id")


def resplit_rounds_job(spark: SparkSession, data_dir: str, rounds: int = 10, seed=SPLIT_SEED) -> DataFrame:
    """Every image once per round, each round split by its own salt (one plan for all rounds)."""
    images = split_images(spark, data_dir).select("image_id")
    per_round = images.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
    sizes = per_round.groupBy("round").count().collect()
    fractions = {(r["round"],): TEST_SHARE for r in sizes}
    sel = select_exact(per_round, "image_id", seed, F.concat(F.lit("resplit|"), F.col("round").cast("string")),
                       fraction=fractions, mode="ceil", group_cols=["round"], out="_test")
    return sel.select(
        F.col("round").cast("int"), "image_id", F.when(F.col("_test"), "test").otherwise("train").alias("split")
    )


def knn_shapley_job(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    split = split_images(spark, data_dir)
    return materialise(image_valuation(split, k), "image-values")


def knn_shapley_capped_job(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, num_test_samples: int = 10) -> DataFrame:
    split = split_images(spark, data_dir)
    train = split.where(F.col("split") == "train")
    first_ids = split.where(F.col("split") == "test").select("image_id").orderBy("image_id").limit(num_test_samples)
    test = split.join(first_ids, "image_id", "left_semi")
    return materialise(knn_shapley(train, test, k=k), "image-values-capped")


def knn_shapley_truncated_job(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, depth: int = 100) -> DataFrame:
    split = split_images(spark, data_dir)
    return materialise(image_valuation(split, k, truncate=depth), "image-values-truncated")


def knn_neighbours_job(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    split = split_images(spark, data_dir)
    nn = nearest_neighbours(split.where(F.col("split") == "train"), split.where(F.col("split") == "test"), k)
    return nn.select(
        F.col("test_id").alias("test_image_id"),
        F.col("rank").cast("int"),
        F.col("train_id").alias("train_image_id"),
        F.col("sq_distance").cast("bigint").alias("sq_distance"),
        "train_label",
    )


def attach_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_images(spark, data_dir)
    values = materialise(image_valuation(split), "image-values")
    return split.select("image_id").join(values, "image_id", "left").select(
        "image_id", F.coalesce(F.col("shapley_value"), F.lit(0.0)).alias("shapley_value")
    )


def lowest_valued_images_job(spark: SparkSession, data_dir: str, k: int = DEFAULT_BATCH) -> DataFrame:
    split = split_images(spark, data_dir)
    values = materialise(image_valuation(split), "image-values")
    return lowest_valued(values, k)


def value_vs_reports_job(spark: SparkSession, data_dir: str, depths=(10, 50, 100, 500)) -> DataFrame:
    """Precision and recall of the lowest-valued training images against reported label errors, per depth."""
    split = split_images(spark, data_dir)
    values = materialise(image_valuation(split), "image-values")
    n_train = values.count()
    reported = report_ids(spark, data_dir)
    hits = values.join(reported.withColumn("_r", F.lit(1)), "image_id", "left")
    from pyspark.sql import Window

    w = Window.orderBy(F.round("shapley_value", 12), "image_id")
    # The ranked list is cut at the deepest depth first (a top-k), so the window sees at most that many rows.
    deepest = min(max(depths), n_train)
    top = hits.withColumn("_v", F.round("shapley_value", 12)).orderBy("_v", "image_id").limit(deepest)
    ranked = top.withColumn("pos", F.row_number().over(w))
    n_reported_train = hits.agg(F.sum(F.coalesce("_r", F.lit(0)))).first()[0] or 0
    rows = []
    for d in depths:
        kk = min(d, n_train)
        rows.append(
            ranked.where(F.col("pos") <= kk).agg(F.sum(F.coalesce("_r", F.lit(0))).cast("bigint").alias("n_reported"))
            .select(F.lit(d).cast("int").alias("k"), F.coalesce("n_reported", F.lit(0)).alias("n_reported"),
                    F.lit(kk).alias("_kk"))
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select(
        "k",
        "n_reported",
        F.try_divide(F.col("n_reported").cast("double"), F.col("_kk").cast("double")).alias("precision"),
        (F.col("n_reported") / F.lit(n_reported_train) if n_reported_train else F.lit(None).cast("double")).alias("recall"),
    )
