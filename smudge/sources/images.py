"""Product images: colon-separated pixel strings decoded into validated integer arrays, and their quarantine.

A valid image string splits on ':' into exactly 784 tokens, each a decimal integer 0-255 with no spaces. Rows that
fail are not decoded but listed with a reason ('null', 'count' or 'token'). Overlapping loads repeat rows
exactly (rows with equal image_id are equal), so each image_id counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from smudge.session import fresh_path, table_path

IMAGE_SCHEMA = StructType(
    [StructField("image_id", LongType()), StructField("image", StringType()), StructField("category_id", IntegerType())]
)
CATEGORY_SCHEMA = StructType([StructField("category_id", IntegerType()), StructField("category_name", StringType())])

HEIGHT = 28
WIDTH = 28
PIXELS = HEIGHT * WIDTH
SEPARATOR = ":"
# A pixel token: one to three decimal digits (its value is checked against 255 separately).
PIXEL_TOKEN = r"\A[0-9]{1,3}\z"


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(IMAGE_SCHEMA).parquet(table_path(data_dir, "product_images"))


def read_image_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CATEGORY_SCHEMA).parquet(table_path(data_dir, "image_categories"))


def distinct_images(raw: DataFrame) -> DataFrame:
    """One row per image_id (rows sharing an image_id are identical copies)."""
    return raw.dropDuplicates(["image_id"])


def _tokens(image):
    return F.split(image, SEPARATOR, -1)


def classify(images: DataFrame) -> DataFrame:
    """Adds ``n_tokens`` and ``reason`` (NULL for a valid image) to distinct image rows."""
    toks = _tokens(F.col("image"))
    ok_token = F.forall(toks, lambda t: t.rlike(PIXEL_TOKEN) & (t.cast("int") <= F.lit(255)))
    n = F.size(toks)
    reason = (
        F.when(F.col("image").isNull(), F.lit("null"))
        .when(n != F.lit(PIXELS), F.lit("count"))
        .when(~ok_token, F.lit("token"))
    )
    return images.withColumn("n_tokens", F.when(F.col("image").isNotNull(), n)).withColumn("reason", reason)


def decode_images(raw: DataFrame) -> DataFrame:
    """Valid distinct images: ``image_id, pixels array<int>, category_id``."""
    c = classify(distinct_images(raw))
    return c.where(F.col("reason").isNull()).select(
        "image_id", _tokens(F.col("image")).cast("array<int>").alias("pixels"), "category_id"
    )


def image_quarantine(raw: DataFrame) -> DataFrame:
    """Distinct images that cannot be decoded: ``image_id, reason, n_tokens``."""
    c = classify(distinct_images(raw))
    return c.where(F.col("reason").isNotNull()).select("image_id", "reason", F.col("n_tokens").cast("int"))


def encode_pixels(pixels) -> F.Column:
    """Pixels joined by ':' (the inverse of decoding)."""
    return F.array_join(pixels.cast("array<string>"), SEPARATOR)


def export_csv(decoded: DataFrame, path: str | None = None) -> DataFrame:
    """Overwrite a CSV folder (header ``image_id,image,category_id``) and return the folder read back.

    A Parquet copy with a dense row id is written beside it. Without ``path`` a fresh folder below the work
    folder is used.
    """
    from smudge.operators.ids import dense_ids

    spark = decoded.sparkSession
    path = path or fresh_path(spark, "images-csv")
    out = decoded.select("image_id", encode_pixels(F.col("pixels")).alias("image"), "category_id")
    out.write.mode("overwrite").option("header", True).csv(path)
    dense_ids(out, ["image_id"]).write.mode("overwrite").parquet(path + "-with-row-id")
    return spark.read.schema(IMAGE_SCHEMA).option("header", True).csv(path)
