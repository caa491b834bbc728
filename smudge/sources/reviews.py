"""Product reviews: the raw crawl, its ratings, the product catalog and the category list.

The crawl may load a review several times (later loads carry edits) and overlapping loads repeat rows exactly.
The current table keeps, per ``review_id``, the row with the greatest ``loaded_at``. This is one aggregation
keyed by ``review_id``: ``max_by`` over a struct of the columns, with map-side partial aggregation, so a review
loaded many times never concentrates on one task beyond its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from smudge.operators.joins import join_dimension
from smudge.session import table_path

REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("marketplace", StringType()),
        StructField("customer_id", LongType()),
        StructField("product_id", StringType()),
        StructField("vine", StringType()),
        StructField("verified_purchase", StringType()),
        StructField("review_headline", StringType()),
        StructField("review_body", StringType()),
        StructField("review_date", DateType()),
        StructField("loaded_at", TimestampType()),
    ]
)
RATING_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("star_rating", IntegerType()),
        StructField("helpful_votes", IntegerType()),
        StructField("total_votes", IntegerType()),
    ]
)
PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_title", StringType()),
        StructField("category_id", IntegerType()),
    ]
)
CATEGORY_SCHEMA = StructType([StructField("id", IntegerType()), StructField("category", StringType())])

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(REVIEW_SCHEMA).parquet(table_path(data_dir, "product_reviews"))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RATING_SCHEMA).parquet(table_path(data_dir, "review_ratings"))


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PRODUCT_SCHEMA).parquet(table_path(data_dir, "catalog_products"))


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CATEGORY_SCHEMA).parquet(table_path(data_dir, "review_categories"))


def latest_reviews(raw: DataFrame, with_versions: bool = True) -> DataFrame:
    """One row per review_id: the most recent load, plus ``versions`` (distinct load times seen)."""
    others = [c for c in raw.columns if c != "review_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("loaded_at")).alias("_row")
    aggs = [latest]
    if with_versions:
        aggs.append(F.count_distinct("loaded_at").cast("bigint").alias("versions"))
    out = raw.groupBy("review_id").agg(*aggs).select("review_id", "_row.*", *(["versions"] if with_versions else []))
    return out


def latest_where(raw: DataFrame, condition: Column) -> DataFrame:
    """The most recent load of every review, of those reviews whose most recent load meets ``condition``.

    The last load times come from two narrow columns, and the condition reaches the scan, so only rows that meet it
    carry their text through the shuffle. Rows with equal ids and load times are copies.
    """
    last = raw.groupBy(F.col("review_id").alias("_id")).agg(F.max("loaded_at").alias("_last"))
    # An inequality, as an equality would become a second join key and cost another shuffle.
    newest = (F.col("review_id") == F.col("_id")) & (F.col("loaded_at") >= F.col("_last"))
    return raw.where(condition).join(last, newest).drop("_id", "_last").dropDuplicates(["review_id"])


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with exact repeats collapsed (rows with equal review_id are equal)."""
    return ratings.dropDuplicates(["review_id"])


def clean_ratings(ratings: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ratings of existing reviews, orphan ratings with reason 'orphan')``."""
    ids = reviews.select("review_id").distinct()
    ratings = distinct_ratings(ratings)
    kept = ratings.join(ids, "review_id", "left_semi")
    orphans = ratings.join(ids, "review_id", "left_anti").withColumn("reason", F.lit("orphan"))
    return kept, orphans


def catalog_with_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with its category name; NULL name (and ``known_category`` false) when missing or unknown."""
    cats = categories.select(F.col("id").alias("_cid"), "category")
    joined = join_dimension(products, cats, products["category_id"] == cats["_cid"], "left")
    return joined.select(
        "product_id", "product_title", "category_id", "category", F.col("category").isNotNull().alias("known_category")
    )
