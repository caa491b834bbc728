"""Reports on the raw tables that show how dirty they are before any model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smudge.session import read_table
from smudge.sources.census import CENSUS_SCHEMA, MISSING_ANSWER

# The capital gain that stands for "more than the form can hold".
GAIN_SENTINEL = "99999"


def column_profile(answers: dict[str, DataFrame], columns: list[str], sentinels: dict[str, str], missing: str) -> DataFrame:
    """For each split and column: rows, share of missing answers, distinct values and share of the sentinel.

    An answer is missing if it is NULL or ``missing``. Every value is counted once per task before it moves, so a
    value that most rows share is no burden. A split without rows has NULL shares.
    """
    spark = next(iter(answers.values())).sparkSession
    counted = None
    for split, rows in answers.items():
        text = rows.select(F.lit(split).alias("split"), *[F.col(c).cast("string").alias(c) for c in columns])
        own = text.unpivot("split", columns, "column_name", "value")
        counted = own if counted is None else counted.unionByName(own)
    counted = counted.groupBy("split", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    unknown = F.col("value").isNull() | (F.col("value") == missing)
    wanted = F.create_map(*[F.lit(x) for pair in sentinels.items() for x in pair])
    found = counted.groupBy("split", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(unknown, F.col("n")).otherwise(0)).alias("missing"),
        F.count_if(~F.coalesce(unknown, F.lit(True))).alias("distinct"),
        F.sum(F.when(F.col("value") == F.element_at(wanted, F.col("column_name")), F.col("n")).otherwise(0)).alias("sentinel"),
    )
    every = spark.createDataFrame([(s, c, c in sentinels) for s in answers for c in columns], "split string, column_name string, has_sentinel boolean")
    joined = every.join(found, ["split", "column_name"], "left")
    return joined.select(
        "split", "column_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("n_rows"),
        (F.col("missing") / F.col("rows")).alias("missing_share"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.when(F.col("has_sentinel"), F.col("sentinel") / F.col("rows")).alias("sentinel_share"),
    )


def income_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing answers, distinct values and capped capital gains in every answer of both survey files."""
    answers = {"train": read_table(spark, data_dir, "census_train"), "test": read_table(spark, data_dir, "census_test")}
    columns = [f.name for f in CENSUS_SCHEMA.fields if f.name != "record_id"]
    return column_profile(answers, columns, {"capital_gain": GAIN_SENTINEL}, MISSING_ANSWER)


def duplicate_report(crawl: DataFrame) -> DataFrame:
    """What each day's crawl (UTC) brought again: exact repeats, re-crawls, edited bodies and changed flags.

    A version is a review at one load time; it is compared with the version just before, of any day. Bodies are
    compared by their SHA-256 digest, so that no text moves.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    rows = crawl.select("review_id", "loaded_at", F.sha2("review_body", 256).alias("body"), F.col("verified_purchase").alias("flag"))
    versions = rows.groupBy("review_id", "loaded_at").agg(F.count(F.lit(1)).alias("n"), F.any_value("body").alias("body"), F.any_value("flag").alias("flag"))
    before = F.lag(F.struct("body", "flag")).over(Window.partitionBy("review_id").orderBy("loaded_at"))
    versions = versions.withColumn("before", before).withColumn("again", F.col("before").isNotNull())
    return versions.groupBy(day.alias("crawl_day")).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.col("n") - 1).alias("exact_repeats"),
        F.count_if("again").alias("recrawls"),
        F.count_if(F.col("again") & ~F.col("body").eqNullSafe(F.col("before.body"))).alias("edited_bodies"),
        F.count_if(F.col("again") & ~F.col("flag").eqNullSafe(F.col("before.flag"))).alias("changed_flags"),
    )


def review_duplicate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats and edits in the raw review crawl, by day."""
    return duplicate_report(read_table(spark, data_dir, "product_reviews"))
