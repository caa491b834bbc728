"""The income survey: two answer files (train and held-out test) read into one typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Columns of a survey answer file, in file order.
CENSUS_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("age", IntegerType()),
        StructField("workclass", StringType()),
        StructField("fnlwgt", LongType()),
        StructField("education", StringType()),
        StructField("education_num", IntegerType()),
        StructField("marital_status", StringType()),
        StructField("occupation", StringType()),
        StructField("relationship", StringType()),
        StructField("race", StringType()),
        StructField("sex", StringType()),
        StructField("capital_gain", IntegerType()),
        StructField("capital_loss", IntegerType()),
        StructField("hours_per_week", IntegerType()),
        StructField("native_country", StringType()),
        StructField("income_per_year", StringType()),
    ]
)

# The answer that stands for "not answered".
MISSING_ANSWER = "?"
# Label values: the positive class is written with a trailing dot in the test file.
POSITIVE_INCOME = (">50K", ">50K.")
NEGATIVE_INCOME = ("<=50K", "<=50K.")

CENSUS_COLUMNS = [
    "record_id", "split", "age", "workclass", "education", "education_num", "occupation", "marital_status",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country",
    "income_label",
]


def read_census_file(spark: SparkSession, path: str) -> DataFrame:
    """One answer file with its explicit schema."""
    return spark.read.schema(CENSUS_SCHEMA).parquet(path)


def income_label(income: Column) -> Column:
    """1 for a high income, 0 for a low one, NULL for an unknown one."""
    return F.when(income.isin(*POSITIVE_INCOME), F.lit(1)).when(income.isin(*NEGATIVE_INCOME), F.lit(0)).cast("int")


def type_census(raw: DataFrame, split: str) -> DataFrame:
    """'?' answers become NULL, the split is attached and the income label becomes 0/1 (NULL if unknown)."""
    cols = []
    for f in CENSUS_SCHEMA.fields:
        if f.name == "income_per_year":
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c == F.lit(MISSING_ANSWER), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols, F.lit(split).alias("split"), income_label(F.col("income_per_year")).alias("income_label")).select(*CENSUS_COLUMNS)


def load_census(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Both files as one typed table with a ``split`` column ('train' or 'test')."""
    train = type_census(read_census_file(spark, train_path), "train")
    test = type_census(read_census_file(spark, test_path), "test")
    return train.unionByName(test)
