"""Plain file formats the example data sets also come in: CSV with a header, CSV whose first unnamed column is a
row index (plain or gzip), and headerless delimited text with its own separator and missing-value marker.

All readers take an explicit schema, so a scan never infers types from a sample and every file of a folder is
read the same way; compression follows the file suffix. Writers overwrite a folder (one file per task), which
keeps a write restartable after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from smudge.operators.ids import dense_ids
from smudge.sources.census import CENSUS_SCHEMA, MISSING_ANSWER, income_label, type_census

# How free text stays intact in CSV: every field is quoted, quotes are doubled, and nothing is trimmed.
EXACT_TEXT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd",
}

# Name given to the unnamed leading index column of an indexed CSV file.
INDEX_COLUMN = "row_id"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV file or folder with a header line; quoted fields may span lines and quotes are escaped by doubling."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_indexed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV file whose first, unnamed column is a row index, returned as ``row_id`` followed by ``schema``.

    Plain and gzip files (``.csv.gz``) are read alike. A gzip file cannot be split, so it is one task; write
    large inputs as many files or as Parquet.
    """
    full = StructType([StructField(INDEX_COLUMN, LongType())] + list(schema.fields))
    return read_csv(spark, path, full)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ", ",
    missing: str | None = "?",
    skip_first_line: bool = False,
) -> DataFrame:
    """Headerless text with a (possibly multi-character) separator; ``missing`` is read as NULL.

    ``skip_first_line`` drops one leading line that is not data (some survey files start with a note); it is
    dropped from every file read.
    """
    reader = spark.read.schema(schema).option("sep", sep).option("header", skip_first_line).option("mode", "PERMISSIVE")
    if missing is not None:
        reader = reader.option("nullValue", missing)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header line and no index column."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def write_parquet(df: DataFrame, path: str, key: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet; with ``key`` a dense ``row_id`` in key order is added first."""
    out = dense_ids(df, [key]) if key else df
    out.write.mode("overwrite").parquet(path)


def census_from_text(spark: SparkSession, train_path: str, test_path: str, skip_first_line_of_test: bool = True
                     ) -> DataFrame:
    """The income survey read from its original comma-and-space separated answer files.

    The text files carry no key, so ``record_id`` numbers the rows of both files ``0..n-1`` in the order of
    (split, answers); identical answer rows are interchangeable, so the table is the same on every run. The
    test file starts with a note line, which is skipped. Returns the table of ``census.load_census``.
    """
    answers = StructType([f for f in CENSUS_SCHEMA.fields if f.name != "record_id"])
    # '?' stays a value here, as in the Parquet tables; type_census turns it into NULL.
    train = read_delimited(spark, train_path, answers, missing=None).withColumn("_split", F.lit("train"))
    test = read_delimited(spark, test_path, answers, missing=None, skip_first_line=skip_first_line_of_test)
    both = train.unionByName(test.withColumn("_split", F.lit("test")))
    # Rows without an income stay, with an unknown label; only lines without any answer are dropped.
    both = both.where(F.coalesce(*[F.col(f.name).cast("string") for f in answers.fields]).isNotNull())
    order = ["_split"] + [f.name for f in answers.fields]
    keyed = dense_ids(both, order, out="record_id")
    parts = []
    for split in ("train", "test"):
        side = keyed.where(F.col("_split") == F.lit(split)).select(*[f.name for f in CENSUS_SCHEMA.fields])
        parts.append(type_census(side, split))
    return parts[0].unionByName(parts[1])


def write_indexed_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzip CSV files with an unnamed leading column of row numbers; NULL becomes an empty field."""
    numbered = df.select(F.monotonically_increasing_id().alias(INDEX_COLUMN), *df.columns).withColumnRenamed(INDEX_COLUMN, "")
    numbered.write.options(**EXACT_TEXT, quoteAll=True, compression="gzip").csv(path)


def read_indexed_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that ``write_indexed_text`` wrote, with all text unchanged, but for the row numbers.

    Missing and empty text look alike in the files; both are read as NULL. A gzip file is one task, so large tables
    should come in many files.
    """
    full = StructType([StructField(INDEX_COLUMN, LongType()), *schema.fields])
    rows = spark.read.schema(full).options(**EXACT_TEXT, multiLine=True, mode="FAILFAST").csv(path)
    return rows.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields
    ])


def read_lines(spark: SparkSession, path: str, skip_first: bool = False) -> DataFrame:
    """``file`` and ``line`` of text files; ``skip_first`` leaves out the first line of every file."""
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"),
                         F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"))
    if skip_first:
        first = lines.where(F.col("start") == 0).groupBy("file").agg(F.min("place").alias("place"))
        lines = lines.join(first, ["file", "place"], "left_anti")
    return lines.select("file", "line")


def parse_lines(lines: DataFrame, schema: StructType, sep: str = ", ", missing: str = MISSING_ANSWER) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into rows of ``schema``, and set those aside that can't be read: ``file, line, reason``.

    Fields that are ``missing`` or empty are NULL. Other text is kept exactly; quotes mean nothing special.
    """
    fields = F.split("line", "\\Q" + sep + "\\E", -1)
    texts = [F.nullif(F.nullif(F.get("fields", F.lit(i)), F.lit(missing)), F.lit("")) for i in range(len(schema))]
    values = [t if isinstance(f.dataType, StringType) else t.try_cast(f.dataType) for t, f in zip(texts, schema.fields)]
    unread = [F.when(t.isNotNull() & v.isNull(), F.lit(f"{f.name} is no number")) for t, v, f in zip(texts, values, schema.fields)]
    short = F.when(F.size("fields") != len(schema), F.concat(F.size("fields").cast("string"), F.lit(f" fields instead of {len(schema)}")))
    # A row of its own keeps the fields: a filter on the reason would otherwise split the line anew for each of its columns.
    parted = lines.select("*", F.explode(F.array(fields)).alias("fields"))
    judged = parted.withColumn("reason", F.coalesce(short, *unread))
    rows = judged.where("reason is null").select("file", *[v.alias(f.name) for v, f in zip(values, schema.fields)])
    return rows, judged.where("reason is not null").select("file", "line", "reason")


def survey_from_text(spark: SparkSession, train_path: str, test_path: str) -> tuple[DataFrame, DataFrame]:
    """The income survey from its text files, repeated lines included, and the lines that can't be read.

    The test files start with a line that is no record. A missing or unknown income drops no row.
    """
    answers = StructType([f for f in CENSUS_SCHEMA.fields if f.name != "record_id"])
    parts = []
    for split, path in (("train", train_path), ("test", test_path)):
        rows, unreadable = parse_lines(read_lines(spark, path, skip_first=split == "test"), answers)
        typed = rows.select(F.lit(split).alias("split"), *answers.names[:-1], income_label(F.col("income_per_year")).alias("income_label"))
        parts.append((typed, unreadable))
    (train, bad_train), (test, bad_test) = parts
    return train.unionByName(test), bad_train.unionByName(bad_test)
