"""File formats: survey text files, indexed (gzip) CSV, CSV and Parquet round trips, on small files built here."""

import gzip
import os

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from smudge.sources.census import CENSUS_COLUMNS
from smudge.sources.files import (
    census_from_text,
    read_csv,
    read_indexed_csv,
    read_indexed_text,
    survey_from_text,
    write_csv,
    write_indexed_text,
    write_parquet,
)

# Made-up survey answers in the original text layout (comma and space between fields).
TRAIN_LINES = [
    "39, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, White, Male, 2174, 0, 40, United-States, <=50K",
    "50, ?, 83311, Bachelors, 13, Married-civ-spouse, ?, Husband, White, Male, 0, 0, 13, ?, >50K",
    "50, ?, 83311, Bachelors, 13, Married-civ-spouse, ?, Husband, White, Male, 0, 0, 13, ?, >50K",
    "38, Private, 215646, HS-grad, 9, Divorced, Handlers-cleaners, Not-in-family, Black, Female, 99999, 0, 40, Cuba, >50K",
]
TEST_LINES = [
    "|a note line that is not data",
    "25, Private, 226802, 11th, 7, Never-married, Machine-op-inspct, Own-child, Black, Male, 0, 0, 40, United-States, <=50K.",
    "44, Private, 160323, Some-college, 10, Married-civ-spouse, Machine-op-inspct, Husband, Black, Male, 7688, 0, 40, ?, >50K.",
]


def _write(path, lines, compress=False):
    text = "\n".join(lines) + "\n"
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def test_census_from_text(spark, tmp_path):
    train, test = str(tmp_path / "adult.data"), str(tmp_path / "adult.test")
    _write(train, TRAIN_LINES)
    _write(test, TEST_LINES)
    df = census_from_text(spark, train, test)
    assert df.columns == CENSUS_COLUMNS
    rows = df.collect()
    assert len(rows) == 6
    assert sorted(r.record_id for r in rows) == list(range(6))
    assert sorted((r.split, r.income_label) for r in rows) == [
        ("test", 0), ("test", 1), ("train", 0), ("train", 1), ("train", 1), ("train", 1)
    ]
    repeated = [r for r in rows if r.age == 50]
    assert len(repeated) == 2 and all(r.workclass is None and r.occupation is None for r in repeated)
    assert all(r.native_country is None for r in repeated)
    assert [r.capital_gain for r in rows if r.race == "Black" and r.split == "train"] == [99999]
    # The same files give the same ids.
    again = {(r.record_id, r.age, r.split) for r in census_from_text(spark, train, test).collect()}
    assert again == {(r.record_id, r.age, r.split) for r in rows}


def test_survey_rows_without_an_income_are_kept(spark, tmp_path):
    train, test = str(tmp_path / "a"), str(tmp_path / "b")
    _write(train, [TRAIN_LINES[0], TRAIN_LINES[0].rpartition(", ")[0]])  # the second line deliberately lacks its income
    _write(test, TEST_LINES)
    assert sorted(str(r.income_label) for r in census_from_text(spark, train, test).where("split = 'train'").collect()) == ["0", "None"]


def test_indexed_gzip_csv_with_quoted_text(spark, tmp_path):
    path = str(tmp_path / "reviews.csv.gz")
    # Made-up review rows; the first header field is empty because it names the index.
    _write(
        path,
        [
            ",review_id,review_body,star_rating",
            '0,R1,"plain text",5',
            '1,R2,"a body with ""quotes"", a comma\nand a second line",3',
            "2,R3,,",
        ],
        compress=True,
    )
    schema = StructType(
        [StructField("review_id", StringType()), StructField("review_body", StringType()),
         StructField("star_rating", IntegerType())]
    )
    rows = read_indexed_csv(spark, path, schema).orderBy("row_id").collect()
    assert [r.row_id for r in rows] == [0, 1, 2]
    assert rows[1].review_body == 'a body with "quotes", a comma\nand a second line'
    assert rows[2].review_body is None and rows[2].star_rating is None


def test_csv_and_parquet_round_trips(spark, tmp_path):
    schema = StructType(
        [StructField("image_id", IntegerType()), StructField("image", StringType()), StructField("note", StringType())]
    )
    data = [(3, "1:2:3", 'with "quotes", commas'), (1, "0:0:0", "two\nlines"), (2, "255:0:7", "plain")]
    df = spark.createDataFrame(data, schema)
    out = str(tmp_path / "csv")
    write_csv(df, out)
    back = read_csv(spark, out, schema)
    assert sorted(back.collect()) == sorted(df.collect())
    pq = str(tmp_path / "pq")
    write_parquet(df, pq, key="image_id")
    got = spark.read.parquet(pq).orderBy("row_id").select("row_id", "image_id").collect()
    assert [(r.row_id, r.image_id) for r in got] == [(0, 1), (1, 2), (2, 3)]
    assert spark.read.parquet(pq).where(F.col("image_id") == 3).first().note == 'with "quotes", commas'


def test_text_survives_gzip_csv(spark, tmp_path):
    texts = ['say "hi"', '"', '""', "back\\slash\\", '\\"', "a,b", "two\nlines\r\nand\rmore", "\t tab ", "  ", "NA", "null", "é漢🙂", "", None, "#x", "x" * 70_000]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, body string")
    path = str(tmp_path / "text")
    write_indexed_text(df, path)
    assert all(f.endswith(".csv.gz") for f in os.listdir(path) if f.startswith("part"))
    got = dict(map(tuple, read_indexed_text(spark, path, df.schema).collect()))
    assert got == {i: t or None for i, t in enumerate(texts)}


def test_unreadable_survey_lines_are_set_aside(spark, tmp_path):
    # Deliberately damaged answers: a field too few, a word for a number, a blank line, and quotes that mean nothing.
    short, word = TRAIN_LINES[0].rpartition(", ")[0], TRAIN_LINES[0].replace("39", "old")
    quoted = TRAIN_LINES[0].replace("State-gov", '"State"').replace("<=50K", "")
    _write(tmp_path / "train", [*TRAIN_LINES, short, word, "", quoted])
    _write(tmp_path / "test", TEST_LINES)
    rows, unreadable = survey_from_text(spark, str(tmp_path / "train"), str(tmp_path / "test"))
    assert rows.count() == 7 and rows.where("split = 'test'").count() == 2
    assert [r.income_label for r in rows.where(F.col("workclass") == '"State"').collect()] == [None]
    got = {(r.line, r.reason) for r in unreadable.collect()}
    assert got == {(short, "14 fields instead of 15"), (word, "age is no number"), ("", "1 fields instead of 15")}
    assert all(r.file.endswith("/train") for r in unreadable.collect())
