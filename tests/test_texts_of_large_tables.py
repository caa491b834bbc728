"""Texts are counted and split where they lie, once each."""

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from smudge.functions.text import counted
from smudge.sources.files import parse_lines


def test_entries_are_counted_without_a_shuffle(spark):
    rows = [(1, ["b", "a", "b"]), (2, []), (3, None), (1, ["a"]), (4, [None, "c", None])]
    found = counted(spark.createDataFrame(rows, "id int, words array<string>"), "words", "word")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a", 1), (1, "a", 1), (1, "b", 2), (4, "c", 1), (4, None, 2)]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_line_is_split_once(spark):
    schema = StructType([StructField(name, kind) for name, kind in (("age", IntegerType()), ("job", StringType()), ("hours", IntegerType()))])
    lines = spark.createDataFrame([("f", "30, ?, 40"), ("f", "x, y, 1"), ("f", "1, 2")], "file string, line string")
    rows, unread = parse_lines(lines, schema)
    assert [tuple(r) for r in rows.collect()] == [("f", 30, None, 40)]
    assert sorted(r["reason"] for r in unread.collect()) == ["2 fields instead of 3", "age is no number"]
    for part in (rows, unread):
        assert part._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
