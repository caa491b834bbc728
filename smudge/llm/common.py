"""Helpers shared by the corpus operators: Arrow batches cut by bytes, words, and ranks in groups of any size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smudge.session import fresh_path

#: White space as the operators understand it: blank, tab, line feed, vertical tab, form feed, carriage return.
NO_SPACE = r"[^\x20\x09-\x0D]+"


def by_bytes(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges ``(start, stop)`` that hold about ``limit`` bytes of text each, and one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    group = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    yield from ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, each word's index into them, and where each text's words begin (one entry more)."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = np.diff(np.asarray(lists.offsets)).astype(np.int64)
    flat = lists.flatten()
    empty = np.asarray(pc.binary_length(trimmed)) == 0
    if empty.any():
        counts[empty] = 0
        flat = flat.filter(pc.not_equal(flat, ""))
    encoded = flat.dictionary_encode()
    return encoded.dictionary, np.asarray(encoded.indices), np.concatenate([[0], np.cumsum(counts)])


class Tables:
    """Intermediate tables below the shared work folder, each deleted after its last use."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.count = spark, fresh_path(spark, "tables"), 0

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` written as a table and read back."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        saved = self.spark.read.parquet(path)
        saved._own_folder = path
        return saved

    def drop(self, *saved: DataFrame) -> None:
        """Delete tables that ``save`` returned; nothing may read them any more."""
        for table in saved:
            self._delete(table._own_folder)

    def _delete(self, path: str) -> None:
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Tables]:
    """Tables that are all deleted in the end."""
    tables = Tables(spark)
    try:
        yield tables
    finally:
        tables._delete(tables.folder)


def rank_in_group(df: DataFrame, group: Sequence[str], order: str, out: str, buckets: int = 1024) -> DataFrame:
    """Add ``out``: each row's place 0, 1, 2, ... among the rows with equal ``group`` columns.

    ``order`` names a column without repeats; the group columns hold no nulls. A group of any size is spread over
    ``buckets`` hash buckets: rows are numbered inside their bucket and shifted by the counts of the buckets before
    it, so a group that holds most of the table is still ranked by many tasks.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(order), F.lit(buckets)).cast("int"))
    keys = [*group, "_salt"]
    earlier = Window.partitionBy(*group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        salted.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
    )
    placed = salted.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(order)))
    return placed.join(before, keys).withColumn(out, F.col("_before") + F.col("_place") - 1).drop("_salt", "_before", "_place")
