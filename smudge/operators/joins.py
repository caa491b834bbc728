"""Joins: size-checked dimension joins, label patches, id-set differences and tagged outer joins.

Fact tables here have hot keys (one product may hold a tenth of all reviews), so a dimension is broadcast
whenever its measured size is under a bound; above the bound the join is a shuffle join and adaptive
execution splits skewed partitions. Nothing is broadcast on an unchecked size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, NumericType, StringType, StructType

# Largest dimension, in bytes of its values, that is broadcast to every executor.
BROADCAST_MAX_BYTES = 64 << 20


def _value_bytes(df: DataFrame, name: str) -> Column:
    """Bytes of one value: 16 for fixed-size types, more for texts, 8 per element of arrays, all of nested ones."""
    kind, c = df.schema[name].dataType, F.col(f"`{name}`")
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + 16
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return F.coalesce(F.size(c), F.lit(0)) * 8 + 16
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0)) + 16
    return F.lit(16)


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the values of ``df`` take at most ``max_bytes`` (summed by all tasks)."""
    total = df.agg(F.sum(sum((_value_bytes(df, c) for c in df.columns), F.lit(0)).cast("long"))).first()[0]
    return (total or 0) <= max_bytes


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner", max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join a dimension to a fact table, broadcasting the dimension only when its size is proven small."""
    if fits_broadcast(dim, max_bytes):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)


def apply_corrections(data: DataFrame, corrections: DataFrame, key: str, column: str, new_column: str = "_new",
                      flag: str = "corrected") -> DataFrame:
    """Left join a patch table ``(key, new_column)``: matched rows take the new value; ``flag`` tells if it changed.

    The patch must hold one row per key (deduplicate it first), so the join never multiplies rows.
    """
    patch = corrections.select(F.col(key), F.col(new_column).alias("_patch"), F.lit(True).alias("_matched"))
    joined = data.join(patch, key, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    new_value = F.when(matched, F.col("_patch")).otherwise(F.col(column))
    return (
        joined.withColumn(flag, matched & ~F.col(column).eqNullSafe(F.col("_patch")))
        .withColumn(column, new_value)
        .drop("_patch", "_matched")
    )


def toggle_labels(data: DataFrame, ids: DataFrame, key: str, label: str) -> DataFrame:
    """``label`` becomes ``1 - label`` for keys in ``ids`` (each key flips once, however often it is listed)."""
    marks = ids.select(key).distinct().withColumn("_hit", F.lit(True))
    joined = data.join(marks, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.withColumn(label, F.when(hit, 1 - F.col(label)).otherwise(F.col(label))).drop("_hit")


def difference(ids: DataFrame, remove: DataFrame, key: str) -> DataFrame:
    """Keys of ``ids`` absent from ``remove``."""
    return ids.join(remove.select(key), key, "left_anti")


def outer_indicator(left: DataFrame, right: DataFrame, key: str, out: str = "side") -> DataFrame:
    """Full join on ``key`` tagging each key 'left_only', 'both' or 'right_only'."""
    lt = left.select(key).distinct().withColumn("_l", F.lit(True))
    rt = right.select(key).distinct().withColumn("_r", F.lit(True))
    joined = lt.join(rt, key, "full")
    tag = (
        F.when(F.col("_l") & F.col("_r"), F.lit("both"))
        .when(F.col("_l"), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    return joined.select(key, tag.alias(out))
