"""Mixing sources to target weights by repeating and thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smudge.llm.common import NO_SPACE
from smudge.session import materialise, read_table

#: Times a source may be repeated, its weights in order of name, and independent draws to choose from.
MOST_REPEATS, WEIGHTS, DRAWS = 3, (1, 2, 3), 32


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """source, source_size and target for each source of ``sizes`` (source, size).

    The sources, by name with null last, get ``weights`` in turn, as shares of all sizes. No target is above ``most``
    times its source's size: the excess goes to the others by weight, until all fit. That is a fill level, found by
    ordering the sources by size for each unit of weight: a source is full if, with all before it full, its share of
    the rest would still exceed its limit.
    """
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    rest = total - F.coalesce(F.sum(limit).over(before), F.lit(0))
    return (
        named.withColumn("weight", weight)
        .withColumn("_level", rest / F.sum("weight").over(onward))
        .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") <= limit, F.col("_level"))).over(Window.partitionBy()))
        .select("source", "source_size", F.least(F.col("_level") * F.col("weight"), limit).cast("double").alias("target"))
    )


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """key, source and size (number of words, 0 for null texts) of each row, saved so that texts are read once."""
    words = F.coalesce(F.regexp_count(text, F.lit(NO_SPACE)), F.lit(0)).cast("long")
    return materialise(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size")), "sizes")


def mix_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """source, source_size, target, rate and draw for each source of ``sizes`` (key, source, size).

    The rate is how often a source is repeated on average. A draw decides all fractional copies by one hash seed. A few
    very long documents can take a single draw far from the target, so each source uses that of ``DRAWS`` draws whose
    total comes nearest to it. The plan is saved: it is one row per source, which Spark sees to be small and broadcasts.
    """
    targets = source_targets(sizes, weights, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    )
    joined = by_source(sizes, materialise(targets, "mix-targets"), "source")
    totals = joined.groupBy("source", "source_size", "target", "rate").agg(
        *[F.sum(F.col("size") * copies(F.col("key"), F.col("rate"), F.lit(d))).alias(f"_{d}") for d in range(DRAWS)]
    )
    misses = F.array(*[F.struct(F.abs(F.col(f"_{d}") - F.col("target")), F.lit(d).alias("draw")) for d in range(DRAWS)])
    plan = totals.select("source", "source_size", "target", "rate", F.array_min(misses)["draw"].alias("draw"))
    return materialise(plan, "mix-plan")


def by_source(rows: DataFrame, plan: DataFrame, source: str) -> DataFrame:
    """``rows`` with the other columns of ``plan`` for their source, null being a source too."""
    return rows.join(plan.withColumnRenamed("source", "_source"), F.col(source).eqNullSafe(F.col("_source"))).drop("_source")


def copies(key: Column, rate: Column, draw: Column) -> Column:
    """floor(rate) copies, and one more with the probability of the fraction, by a hash of ``key`` and ``draw``."""
    chance = F.pmod(F.xxhash64(draw, key), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, key: str = "doc_id",
        text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it, 0 to ``most`` times.

    Texts without words, and null texts, weigh nothing, but are taken at their source's rate. A null source is a
    source. Rows with equal keys, null among them, are decided alike. Reruns agree.
    """
    plan = mix_plan(measured(docs, key, text, source), weights, most)
    # The row's own columns travel as one, so that none can clash with the plan's.
    own = docs.select(F.struct("*").alias("own"), F.col(key).alias("key"), F.col(source).alias("source"))
    taken = by_source(own, plan.select("source", "rate", "draw"), "source")
    number = copies(F.col("key"), F.col("rate"), F.col("draw")).cast("int")
    return taken.select("own", F.explode(F.array_repeat(F.lit(1), number))).select("own.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its size, its source's size and its source's target."""
    sizes = measured(read_table(spark, sf_dir, "documents"))
    taken = by_source(sizes, mix_plan(sizes), "source").withColumn("taken", F.col("size") * copies(F.col("key"), F.col("rate"), F.col("draw")))
    return taken.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")
