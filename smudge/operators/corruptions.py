"""Repeatable error injection: scaling, categorical shift, missing values, broken characters, label swaps.

Every corruption has the form ``when(selected, corrupt(c)).otherwise(c)``. ``selected`` marks an exact share of
the rows of one side (train or test), chosen by the seeded hash of the row key salted by side, column and
fraction (see ``operators.sampling``). The scale factor and the permutation are drawn from the seed, side and
column only, so every fraction of one side shares them, and train and test draw their own.

Many scenarios are corrupted in one plan: the side is repeated once per scenario (a union, tagged with a
``scenario`` column), all cut-offs are found in the same passes, and each scenario's column is rewritten by one
CASE expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smudge.functions.hashing import seeded_hash_value
from smudge.functions.text import break_characters
from smudge.operators.sampling import select_exact

# The possible factors of a scaling error.
SCALE_FACTORS = (10, 100, 1000)

KINDS = ("scale", "shift", "missing", "characters")

# Distinct values above which a permutation is built as a distributed table instead of a literal map.
PERMUTATION_INLINE = 10_000


def selection_salt(side: str, column: str, fraction: float) -> str:
    return f"{side}|{column}|{float(fraction)!r}"


def scale_factor(seed, side: str, column: str) -> int:
    """One factor from 10, 100, 1000, drawn from seed, side and column (not the fraction)."""
    return SCALE_FACTORS[seeded_hash_value(seed, f"{side}|{column}|factor", "") % len(SCALE_FACTORS)]


def draw_permutation(df: DataFrame, column: str, seed, side: str) -> list | DataFrame:
    """A seeded bijection over the distinct non-NULL values of ``column`` on this side.

    Values sorted by value are paired with values sorted by their seeded hash (ties by value); a value may map
    to itself. Returns ``[(value, image), ...]``, or a table of these pairs for more than ``PERMUTATION_INLINE`` values.
    """
    distinct = df.where(F.col(column).isNotNull()).select(column).distinct()
    if distinct.count() > PERMUTATION_INLINE:
        return permutation_table(df, column, seed, side)
    values = sorted(r[0] for r in distinct.collect())
    salt = f"{side}|{column}|permutation"
    by_hash = sorted(values, key=lambda v: (seeded_hash_value(seed, salt, v), v))
    return list(zip(values, by_hash))


def permutation_table(df: DataFrame, column: str, seed, side: str) -> DataFrame:
    """The same bijection as a table ``(value, image)``, for domains too wide to inline."""
    from smudge.operators.ids import dense_ids
    from smudge.operators.sampling import hashed

    distinct = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    by_value = dense_ids(distinct, ["value"], out="_r")
    h = hashed(distinct, "value", seed, f"{side}|{column}|permutation", "_h")
    by_hash = dense_ids(h, ["_h", "value"], out="_r").select("_r", F.col("value").alias("image"))
    return by_value.join(by_hash, "_r").select("value", "image")


def _mapping_expr(c: Column, pairs: list) -> Column:
    if not pairs:
        return c
    m = F.create_map(*[x for v, img in pairs for x in (F.lit(v), F.lit(img))])
    return F.element_at(m, c)


@dataclass
class Corruption:
    """One column's corruption on one side: its kind and the drawn parameters."""

    column: str
    kind: str
    param: object = None  # factor for 'scale'; for 'shift' [(value, image)] or a table of them

    def apply(self, c: Column) -> Column:
        if self.kind == "scale":
            return c.cast("double") * F.lit(float(self.param))
        if self.kind == "shift":
            return F.when(c.isNotNull(), _mapping_expr(c, self.param)).otherwise(c)
        if self.kind == "missing":
            return F.lit(None).cast("string")
        if self.kind == "characters":
            return break_characters(c)
        raise ValueError(f"unknown corruption kind {self.kind!r}")


def draw_corruption(df: DataFrame, column: str, kind: str, seed, side: str) -> Corruption:
    """Draw the side-level parameters of a corruption (factor or permutation)."""
    if kind not in KINDS:
        raise ValueError(f"unknown corruption kind {kind!r}")
    if kind == "scale":
        return Corruption(column, kind, scale_factor(seed, side, column))
    if kind == "shift":
        return Corruption(column, kind, draw_permutation(df, column, seed, side))
    return Corruption(column, kind)


def corrupt_scenarios(
    side_df: DataFrame,
    key: str,
    side: str,
    scenarios: Sequence[tuple],
    kinds: dict,
    seed,
    corruptions: dict | None = None,
    scenario_col: str = "scenario",
) -> DataFrame:
    """Corrupt ``side_df`` once per scenario ``(column, fraction)``; one output row per (scenario, input row).

    ``kinds`` maps each column to its kind of error; an unknown column fails. The output has every input
    column (a scaled column becomes double, as its values may exceed the integer range), the
    ``scenario_col`` index and a ``corrupted`` flag (the row was selected).
    """
    for column, _ in scenarios:
        if column not in kinds:
            raise ValueError(f"no corruption is defined for column {column!r}; known: {sorted(kinds)}")
    corruptions = dict(corruptions or {})
    for column in {c for c, _ in scenarios}:
        if column not in corruptions:
            corruptions[column] = draw_corruption(side_df, column, kinds[column], seed, side)
    parts = []
    for i, (column, fraction) in enumerate(scenarios):
        parts.append(
            side_df.withColumn(scenario_col, F.lit(i)).withColumn("_salt", F.lit(selection_salt(side, column, fraction)))
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    fractions = {(i,): float(f) for i, (_, f) in enumerate(scenarios)}
    sel = select_exact(union, key, seed, F.col("_salt"), fraction=fractions, mode="feature",
                       group_cols=[scenario_col], out="corrupted")
    out = sel.drop("_salt")
    by_column: dict = {}
    for i, (column, _) in enumerate(scenarios):
        by_column.setdefault(column, []).append(i)
    for column, ids in by_column.items():
        corr = corruptions[column]
        hit = F.col(scenario_col).isin(ids) & F.col("corrupted")
        base = F.col(column).cast("double") if corr.kind == "scale" else F.col(column)
        if isinstance(corr.param, DataFrame):
            images = corr.param.select(F.col("value").alias("_value"), F.col("image").alias("_image"))
            out = out.join(images, F.col(column) == F.col("_value"), "left").drop("_value")
            new = F.col("_image")
        elif corr.kind == "missing":
            new = F.lit(None).cast(side_df.schema[column].dataType)
        else:
            new = corr.apply(F.col(column))
        out = out.withColumn(column, F.when(hit, new).otherwise(base)).drop("_image")
    return out


def corrupt_column(
    side_df: DataFrame, key: str, side: str, column: str, fraction: float, kinds: dict, seed
) -> DataFrame:
    """One scenario: the side with ``column`` corrupted in an exact share of rows, plus ``corrupted``."""
    out = corrupt_scenarios(side_df, key, side, [(column, fraction)], kinds, seed)
    return out.drop("scenario")


def swap_labels(
    df: DataFrame,
    key: str,
    label: str,
    classes: tuple,
    fraction: float,
    seed,
    salt: str = "label-swap",
    eligible: Column | None = None,
) -> DataFrame:
    """Swap two classes on exactly round-half-even(n f) of the n eligible rows; adds ``is_corrupted``.

    Rows outside the two classes (or outside ``eligible``) are kept unchanged and never selected.
    """
    a, b = classes
    elig = F.col(label).isin(a, b)
    if eligible is not None:
        elig = elig & eligible
    tagged = df.withColumn("_eligible", F.coalesce(elig, F.lit(False)))
    sel = select_exact(tagged, key, seed, salt, fraction={(True,): fraction, (False,): 0.0}, mode="label",
                       group_cols=["_eligible"], out="is_corrupted")
    swapped = F.when(F.col(label) == F.lit(a), F.lit(b)).otherwise(F.lit(a))
    return sel.withColumn(label, F.when(F.col("is_corrupted"), swapped).otherwise(F.col(label))).drop("_eligible")
