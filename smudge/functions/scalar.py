"""Scalar and array column functions used by the encoders and pipelines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_log(x: Column) -> Column:
    """``ln(x)`` for x > 0, 0.0 for x = 0 (not ``ln(1 + x)``), NULL for negative or NULL x."""
    d = x.cast("double")
    return F.when(d == 0.0, F.lit(0.0)).when(d > 0.0, F.log(d)).otherwise(F.lit(None).cast("double"))


def fill_text(c: Column) -> Column:
    """Missing text becomes the empty string."""
    return F.coalesce(c, F.lit(""))


def concat_text(*parts: Column) -> Column:
    """Join text parts with one space, each NULL part counted as '' (so separators are always kept)."""
    return F.concat_ws(" ", *[fill_text(p) for p in parts])


def threshold_label(votes: Column) -> Column:
    """True when the count is positive; NULL counts as not positive."""
    return F.coalesce(votes > 0, F.lit(False))


def binarize(c: Column, positive) -> Column:
    """1 when the value equals the positive class, else 0 (NULL gives 0)."""
    return F.coalesce(c.eqNullSafe(F.lit(positive)).cast("int"), F.lit(0))


def normalise_pixels(pixels: Column, scale: float = 255.0) -> Column:
    """Divide every pixel by 255."""
    return F.transform(pixels, lambda p: p.cast("double") / F.lit(scale))


def reshape_image(values: Column, height: int = 28, width: int = 28) -> Column:
    """Flat row-major values to ``height x width x 1`` nested arrays; a wrong length fails the job."""
    checked = F.when(
        F.size(values) == F.lit(height * width), values
    ).otherwise(F.raise_error(F.concat(F.lit("image must hold exactly "), F.lit(str(height * width)), F.lit(" values"))))
    rows = F.sequence(F.lit(0), F.lit(height - 1))
    return F.transform(
        rows,
        lambda r: F.transform(F.slice(checked, r * width + 1, width), lambda v: F.array(v)),
    )


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared element differences of two equally long numeric arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0).cast("double"), lambda acc, v: acc + v
    )


def euclidean_distance(a: Column, b: Column) -> Column:
    return F.sqrt(squared_distance(a, b))
