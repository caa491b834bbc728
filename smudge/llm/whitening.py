"""Whitening of embeddings: their leading principal components, scaled to unit variance.

Vectors are whole numbers here (embeddings in fixed steps), so counts and sums are exact. Tasks centre the distinct
vectors and add up the covariance; only that matrix, of one row and column per dimension, reaches the driver. There its
leading eigenvalues are isolated by slicing the spectrum: an LDL' factorisation of the shifted matrix has as many
negative pivots as there are eigenvalues below the shift. Rayleigh quotient iteration then converges within the slice,
and two more counts certify the eigenvalue's number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smudge.session import materialise, read_table

#: Components that are looked for, steps of a fixed-point entry in one unit, and what is added to keep entries positive.
COMPONENTS, STEPS, SHIFT = 16, 64, 1_000_000
#: Entries must have fewer steps than this.
MOST = 1 << 40
#: A pivot of one row is taken if it has this share of the largest entry, else one of two rows (keeps LDL' stable).
ONE_ROW_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` are less than ``shift``: the negative pivots of its LDL' form."""
    rest, negative = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        single = int(np.argmax(np.abs(np.diag(rest))))
        pair = np.unravel_index(int(np.argmax(np.abs(rest))), rest.shape)
        largest = abs(rest[pair])
        if largest == 0:
            break
        pivot = [single] if abs(rest[single, single]) >= ONE_ROW_PIVOT * largest else sorted(pair)
        block = rest[np.ix_(pivot, pivot)]
        negative += 1 if len(pivot) == 2 else int(block[0, 0] < 0)  # a pivot of two rows has one eigenvalue of each sign
        others = np.delete(np.arange(len(rest)), pivot)
        column = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - column @ np.linalg.solve(block, column.T)
    return negative


def rayleigh_iteration(matrix: np.ndarray, start: float, found: np.ndarray, small: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``start`` and its unit eigenvector, orthogonal to the rows of ``found``."""
    def unit(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    vector, value = unit(np.random.default_rng(len(found)).standard_normal(len(matrix))), start
    for step in range(60):
        try:
            vector = unit(np.linalg.solve(matrix - value * np.eye(len(matrix)), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            value += small
            continue
        quotient = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - quotient * vector) <= small:
            return quotient, vector
        value = quotient if step >= 2 else start  # first turn to the eigenvector nearest to the start
    return value, vector


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance ``matrix``, falling, and their eigenvectors as rows.

    There are ``most`` of them, or fewer where the rest is zero to working precision.
    """
    size = len(matrix)
    small = 8 * size * np.finfo(float).eps * float(np.trace(matrix)) if size else 0.0
    top = float(np.abs(matrix).sum(axis=1).max()) + small if size else 0.0
    values, vectors = np.zeros(0), np.zeros((0, size))

    def at_least(shift: float) -> int:
        return size - eigenvalues_below(matrix, shift)

    for number in range(1, min(most, at_least(small) if small else 0) + 1):
        low, high, inside = small, top, 0
        while True:
            # Halve until the slice holds one eigenvalue, or equal ones that can't be told apart.
            while inside != 1 and high - low > small:
                middle = (low + high) / 2
                count = at_least(middle)
                low, high = (middle, high) if count >= number else (low, middle)
                inside = at_least(low) - number + 1
            value, vector = rayleigh_iteration(matrix, (low + high) / 2, vectors, small / 8)
            if low - small <= value <= high + small or high - low <= small:
                break
            inside = 0  # it went to a neighbour of the slice: make the slice smaller
            middle = (low + high) / 2
            low, high = (middle, high) if at_least(middle) >= number else (low, middle)
        if not at_least(value + 2 * small) < number <= at_least(value - 2 * small):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        sign = np.sign(vector[np.argmax(np.abs(vector))])
        values, vectors = np.append(values, value), np.vstack([vectors, sign * vector])
    return values, vectors


def rows_of(vectors: pa.Array) -> np.ndarray:
    """A list array without nulls, its lists of one length, as a matrix."""
    lengths = np.diff(np.asarray(vectors.offsets))
    if len(set(lengths.tolist())) > 1:
        raise ValueError("the vectors differ in length")
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(matrix of vectors)`` over all batches, added up line by line in tasks.

    ``kind`` is the SQL type of its numbers; all parts have one shape.
    """
    number = pa.int64() if kind == "long" else pa.float64()

    def batch_of(sums: np.ndarray, lines: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(lines, pa.int32()), pa.array(list(sums), pa.list_(number))], ["line", "sums"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(rows_of(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield batch_of(total, list(range(len(total))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, own in zip(batch.column(0).to_pylist(), rows_of(batch.column(1))):
                totals[line] = totals[line] + own if line in totals else own
        if totals:
            yield batch_of(np.array(list(totals.values())), list(totals))

    schema = f"line int, sums array<{kind}>"
    lines = vectors.mapInArrow(partial, schema).repartition("line").mapInArrow(add, schema).collect()
    return np.array([row["sums"] for row in sorted(lines, key=lambda r: r["line"])])


@dataclass(frozen=True)
class Whitening:
    """What whitening learnt: ``n`` distinct vectors with their ``sums``, eigenvalues and components (as rows)."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.n * vectors - self.sums) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.values)


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct vectors in ``column`` (array<long>, none null); None if there are none.

    ``identity_error`` is how far the covariance of the whitened vectors is from the identity at most. It is measured
    on the vectors themselves. Equal vectors count once, however often they occur.
    """
    distinct = materialise(vectors.select(column).distinct(), "distinct-vectors")
    n = distinct.count()
    if not n:
        return None
    sums = summed(distinct, lambda x: x.sum(axis=0, keepdims=True), "long")[0]
    start = Whitening(n, sums, np.zeros(0), np.zeros((0, len(sums))), 0.0, 0.0)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = start.centred(x)
        return centred.T @ centred

    covariance = summed(distinct, scatter, "double") / n
    covariance = (covariance + covariance.T) / 2
    values, rows = leading_components(covariance, components)
    fitted = Whitening(n, sums, values, rows, float(np.trace(covariance)), 0.0)
    if not len(values):
        return fitted

    def second_moments(x: np.ndarray) -> np.ndarray:
        white = fitted.whitened(x)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    *squares, mean = summed(distinct, second_moments, "double") / n
    error = np.abs(np.array(squares) - np.outer(mean, mean) - np.eye(len(values))).max()
    return Whitening(n, sums, values, rows, fitted.trace, float(error))


def whiten(fitted: Whitening, column: str) -> Column:
    """A struct for each vector in ``column``: ``whitened``, its place on every component, and ``deviation``.

    ``deviation`` is the exact sum of squares of n * vector - sums, or null if that needs more than 63 bits.
    """
    kind = pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())])

    @F.arrow_udf("whitened array<double>, deviation long")
    def apply(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], kind)
        x = rows_of(vectors)
        apart = fitted.n * x - fitted.sums
        fits = np.square(apart.astype(np.float64)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        white = pa.array(list(fitted.whitened(x)), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([white, pa.array(np.square(apart).sum(axis=1), pa.int64(), mask=~fits)], fields=list(kind))

    return apply(F.col(column))


def fixed_point(vector: str, steps: int = STEPS, shift: int = SHIFT) -> Column:
    """``vector`` in whole steps, or null if it is null, empty or holds an entry that is null, infinite or no number.

    So are vectors with an entry of ``MOST`` steps or more, for which sums would need more than 63 bits.
    """
    known = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) * steps < MOST))
    numbers = F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(shift).cast("long"))
    return F.when((F.size(vector) > 0) & known, numbers)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on up to 16 components of unit variance, one row each.

    Embeddings that are null, empty or hold an entry that is null or not finite are left out. Repeated vectors count
    once in what is learnt, but each gets its rows. Without any embedding, or if all are equal, there are no rows.
    """
    rows = read_table(spark, sf_dir, "embeddings").select("vec_id", fixed_point("embedding").alias("x")).where("x is not null")
    fitted = fit_whitening(rows, "x")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.values]).cast("array<double>")
    placed = rows.select("vec_id", whiten(fitted, "x").alias("w")).select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("k", "whitened"))
    return placed.select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("k")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )
