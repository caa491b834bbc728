"""Nearest-neighbour search and KNN-Shapley data valuation over fixed-length pixel vectors.

Distances. Vectors are packed and saved once. Each task reads all training vectors, pack after pack, for a few test rows at a
time, as many as have room for their distances. Inner products are exact for integer pixels. What leaves a task is the nearest
rows of each test row, or one sum per training row: nothing that grows with the number of pairs reaches a disk.

That order doesn't depend on labels, so rounds of label cleaning on small tables save it once and only look up each round's
labels and split (``order_terms``); on larger ones each round computes it again (``neighbour_terms``).

With more than ``MOST_ORDERED_ROWS`` training rows, blocks of both sides meet in a shuffle instead (``pair_distances``).

KNN-Shapley (Jia et al., VLDB 2019, Theorem 1). For one test row rank the N training rows by distance (ties:
lower id is nearer) and let ``m_i`` be 1 when the row at rank i has the test row's label. The recursion
``s_N = m_N / N, s_i = s_(i+1) + (m_i - m_(i+1)) / max(K, i)`` has the closed form

    s_i = m_i / max(K, i) - sum over r > max(i, K) of m_r / (r (r - 1))

With fewer rows than K, s_N is not m_N / K, which adds m_N (1 / N - 1 / K) to every term.

So one ordered window per test row (running and total sums of ``m_r / (r (r - 1))``) gives every s_i. The value
of a training row is the mean of its s over the test rows. The truncated variant keeps ranks up to T only
(terms beyond T are dropped), which moves each value by at most 1/T and bounds every window by T rows per
training block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from smudge.session import materialise

# Rows per block of the pairwise distance computation.
BLOCK_ROWS = 512
# Bytes of distances that a task holds at a time, and of the vectors that travel in one row.
DISTANCE_BYTES, PACK_BYTES = 256 << 20, 16 << 10
# Largest neighbour order that is saved between rounds.
SAVED_ORDER_BYTES = 1 << 30
# Training rows whose labels are sent to every executor (64 MB); more are ranked pair by pair.
MOST_ORDERED_ROWS = 1 << 24
# Stands for the label of a row that isn't in the training set.
NOT_TRAINED = -(1 << 31)

PAIR_SCHEMA = StructType(
    [
        StructField("test_id", LongType()),
        StructField("test_label", IntegerType()),
        StructField("train_id", LongType()),
        StructField("train_label", IntegerType()),
        StructField("sq_distance", DoubleType()),
    ]
)


def _block(key: str, n_blocks: int, salt: int):
    return F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(n_blocks)).cast("int")


def _block_distances(top: int | None, decimals: int | None = None):
    def run(train: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
        if train.empty or test.empty:
            return pd.DataFrame(
                {f.name: pd.Series(dtype="float64" if f.name == "sq_distance" else "int64") for f in PAIR_SCHEMA.fields}
            )
        train = train.sort_values("train_id", kind="stable")
        a = np.stack(train["v"].to_numpy()).astype(np.float64)
        b = np.stack(test["v"].to_numpy()).astype(np.float64)
        if a.shape[1] != b.shape[1]:
            raise ValueError("training and test vectors differ in length")
        d2 = (b * b).sum(1)[:, None] + (a * a).sum(1)[None, :] - 2.0 * (b @ a.T)
        d2 = np.maximum(d2, 0.0) if decimals is None else np.round(np.maximum(d2, 0.0), decimals)
        train_ids = train["train_id"].to_numpy(np.int64)
        train_labels = train["train_label"].to_numpy(np.int64)
        m, n = d2.shape
        if top is not None and top < n:
            # Rows are in id order, so a stable sort on distance orders by (distance, id).
            order = np.argsort(d2, axis=1, kind="stable")[:, :top]
            cols = order
            width = top
        else:
            cols = np.tile(np.arange(n), (m, 1))
            width = n
        rows = np.repeat(np.arange(m), width)
        flat = cols.reshape(-1)
        return pd.DataFrame(
            {
                "test_id": test["test_id"].to_numpy(np.int64)[rows],
                "test_label": test["test_label"].to_numpy(np.int64)[rows],
                "train_id": train_ids[flat],
                "train_label": train_labels[flat],
                "sq_distance": d2[rows, flat],
            }
        )

    return run


def pair_distances(
    train: DataFrame,
    test: DataFrame,
    key: str = "image_id",
    vector: str = "pixels",
    label: str = "label",
    top: int | None = None,
    block_rows: int = BLOCK_ROWS,
    n_train: int | None = None,
    n_test: int | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Squared distances between test and training rows: every pair, or the ``top`` nearest per test row and
    training block. Columns: ``test_id, test_label, train_id, train_label, sq_distance``.

    The row counts size the blocks; callers that know them pass them to save two counting jobs."""
    n_train = train.count() if n_train is None else n_train
    n_test = test.count() if n_test is None else n_test
    bt = max(1, math.ceil(n_train / block_rows))
    bs = max(1, math.ceil(n_test / block_rows))
    tr = train.select(
        F.col(key).cast("long").alias("train_id"), F.col(vector).alias("v"), F.col(label).cast("int").alias("train_label")
    ).withColumns({"tb": _block("train_id", bt, 17), "sb": F.explode(F.sequence(F.lit(0), F.lit(bs - 1)))})
    te = test.select(
        F.col(key).cast("long").alias("test_id"), F.col(vector).alias("v"), F.col(label).cast("int").alias("test_label")
    ).withColumns({"sb": _block("test_id", bs, 29), "tb": F.explode(F.sequence(F.lit(0), F.lit(bt - 1)))})
    return (
        tr.groupBy("tb", "sb")
        .cogroup(te.groupBy("tb", "sb"))
        .applyInPandas(_block_distances(top, decimals), PAIR_SCHEMA)
    )


def nearest_neighbours(train: DataFrame, test: DataFrame, k: int, key: str = "image_id", vector: str = "pixels", label: str = "label",
                       block_rows: int = BLOCK_ROWS, n_train: int | None = None, n_test: int | None = None, decimals: int | None = None) -> DataFrame:
    """The min(k, N) nearest training rows of each test row, ranked 1..k (ties: lower id first)."""
    n_train, n_test = train.count() if n_train is None else n_train, test.count() if n_test is None else n_test
    if n_train > MOST_ORDERED_ROWS:
        cand = pair_distances(train, test, key, vector, label, k, block_rows, n_train, n_test, decimals)
        w = Window.partitionBy("test_id").orderBy("sq_distance", "train_id")
        return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)

    def nearest(batches):
        for group, i, order in _ranked(batches, n_train, decimals, k):
            n, order = len(order), pa.array(order)
            columns = [pa.array([group.ids[i]] * n, pa.int64()), pa.array([group.labels[i]] * n, pa.int32()), group.row_ids.take(order),
                       pa.array(group.row_labels, pa.int32()).take(order), pa.array(group.distances(i, order)), pa.array(np.arange(1, n + 1, dtype=np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*PAIR_SCHEMA.names, "rank"])

    packs = materialise(vector_packs(train, key, vector, label), "packed-vectors")
    met = _meetings(packs, vector_packs(test, key, vector, label), n_train, n_test, block_rows)
    return met.mapInArrow(nearest, StructType([*PAIR_SCHEMA.fields, StructField("rank", IntegerType())]))


PACK_NAMES = ["numbers", "ids", "labels", "kind", "vectors"]
PACK_SCHEMA = "numbers array<long>, ids array<long>, labels array<int>, kind string, vectors binary"


def vector_packs(rows: DataFrame, key: str = "image_id", vector: str = "pixels", label: str = "label", position: str | None = None) -> DataFrame:
    """``rows`` packed together, about ``PACK_BYTES`` of vectors at a time; small integers take one byte each.

    Each row keeps its id, its label and a number of its own: its ``position``, or any.
    """
    def pack(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column(3)
            lengths = np.diff(np.asarray(lists.offsets))
            if (lengths != lengths[0]).any() or lists.null_count:
                raise ValueError("vectors differ in length")
            v = np.asarray(lists.flatten()).reshape(len(lengths), -1)
            if v.dtype.kind in "iu":
                v = v.astype(np.uint8 if v.size and v.min() >= 0 and v.max() <= 255 else np.int64)
            yield _pack(v, batch.columns[:3], max(1, PACK_BYTES // max(1, v[0].nbytes)))

    number = F.col(position).cast("long") if position else F.monotonically_increasing_id()
    columns = number, F.col(key).cast("long"), F.col(label).cast("int"), F.col(vector)
    return rows.select(*(column.alias(f"_{i}") for i, column in enumerate(columns))).mapInArrow(pack, PACK_SCHEMA)


def _pack(v: np.ndarray, columns: list, most: int) -> pa.RecordBatch:
    """Packs of up to ``most`` vectors with their numbers, ids and labels."""
    cuts = np.append(np.arange(0, len(v), most), len(v)).astype(np.int32)
    parts = [pa.ListArray.from_arrays(cuts, column) for column in columns]
    data = pa.array([v[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
    return pa.RecordBatch.from_arrays([*parts, pa.array([v.dtype.str] * len(data)), data], PACK_NAMES)


def _unpacked(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The vectors of each pack (the last five columns of ``batch``)."""
    sizes = np.diff(np.asarray(batch.column(-4).offsets)).tolist()
    return [np.frombuffer(data, dtype=kind).reshape(n, -1) for kind, data, n in zip(batch.column(-2).to_pylist(), batch.column(-1).to_pylist(), sizes)]


def _regrouped(packs: DataFrame, most: int, labels: Broadcast | None = None) -> DataFrame:
    """The same rows in packs of up to ``most``; with ``labels`` (by number) only those that have one there, with that label."""
    def regroup(batches):
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(c).flatten() for c in range(3)]
            for v, a in zip(vectors := _unpacked(batch), np.cumsum([0, *map(len, vectors)]).tolist()):
                row = [column.slice(a, len(v)) for column in columns]
                if labels:
                    found = labels.value[np.asarray(row[0])]
                    kept = found != NOT_TRAINED
                    v, row = v[kept], [column.filter(pa.array(kept)) for column in (*row[:2], pa.array(found))]
                if held and held[0][0].dtype != v.dtype or size >= most:
                    yield packed(held)
                    held, size = [], 0
                if len(v):
                    held.append((v, row))
                    size += len(v)
        if held:
            yield packed(held)

    def packed(held):
        return _pack(np.concatenate([v for v, _ in held]), [pa.concat_arrays(column) for column in zip(*(row for _, row in held))], most)

    return packs.mapInArrow(regroup, PACK_SCHEMA)


def _meetings(packs: DataFrame, queries: DataFrame, n_rows: int, n_queries: int, block_rows: int, tested: Broadcast | None = None) -> DataFrame:
    """Groups of ``queries``, each followed by all saved ``packs``, for ``_ranked``. Both are ``vector_packs``.

    Each task reads the saved rows for its own queries. Nothing that grows with the pairs is shuffled or saved.
    """
    spark = packs.sparkSession
    size = min(block_rows, max(1, DISTANCE_BYTES // (8 * max(1, n_rows))))
    tasks = min(4 * spark.sparkContext.defaultParallelism, max(1, math.ceil(n_queries / 32)))
    if tested:
        queries = _regrouped(queries, 32, tested)
    left = _regrouped(queries.repartition(tasks), size).select(F.struct("*").alias("queries"))
    right = packs.coalesce(1).withColumn("place", F.monotonically_increasing_id())
    both = left.hint("shuffle_replicate_nl").crossJoin(right)
    # A group of queries need not travel again with each pack of rows.
    return both.select(F.when(F.col("place") == 0, F.col("queries")).alias("queries"), *PACK_NAMES)


def _exact(v: np.ndarray, small: bool) -> np.ndarray:
    """Vectors whose inner products are exact: bytes around 0 in single precision, if up to 1024 of them; else doubles."""
    return v.astype(np.float32) - np.float32(128) if small else v.astype(np.float64)


class _Group:
    """The distances of some queries from all rows, filled in as the rows come by."""

    def __init__(self, queries: dict, n_rows: int, decimals: int | None, trained: np.ndarray | None):
        self.ids, self.labels, self.decimals, self.trained = queries["ids"], queries["labels"], decimals, trained
        self.vectors = np.frombuffer(queries["vectors"], dtype=queries["kind"]).reshape(len(self.ids), -1)
        self.squares = np.empty((len(self.ids), n_rows))
        self.held, self.filled = [], 0
        self.whole = self.vectors.dtype.kind in "iu"

    def add(self, batch: pa.RecordBatch) -> None:
        numbers, ids, labels = (batch.column(c).flatten() for c in (1, 2, 3))
        packs = _unpacked(batch)
        if self.trained is not None:
            labels = self.trained[np.asarray(numbers)]
            kept = labels != NOT_TRAINED
            packs = [v[k] for v, k in zip(packs, np.split(kept, np.cumsum([len(v) for v in packs])[:-1]))]
            numbers, ids, labels = (column.filter(pa.array(kept)) for column in (numbers, ids, pa.array(labels)))
        self.held.append((numbers, ids, labels))
        step = max(1, 4096 // max(1, *map(len, packs)))
        for start in range(0, len(packs), step):
            rows = np.concatenate(packs[start : start + step])
            if rows.shape[1] != self.vectors.shape[1]:
                raise ValueError("training and test vectors differ in length")
            self.whole &= rows.dtype.kind in "iu"
            small = rows.dtype == self.vectors.dtype == np.uint8 and rows.shape[1] <= 1024
            a, b = _exact(rows, small), _exact(self.vectors, small)
            near = self.squares[:, self.filled : self.filled + len(rows)]
            norms = [(np.einsum("ij,ij->i", v, v) if small else (v * v).sum(1)).astype(np.float64) for v in (a, b)]
            np.add(norms[1][:, None], norms[0][None, :], out=near)
            b *= 2
            near -= b @ a.T
            if not small:
                np.maximum(near, 0.0, out=near)
            if self.decimals is not None:
                np.round(near, self.decimals, out=near)
            self.filled += len(rows)

    def ranked(self, top: int | None):
        """Each query's place in the group and its ``top`` nearest rows (all, if None), as places in the rows by ascending id."""
        numbers, ids, labels = (pa.concat_arrays(column) for column in zip(*self.held))
        self.by_id = np.lexsort((np.asarray(numbers), np.asarray(ids.fill_null(-(1 << 63)))))
        self.numbers, self.row_labels, self.row_ids = np.asarray(numbers)[self.by_id], np.asarray(labels)[self.by_id], ids.take(pa.array(self.by_id))
        places, scale = np.empty(self.filled, np.int64), 10.0 ** (self.decimals or 0)
        places[self.by_id] = np.arange(self.filled)
        for i in range(len(self.ids)):
            squares = self.squares[i, : self.filled]
            if self.filled and (self.whole or self.decimals is not None) and self.filled <= MOST_ORDERED_ROWS and squares.max() * scale < 1 << 38:
                # Distance and place in one number: these sort much faster than a stable sort of the distances.
                order = (np.rint(squares * scale) if self.decimals else squares).astype(np.int64)
                order <<= 24
                order |= places
                if top is not None and top < len(order):
                    order = np.partition(order, top - 1)[:top]
                order.sort()
                order &= (1 << 24) - 1
            else:
                order = np.argsort(squares[self.by_id], kind="stable")[:top]
            yield self, i, order

    def distances(self, i: int, order: pa.Array) -> np.ndarray:
        return self.squares[i, self.by_id[np.asarray(order)]]


def _ranked(batches, n_rows: int, decimals: int | None, top: int | None = None, trained: np.ndarray | None = None):
    """What ``_Group.ranked`` gives for each query of ``_meetings``; with ``trained`` only rows with a label there count."""
    group = None
    for batch in batches:
        starts = np.flatnonzero(np.asarray(batch.column(0).is_valid())).tolist()
        for a, b in zip([0, *starts], [*starts, batch.num_rows]):
            if b > a and batch.column(0)[a].is_valid:
                if group:
                    yield from group.ranked(top)
                group = _Group(batch.column(0)[a].as_py(), n_rows, decimals, trained)
            if b > a:
                group.add(batch.slice(a, b - a))
    if group:
        yield from group.ranked(top)


def neighbour_order(rows: DataFrame, queries: DataFrame, key: str = "image_id", vector: str = "pixels",
                    block_rows: int = BLOCK_ROWS, n_queries: int | None = None, decimals: int | None = None) -> DataFrame:
    """Each query row with all ``rows`` by distance: ``key`` and ``neighbours``, an array of positions, nearest first.

    ``rows`` are numbered in their column ``position``; of equally near ones, the lower comes first.
    Vectors with fractions need ``decimals``: squared distances that agree when rounded to them are equal.
    A query takes four bytes per row, so this is for tables whose order ``can_save_order``.
    """
    n_queries, n_rows = queries.count() if n_queries is None else n_queries, rows.count()

    def orders(batches):
        for group, i, order in _ranked(batches, n_rows, decimals):
            found = pa.array([group.numbers[order].astype(np.int32)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array([group.ids[i]], pa.int64()), found], [key, "neighbours"])

    rows, queries = (side.withColumn("_label", F.lit(0)) for side in (rows, queries))
    packs = materialise(vector_packs(rows, "position", vector, "_label", "position"), "packed-vectors")
    met = _meetings(packs, vector_packs(queries, key, vector, "_label"), n_rows, n_queries, block_rows)
    return met.mapInArrow(orders, f"`{key}` long, neighbours array<int>")


def can_save_order(n_rows: int, n_queries: int) -> bool:
    """Whether the order of all rows for each query is small enough to be kept; else each use computes it again."""
    return 4 * n_rows * n_queries <= SAVED_ORDER_BYTES


def neighbour_terms(packs: DataFrame, queries: DataFrame, k: int, n_rows: int, n_queries: int, trained: np.ndarray | None = None,
                    tested: np.ndarray | None = None, top: int | None = None, block_rows: int = BLOCK_ROWS, decimals: int | None = None) -> DataFrame:
    """What ``order_terms`` gives, by the numbers of the training rows, without a saved order.

    ``packs`` (saved) and ``queries`` are ``vector_packs`` of the training and the test rows. ``trained`` and ``tested`` choose
    among them: labels by number, ``NOT_TRAINED`` for rows that take no part. With ``top``, terms of farther rows are dropped.
    """
    share = packs.sparkSession.sparkContext.broadcast
    trained, tested = (None if labels is None else share(labels) for labels in (trained, tested))

    def add(batches):
        sums, numbers = _Terms(n_rows, k), np.zeros(0, np.int64)
        for group, i, order in _ranked(batches, n_rows, decimals, top, trained.value if trained else None):
            numbers = group.numbers
            sums.add(group.labels[i], order, group.row_labels[order])
        yield sums.batch(numbers)

    met = _meetings(packs, queries, n_rows, n_queries, block_rows, tested)
    return met.mapInArrow(add, "position long, total double").groupBy("position").agg(F.sum("total").alias("total"))


class _Terms:
    """Sums of KNN-Shapley terms over test rows, and how many of these their ``k`` nearest training rows get right."""

    def __init__(self, size: int, k: int):
        self.k, self.total, self.right = k, np.zeros(size), 0
        place = np.arange(1.0, size + 1)
        self.weights = 1.0 / (place * np.maximum(place - 1.0, 1.0))
        self.weights[:1] = 0.0
        self.shares = 1.0 / np.maximum(place, k)

    def add(self, label: int, rows: np.ndarray, found: np.ndarray) -> None:
        """Add a test row's terms for the training ``rows``, nearest first, whose labels are ``found``."""
        n, k = len(found), self.k
        if not n:
            return
        same = found == label
        beyond = np.zeros(n + 1)
        np.cumsum((same * self.weights[:n])[::-1], out=beyond[:n][::-1])
        terms = same * self.shares[:n]
        terms[:k] -= beyond[min(k, n)]
        terms[k:] -= beyond[k + 1 :]
        if n < k:
            terms += same[-1] * (1.0 / n - 1.0 / k)
        self.total[rows] += terms
        nearest = found[:k]
        ones = 2 * int(nearest.sum())
        self.right += int((nearest[0] if ones == len(nearest) else int(ones > len(nearest))) == label)

    def batch(self, numbers: np.ndarray | None = None) -> pa.RecordBatch:
        used = np.flatnonzero(self.total)
        places = used if numbers is None else numbers[used]
        return pa.RecordBatch.from_arrays([pa.array(np.append(places, -1)), pa.array(np.append(self.total[used], self.right))], ["position", "total"])


def _arrays(lists: pa.Array) -> list[np.ndarray]:
    values, ends = np.asarray(lists.values), np.asarray(lists.offsets)
    return [values[a:b] for a, b in zip(ends, ends[1:])]


def labels_by_position(rows: DataFrame, size: int) -> np.ndarray:
    """The labels of training rows (``position, label``); ``NOT_TRAINED`` at all other positions below ``size``."""
    table = rows.select("position", F.col("label").cast("int")).toArrow()
    labels = np.full(size, NOT_TRAINED, dtype=np.int32)
    labels[np.asarray(table.column(0).combine_chunks())] = np.asarray(table.column(1).combine_chunks())
    return labels


def order_terms(order: DataFrame, labels: np.ndarray, k: int) -> DataFrame:
    """``position, total``: each training row's KNN-Shapley terms, summed over the test rows.

    ``order`` has ``label`` and ``neighbours`` of the test rows. Position -1 has the number of test rows whose label (0
    or 1) most of their ``k`` nearest training rows share; a tie takes the nearest one's.
    """
    shared = order.sparkSession.sparkContext.broadcast(labels)

    def add(batches):
        known = shared.value
        sums = _Terms(len(known), k)
        for batch in batches:
            for label, neighbours in zip(batch.column(0).to_pylist(), _arrays(batch.column(1))):
                found = known[neighbours]
                trained = found != NOT_TRAINED
                sums.add(label, neighbours[trained], found[trained])
        yield sums.batch()

    sums = order.select(F.col("label").cast("int"), "neighbours").mapInArrow(add, "position long, total double")
    return sums.groupBy("position").agg(F.sum("total").alias("total"))


def shapley_from_ranked(ranked: DataFrame, k: int) -> DataFrame:
    """Per (test row, training row) the KNN-Shapley term ``s`` from ``rank`` and both labels.

    Ranks beyond the ones present are treated as absent (their terms dropped), which is exact when every rank
    1..N is present and the truncated rule otherwise.
    """
    w = Window.partitionBy("test_id").orderBy("rank")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = F.col("rank").cast("double")
    m = (F.col("train_label") == F.col("test_label")).cast("double")
    term = F.when(F.col("rank") >= 2, m / (r * (r - 1.0))).otherwise(F.lit(0.0))
    staged = ranked.withColumns({"_m": m, "_t": term})
    total = F.sum("_t").over(whole)
    head_k = F.sum(F.when(F.col("rank") <= k, F.col("_t")).otherwise(F.lit(0.0))).over(whole)
    running = F.sum("_t").over(upto)
    suffix = F.when(F.col("rank") >= k, total - running).otherwise(total - head_k)
    n = F.count(F.lit(1)).over(whole)
    few = F.when(n < k, F.last("_m").over(whole) * (1.0 / n - 1.0 / k)).otherwise(F.lit(0.0))
    s = F.col("_m") / F.greatest(F.lit(float(k)), r) - suffix + few
    return staged.withColumn("s", s).drop("_m", "_t")


def knn_shapley(
    train: DataFrame,
    test: DataFrame,
    k: int = 10,
    key: str = "image_id",
    truncate: int | None = None,
    decimals: int | None = None,
    **kw,
) -> DataFrame:
    """KNN-Shapley value of every training row: ``image_id`` (``key``), ``shapley_value``.

    ``decimals`` rounds squared distances before they are compared (needed for vectors with fractions).

    With ``truncate = T >= k`` only each test row's T nearest training rows are ranked; rows never among them
    get exactly 0 and every value is within 1/T of the exact one.
    """
    if truncate is not None and truncate < k:
        raise ValueError("the truncation depth must be at least K")
    n_test, n_train = test.count(), train.count()
    if 0 < n_train <= MOST_ORDERED_ROWS:
        columns = key, kw.get("vector", "pixels"), kw.get("label", "label")
        packs = materialise(vector_packs(train, *columns), "packed-vectors")
        terms = neighbour_terms(packs, vector_packs(test, *columns), k, n_train, n_test, top=truncate,
                                block_rows=kw.get("block_rows", BLOCK_ROWS), decimals=decimals)
        value = F.coalesce(F.col("total"), F.lit(0.0)) / float(max(n_test, 1))
        rows = packs.select(F.inline(F.arrays_zip(F.col("numbers").alias("position"), F.col("ids").alias(key))))
        return rows.join(terms, "position", "left").select(key, value.alias("shapley_value"))
    if truncate is None:
        pairs = pair_distances(train, test, key=key, decimals=decimals, **kw)
        w = Window.partitionBy("test_id").orderBy("sq_distance", "train_id")
        ranked = pairs.withColumn("rank", F.row_number().over(w))
    else:
        ranked = nearest_neighbours(train, test, truncate, key=key, decimals=decimals, **kw)
    terms = shapley_from_ranked(ranked, k)
    sums = terms.groupBy("train_id").agg(F.sum("s").alias("_sum"))
    ids = train.select(F.col(key).cast("long").alias("train_id"))
    value = F.coalesce(F.col("_sum"), F.lit(0.0)) / F.lit(float(max(n_test, 1)))
    out = ids.join(sums, "train_id", "left").select(
        F.col("train_id").alias(key), F.when(F.lit(n_test) > 0, value).otherwise(F.lit(0.0)).alias("shapley_value")
    )
    return out


def attach_source_values(rows: DataFrame, values: DataFrame, sources: str, key: str, default: float = 0.0) -> DataFrame:
    """``rows`` with the ``shapley_value`` of the rows that they were made from.

    ``sources`` is an array of the ids behind a row; ``values`` has one row per valued id (``key``, ``shapley_value``).
    A row takes the value of its first id that has one. Rows whose ids have none, or whose array is empty or NULL, take
    ``default``. ``rows`` must have a column ``key`` that identifies them; it is any id of their own.
    """
    links = rows.select(F.col(key).alias("row"), F.posexplode(sources).alias("place", key))
    first = links.join(values.select(key, "shapley_value"), key).groupBy("row").agg(F.min_by("shapley_value", "place").alias("shapley_value"))
    return rows.join(first.withColumnRenamed("row", key), key, "left").fillna(default, ["shapley_value"])


def knn_accuracy(neighbours: DataFrame) -> DataFrame:
    """Accuracy of the K-nearest-neighbour classifier from ranked neighbours (majority vote; a tie takes the
    nearest neighbour's label). One row: ``n, accuracy``."""
    votes = neighbours.groupBy("test_id", "test_label").agg(
        F.sum("train_label").alias("_pos"),
        F.count(F.lit(1)).alias("_k"),
        F.min_by("train_label", "rank").alias("_first"),
    )
    pred = (
        F.when(F.col("_pos") * 2 > F.col("_k"), F.lit(1))
        .when(F.col("_pos") * 2 < F.col("_k"), F.lit(0))
        .otherwise(F.col("_first"))
    )
    return votes.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg((pred == F.col("test_label")).cast("double")).alias("accuracy"),
    )


SHAPLEY_SCHEMA = StructType([StructField("image_id", LongType()), StructField("shapley_value", DoubleType())])
