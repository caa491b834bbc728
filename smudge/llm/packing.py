"""Packing of token pieces into as few training sequences as possible.

The number of pieces of each length is all that packing needs to know, and there are at most ``capacity`` lengths.
So the problem is stated over that histogram as a configuration linear program: a configuration is a set of lengths
that fits a sequence, and every length must be covered by configurations as often as it occurs. Multiplicative
weights solve it: each round prices the lengths (those that lag behind cost more), finds the best configuration for
these prices by dynamic programming over the knapsack, and uses it in part. The amounts are rounded down, and the
pieces left over go through the same pricing in whole sequences. Pieces then take their places by their rank among
those of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from smudge.llm.common import rank_in_group
from smudge.llm.tokens import token_pieces
from smudge.session import materialise, read_table

Configuration = list[tuple[int, int]]


def best_configuration(lengths: np.ndarray, prices: np.ndarray, limits: np.ndarray, capacity: int) -> Configuration:
    """The ``(index, copies)`` of greatest total price that fit ``capacity``, with at most ``limits`` copies each."""
    best = np.zeros(capacity + 1)
    steps = []
    for i in range(len(lengths)):
        left, size = int(min(limits[i], capacity // lengths[i])), 1
        while left > 0:
            copies = min(size, left)
            width = int(copies * lengths[i])
            taken = best[: capacity + 1 - width] + copies * prices[i]
            better = taken > best[width:]
            best[width:] = np.where(better, taken, best[width:])
            steps.append((i, copies, width, better))
            left, size = left - copies, size * 2
    room, found = capacity, {}
    for i, copies, width, better in reversed(steps):
        if room >= width and better[room - width]:
            found[i] = found.get(i, 0) + copies
            room -= width
    return list(found.items())


def solve_configurations(histogram: dict[int, int], capacity: int, rounds: int = 400, share: float = 0.5,
                         considered: int = 40, seed: int = 0) -> list[tuple[Configuration, int]]:
    """Configurations over lengths and how many sequences use each; together they hold every piece once.

    ``rounds`` bounds the fractional phase, ``share`` is the part of what a configuration could cover that one round
    uses, and ``considered`` the number of most urgent lengths that a round prices. A price is a length times a weight
    near 1, so that an unused place in a sequence always costs more than an unfavoured length.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    wanted = np.array([histogram[n] for n in lengths.tolist()], dtype=np.int64)
    chance = np.random.default_rng(seed)
    covered = np.zeros(len(lengths))
    amounts: dict[tuple[tuple[int, int], ...], float] = {}

    def priced(left: np.ndarray) -> Configuration:
        """The best configuration that holds the longest open length, the hardest to place, once at least."""
        open_ = np.flatnonzero(left >= 1)
        top, others = open_[-1], open_[lengths[open_] <= capacity - lengths[open_[-1]]]
        limits = left[others] - (others == top)
        others, limits = others[limits >= 1], limits[limits >= 1]
        urgent = np.argsort(covered[others] + chance.random(len(others)))[:considered]
        others, limits = others[urgent], limits[urgent]
        weights = np.exp(-covered[others] / capacity)
        found = {int(top): 1}
        for i, copies in best_configuration(lengths[others], lengths[others] * weights, limits, int(capacity - lengths[top])):
            found[int(others[i])] = found.get(int(others[i]), 0) + copies
        return sorted(found.items())

    left = wanted.astype(float)
    for _ in range(rounds):
        if left.max(initial=0) < 2:
            break
        chosen = priced(left)
        amount = share * min(left[i] / copies for i, copies in chosen)
        for i, copies in chosen:
            left[i] -= amount * copies
            covered[i] += amount * copies / wanted[i]
        amounts[tuple(chosen)] = amounts.get(tuple(chosen), 0) + amount

    plan = [(list(chosen), int(amount)) for chosen, amount in amounts.items() if amount >= 1]
    rest = wanted.copy()
    for chosen, times in plan:
        for i, copies in chosen:
            rest[i] -= copies * times
    while rest.any():
        chosen = priced(rest)
        times = int(min(rest[i] // copies for i, copies in chosen))
        for i, copies in chosen:
            rest[i] -= copies * times
        plan.append((chosen, times))
    return [([(int(lengths[i]), copies) for i, copies in chosen], times) for chosen, times in plan]


def pack(pieces: DataFrame, capacity: int = 4096, length: str = "length") -> DataFrame:
    """Add sequence_id and offset: the sequence that a piece goes to and its first place there (gapless from 0).

    ``length`` holds 1 to ``capacity`` for every row. All columns of ``pieces`` stay; columns that are already named
    sequence_id or offset are replaced. Rows of equal length may trade places between runs of different input order;
    repeated rows are separate pieces. The driver sees one count per length and the solved configurations, both
    bounded by ``capacity``.
    """
    rows = materialise(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    histogram = {int(r[0]): int(r[1]) for r in rows.groupBy(length).count().collect()}
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")

    # For each length, the ranks from which a configuration serves it, in rising order.
    begin, first_sequence, copies_each, place = [], [], [], []
    served: dict[int, int] = {}
    sequences = 0
    step = max(histogram.values(), default=0) + 1
    for chosen, times in solve_configurations(histogram, capacity):
        at = 0
        for n, copies in chosen:
            begin.append(n * step + served.get(n, 0))
            first_sequence.append(sequences)
            copies_each.append(copies)
            place.append(at)
            served[n] = served.get(n, 0) + copies * times
            at += n * copies
        sequences += times
    order = np.argsort(np.array(begin, dtype=np.int64))
    table = [np.array(x, dtype=np.int64)[order] for x in (begin, first_sequence, copies_each, place)]

    ranked = rank_in_group(rows, [length], "_row", "_rank").drop("_row")
    kept = [f for f in ranked.schema.fields if f.name != "_rank"]
    schema = StructType([*kept, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin, first, copies, place = table
        for batch in batches:
            n = np.asarray(batch.column(length)).astype(np.int64)
            key = n * step + np.asarray(batch.column("_rank"))
            k = np.searchsorted(begin, key, side="right") - 1
            inside = key - begin[k]
            new = [first[k] + inside // copies[k], place[k] + inside % copies[k] * n]
            old = batch.drop_columns(["_rank"])
            yield pa.RecordBatch.from_arrays([*old.columns, *map(pa.array, new)], schema.names)

    return ranked.mapInArrow(seat, schema)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None, capacity: int = 4096) -> DataFrame:
    """Every document's pieces with their sequence and place, and a CRC of their ids instead of the ids.

    Without a ``tokenizer_file``, it is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file, capacity)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(digests, capacity)
