"""Approximate nearest neighbours by inner product, with forests of hash prefixes.

The vectors are dealt to blocks of bounded size, and each block has a forest: per tree, a long hash string for every
vector (the signs of random projections) in a sorted array. Rows that share a prefix stand side by side there, so the
array is a prefix tree. A query descends each tree to its longest match and then climbs all trees in step, one bit at
a time, until the ranges it has reached hold enough rows. These are scored exactly. Every block answers every query,
and the best answers over all blocks stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smudge.session import read_table

#: Vectors in a block, queries that meet it at a time, trees, and bits of a hash string.
BLOCK_ROWS, BLOCK_QUERIES, TREES, BITS = 8192, 4096, 24, 32
#: The ranges of all trees together hold this many times the block's rows before a query stops climbing. Vectors
#: without near neighbours are found only by looking at much of a block.
REACH = 1.2


class PrefixForest:
    """The sorted hash strings of one block's vectors, per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, bits: int, seed: int):
        self.vectors, self.bits = vectors, bits
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], bits))
        hashes = self.hashes(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        powers = (1 << np.arange(self.bits - 1, -1, -1)).astype(np.int64)
        return np.stack([((vectors @ plane) > 0) @ powers for plane in self.planes])

    def candidates(self, queries: np.ndarray, wanted: float) -> Iterator[np.ndarray]:
        """For each query, the rows in its ranges on the first level, from the leaves up, that hold ``wanted`` in all."""
        hashes = self.hashes(queries)
        lows, highs = np.zeros(hashes.shape, np.int64), np.zeros(hashes.shape, np.int64)
        climbing = np.arange(len(queries))
        for level in range(self.bits + 1):  # the low bits that no longer count
            first = hashes[:, climbing] >> level << level
            for t, own in enumerate(self.sorted):
                lows[t, climbing] = np.searchsorted(own, first[t])
                highs[t, climbing] = np.searchsorted(own, first[t] + (1 << level))
            climbing = climbing[(highs[:, climbing] - lows[:, climbing]).sum(axis=0) < wanted]
            if not len(climbing):
                break
        seen = np.zeros(len(self.vectors), dtype=bool)
        for q in range(len(queries)):
            seen[:] = False
            for t in range(len(hashes)):
                seen[self.order[t, lows[t, q] : highs[t, q]]] = True
            yield np.flatnonzero(seen)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            reach: float = REACH, seed: int = 0) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest other vectors found for each query.

    Nearness is the inner product in double precision; ties go to the smaller key, and rows with the query's own key
    are no candidates. If there are at most ``k`` others, all are returned. Vectors that are null, empty, zero, or hold
    null or non-finite components take no part, nor do rows without a key; all others must be equally long. Repeated
    rows count once each. Memory is bounded by the block sizes, at any number of rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
        zero = F.forall(values, lambda x: x == 0)
        return df.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(~bad & ~zero).select(F.col(key).cast("long").alias("id"), values.alias("vector"))

    rows, asked = usable(vectors), usable(queries)
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    parts = max(1, math.ceil(asked.count() / BLOCK_QUERIES))

    def spread(df: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        dealt = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(number)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(group: tuple, own: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        if own.empty or ask.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, query_ids = own["id"].to_numpy(), ask["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, data, asked = ids[order], np.stack(own["vector"].to_numpy())[order], np.stack(ask["vector"].to_numpy())
        forest = PrefixForest(data, TREES, BITS, seed)
        found = []
        for one, query, near in zip(query_ids, asked, forest.candidates(asked, max(reach * len(ids), TREES * (k + 1)))):
            near = near[ids[near] != one]
            scores = (data[near] * query).sum(axis=1)
            if len(near) > k:  # all that reach the k-th best score, so that ties are settled below
                best = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                near, scores = near[best], scores[best]
            top = np.lexsort((ids[near], -scores))[:k]
            found.append((np.full(len(top), one), ids[near[top]], scores[top]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    left = spread(rows, "block", blocks, "part", parts).groupBy("block", "part")
    right = spread(asked, "part", parts, "block", blocks).groupBy("block", "part")
    answers = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str, every: int = 20) -> DataFrame:
    """The nearest others of each embedding whose id is divisible by ``every``."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest(embeddings, embeddings.where(F.col("vec_id") % every == 0))
