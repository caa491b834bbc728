"""Resharding: new shard sizes with as few bytes moved as possible.

The sizes of the old shards and the capacities of the new ones form a transport problem. Staying costs nothing and a
moved byte costs one, and a minimum-cost flow says how many bytes go from each old shard to each new one. Rows travel
in hash blocks: each old shard's blocks are dealt to the new shards until the flow is used up. A shard whose rows all
stay and that gets no others keeps its files; all other rows are written anew.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smudge.session import fresh_path, read_table

#: Hash blocks per old shard: a new shard's size is off by about one small block's.
BLOCKS = 2048


def cheapest_flow(sizes: Sequence[int], capacities: Sequence[int], cost: np.ndarray) -> np.ndarray:
    """Amounts from each source to each sink that place all ``sizes`` within ``capacities`` at least total cost.

    Repeatedly sends as much as possible along the cheapest path that still has room, counting amounts taken back
    from earlier paths as savings.
    """
    left, room = np.array(sizes, dtype=np.int64), np.array(capacities, dtype=np.int64)
    if left.sum() > room.sum():
        raise ValueError("the capacities are smaller than the sizes")
    n, m = len(left), len(room)
    flow = np.zeros((n, m), dtype=np.int64)
    while left.any():
        price = np.concatenate([np.where(left > 0, 0.0, np.inf), np.full(m, np.inf)])
        before = np.full(n + m, -1)
        changed = True
        while changed:
            there = price[:n, None] + cost
            via, best = there.argmin(axis=0), there.min(axis=0)
            nearer = best < price[n:] - 1e-9
            price[n:][nearer], before[n:][nearer] = best[nearer], via[nearer]
            back = np.where(flow > 0, price[None, n:] - cost, np.inf)
            via, best = back.argmin(axis=1), back.min(axis=1)
            closer = best < price[:n] - 1e-9
            price[:n][closer], before[:n][closer] = best[closer], n + via[closer]
            changed = bool(nearer.any() or closer.any())
        end = n + int(np.where(room > 0, price[n:], np.inf).argmin())
        path = [end]
        while before[path[-1]] >= 0:
            path.append(int(before[path[-1]]))
        steps = list(zip(path[1:], path))
        amount = min(left[path[-1]], room[end - n], *(flow[b, a - n] for a, b in steps if a >= n))
        for a, b in steps:
            if a < n:
                flow[a, b - n] += amount
            else:
                flow[b, a - n] -= amount
        left[path[-1]] -= amount
        room[end - n] -= amount
    return flow


def deal_blocks(sizes: np.ndarray, flow: np.ndarray) -> np.ndarray:
    """A new shard for each block of one old shard, largest block first, so that the shards get what ``flow`` says."""
    shard, due = np.zeros(len(sizes), dtype=np.int64), flow.astype(float)
    for k in np.argsort(-sizes, kind="stable"):
        shard[k] = due.argmax()
        due[shard[k]] -= sizes[k]
    return shard


def plan_reshard(rows: DataFrame, shares: Sequence[float], size: str, old_shard: str, key: str) -> DataFrame:
    """Where each hash block of each old shard goes: _old, _block, shard, and first_slot, its rows' first place there.

    The driver sees one size and count per block, at most ``BLOCKS`` for each old shard.
    """
    spark = rows.sparkSession
    blocks = rows.groupBy(F.col(old_shard).alias("_old"), block_of(key).alias("_block")).agg(F.sum(size), F.count(F.lit(1))).collect()
    table = np.array(sorted((r[0], r[1], r[2], r[3]) for r in blocks), dtype=np.int64).reshape(-1, 4)
    olds = np.unique(table[:, 0])
    sizes = np.array([table[table[:, 0] == o, 2].sum() for o in olds])
    capacity = np.ceil(sizes.sum() * np.array(shares) / sum(shares)).astype(np.int64)
    cost = (olds[:, None] != np.arange(len(shares))[None]).astype(float)
    flow = cheapest_flow(sizes, capacity, cost)
    carried = np.zeros(len(shares))
    shard = np.zeros(len(table), dtype=np.int64)
    for k, old in enumerate(olds):
        own = np.flatnonzero(table[:, 0] == old)
        due = np.where(flow[k] > 0, flow[k] + carried, -np.inf)  # what earlier shards left over or overdrew
        shard[own] = deal_blocks(table[own, 2], due)
        given = np.bincount(shard[own], table[own, 2], len(shares))
        carried += flow[k] - given
    slots = np.zeros(len(table), dtype=np.int64)
    for s in range(len(shares)):
        own = np.flatnonzero(shard == s)
        slots[own] = np.cumsum(table[own, 3]) - table[own, 3]
    planned = np.column_stack([table[:, :2], shard, slots]).tolist()
    return spark.createDataFrame(planned, "_old int, _block int, shard int, first_slot long")


def block_of(key: str):
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def reshard(rows: DataFrame, shares: Sequence[float], size: str, old_shard: str, key: str = "doc_id") -> DataFrame:
    """Add shard and slot: each row's new shard, and its place there, gapless from 0.

    ``shares`` are the new shards' relative capacities in bytes of ``size``; ``old_shard`` (an integer, never null)
    says where a row is now. Rows go by a hash of ``key``: rows with equal keys, null among them, stay together, so a
    key should not repeat often. Columns that are already named shard or slot are replaced.
    """
    plan = plan_reshard(rows, shares, size, old_shard, key)
    own = rows.drop("shard", "slot").withColumn("_old", F.col(old_shard)).withColumn("_block", block_of(key))
    place = F.row_number().over(Window.partitionBy("_old", "_block").orderBy(key, size)) - 1
    # One row per block: at most BLOCKS rows of 20 bytes for each old shard.
    placed = own.join(F.broadcast(plan), ["_old", "_block"]).withColumn("slot", F.col("first_slot") + place)
    return placed.drop("_old", "_block", "first_slot")


def rewrite_moved(placed: DataFrame, old_shard: str, folder: str) -> DataFrame:
    """Write the rows of all shards that gain or lose some to ``folder``/shard=N, and return the whole new table.

    Rows of untouched shards are read from where they are.
    """
    spark = placed.sparkSession
    moved = placed.where(F.col(old_shard) != F.col("shard")).select(F.array(old_shard, "shard").alias("s"))
    touched = [r[0] for r in moved.select(F.explode("s")).distinct().collect()]
    changed = placed.where(F.col("shard").isin(touched) | F.col(old_shard).isin(touched))
    changed.write.partitionBy("shard").parquet(folder)
    kept = placed.where(~F.col("shard").isin(touched) & ~F.col(old_shard).isin(touched))
    return spark.read.schema(placed.schema).parquet(folder).select(placed.columns).unionByName(kept) if touched else placed


def resharded_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """All documents in ``shards`` shards of near equal bytes: size, shard and slot of each, and a CRC of its text.

    A file's old shard follows from a hash of its name. A document's size is its UTF-8 bytes and one more.
    """
    documents = read_table(spark, sf_dir, "documents")
    old = F.pmod(F.crc32(F.col("_metadata.file_name").cast("binary")), F.lit(shards)).cast("int")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", "text", (F.octet_length(text).cast("long") + 1).alias("size"), old.alias("old_shard"))
    table = rewrite_moved(reshard(rows, [1.0] * shards, "size", "old_shard"), "old_shard", fresh_path(spark, "shards"))
    return table.select(
        "doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"),
    )
