"""Exact, repeatable row selection by a seeded hash.

Selecting "exactly k of n rows at random" is usually written as ``orderBy(rand()).limit(k)`` or as a global
``row_number``; both push every row through one task. Here the rows are ranked by ``(hash, key)`` and the
k-th smallest pair is found without a global sort:

1. count rows per group and per bucket of the top hash bits (one aggregation with map-side combine);
2. in each group, find the bucket that holds the k-th row; if it is still large, split it on the next bits;
3. sort only the rows of that bucket (about n / 4096 of them) to read the cut-off ``(hash, key)``;
4. a row is selected when its ``(hash, key)`` is at most the cut-off of its group.

The driver only ever sees bucket counts and one cut-off per group. Any number of groups (scenarios) are
handled in the same passes. The result equals ``ORDER BY hash, key LIMIT k`` per group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smudge.functions.hashing import HASH_BITS, seeded_hash

# Bits of the hash used per counting pass, and the largest bucket that is sorted directly.
BUCKET_BITS = 12
SORT_LIMIT = 200_000
# Up to this many groups the cut-offs are inlined as literals; beyond it they are joined (broadcast, small).
INLINE_GROUPS = 64


def selection_count(n: int, fraction: float, mode: str) -> int:
    """Rows to select from ``n``: ``floor(n f)`` for features, round-half-even for labels, ``ceil`` for splits.

    The product is taken in double precision, so 100 x 0.29 gives 28 in feature mode.
    """
    x = float(n) * float(fraction)
    if mode == "feature":
        k = math.floor(x)
    elif mode == "label":
        k = round(x)
    elif mode == "ceil":
        k = math.ceil(x)
    else:
        raise ValueError(f"unknown selection mode {mode!r}")
    return max(0, min(n, int(k)))


def _salt_column(salt) -> Column:
    return salt if isinstance(salt, Column) else F.lit(str(salt))


def hashed(df: DataFrame, key: str, seed, salt, out: str = "_h") -> DataFrame:
    """Add the seeded hash of ``key`` as column ``out``; ``salt`` may be a string or a per-row column."""
    text = F.concat_ws("|", F.lit(str(seed)), _salt_column(salt), F.col(key).cast("string"))
    return df.withColumn(out, F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint"))


def _group_key(row, group_cols) -> tuple:
    return tuple(row[g] for g in group_cols)


def top_bucket_counts(df: DataFrame, hash_col: str, group_cols: Sequence[str]) -> list:
    """Rows per group and bucket of the top ``BUCKET_BITS`` hash bits (the first counting pass, all groups)."""
    group_cols = list(group_cols)
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - BUCKET_BITS).bitwiseAND((1 << BUCKET_BITS) - 1)
    return df.groupBy(*group_cols, bucket.alias("_b")).count().collect()


def find_cutoffs(df: DataFrame, key: str, hash_col: str, group_cols: Sequence[str], k_by_group,
                 first_counts: list | None = None) -> dict:
    """Cut-off ``(hash, key)`` of the k-th row per group, for ``k_by_group: {group tuple: k}`` with k >= 1.

    ``first_counts`` may hold the result of ``top_bucket_counts`` on the same rows, which saves the first pass.
    """
    group_cols = list(group_cols)
    todo = {g: k for g, k in k_by_group.items() if k >= 1}
    # state per group: (known prefix of the hash, bits fixed so far, rows still needed inside the prefix)
    state = {g: (0, 0, k) for g, k in todo.items()}
    cutoffs: dict = {}
    narrow = df.select(*group_cols, key, hash_col)
    while state:
        # Refine every open group by the next BUCKET_BITS bits, inside its current prefix.
        depth = {g: s[1] for g, s in state.items()}
        d = next(iter(depth.values()))
        same_depth = {g: s for g, s in state.items() if s[1] == d}
        shift = HASH_BITS - d - BUCKET_BITS
        sub = F.shiftright(F.col(hash_col), max(shift, 0)) if shift > 0 else F.col(hash_col)
        prefix_col = F.shiftright(F.col(hash_col), HASH_BITS - d) if d > 0 else F.lit(0).cast("bigint")
        cond = _group_filter(group_cols, {g: s[0] for g, s in same_depth.items()}, prefix_col)
        if d == 0 and first_counts is not None:
            counts = first_counts
        else:
            counts = (
                narrow.where(cond)
                .groupBy(*group_cols, (sub.bitwiseAND((1 << min(BUCKET_BITS, HASH_BITS - d)) - 1)).alias("_b"))
                .count()
                .collect()
            )
        per_group: dict = {}
        for r in counts:
            per_group.setdefault(_group_key(r, group_cols), []).append((r["_b"], r["count"]))
        bits = min(BUCKET_BITS, HASH_BITS - d)
        to_sort = {}
        for g, (prefix, _, need) in same_depth.items():
            buckets = sorted(per_group.get(g, []))
            acc = 0
            for b, c in buckets:
                if acc + c >= need:
                    new_prefix = (prefix << bits) | b
                    remaining = need - acc
                    if c <= SORT_LIMIT or d + bits >= HASH_BITS:
                        to_sort[g] = (new_prefix, d + bits, remaining)
                    else:
                        state[g] = (new_prefix, d + bits, remaining)
                    break
                acc += c
            else:
                raise RuntimeError(f"selection of {need} rows exceeds the rows of group {g}")
            if g in to_sort:
                del state[g]
        if to_sort:
            cutoffs.update(_sort_buckets(narrow, key, hash_col, group_cols, to_sort))
    return cutoffs


def _group_filter(group_cols, prefix_by_group, prefix_col: Column) -> Column:
    conds = []
    for g, prefix in prefix_by_group.items():
        c = prefix_col == F.lit(prefix)
        for name, value in zip(group_cols, g):
            c = c & F.col(name).eqNullSafe(F.lit(value))
        conds.append(c)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _sort_buckets(narrow, key, hash_col, group_cols, to_sort) -> dict:
    """Sort the rows of one small bucket per group and read the cut-off row."""
    conds = []
    needs = []
    for g, (prefix, bits, remaining) in to_sort.items():
        c = F.shiftright(F.col(hash_col), HASH_BITS - bits) == F.lit(prefix) if bits < HASH_BITS else (
            F.col(hash_col) == F.lit(prefix)
        )
        gc = F.lit(True)
        for name, value in zip(group_cols, g):
            gc = gc & F.col(name).eqNullSafe(F.lit(value))
        conds.append(c & gc)
        needs.append((gc, remaining))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    need_col = F.lit(None).cast("long")
    for gc, remaining in reversed(needs):
        need_col = F.when(gc, F.lit(remaining)).otherwise(need_col)
    part = group_cols if group_cols else []
    w = Window.partitionBy(*part).orderBy(F.col(hash_col), F.col(key)) if part else Window.partitionBy(
        F.lit(0)
    ).orderBy(F.col(hash_col), F.col(key))
    rows = (
        narrow.where(cond)
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") == need_col)
        .collect()
    )
    return {_group_key(r, group_cols): (r[hash_col], r[key]) for r in rows}


def selected_flag(
    df: DataFrame,
    key: str,
    hash_col: str,
    group_cols: Sequence[str],
    cutoffs: dict,
    out: str = "selected",
) -> DataFrame:
    """Mark rows whose ``(hash, key)`` is at most the cut-off of their group."""
    group_cols = list(group_cols)
    if len(cutoffs) <= INLINE_GROUPS:
        flag = F.lit(False)
        for g, (ch, ck) in cutoffs.items():
            gc = F.lit(True)
            for name, value in zip(group_cols, g):
                gc = gc & F.col(name).eqNullSafe(F.lit(value))
            le = (F.col(hash_col) < F.lit(ch)) | ((F.col(hash_col) == F.lit(ch)) & (F.col(key) <= F.lit(ck)))
            flag = flag | (gc & le)
        return df.withColumn(out, flag)
    spark = df.sparkSession
    rows = [tuple(g) + (ch, ck) for g, (ch, ck) in cutoffs.items()]
    schema_fields = [df.schema[g] for g in group_cols]
    from pyspark.sql.types import StructField, StructType

    schema = StructType(
        [StructField(f.name, f.dataType, True) for f in schema_fields]
        + [StructField("_ch", df.schema[hash_col].dataType), StructField("_ck", df.schema[key].dataType)]
    )
    cut = spark.createDataFrame(rows, schema)
    cut = cut.withColumnsRenamed({g: f"_of_{g}" for g in group_cols})
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group_cols]
    joined = df.join(F.broadcast(cut), on=same, how="left").drop(*(f"_of_{g}" for g in group_cols))
    flag = F.coalesce(
        (F.col(hash_col) < F.col("_ch")) | ((F.col(hash_col) == F.col("_ch")) & (F.col(key) <= F.col("_ck"))),
        F.lit(False),
    )
    return joined.withColumn(out, flag).drop("_ch", "_ck")


def select_exact(
    df: DataFrame,
    key: str,
    seed,
    salt,
    *,
    fraction: float | dict | None = None,
    k: int | dict | None = None,
    mode: str = "feature",
    group_cols: Sequence[str] = (),
    out: str = "selected",
    keep_hash: bool = False,
) -> DataFrame:
    """Flag an exact number of rows per group, chosen by the seeded hash of ``key``.

    Give either ``fraction`` (with the row-count rule ``mode``: 'feature' floors, 'label' rounds half to even,
    'ceil' rounds up) or ``k``. Both may be dicts keyed by group tuples. ``salt`` may be a column, so that each
    group (scenario) draws its own rows. Ties of the hash are broken by ``key``.
    """
    group_cols = list(group_cols)
    h = "_h"
    hdf = hashed(df, key, seed, salt, h)
    # One pass gives both the group sizes (which fix k) and the first level of the hash histogram.
    first = top_bucket_counts(hdf, h, group_cols)
    sizes: dict = {} if group_cols else {(): 0}
    for r in first:
        g = _group_key(r, group_cols)
        sizes[g] = sizes.get(g, 0) + r["count"]
    k_by_group = {}
    for g, n in sizes.items():
        if k is not None:
            kk = k[g] if isinstance(k, dict) else k
            k_by_group[g] = max(0, min(n, int(kk)))
        else:
            f = fraction[g] if isinstance(fraction, dict) else fraction
            k_by_group[g] = selection_count(n, f, mode)
    cutoffs = find_cutoffs(hdf, key, h, group_cols, k_by_group, first_counts=first)
    res = selected_flag(hdf, key, h, group_cols, cutoffs, out)
    return res if keep_hash else res.drop(h)
