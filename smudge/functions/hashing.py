"""Repeatable randomness.

Every random choice (row selection, scale factor, permutation, split, sample) is derived from a 60-bit hash of
``seed | salt | key``. The hash depends only on the values, never on partitioning, input order or task retries,
so a job gives the same answer on one core or on a thousand executors, and after any executor is lost.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of bits in the hash value; the top bits are used for bucketed counting in exact selection.
HASH_BITS = 60


def seeded_hash(seed, salt: str, key: Column | str) -> Column:
    """60-bit non-negative hash of ``seed|salt|key`` as a bigint column (md5, first 15 hex digits)."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(str(salt)), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_hash_value(seed, salt: str, key) -> int:
    """The same hash computed on the driver for a constant key (used for one-off draws such as a factor)."""
    text = "|".join([str(seed), str(salt), "" if key is None else str(key)])
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)
