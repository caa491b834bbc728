"""Text functions: broken-character corruption, word tokens and n-grams, signed hashed n-gram vectors."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broken characters: each vowel on the left is replaced by the look-alike at the same position on the right
# ('i' and every other character are left alone).
BROKEN_FROM = "aAeEoOuU"
BROKEN_TO = "áÁéÉớỚúÚ"

# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def break_characters(c: Column) -> Column:
    """Swap vowels for accented look-alikes; string length is unchanged and NULL stays NULL."""
    return F.translate(c, BROKEN_FROM, BROKEN_TO)


def tokens(text: Column) -> Column:
    """Lower-case word tokens in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def ngrams(toks: Column, n: int) -> Column:
    """Consecutive ``n``-token windows joined by one space; empty when there are fewer than n tokens.

    Built by zipping the token array with copies of itself shifted by 1..n-1 positions, so the token array is
    computed once per row (a reference inside a lambda would be evaluated once per position).
    """
    if n == 1:
        return toks
    grams = toks
    for shift in range(1, n):
        shifted = F.slice(toks, shift + 1, F.greatest(F.size(toks) - shift, F.lit(0)))
        grams = F.zip_with(grams, shifted, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(grams, lambda g: g.isNotNull())


def ngrams_1_to(text: Column, max_n: int = 3) -> Column:
    """All word 1- to ``max_n``-grams of a text, shortest first."""
    toks = tokens(text)
    return F.concat(*[ngrams(toks, n) for n in range(1, max_n + 1)])


def counted(df: DataFrame, items: str, item: str, n: str = "n") -> DataFrame:
    """Each row once for every distinct entry of its array ``items``, as ``item``, with the number of its occurrences ``n``.

    Entries are counted where their row lies: equal ones stand together once the array is sorted. Neither a shuffle nor a
    hash table holds the entries of many rows.
    """
    others = [c for c in df.columns if c != items]
    ends = F.filter(F.sequence(F.lit(1), F.size("_sorted")), lambda i: (i == F.size("_sorted")) | ~F.get("_sorted", i).eqNullSafe(F.get("_sorted", i - 1)))
    runs = F.transform("_ends", lambda end, k: F.struct(
        F.get("_sorted", end - 1).alias(item), (end - F.coalesce(F.get("_ends", k - 1), F.lit(0))).cast("bigint").alias(n)))
    staged = df.where(F.size(items) > 0).select(*others, F.sort_array(items).alias("_sorted")).withColumn("_ends", ends)
    return staged.select(*others, F.inline(runs))


def hashed_ngram_vector(df: DataFrame, text_col: str, out: str, buckets: int = 100, max_n: int = 3) -> DataFrame:
    """Signed hashed n-gram counts in ``buckets`` slots, L2-normalised, computed row by row in the JVM.

    Each n-gram is hashed (murmur3, as ``HashingTF``) into ``2 x buckets`` slots; slot ``s`` adds +1 to bucket
    ``s`` when ``s < buckets`` and -1 to bucket ``s - buckets`` otherwise, so bucket and sign both come from
    the hash of the n-gram alone. No shuffle is needed: a text's vector depends on that text only.
    """
    grams, raw, tmp, norm = "_ngrams", "_hashed", "_signed", "_norm"
    staged = df.withColumn(grams, ngrams_1_to(F.col(text_col), max_n))
    hashed = HashingTF(inputCol=grams, outputCol=raw, numFeatures=2 * buckets).transform(staged)
    arr = vector_to_array(F.col(raw))
    signed = F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)), lambda i: arr[i] - arr[i + buckets])
    return (
        hashed.withColumn(tmp, signed)
        .withColumn(norm, F.sqrt(F.aggregate(F.col(tmp), F.lit(0.0), lambda acc, v: acc + v * v)))
        .withColumn(
            out,
            F.when(F.col(norm) > 0, F.transform(F.col(tmp), lambda v: v / F.col(norm))).otherwise(F.col(tmp)),
        )
        .drop(grams, raw, tmp, norm)
    )
