"""Phrases whose words occur together more often than chance explains.

Rabin-Karp fingerprints find the frequent phrases without moving texts: numpy prefix polynomials give the fingerprint of
every run of words, and only fingerprints and counts are shuffled. Pairs of words are counted first, then longer phrases. A
phrase can't be more frequent than its parts, so a bit map of the frequent phrases so far spares most of the next
length's rare ones the shuffle. It has a fixed size: wrong bits, like fingerprints that collide, only let rare phrases
through. Single words matter only as parts of frequent pairs. At last the texts themselves are read for the words behind frequent fingerprints. Only these phrases are materialised,
with a pointer to a document that has them, and they are counted by their words, so that no collision reaches the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smudge.llm.common import by_bytes, split_words
from smudge.session import materialise, read_table

#: A phrase has at most so many words, must occur so often, and so many are reported of each language.
LONGEST, LEAST, BEST = 5, 100, 2000
#: Bits of the map of frequent fingerprints (16 MB), and those of one stretch of it.
MAP_BITS, STRETCH = 1 << 27, 1 << 15
#: Text bytes that a Python worker splits at a time; their runs take about 30 times as much memory.
SLICE_BYTES = 2 << 20
#: Phrases that a Python worker holds to add up what its slices have in common.
HELD_ROWS = 1 << 20
UNKNOWN = "und"
#: Stands for a null key: greater than all others.
NO_KEY = (1 << 63) - 1
#: Word values are weighted by powers of an odd number and its inverse; all arithmetic is modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Runs:
    """All runs of words in a slice of texts; a run stays within its piece of text."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        marked = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"[.,;:!?\n-\r]+", " . ")
        self.words, codes, starts = split_words(marked)
        names = pc.fill_null(langs, UNKNOWN).dictionary_encode()
        self.langs = names.dictionary
        text = np.repeat(np.arange(len(texts)), np.diff(starts))
        border = codes == self.words.index(".").as_py()
        self.piece = (np.cumsum(border) + text)[~border]
        self.text = text[~border]
        self.lang = np.asarray(names.indices)[self.text]
        self.codes = codes[~border]
        values = np.array([xxhash.xxh3_64_intdigest(w) for w in self.words.to_pylist()], dtype=np.uint64)[self.codes]
        seeds = np.array([xxhash.xxh3_64_intdigest("lang " + w) for w in self.langs.to_pylist()], dtype=np.uint64)
        self.seed = seeds[self.lang] if len(seeds) else np.zeros(0, np.uint64)
        powers = np.full(len(values) + 1, _BASE, dtype=np.uint64)
        inverses = np.full(len(values) + 1, _INVERSE, dtype=np.uint64)
        powers[0] = inverses[0] = 1
        self.inverses = np.cumprod(inverses, dtype=np.uint64)
        self.prefixes = np.concatenate([[np.uint64(0)], np.cumsum(values * np.cumprod(powers, dtype=np.uint64)[:-1], dtype=np.uint64)])

    def starts(self, length: int) -> np.ndarray:
        """Where runs of ``length`` words begin."""
        last = len(self.codes) - length + 1
        return np.flatnonzero(self.piece[:last] == self.piece[length - 1 :]) if last > 0 else np.zeros(0, np.int64)

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Of the runs of ``length`` words at ``starts``, and their language."""
        mixed = ((self.prefixes[starts + length] - self.prefixes[starts]) * self.inverses[starts]) ^ self.seed[starts]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93 + 2 * length)
        return mixed ^ (mixed >> np.uint64(32))

    def likely(self, length: int, known: np.ndarray) -> np.ndarray:
        """Starts of the runs to count, by the bit map ``known`` of shorter phrases that may be frequent.

        These are all pairs, the words of frequent pairs, and longer runs whose two parts of one word less are frequent.
        """
        starts = self.starts(length)
        if length == 2:
            return starts
        part = max(2, length - 1)
        parts = self.starts(part)
        parts = parts[is_set(known, self.fingerprints(parts, part))]
        frequent = np.zeros(len(self.codes) + 1, dtype=bool)
        frequent[parts] = True
        if length == 1:
            frequent[parts + 1] = True
            return starts[frequent[starts]]
        return starts[frequent[starts] & frequent[starts + 1]]


def is_set(known: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    slot = fingerprints & np.uint64(MAP_BITS - 1)
    return (known[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bit_map(fingerprints: DataFrame) -> np.ndarray:
    """A bit for each value of the fingerprints' lowest bits; built in tasks, stretch by stretch."""
    slot = F.col("fingerprint").bitwiseAND(F.lit(MAP_BITS - 1)) + 1
    stretches = fingerprints.groupBy(F.bitmap_bucket_number(slot).alias("stretch")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = np.zeros(MAP_BITS // 8, dtype=np.uint8)
    for stretch, bits in stretches.collect():
        found[(stretch - 1) * STRETCH // 8 : stretch * STRETCH // 8] = np.frombuffer(bits, dtype=np.uint8)
    return found


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Runs, np.ndarray]]:
    """The runs of the texts (first column; languages in the second) and the texts' keys, some megabytes at a time."""
    for batch in batches:
        for a, b in by_bytes(batch.column(0), SLICE_BYTES):
            text, lang, key = (column.slice(a, b - a) for column in batch.columns)
            yield Runs(text, lang), np.asarray(pc.fill_null(key, NO_KEY))
        # Workers stay alive between stages; what they hold is missing from the executor's joins.
        pa.default_memory_pool().release_unused()


def frequent_fingerprints(texts: DataFrame, lengths: list[int], least: int, known: Broadcast) -> DataFrame:
    """fingerprint of each phrase of these lengths and its language that occurs ``least`` times or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known.value, dtype=np.uint8)
        for runs, _ in slices(batches):
            for length in lengths:
                found, times = np.unique(runs.fingerprints(runs.likely(length, bits), length), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times.astype(np.int32))], ["fingerprint", "times"])

    counted = texts.mapInArrow(count, "fingerprint long, times int")
    return counted.groupBy("fingerprint").agg(F.sum("times").alias("times")).where(F.col("times") >= least).select("fingerprint")


def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per lang and phrase with the sum of its times and its smallest first_doc, as far as ``HELD_ROWS`` have room."""
    held, rows, least = [], 0, HELD_ROWS // 4
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= least:
            held = sums(held)
            rows = sum(part.num_rows for part in held)
            if rows > HELD_ROWS // 2:
                yield from held
                held, rows = [], 0
            least = max(HELD_ROWS // 4, 2 * rows)
    if held:
        yield from sums(held)


def sums(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).group_by(["lang", "phrase"], use_threads=False)
    table = table.aggregate([("times", "sum"), ("first_doc", "min")])
    return table.rename_columns(["lang", "phrase", "times", "first_doc"]).to_batches()


def phrase_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase (an array of words), times and first_doc, for phrases that occur ``least`` times or more.

    Of single words, it has those that are in a longer one.

    The empty phrase of each language has its number of words. The columns of ``texts`` are text, language and key.
    """
    share = texts.sparkSession.sparkContext.broadcast
    bits = np.zeros(MAP_BITS // 8, dtype=np.uint8)
    known = share(bits.tobytes())
    for lengths in ([2], [1, 3], *([k] for k in range(4, longest + 1))):
        bits |= bit_map(frequent_fingerprints(texts, [k for k in lengths if k <= longest], least, known))
        known = share(bits.tobytes())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from summed(occurrences(batches))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known.value, dtype=np.uint8)
        for runs, keys in slices(batches):
            sizes = np.bincount(runs.lang, minlength=len(runs.langs))
            yield phrases(runs.langs, pa.array([[]] * len(sizes), pa.list_(pa.string())), sizes, np.full(len(sizes), NO_KEY))
            for length in range(1, longest + 1):
                starts = runs.likely(length, bits) if length > 1 else runs.starts(1)
                prints = runs.fingerprints(starts, length)
                chosen = is_set(bits, prints)
                starts, prints = starts[chosen], prints[chosen]
                # Runs with one fingerprint stand together; words that differ there part them again.
                order = np.argsort(prints, kind="stable")
                starts = starts[order]
                rows = np.column_stack([runs.lang[starts], *[runs.codes[starts + k] for k in range(length)]])
                new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])) if len(rows) else np.zeros(0, np.int64)
                words = runs.words.take(pa.array(rows[new, 1:].reshape(-1)))
                lists = pa.ListArray.from_arrays(pa.array(length * np.arange(len(new) + 1), pa.int32()), words)
                firsts = np.minimum.reduceat(keys[runs.text[starts]], new) if len(new) else keys[:0]
                yield phrases(runs.langs.take(pa.array(rows[new, 0])), lists, np.diff(np.append(new, len(rows))), firsts)

    def phrases(langs: pa.Array, lists: pa.Array, times: np.ndarray, firsts: np.ndarray) -> pa.RecordBatch:
        columns = [langs, pc.binary_join(lists, " "), pa.array(times.astype(np.int64)), pa.array(firsts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "times", "first_doc"])

    found = texts.mapInArrow(read, "lang string, phrase string, times long, first_doc long")
    found = found.groupBy("lang", "phrase").agg(F.sum("times").alias("times"), F.nullif(F.min("first_doc"), F.lit(NO_KEY)).alias("first_doc"))
    found = found.where((F.col("times") >= least) | (F.col("phrase") == ""))
    return found.withColumn("phrase", F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " ")))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int | None = BEST, cover: int = 100,
                 key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score and first_doc of the ``best`` phrases of each language (all, if None).

    Texts are lower-cased (A to Z) and split at marks and line ends; phrases of two to ``longest`` words stay within
    such a piece. A phrase occurs ``a`` times among the ``n`` words of its language. Cut in two where that makes it
    least remarkable, its parts occur ``l`` and ``r`` times; its score is 1000 a n / (l r), rounded down. Phrases inside
    a longer one that has at least ``cover`` hundredths of their occurrences are left out. A null text is empty, and a
    null language is ``und``. ``first_doc`` is the smallest key of a document that has the phrase; it is null if only
    rows with null keys do.
    """
    counts = materialise(phrase_counts(docs.select(F.col(text), F.col(lang), F.col(key).cast("long")), longest, least), "phrases")
    totals = counts.where(F.size("phrase") == 0).select("lang", F.col("times").alias("n"))
    known = counts.where(F.size("phrase") > 0).drop("first_doc")
    candidates = known.where(F.size("phrase") > 1).withColumnRenamed("times", "a")

    def part(start, size):
        return F.slice("phrase", start, size)

    size = F.size("phrase")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
    exact = "CAST(1000 * CAST(a AS DECIMAL(15)) * CAST(n AS DECIMAL(18)) AS DECIMAL(38)) DIV (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))"
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = cuts.join(totals, "lang").withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a", "n").agg(weakest)

    inner = candidates.where(size > 2).withColumn("width", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("width") + 1)))
    inner = inner.select("lang", part(F.col("start"), F.col("width")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_ones = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < cover * F.col("a"), F.lit(True)))

    open_ones = open_ones.join(counts.select("lang", "phrase", "first_doc"), ["lang", "phrase"])
    ranked = open_ones.select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score", "first_doc")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order))
    return (ranked.where(F.col("rank") <= best) if best else ranked).select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "first_doc")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 most remarkable phrases of each language in the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
