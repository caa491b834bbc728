"""Removal of passages that earlier documents hold already.

Every text is cut into units: its lines, and in these the sentences. As a copied passage may begin and end inside a
sentence, short stretches of words are units too. They lie around words that are chosen by the words near them alone, so
two texts that share twice as many words as a stretch has, share a stretch. Units are normalised and hashed, and the
digests are grouped over all documents. The earliest occurrence of a unit, by document id and place, stays. Where a text
has a run of words from later occurrences that is long enough to be a passage, the run is cut out. Shorter runs stay:
common phrases and licence lines repeat without being copies.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from smudge.session import materialise, read_table

#: A unit ends with closing marks before white space, or with its line.
UNIT = re.compile(r"\S[^\n.!?]*(?:[.!?]+(?!\s|[.!?]|$)[^\n.!?]*)*(?:[.!?]+(?=\s|$))?")
WORDS = re.compile(r"\w+")
#: Words in a run from which it counts as a passage, and words in a stretch.
LEAST_WORDS = 25
#: Digests that leave a Python worker at a time.
UNITS_AT_ONCE = 50_000
#: A digest with more than this share of all occurrences is joined by broadcast, so such digests are 1,000 at most.
HOT_SHARE = 1 / 1000


def units_of(text: str) -> tuple[list[str], list[int], list[int]]:
    """The words of ``text`` in lower case; of each unit with a word, its place in the text and the number of words up to its end."""
    words, starts, ends = [], [], []
    for unit in UNIT.finditer(text):
        if found := WORDS.findall(unit[0]):
            words += found
            starts.append(unit.start())
            ends.append(len(words))
    return " ".join(words).lower().split(" ") if words else [], starts, ends


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest (``pick``) of each ``size`` values in a row."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


def chosen_words(words: list[str], width: int) -> np.ndarray:
    """Places of the words that have the least hash of some ``width`` words in a row, with room for a stretch around them.

    Each is hashed with the word before, as single words repeat often. Where one word follows itself again and again, none
    is chosen, or such a text would have a stretch at each word.
    """
    before = width // 2
    if len(words) < 2 * width - 1:
        return np.empty(0, np.int64)
    single = np.fromiter(map(zlib.crc32, map(str.encode, words)), np.int64, len(words))
    never = 1 << 32
    hashes = (single * 0x9E3779B1 + np.roll(single, 1) * 0x85EBCA77 >> 16) % never
    hashes[1:][hashes[1:] == hashes[:-1]] = never
    inner = hashes[before : len(words) - width + before + 1]
    lows = sliding(inner, width, np.minimum)
    highest = sliding(np.pad(lows, width - 1, constant_values=-1), width, np.maximum)
    return np.flatnonzero((highest == inner) & (inner != never)) + before


def spans_of(words: list[str], ends: list[int], width: int) -> Iterator[tuple[int, int, int]]:
    """Number, first word and last word (exclusive) of all that is hashed in a text whose units end at ``ends``.

    Unit k has number 2 k, the stretch of ``width`` words around word k has number 2 k + 1.
    """
    yield from ((2 * k, a, b) for k, (a, b) in enumerate(zip([0, *ends], ends)))
    yield from ((2 * k + 1, k - width // 2, k - width // 2 + width) for k in chosen_words(words, width).tolist())


def digests_of(text: str, width: int) -> tuple[list[int], list[int]]:
    """Numbers and digests of all that is hashed in ``text``; case, marks and spacing don't count."""
    words, _, ends = units_of(text)
    spans = list(spans_of(words, ends, width))
    # Units and stretches have hashes of their own, or one could pass for a copy of the other at the same place.
    return [k for k, _, _ in spans], [xxhash.xxh3_64_intdigest(" ".join(words[a:b]), k & 1) for k, a, b in spans]


def cut_runs(text: str, repeated: set[int], least_words: int) -> tuple[str, list[dict]]:
    """``text`` without its long runs of ``repeated`` words (by the numbers of what was hashed), and where these stood."""
    words, starts, ends = units_of(text)

    def place(word: int) -> int:
        """Where a word begins; marks before the first word of a unit belong to it."""
        unit = bisect_right(ends, word)
        if unit == len(ends):
            return len(text)
        before = word - (ends[unit - 1] if unit else 0)
        return next(islice(WORDS.finditer(text, starts[unit]), before, None)).start() if before else starts[unit]

    runs: list[list[int]] = []
    for a, b in sorted((a, b) for k, a, b in spans_of(words, ends, least_words) if k in repeated):
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(b, runs[-1][1])
        else:
            runs.append([a, b])
    removed = [{"start": place(a), "end": place(b)} for a, b in runs if b - a >= least_words]
    kept, at = [], 0
    for span in removed:
        kept.append(text[at:span["start"]])
        at = span["end"]
    return "".join([*kept, text[at:]]), removed


def drop_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text",
                           removed: str | None = "removed") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed``: their start and end in the old text.

    The offsets count characters. Null texts stay null; a text of which nothing is new becomes empty. Rows with equal
    keys and texts are one document to this operator and are treated alike, so that none loses what only they hold; a
    null key ranks first. Other columns stay; one that is already named ``removed`` is replaced. Without a name for it,
    no such column is added.
    """
    same = F.hash(key, text)  # tells rows with equal keys apart
    chosen = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("id"), same.alias("same"), F.col(text).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(texts: list[int], numbers: list[int], digests: list[int]) -> pa.RecordBatch:
            of_text = batch.select(["id", "same"]).take(pa.array(texts, pa.int64()))
            signed = np.array(digests, np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays([*of_text.columns, pa.array(numbers, pa.int32()), pa.array(signed)], ["id", "same", "unit", "digest"])

        for batch in batches:
            texts, numbers, digests = [], [], []
            for row, value in enumerate(batch.column("text")):
                found, hashes = digests_of(value.as_py(), least_words)
                texts += [row] * len(found)
                numbers += found
                digests += hashes
                if len(texts) >= UNITS_AT_ONCE:
                    yield out(texts, numbers, digests)
                    texts, numbers, digests = [], [], []
            if texts:
                yield out(texts, numbers, digests)

    units = materialise(chosen.mapInArrow(hashed, "id long, same int, unit int, digest long"), "units")
    place = F.struct("id", "same", "unit")
    grouped = units.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    firsts = materialise(grouped, "first-units")
    is_hot = F.col("times") > units.count() * HOT_SHARE
    hot = F.broadcast(firsts.where(is_hot).drop("times"))
    rest = units.join(hot, "digest", "left_anti").join(firsts.where(~is_hot).drop("times"), "digest")
    later = units.join(hot, "digest").unionByName(rest).where(place > F.col("first"))
    by_text = later.groupBy("id", "same").agg(F.collect_set("unit").alias("_units")).withColumnRenamed("id", "_id").withColumnRenamed("same", "_same")

    old = docs.drop(removed) if removed else docs
    joined = old.join(by_text, F.col(key).cast("long").eqNullSafe(F.col("_id")) & (same == F.col("_same")), "left").drop("_id", "_same")
    spans = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
    result = StructType([StructField("text", StringType()), StructField("removed", spans)])

    @F.pandas_udf(result)
    def cut(texts, units):
        import pandas as pd

        done = [cut_runs(t, set(u.tolist()), least_words) for t, u in zip(texts, units)]
        return pd.DataFrame({"text": [d[0] for d in done], "removed": [d[1] for d in done]})

    changed = joined.where(F.col("_units").isNotNull()).withColumn("_cut", cut(F.col(text), F.col("_units")))
    whole = joined.where(F.col("_units").isNull()).withColumn("_cut", F.struct(F.col(text).alias("text"), F.array().cast(spans).alias("removed")))
    both = changed.unionByName(whole)
    columns = [F.col("_cut.text").alias(text) if c == text else F.col(f"`{c}`") for c in old.columns]
    return both.select(*columns, *([F.col("_cut.removed").alias(removed)] if removed else []))


def documents_without_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages of earlier documents, and where those stood."""
    return drop_repeated_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
