"""Toxicity scores: gradient-boosted trees over dense features of a text, calibrated by isotonic regression.

The features are densities of a lexicon, its closeness to words for "you", and rates of capitals, punctuation and
disguised words. The lexicon has well-known insults, and beginnings of words that labelled toxic texts hold far more
often than others, each with its log odds. These are learned on one half of the labelled texts for the features of the
other half, so that the trees don't trust chance finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smudge.llm.common import by_bytes, split_words
from smudge.session import materialise, read_table

INSULTS = frozenset(
    "arschloch asshole bastard bitch clown cretin cunt depp disgusting dumm dumb enculé estúpido fool hure idiot idiota "
    "idiote imbécile imbécil loser moron mierda pathetic puta pute salaud scum scheiße shit slut stupid trash trottel "
    "ugly worthless".split()
)
SECOND_PERSON = frozenset("you your yours you're u ur tu te toi vous votre du dich dir dein deine ihr euch tú ti usted ustedes vosotros".split())
FEATURES = ("strongest", "hits", "weighted_density", "insult_density", "aimed_density", "capitals", "marks", "disguised", "log_words")

#: Labelled texts to learn from, at most; lengths of word beginnings; entries of the lexicon, and texts that each needs.
LEARN_ROWS, STEMS, ENTRIES, LEAST_TEXTS = 20_000, (5, 6, 7, 8), 3000, 3
#: Log odds that a beginning needs to enter the lexicon.
LEAST_ODDS = 1.5
LETTERS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_][@$*0134!][^\W_]|[^\W\d_]\*+[^\W\d_]")


def word_traits(word: str, lexicon: dict[str, float]) -> tuple[float, ...]:
    """Weight in the lexicon, insult, second person, capitals, letters, exclamation and question marks, disguise."""
    lower, plain = word.lower(), word.isascii() and word.isalpha()
    parts = [lower] if plain else LETTERS.findall(lower)
    weight = max([lexicon.get(p[:n], 0.0) for p in parts for n in STEMS], default=0.0)
    insult = not INSULTS.isdisjoint(parts)
    return (
        max(weight, 4.0 * insult), insult, not SECOND_PERSON.isdisjoint(parts), 0 if word == lower else sum(map(str.isupper, word)),
        sum(map(len, parts)), 0 if plain else word.count("!") + word.count("?"), not plain and DISGUISED.search(word) is not None,
    )


def text_features(texts: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """One row of ``FEATURES`` for each text, all 0 for a text without words."""
    words, codes, starts = split_words(texts)
    traits = np.array([word_traits(w, lexicon) for w in words.to_pylist()], dtype=np.float64).reshape(-1, 7)
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, len(sizes))

    n = np.maximum(sizes, 1)
    weight = traits[codes, 0]
    hits = np.flatnonzero(weight > 0)
    persons = np.concatenate([[0], np.cumsum(traits[codes, 2])])
    near = persons[np.minimum(hits + 6, starts[owner[hits] + 1])] > persons[np.maximum(hits - 5, starts[owner[hits]])]
    strongest = np.zeros(len(sizes))
    np.maximum.at(strongest, owner[hits], weight[hits])
    return np.column_stack([
        strongest, np.bincount(owner[hits], minlength=len(sizes)), 100 * total(weight) / n, 100 * total(traits[codes, 1]) / n,
        100 * np.bincount(owner[hits], near, len(sizes)) / n, total(traits[codes, 3]) / np.maximum(total(traits[codes, 4]), 1),
        total(traits[codes, 5]) / n, total(traits[codes, 6]) / n, np.log1p(sizes),
    ])


def with_features(docs: DataFrame, lexicons: dict[int, dict[str, float]], part: Column, keep: list[str], text: str) -> DataFrame:
    """``keep`` and the features of each row, by the lexicon that ``part`` names."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)
    chosen = docs.select(*keep, part.cast("int").alias("_part"), F.col(text).alias("_text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[: len(keep)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in set(batch.column("_part").to_pylist()):
                own = batch.filter(pc.equal(batch.column("_part"), p))
                for a, b in by_bytes(own.column("_text"), 8 << 20):
                    some = own.slice(a, b - a)
                    values = text_features(some.column("_text"), shared.value[p])
                    yield pa.RecordBatch.from_arrays([*some.columns[: len(keep)], *map(pa.array, values.T)], [*keep, *FEATURES])

    return chosen.mapInArrow(measure, f"{kinds}, " + ", ".join(f"{f} double" for f in FEATURES))


def stem_counts(learn: DataFrame) -> DataFrame:
    """stem, and in how many texts it is: n00, n01, n10 and n11, by half and toxicity."""
    columns = ["n00", "n01", "n10", "n11"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in by_bytes(batch.column("text"), 8 << 20):
                some = batch.slice(a, b - a)
                words, codes, starts = split_words(some.column("text"))
                group = (2 * np.asarray(some.column("half")) + np.asarray(some.column("toxic"))).astype(np.int64)
                numbers: dict[str, int] = {}
                of_word = [
                    [numbers.setdefault(p[:n], len(numbers)) for p in LETTERS.findall(w) for n in STEMS if len(p) >= n]
                    for w in pc.utf8_lower(words).to_pylist()
                ]
                sizes = np.array([len(stems) for stems in of_word], dtype=np.int64)
                flat, begins = np.array([k for stems in of_word for k in stems], dtype=np.int64), np.cumsum(sizes) - sizes
                # Each text's distinct words, then their stems, each once per text.
                pairs = np.unique(np.repeat(np.arange(len(some)), np.diff(starts)) * max(1, len(words)) + codes)
                owner, word = np.divmod(pairs, max(1, len(words)))
                place = np.arange(sizes[word].sum()) - np.repeat(np.cumsum(sizes[word]) - sizes[word], sizes[word])
                stems = flat[np.repeat(begins[word], sizes[word]) + place]
                pairs = np.unique(np.repeat(owner, sizes[word]) * max(1, len(numbers)) + stems)
                owner, stem = np.divmod(pairs, max(1, len(numbers)))
                counts = np.bincount(stem * 4 + group[owner], minlength=4 * len(numbers)).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.string()), *map(pa.array, counts.T)], ["stem", *columns])

    found = learn.select("text", "half", "toxic").mapInArrow(count, "stem string, " + ", ".join(f"{c} long" for c in columns))
    return found.groupBy("stem").agg(*[F.sum(c).alias(c) for c in columns])


def learn_lexicons(learn: DataFrame) -> dict[int, dict[str, float]]:
    """Log odds of word beginnings in toxic texts: 0 and 1 from the rows of the other half, 2 from all rows."""
    totals = {r[0]: (r[1], r[2]) for r in learn.groupBy("half").agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).collect()}
    counted = materialise(stem_counts(learn).where(F.col("n01") + F.col("n11") >= LEAST_TEXTS), "stems")
    lexicons = {}
    for name, halves in ((0, (1,)), (1, (0,)), (2, (0, 1))):
        toxic, clean = (sum(F.col(f"n{h}{t}") for h in halves) for t in (1, 0))
        all_toxic, all_clean = (sum(totals.get(h, (0, 0))[k] for h in halves) for k in (0, 1))
        odds = F.log((toxic + 0.5) / (all_toxic + 1.0)) - F.log((clean + 0.5) / (all_clean + 1.0))
        found = counted.where(toxic >= LEAST_TEXTS).select("stem", odds.alias("odds"), (odds * toxic).alias("weight")).where(F.col("odds") >= LEAST_ODDS)
        lexicons[name] = {r[0]: r[1] for r in found.orderBy(F.desc("weight"), "stem").limit(ENTRIES).collect()}
    return lexicons


class ToxicityModel:
    """Fitted trees, calibration and lexicon."""

    def __init__(self, labelled: DataFrame, seed: int = 5):
        """``labelled`` has doc_id, text and toxic (0 or 1). Of more than ``LEARN_ROWS`` rows, a hash sample is used."""
        share = min(1.0, LEARN_ROWS / max(1, labelled.count()))
        chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
        known = labelled.where("text is not null and toxic is not null").where(chance < int(share * (1 << 30)))
        learn = materialise(known.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"), F.pmod(F.hash("doc_id"), F.lit(2)).alias("half")), "labelled")
        self.share = learn.agg(F.avg("toxic")).first()[0]
        self.trees = self.steps = None
        if not self.share or self.share == 1:
            return  # nothing to tell apart: every text gets the share of toxic texts
        self.lexicon = learn_lexicons(learn)
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        rows = assembler.transform(with_features(learn, self.lexicon, F.col("half"), ["doc_id", "toxic"], "text"))
        rows = materialise(rows.select("features", F.col("toxic").cast("double").alias("label"), F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(3)).alias("part")), "features")
        fit, check = rows.where("part > 0"), rows.where("part = 0")
        self.assembler = assembler
        self.trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, maxBins=32, minInstancesPerNode=3, seed=seed).fit(fit)
        judged = self.trees.transform(check).select("label", self._raw().alias("raw"))
        if not judged.isEmpty():
            self.steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(judged)

    @staticmethod
    def _raw() -> Column:
        return vector_to_array("probability")[1]

    def score(self, docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
        """``keep`` and score, from 0 to 1, of every row; a null text counts as empty."""
        if self.trees is None:
            return docs.select(*keep, F.lit(float(self.share or 0.0)).alias("score"))
        rows = self.assembler.transform(with_features(docs, {2: self.lexicon[2]}, F.lit(2), keep, text))
        judged = self.trees.transform(rows).withColumn("raw", self._raw())
        judged = self.steps.transform(judged) if self.steps else judged.withColumn("calibrated", F.col("raw"))
        # Calibration gives equal scores to many texts; a small share of the trees' own score keeps these in order.
        return judged.select(*keep, (0.98 * F.col("calibrated") + 0.02 * F.col("raw")).alias("score"))


def is_held_out(key: Column) -> Column:
    """One document in five, by a CRC of its id, is never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, from a model fitted to the labelled documents that aren't held out."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    scored = ToxicityModel(documents.join(labels, "doc_id")).score(documents, ["doc_id"])
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
