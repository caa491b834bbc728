"""Language identification in two steps: the language family first, then the language within it.

Closely related languages share most of their letter sequences, so a classifier over all languages spends its weight on
telling families apart. Here each choice has its own linear support vector machines, one for every two options: first
between the families, then between the languages of the chosen one. Features are the shares of letter sequences of two
to four bytes in the whole text, hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smudge.llm.common import by_bytes
from smudge.llm.toxicity import is_held_out
from smudge.session import materialise, read_table

#: Families of languages by code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af fy lb sv da no nb nn is fo",
    "romance": "fr es it pt ca gl ro oc",
    "slavic": "ru uk be bg mk sr hr bs sl cs sk pl",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk tt",
    "indic": "hi mr ne bn as gu pa ur",
    "semitic": "ar he mt am",
    "malay": "id ms jv su tl",
}
#: About so many texts of a language are learned from, and so many languages: the commonest.
LEARN_TEXTS, LEARN_LANGUAGES = 1500, 100
#: Hash buckets of letter sequences (a power of two), and the sequences' bytes.
BUCKETS, LENGTHS = 1 << 15, (2, 3, 4)
#: Text bytes that a Python worker reads at a time; the steps of each fit and the strength of its L2 penalty.
SLICE_BYTES, STEPS, PENALTY = 4 << 20, 10, 1e-2
UNKNOWN = "und"


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members.split()), language)


def letters_of(texts: pa.Array) -> pa.Array:
    """Lower-cased letters with one blank for all between them; empty for null texts and those without letters."""
    words = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+", " ")
    return pc.utf8_trim(words, " ")


def sequences_of(letters: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the buckets of all sequences in order, and where those of each text begin (one entry more).

    Blanks around each text mark its first and last word, and make it long enough for every length.
    """
    padded = pc.binary_join_element_wise("", letters, " ", " ").cast(pa.large_string())
    offsets = np.frombuffer(padded.buffers()[1], dtype=np.int64)[padded.offset : padded.offset + len(padded) + 1]
    raw = np.frombuffer(padded.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]].astype(np.uint32)
    starts = offsets - offsets[0]
    for length in LENGTHS:
        code = np.zeros(len(raw) - length + 1, dtype=np.uint32)
        for k in range(length):
            code = (code << np.uint32(8)) | raw[k : k + len(code)]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - (BUCKETS.bit_length() - 1))
        inside = np.ones(len(raw), dtype=bool)
        for k in range(1, length):
            inside[starts[1:] - k] = False
        yield code[inside[: len(code)]], starts - (length - 1) * np.arange(len(starts))


def margins(letters: pa.Array, weights: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
    """Each text's distance from the border of each machine; ``weights`` has a row per bucket."""
    total, n = np.zeros((len(letters), weights.shape[1])), np.zeros(len(letters))
    for buckets, starts in sequences_of(letters):
        total += np.add.reduceat(weights[buckets], starts[:-1], axis=0)
        n += np.diff(starts)
    return total / n[:, None] + intercepts


class Choice:
    """Support vector machines for every two of some options; the option that wins most of its duels is chosen."""

    def __init__(self, rows: DataFrame, options: dict[str, list[str]]):
        """``rows`` has features and lang; each option stands for some languages."""
        self.options = list(options)
        self.pairs = list(combinations(range(len(options)), 2))
        weights, intercepts = [], []
        for a, b in self.pairs:
            first, second = options[self.options[a]], options[self.options[b]]
            duel = rows.where(F.col("lang").isin(first + second)).select("features", F.col("lang").isin(first).cast("double").alias("label"))
            machine = LinearSVC(maxIter=STEPS, regParam=PENALTY).fit(duel)
            weights.append(machine.coefficients.toArray())
            intercepts.append(machine.intercept)
        self.weights, self.intercepts = np.array(weights, dtype=np.float32).T, np.array(intercepts)

    def choose(self, letters: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The chosen option's number for each text, and how clear its closest duel was, from 0 to 1."""
        rows = np.arange(len(letters))
        if not self.pairs or not len(rows):
            return np.zeros(len(rows), dtype=np.int64), np.ones(len(rows))
        apart = margins(letters, self.weights, self.intercepts)
        won, closest = np.zeros((len(rows), len(self.options))), np.full((len(rows), len(self.options)), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            for option, margin in ((a, apart[:, k]), (b, -apart[:, k])):
                won[:, option] += (margin > 0) + 1e-3 * np.tanh(margin)  # of equally many wins, the clearer ones
                closest[:, option] = np.minimum(closest[:, option], margin)
        best = won.argmax(axis=1)
        return best, 1 / (1 + np.exp(-2 * np.clip(closest[rows, best], -30, 30)))


class LanguageModel:
    """The machines between families and within each family."""

    def __init__(self, labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang"):
        """Learn from about ``LEARN_TEXTS`` texts of each language, chosen by a hash of their key.

        Rows without a text, a letter or a language are passed over.
        """
        known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & F.col(key).isNotNull())
        common = known.groupBy(F.col(lang).alias("lang")).count().orderBy(F.desc("count"), "lang").limit(LEARN_LANGUAGES).collect()
        self.languages = sorted(row["lang"] for row in common)
        if not common:
            return
        shares = F.create_map(*[F.lit(v) for row in common for v in (row["lang"], min(1.0, LEARN_TEXTS / row["count"]))])
        chance = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / F.lit(1 << 30)
        chosen = known.where(chance < F.element_at(shares, F.col(lang))).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
        rows = materialise(self._features(chosen), "language-features")
        families: dict[str, list[str]] = {}
        for language in self.languages:
            families.setdefault(family_of(language), []).append(language)
        self.families = list(families.values())
        self.first = Choice(rows, families)
        self.within = [Choice(rows, {m: [m] for m in members}) for members in self.families]

    @staticmethod
    def _features(rows: DataFrame) -> DataFrame:
        """lang and the shares of the buckets in its text, as a sparse vector."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b in by_bytes(batch.column(1), SLICE_BYTES):
                    letters = letters_of(batch.column(1).slice(a, b - a))
                    some = pc.not_equal(letters, "")
                    letters, names = letters.filter(some), batch.column(0).slice(a, b - a).filter(some)
                    if not len(letters):
                        continue
                    found = list(sequences_of(letters))
                    buckets, shares = [], []
                    for k in range(len(letters)):
                        own, counts = np.unique(np.concatenate([c[s[k] : s[k + 1]] for c, s in found]), return_counts=True)
                        buckets.append(own.astype(np.int32))
                        shares.append(counts / counts.sum())
                    columns = [names, pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "buckets", "shares"])

        vector = F.udf(lambda buckets, shares: Vectors.sparse(BUCKETS, buckets, shares), VectorUDT())
        counted = rows.select("lang", "text").mapInArrow(count, "lang string, buckets array<int>, shares array<double>")
        return counted.select("lang", vector("buckets", "shares").alias("features"))

    def judge(self, texts: pa.Array) -> pa.Array:
        """A struct of lang and score for each text."""
        kind = [pa.field("lang", pa.string()), pa.field("score", pa.float64())]
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        for a, b in by_bytes(texts, SLICE_BYTES) if self.languages else ():
            letters = letters_of(texts.slice(a, b - a))
            rows = np.flatnonzero(np.asarray(pc.not_equal(letters, "")))
            letters = letters.take(pa.array(rows))
            family, clear = self.first.choose(letters)
            for f in np.unique(family):
                own = np.flatnonzero(family == f)
                member, clearer = self.within[f].choose(letters.take(pa.array(own)))
                names[a + rows[own]] = np.array(self.families[f], dtype=object)[member]
                scores[a + rows[own]] = np.minimum(clear[own], clearer)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], fields=kind)

    def predict(self, text: Column) -> Column:
        """A struct of lang and score (0 to 1, the closest decision's clearness) for each whole text.

        A null text or one without letters gets ``und`` and 0, and so does every text if nothing was learned.
        """
        @F.arrow_udf("lang string, score double")
        def apply(texts: pa.Array) -> pa.Array:
            return self.judge(texts)

        return apply(text)


def documents_by_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))
    found = LanguageModel(documents.where(~held_out)).predict(F.col("text"))
    judged = documents.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
