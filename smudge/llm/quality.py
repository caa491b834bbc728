"""Quality rules: fixed limits on a text, and a search for outliers among texts of the same language and source.

A text's statistics form a vector. For each language and source, the centre and covariance of the vectors are
estimated by the minimum covariance determinant: from a robust start, the half of the texts nearest to the centre is
taken, centre and covariance are estimated again from it, and so on. Junk can't pull these estimates towards itself
while it is the smaller part of a group, and a text far from the centre by Mahalanobis distance is rejected. Groups too
small for an estimate are judged by that of their language, or of all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smudge.operators.joins import join_dimension
from smudge.session import materialise, read_table

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
#: Share of a group's texts that estimates rest on, rounds, and the least number of texts for an estimate of their own.
CORE_SHARE, ROUNDS, LEAST_TEXTS = 0.5, 4, 50


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once for each row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words in windows of three words that the list holds twice or more."""

    def repeats(sorted_windows: Column) -> Column:
        """Places of the windows whose neighbours in the sorted list have the same hash."""
        return F.sort_array(F.transform(F.filter(
            F.transform(sorted_windows, lambda x, k: F.struct(
                x["i"].alias("i"),
                (F.get(sorted_windows, k - 1)["h"].eqNullSafe(x["h"]) | F.get(sorted_windows, k + 1)["h"].eqNullSafe(x["h"])).alias("same"),
            )),
            lambda x: x["same"],
        ), lambda x: x["i"]))

    def covered(windows: Column) -> Column:
        """Each repeated window adds its words up to the next repeated window's first."""
        numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        new = let(let(numbered, repeats), lambda p: F.transform(p, lambda i, k: F.least(F.lit(3), F.get(p, k + 1) - i)))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    none = F.lit(0).cast("long")
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), F.lit(1), F.size(words) - 2)
    return F.when(F.size(words) < 4, none).otherwise(
        let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(none))
    )


def text_statistics(docs: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """``keep`` and the counts that the rules use, all 0 for a null or empty text.

    n_words; n_repeat_words (see :func:`repeated_words`); word_chars (characters in words); n_symbols; n_lines and
    n_dup_lines (lines with a word, and those equal to an earlier one).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
    ))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    symbols = F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")).cast("long")
    return docs.select(*keep, of_words.alias("_w"), of_lines.alias("_l"), symbols.alias("n_symbols")).select(*keep, "_w.*", "_l.*", "n_symbols")


def features() -> dict[str, tuple[Column, float]]:
    """What the outlier search looks at, each with the least standard deviation that it assumes.

    Groups in which nearly all texts agree in a statistic would otherwise reject the smallest difference.
    """
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "_word_length": (F.log(F.greatest("word_chars", F.lit(1)) / words), 0.05),
        "_symbols": (F.col("n_symbols") / words, 0.05),
        "_repeats": (F.col("n_repeat_words") / words, 0.15),
        "_equal_lines": (F.col("n_dup_lines") / lines, 0.15),
    }


def whitening(floors: Sequence[float]) -> Column:
    """The matrix that turns a centred vector into uncorrelated parts of variance 1, row by row in one array.

    It is the inverse of the lower triangle whose square is the covariance in _c00, _c10, _c11, ... Each entry is
    computed once from those before it.
    """
    size, place, done = len(floors), {}, F.array().cast("array<double>")

    def add(name: tuple, value: Callable[[Callable[..., Column]], Column]) -> None:
        nonlocal done
        done = let(done, lambda v: F.concat(v, F.array(value(lambda *key: v[place[key]]))))
        place[name] = len(place)

    for j in range(size):
        for i in range(j, size):
            spread = F.col(f"_c{i}{j}") + F.lit(floors[j] ** 2 if i == j else 0.0)
            if i == j:
                add(("l", j, j), lambda at: F.sqrt(F.greatest(spread - sum(at("l", j, k) * at("l", j, k) for k in range(j)), F.lit(floors[j] ** 2))))
            else:
                add(("l", i, j), lambda at: (spread - sum(at("l", i, k) * at("l", j, k) for k in range(j))) / at("l", j, j))
    for i in range(size):
        for j in range(i + 1):
            if i == j:
                add(("w", i, i), lambda at: 1 / at("l", i, i))
            else:
                add(("w", i, j), lambda at: -sum(at("l", i, k) * at("w", k, j) for k in range(j, i)) / at("l", i, i))
    return F.slice(done, size * (size + 1) // 2 + 1, size * (size + 1) // 2)


def distance(names: Sequence[str]) -> Column:
    """The squared Mahalanobis distance of the columns ``names`` from _m0, _m1, ... under the matrix _white."""
    parts, at = [], 0
    for j in range(len(names)):
        parts.append(sum(F.col("_white")[at + k] * (F.col(names[k]) - F.col(f"_m{k}")) for k in range(j + 1)))
        at += j + 1
    return sum(F.pow(x, F.lit(2.0)) for x in parts)


def chi_square(share: float, degrees: int) -> float:
    """The value that a chi-square variable stays below with probability ``share`` (Wilson and Hilferty's formula)."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + NormalDist().inv_cdf(share) * part**0.5) ** 3


def core_scale(share: float, degrees: int) -> float:
    """How much larger the variance of normally distributed vectors is than that of the ``share`` nearest to their centre."""
    part = 2 / (9 * (degrees + 2))
    edge = chi_square(share, degrees) / (degrees + 2)
    return share / NormalDist().cdf((edge ** (1 / 3) - 1 + part) / part**0.5)


def beside(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns that ``groups`` has for their ``keys``; null keys are equal."""
    renamed = groups.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    return rows.join(renamed, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]).drop(*(f"_of_{k}" for k in keys))


def dealt_to_estimates(rows: DataFrame) -> DataFrame:
    """Each text once for every estimate that it takes part in: _level, _lang and _source name it, _judges marks its judge.

    A source within a language has an estimate of its own (level 0) from ``LEAST_TEXTS`` texts on. Texts of smaller ones
    are judged by all texts of their language (1), and where these are too few as well, by all texts of the table (2),
    however many. There word lengths count from the language's median: they differ between languages, and a rare
    language is no junk.
    """
    sources = materialise(rows.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_in_source")), "sources")
    sizes = sources.groupBy("_lang").agg(F.sum("_in_source").alias("_in_lang"), F.min("_in_source").alias("_smallest"))
    usual = rows.groupBy("_lang").agg(F.percentile_approx("_word_length", 0.5, 1000).alias("_usual"))
    langs = materialise(beside(sizes, usual, ["_lang"]), "languages")
    rare = not langs.where(F.col("_in_lang") < LEAST_TEXTS).isEmpty()

    own, shared = F.col("_in_source") >= LEAST_TEXTS, F.col("_in_lang") >= LEAST_TEXTS
    levels = F.array(F.when(own, 0), F.when(shared & (F.col("_smallest") < LEAST_TEXTS), 1), F.when(F.lit(rare), 2))
    dealt = beside(beside(rows, langs, ["_lang"]), sources, ["_lang", "_source"]).withColumn("_level", F.explode(F.array_compact(levels)))
    return dealt.withColumns({
        "_judges": F.col("_level") == F.when(own, 0).when(shared, 1).otherwise(2),
        "_word_length": F.col("_word_length") - F.when(F.col("_level") == 2, F.col("_usual")).otherwise(0.0),
        "_lang": F.when(F.col("_level") < 2, F.col("_lang")),
        "_source": F.when(F.col("_level") < 1, F.col("_source")),
    }).drop("_in_source", "_in_lang", "_smallest", "_usual")


def robust_distances(rows: DataFrame, group: Sequence[str], floors: dict[str, float]) -> DataFrame:
    """Add _d2, the squared distance of each row to the core of its group.

    ``rows`` should be saved: each round reads it twice. What is estimated is one row per group.
    """
    names, least = list(floors), list(floors.values())
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    scale = core_scale(CORE_SHARE, len(names))

    def joined(fit: DataFrame) -> DataFrame:
        return beside(rows, fit, group).withColumn("_d2", distance(names))

    def saved(fit: DataFrame) -> DataFrame:
        return materialise(fit.withColumn("_white", whitening(least)).drop(*(f"_c{i}{j}" for i, j in pairs)), "fit")

    middle = rows.groupBy(*group).agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"_m{i}") for i, n in enumerate(names)])
    fit = saved(middle.withColumns({f"_c{i}{j}": F.lit(0.0) for i, j in pairs}))
    for _ in range(ROUNDS):
        near = joined(fit)
        edge = materialise(near.groupBy(*group).agg(F.percentile_approx("_d2", CORE_SHARE, 1000).alias("_edge")), "edge")
        core = beside(near, edge, group).where("_d2 <= _edge")
        fit = saved(core.groupBy(*group).agg(
            *[F.avg(n).alias(f"_m{i}") for i, n in enumerate(names)],
            *[(scale * F.covar_pop(names[i], names[j])).alias(f"_c{i}{j}") for i, j in pairs],
        ))
    return joined(fit)


def judge_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source",
                clean_share: float = 1 - 1e-7) -> DataFrame:
    """The statistics of every row with base_failed, distance (null where that is true) and kept.

    base_failed: fewer than 50 words, or more than half of them in repeated three-word windows; a null or empty text
    fails. Only texts that pass take part in the estimates. A text is rejected beyond the distance within which
    ``clean_share`` of normally distributed vectors lie; :func:`dealt_to_estimates` tells from which centre. Null languages
    and sources form groups of their own; repeated rows count each.
    """
    measures = features()
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = text_statistics(docs.select(F.col(key).alias("_key"), F.col(lang).alias("_lang"), F.col(source).alias("_source"), F.col(text).alias("_text")), ["_key", "_lang", "_source"], "_text")
    rows = materialise(counted.withColumn("base_failed", base).withColumns({n: c for n, (c, _) in measures.items()}), "text-statistics")
    passed = materialise(dealt_to_estimates(rows.where(~F.col("base_failed"))), "passed")
    limit = chi_square(clean_share, len(measures)) ** 0.5
    judged = robust_distances(passed, ["_level", "_lang", "_source"], {n: least for n, (_, least) in measures.items()}).where("_judges").withColumn("distance", F.sqrt("_d2"))
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance"]
    both = judged.select("_key", *names).unionByName(failed.select("_key", *names))
    kept = ~F.col("base_failed") & (F.col("distance") <= limit)
    return both.withColumn("kept", kept).withColumnRenamed("_key", key)


def kept_texts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the texts that :func:`judge_texts` rejects.

    Rows with equal keys go together, if one of them is rejected; rows with null keys stay.
    """
    rejected = judge_texts(docs, key).where("not kept").select(key).distinct()
    return join_dimension(docs, materialise(rejected, "rejected"), key, "left_anti")


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_texts(read_table(spark, sf_dir, "documents"))
