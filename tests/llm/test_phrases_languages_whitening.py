"""Phrases, languages and whitened vectors against brute-force versions, held-out texts and odd rows."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from smudge.llm import collocations, languages, whitening

# Made-up texts: marks, odd spaces, other scripts, a phrase of equal words, and none at all.
ODD_TEXTS = [None, "", " .. ", "New York, new york!\x0bnew\tyork", "a a a a a a", "É É é, ab c 漢字 漢字", "x" * 50_000]


def counted_phrases(rows, longest, least, best, cover):
    """The phrases by plain counting in dictionaries."""
    counts, words, firsts = defaultdict(Counter), Counter(), {}
    for key, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, longest + 1):
                for i in range(len(found) - k + 1):
                    phrase = tuple(found[i : i + k])
                    counts[lang][phrase] += 1
                    firsts[lang, phrase] = min(firsts.get((lang, phrase), key), key)
    result = []
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        scored = []
        for p, a in frequent.items():
            if p not in longer or 100 * longer[p] < cover * a:
                score, k = min((1000 * a * words[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]], firsts[lang, p]))
        result += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s, d) for i, (s, a, p, l, r, d) in enumerate(sorted(scored)[:best])]
    return sorted(result)


@pytest.mark.parametrize("cover", [100, 60])
def test_phrases_equal_plain_counting(spark, monkeypatch, cover):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 3000)
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["of", "The", "york", "new", "x.", "a,b", "é"], k=rng.randint(0, 60))) for _ in range(120)] + ODD_TEXTS
    rows = [(i, t, rng.choice(["en", "fr", None])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    got = collocations.collocations(docs, longest=4, least=4, best=30, cover=cover).collect()
    assert sorted(map(tuple, got)) == counted_phrases(rows, 4, 4, 30, cover)


def test_slices_of_a_task_share_the_rows_of_their_phrases(monkeypatch):
    monkeypatch.setattr(collocations, "HELD_ROWS", 12)
    names = ["lang", "phrase", "times", "first_doc"]
    slices = [pa.RecordBatch.from_pydict(dict(zip(names, [["en", "en"], ["", "a b"], [5, 2], [9, 8 - i]]))) for i in range(6)]
    rows = [tuple(row.values()) for batch in collocations.summed(iter(slices)) for row in batch.to_pylist()]
    assert sorted(rows) == [("en", "", 30, 9), ("en", "a b", 12, 3)]


def test_phrases_survive_colliding_fingerprints(spark, monkeypatch):
    """With fingerprints of four bits, every phrase passes for a frequent one."""
    exact = collocations.Runs.fingerprints
    monkeypatch.setattr(collocations.Runs, "fingerprints", lambda self, starts, length: exact(self, starts, length) & np.uint64(15))
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=30)), "en") for i in range(40)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    runs = collocations.Runs(texts.select("text").toArrow().column(0).combine_chunks(), texts.select("lang").toArrow().column(0).combine_chunks())
    assert len(np.unique(runs.fingerprints(runs.starts(2), 2))) <= 16
    got = collocations.collocations(texts, longest=3, least=5, best=None).collect()
    assert sorted(map(tuple, got)) == counted_phrases(rows, 3, 5, None, 100)


def test_phrases_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def invented_language(seed):
    """Texts of made-up words from a few syllables; languages with close seeds share most of these."""
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    common, own = random.Random(seed // 10).sample(syllables, 25), random.Random(seed).sample(syllables, 12)
    rng = random.Random(seed + 1000)
    return lambda words: " ".join("".join(rng.choices(common + own, k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def test_languages_of_held_out_texts(spark):
    speak = {"en": invented_language(10), "de": invented_language(11), "fr": invented_language(20), "xx": invented_language(30)}
    rows = [(i, speak[lang](60), lang) for i in range(80) for lang in speak]
    # Rows that nothing can be learned from.
    rows += [(1, None, "en"), (2, "12 34 !", "de"), (3, speak["en"](60), None), (None, speak["fr"](60), "de")]
    model = languages.LanguageModel(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == sorted(speak) and ["de", "en"] in model.families
    new = [(lang, speak[lang](80)) for lang in speak for _ in range(25)]
    odd = [("und", None), ("und", ""), ("und", "42 — !\n"), ("fr", speak["fr"](30_000)), (None, "ż"), (None, "漢字")]
    judged = spark.createDataFrame(new + odd, "lang string, text string").select("lang", model.predict("text").alias("found")).collect()
    assert all(0 <= r.found.score <= 1 and r.found.lang in [*speak, "und"] for r in judged)
    assert np.mean([r.lang == r.found.lang for r in judged if r.lang]) > 0.97
    assert all(r.found.lang == r.lang for r in judged if r.lang == "und") and judged[-1].found.lang != "und"


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([(1, "Bonjour", "fr")], "fr")])
def test_languages_without_a_choice(spark, rows, expected):
    model = languages.LanguageModel(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    text = spark.createDataFrame([("hello",)], "text string")
    assert text.select(model.predict("text").alias("found")).first().found.lang == expected


def test_slices_of_the_spectrum_find_each_eigenvalue():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    spectrum = np.concatenate([[9, 9, 9, 7, 7 - 1e-9, 5], np.linspace(4, 1, 14), np.zeros(10)])
    matrix = basis @ np.diag(spectrum) @ basis.T
    matrix = (matrix + matrix.T) / 2
    for shift in (-1, 0.5, 4.5, 8, 10):
        assert whitening.eigenvalues_below(matrix, shift) == (spectrum < shift).sum()
    values, rows = whitening.leading_components(matrix, 25)
    assert np.allclose(values, spectrum[:20], atol=1e-11)
    assert np.allclose(rows @ rows.T, np.eye(20), atol=1e-10) and np.allclose(rows @ matrix, values[:, None] * rows, atol=1e-10)
    # Rows and columns that need a pivot of two rows.
    assert whitening.eigenvalues_below(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(6)
    x = np.round(rng.standard_normal((400, 6)) * [90, 50, 20, 9, 3, 0] + 1_000_000).astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([x, np.tile(x[:1], (300, 1))]))]  # one vector is repeated
    table = spark.createDataFrame(rows, "id long, x array<long>").repartition(6)
    fitted = whitening.fit_whitening(table, "x")
    distinct = np.unique(x, axis=0)
    assert fitted.n == len(distinct) and (fitted.sums == distinct.sum(axis=0)).all() and len(fitted.values) == 5
    assert np.allclose(np.cov(fitted.whitened(distinct).T, bias=True), np.eye(5), atol=1e-9) and fitted.identity_error < 1e-9
    placed = table.select("id", whitening.whiten(fitted, "x").alias("w")).collect()
    for r in placed:
        own = [len(distinct) * a - int(b) for a, b in zip(rows[r.id][1], fitted.sums)]
        assert r.w.deviation == sum(d * d for d in own)
    assert whitening.fit_whitening(table.limit(0), "x") is None
    assert len(whitening.fit_whitening(table.where("id >= 400"), "x").values) == 0


def test_fixed_point_leaves_out_what_is_no_vector(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(None,), ([],), ([1.0, None],), ([nan, 1.0],), ([-inf, 1.0],), ([1e300, 0.0],), ([-0.01, 1.5],)]
    got = spark.createDataFrame(rows, "v array<double>").select(whitening.fixed_point("v").alias("x")).collect()
    assert [r.x for r in got] == [None] * 6 + [[999_999, 1_000_096]]


def test_runs_of_words_take_little_memory_at_a_time():
    text = " ".join(f"w{i}" for i in range(200))
    rows = pa.RecordBatch.from_arrays([pa.array([text] * 9000), pa.array(["en"] * 9000), pa.array(range(9000))], ["text", "lang", "key"])
    tracemalloc.start()
    n = sum(len(runs.fingerprints(runs.starts(2), 2)) for runs, _ in collocations.slices([rows]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 9000 * 199
    assert peak < 100 << 20
