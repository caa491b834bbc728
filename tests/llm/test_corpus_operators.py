"""The corpus operators against brute-force versions, exact round trips and odd rows (nulls, repeats, empty tables)."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from smudge.llm import mixing, neighbours, packing, passages, quality, sharding, token_counts, tokens, toxicity, url_rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: odd spacing, marks of special tokens, several scripts, and none at all.
ODD_TEXTS = [
    None, "", " \t\n", "a", "Don't  stop!! it's 42%\n\n<|endoftext|> <s>x</s>", "e\u0301té \u00a0 \x1c y", "漢字 かな 🙂🙂 ÿ Ÿ",
    "word " * 6000, "  two  blanks  ", "a\rb\x0bc\x0cd",
]


def sentence(rng, words=10):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


def docs_of(spark, texts, source="s", lang="en"):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_token_pieces_equal_the_tokenizer_and_pack_without_gaps(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokens.token_pieces(docs_of(spark, ODD_TEXTS), path, 500)
    packed = packing.pack(pieces.withColumn("offset", F.lit("clashing name")), 500).collect()
    tokenizer, whole = Tokenizer.from_file(path), defaultdict(dict)
    for r in packed:
        whole[r.doc_id][r.piece] = np.frombuffer(r.token_ids, dtype="<u4").tolist()
        assert r.length == len(whole[r.doc_id][r.piece]) and r.start == 500 * r.piece
    for i, text in enumerate(ODD_TEXTS):
        ids = [x for k in sorted(whole[i]) for x in whole[i][k]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    ends = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 500 and len(ends) <= sum(ends.values()) // 500 + 2


@pytest.mark.parametrize("copies", [1, 50])
def test_configurations_cover_each_length_and_waste_little(copies):
    rng = np.random.default_rng(1)
    histogram = {int(n): c * copies for n, c in Counter(np.minimum(rng.lognormal(5, 1, 800).astype(int) + 1, 1024).tolist()).items()}
    covered, sequences = Counter(), 0
    for chosen, times in packing.solve_configurations(histogram, 1024):
        assert sum(n * c for n, c in chosen) <= 1024
        sequences += times
        covered.update({n: c * times for n, c in chosen})
    assert covered == histogram
    assert sequences <= 1.01 * sum(n * c for n, c in histogram.items()) / 1024 + 2
    assert packing.solve_configurations({}, 1024) == []


def test_token_counts_equal_the_model_on_whole_texts(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = [*ODD_TEXTS, "ab  cd ▁ ef " * 20_000]
    for r in token_counts.count_tokens(docs_of(spark, texts), path).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert r.over_limit == (r.n_tokens > 4096)


def test_url_rules_with_and_without_index_agree(spark):
    rules = [*url_rules.CRAWL_RULES, *map(url_rules.host_word, url_rules.BLOCKED_HOST_WORDS)]
    hosts = ["example.org", "a.EXAMPLE.org", "notexample.org", "x.com", "casino-win.net", "mycasino.net", "org", "spam.io:80"]
    paths = ["", "/", "/en/1", "/en/12?x=/es/", "/es/a#b", "/fr/", "/de/?q", "/EN/1", "?a://b"]
    urls = [None, "", "no scheme", "http://", *(f"http://{h}{p}" for h in hosts for p in paths)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_rules.judge_urls(pages, rules).collect():
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        assert (r.host, r.path) == (host.lower(), re.split("[?#]", rest[len(host):])[0])
        fits = [x for x in rules if re.search(x.expression, r.host + r.path)]
        best = max(fits, key=lambda x: len(x.name or ""), default=None)
        assert (r.rule, r.verdict) == ((best.name, best.verdict) if best else (None, "allow"))


def test_resharding_moves_no_more_than_it_must(spark):
    flow = sharding.cheapest_flow([90, 10, 20], [40, 40, 40], 1.0 - np.eye(3))
    assert flow.sum(axis=1).tolist() == [90, 10, 20] and flow.sum(axis=0).tolist() == [40, 40, 40]
    assert np.trace(flow) == 40 + 10 + 20
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 50 + 1).alias("size"), F.when(F.col("id") % 4 > 0, 0).otherwise(1).alias("old"), F.lit("x").alias("slot"))
    got = sharding.reshard(rows, [1, 1, 2], "size", "old").collect()
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(3)]
    assert len(got) == 4000 and np.allclose(np.array(sizes) / sum(sizes), [0.25, 0.25, 0.5], atol=0.005)
    for s in range(3):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))


def test_neighbours_match_brute_force_on_few_and_recall_on_many(spark):
    rng = np.random.default_rng(0)
    data = rng.standard_normal((600, 16)).round(1)
    data[100:130] = data[3]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q, got in found.items():
        scores = data @ data[q]
        want = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        hits += len(set(want) & {i for i, _ in got})
        assert np.allclose([s for _, s in got], [scores[i] for i, _ in got]) and len(got) == 5
    assert len(found) == 30 and hits >= 0.9 * 150
    few = table.where("vec_id < 3")
    assert neighbours.nearest(few, few, k=5).count() == 6
    assert neighbours.nearest(few.limit(0), few.limit(0)).count() == 0


def test_word_beginnings_are_counted_once_per_text(spark):
    texts = ["Stupidly stupid, STUPID!", "", None, "stupid-looking weather", "a b c", "\t weather weather"]
    rows = [(t, k % 2, k // 2 % 2) for k, t in enumerate(texts * 2)]
    want: dict[str, list[int]] = {}
    for text, half, toxic in rows:
        parts = toxicity.LETTERS.findall((text or "").lower())
        for stem in {p[:n] for p in parts for n in toxicity.STEMS if len(p) >= n}:
            want.setdefault(stem, [0, 0, 0, 0])[2 * half + toxic] += 1
    counted = toxicity.stem_counts(spark.createDataFrame(rows, "text string, half int, toxic int"))
    assert {r.stem: [r.n00, r.n01, r.n10, r.n11] for r in counted.collect()} == want
    assert toxicity.stem_counts(spark.createDataFrame([], "text string, half int, toxic int")).isEmpty()


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    # Made-up texts; the toxic ones hold insults.
    texts = [sentence(rng, 40) + (" You stupid idiot, you worthless loser." if i % 5 == 0 else "") for i in range(400)]
    docs = docs_of(spark, [*texts, None, "", "!!"])
    labelled = docs.where("doc_id < 250").withColumn("toxic", (F.col("doc_id") % 5 == 0).cast("int"))
    scores = {r.doc_id: r.score for r in toxicity.ToxicityModel(labelled).score(docs, ["doc_id"]).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 5 == 0) for i in range(250, 400)) >= 145
    one_class = toxicity.ToxicityModel(labelled.where("toxic = 0"))
    assert {r.score for r in one_class.score(docs, ["doc_id"]).collect()} == {0.0}


def test_mix_reaches_its_targets_and_agrees_with_itself(spark):
    rows = [(i, "w " * (i % 40 + 1), "en", s, 0) for k, (s, n) in enumerate([("a", 900), ("b", 300), ("c", 30), (None, 300)]) for i in range(k * 1000, k * 1000 + n)]
    docs = spark.createDataFrame([*rows, (9000, None, None, "a", None)], DOCS)
    size = Counter()
    for r in rows:
        size[r[3]] += len(r[1].split())
    total, weight, full = sum(size.values()), {"a": 1, "b": 2, "c": 3, None: 1}, set()
    while True:
        rest = total - sum(3 * size[s] for s in full)
        share = rest / sum(w for s, w in weight.items() if s not in full)
        over = {s for s in size if s not in full and share * weight[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    want = {s: 3 * size[s] if s in full else share * weight[s] for s in size}
    sizes = docs.select("source", F.size(F.split("text", " ")).alias("size")).withColumn("size", F.greatest(F.col("size") - 1, F.lit(0)))
    assert {r.source: pytest.approx(r.target) for r in mixing.source_targets(sizes).collect()} == want
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken, most = Counter(), Counter()
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
        most[r.doc_id] += 1
    assert max(most.values()) <= 3 and all(abs(taken[s] / want[s] - 1) < 0.03 for s in want)
    assert sorted(r.doc_id for r in mixing.mix(docs.repartition(5)).collect()) == sorted(most.elements())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_keeps_columns_of_any_name(spark):
    docs = docs_of(spark, ["a b c"] * 5).withColumns({c: F.lit(f"own {c}") for c in ("_copy", "_source", "rate", "key", "col")})
    rows = mixing.mix(docs).collect()
    assert rows and all(r[c] == f"own {c}" for r in rows for c in ("_copy", "_source", "rate", "key", "col"))


def brute_groups(texts, words, percent):
    sets = []
    for text in texts:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_quality_statistics_equal_brute_force_and_junk_is_far(spark):
    rng = random.Random(3)
    clean = ["\n".join(sentence(rng, 12) for _ in range(rng.randint(6, 12))) for _ in range(200)]
    junk = [" ".join(w + "###" for w in t.split()) for t in clean[:20]]
    repeats = ["a b c a b c x\na\na\n \n", "x x x x", "a b c", "spam spam eggs " * 30]
    texts = [*clean, *junk, *repeats, *ODD_TEXTS]
    docs = docs_of(spark, texts).withColumn("distance", F.lit("clashing name"))
    for r in quality.judge_texts(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + d for k, x in enumerate(zip(words, words[1:], words[2:])) if windows[x] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert r.kept == (r.doc_id < 200)
    assert quality.kept_texts(docs).count() == 200
    assert quality.judge_texts(docs.limit(0)).count() == 0


def test_junk_is_far_while_it_is_the_smaller_part_of_a_group(spark):
    rng = random.Random(5)
    # Made-up texts; two fifths of them have marks in every word.
    texts = [" ".join(w + "###" * (i % 5 < 2) for w in sentence(rng, 80).split()) for i in range(200)]
    assert {r.doc_id for r in quality.judge_texts(docs_of(spark, texts)).where("kept").collect()} == {i for i in range(200) if i % 5 > 1}


def test_small_sources_and_rare_languages_are_searched_for_junk(spark):
    rng = random.Random(8)
    # Made-up texts: "de" has small sources only, "it" and "fi" few texts, and "fi" words of three times the length.
    groups = [("de", f"s{i % 9}") for i in range(90)] + [("it", "s0")] * 6 + [("fi", None)] * 6
    texts = [" ".join(w * (1 + 2 * (lang == "fi")) + "###" * (i % 6 == 0) for w in sentence(rng, 80).split()) for i, (lang, _) in enumerate(groups)]
    docs = spark.createDataFrame([(i, t, *g, len(t)) for i, (t, g) in enumerate(zip(texts, groups))], DOCS)
    assert {r.doc_id for r in quality.judge_texts(docs).where("kept").collect()} == {i for i in range(102) if i % 6}


def test_repeated_passages_go_and_everything_else_stays(spark):
    rng = random.Random(6)
    passage = " ".join(sentence(rng, 12) for _ in range(5))
    licence = "Released under a licence."
    own = [" ".join(sentence(rng, 12) for _ in range(6)) for _ in range(4)]
    texts = [f"{own[0]} {passage} {licence}", f"{licence}\n{own[1]}\n{passage.upper()}", f"{passage} {own[2]}", own[3], own[3], None, ""]
    docs = docs_of(spark, texts)
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    assert got[0].text == texts[0] and got[3].text == own[3] and got[4].text == "" and got[5].text is None and got[6].text == ""
    assert own[1] in got[1].text and licence in got[1].text and passage.upper() not in got[1].text and got[2].text == own[2]
    for i, r in got.items():
        kept = texts[i]
        for span in reversed(r.removed):
            kept = kept[: span.start] + kept[span.end :]
        assert kept == r.text
    twice = docs.where("doc_id = 3")
    assert {r.text for r in passages.drop_repeated_passages(twice.unionAll(twice)).collect()} == {own[3]}
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_no_passage_of_fifty_words_stays_in_two_documents(spark):
    rng = random.Random(16)
    shared = [" ".join(sentence(rng, rng.randint(6, 18)) for _ in range(9)).split() for _ in range(4)]
    texts, own = [], []
    for _ in range(60):
        # Made-up copies: 50 to 70 words that begin and end anywhere, also inside sentences.
        passage, size = rng.choice(shared), rng.randint(50, 70)
        at = rng.randrange(max(1, len(passage) - size))
        before, after = (" ".join(sentence(rng, 14) for _ in range(3)).rstrip(".") for _ in range(2))
        texts.append(f"{before} {' '.join(passage[at : at + size])} {after}")
        own.append((before, after))
    texts += ["", None, "one line\n" * 3]
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs_of(spark, texts)).collect()}
    seen = set()
    for i, old in enumerate(texts):
        kept = old
        for span in reversed(got[i].removed):
            kept = kept[: span.start] + kept[span.end :]
        assert kept == got[i].text
        words = passages.WORDS.findall((kept or "").lower())
        runs = {tuple(words[k : k + 50]) for k in range(len(words) - 49)}
        assert not runs & seen
        seen |= runs
    for i, (before, after) in enumerate(own):
        assert got[i].text.startswith(before) and got[i].text.endswith(after)
    assert any(r.removed for r in got.values()) and got[0].text == texts[0]
