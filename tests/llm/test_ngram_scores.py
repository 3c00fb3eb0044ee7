import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshlake.llm import ngram_scores as ns


def words(text):
    return [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\n", " ").split(" ") if w] + [None]


def slow_base(rows):
    """Add-one unigram scores from plain counts; None is the end of a text."""
    held = lambda i: i is not None and crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not held(i) for w in words(t))
    n, v = sum(counts.values()), len(counts)
    return [(i, held(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), n, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words(t))) for i, t in rows]


def documents(n=400):
    """Made-up texts in which certain words follow each other."""
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)]
    def text():
        at, out = 0, []
        for _ in range(rng.randint(0, 80)):
            at = (at * 7 + 1) % 300 if rng.random() < 0.7 else int(rng.paretovariate(0.6)) % 300
            out.append(vocabulary[at].upper() if rng.random() < 0.1 else vocabulary[at])
        return " ".join(out)
    return [(i, text()) for i in range(n)] + [(n, None), (n + 1, ""), (n + 2, "never seen before"), (3, "same id\nagain"), (None, "no id")]


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("texts")
    spark.createDataFrame(documents(), "doc_id long, text string").write.parquet(str(folder / "documents.parquet"))
    return folder


def check_base(spark, folder):
    rows = ns.document_scores(spark, str(folder)).collect()
    key = lambda r: (str(r[0]), r[2], round(r[5], 6))
    got = sorted([(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows], key=key)
    for g, w in zip(got, sorted(slow_base(documents()), key=key), strict=True):
        assert g[:5] == w[:5] and g[5] == pytest.approx(w[5], abs=1e-6)
    return rows


def test_base_scores_equal_plain_counts(spark, scored):
    rows = check_base(spark, scored)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score < 0 for r in rows)


def test_scores_do_not_depend_on_shards_and_chunks(spark, scored, monkeypatch):
    key = lambda r: (str(r.doc_id), r.n_tokens, round(r.base_score, 6))
    whole = sorted(check_base(spark, scored), key=key)
    monkeypatch.setattr(ns, "SHARD_TOKENS", 500)
    monkeypatch.setattr(ns, "BITS_PER_ENTRY", 60)  # hardly any absent n-gram seems present
    many = sorted(check_base(spark, scored), key=key)
    assert sum(abs(a.score - b.score) < 1e-9 for a, b in zip(whole, many, strict=True)) > 0.5 * len(whole)
    assert sum(r.score for r in many) == pytest.approx(sum(r.score for r in whole), rel=0.01)


def test_rare_words_and_pairs_count_in_a_large_corpus(spark, tmp_path):
    """Nine million training tokens, and two words that occur once in them."""
    held = [i for i in range(1000) if crc32(str(i).encode()) % 7 == 2]
    trained = [i for i in range(1000) if i not in held]
    texts = spark.createDataFrame([(i,) for i in trained[1:91]], "doc_id long").withColumn("text", F.repeat(F.lit("often "), 100_000))
    few = [(trained[0], "seldom met"), (held[0], "seldom met"), (held[1], "met seldom"), (held[2], "never seen")]
    texts.union(spark.createDataFrame(few, "doc_id long, text string")).write.parquet(str(tmp_path / "documents.parquet"))
    score = {r.doc_id: r.score for r in ns.document_scores(spark, str(tmp_path)).where("held_out").collect()}
    assert score[held[0]] > score[held[1]] + 1 > score[held[2]] + 1


def test_filter_returns_the_level_of_each_count():
    grams, n = np.arange(1, 20_001, 10, dtype=np.uint64), 1 + np.arange(2000) % 40
    held = ns.Filter.of(grams, n)
    got = ns.estimated(held.levels(grams))
    want = np.array([1.4 * 2 ** math.floor(math.log2(x)) for x in n])
    assert (got >= want - 1e-9).all() and (got != want).mean() < 0.03
    assert (held.levels(np.arange(10**6, 10**6 + 5000, dtype=np.uint64) * np.uint64(10)) > 0).mean() < 0.03


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert ns.document_scores(spark, str(tmp_path)).count() == 0


def slow_scores(trained, texts):
    """Scores by the interpolated model from plain counts, quantised as the filter does."""
    pairs_of = lambda t: list(zip([None, *words(t)], words(t)))
    singles, pairs = Counter(w for t in trained for w in words(t)), Counter(p for t in trained for p in pairs_of(t))
    held = lambda n: 1.4 * 2 ** math.floor(math.log2(n)) if n else 0.0
    n_tokens = sum(singles.values())
    def probability(before, word):
        first, second = held(singles[before]), held(singles[word])
        follows = min(held(pairs[before, word]), first, second) / first if first else 0
        alone = ns.WORD_WEIGHT * min(second / n_tokens, 1) + (1 - ns.WORD_WEIGHT) / (len(singles) + 1)
        return ns.PAIR_WEIGHT * follows + (1 - ns.PAIR_WEIGHT) * alone
    return [sum(math.log10(probability(*p)) for p in pairs_of(t)) for t in texts]


@pytest.mark.parametrize("sizes", [{}, {"SHARD_TOKENS": 700, "CHUNK_TOKENS": 300, "CHUNKS_AT_ONCE": 2}])
def test_stored_model_scores_another_table(spark, tmp_path, monkeypatch, sizes):
    for name, size in {"BITS_PER_ENTRY": 60, **sizes}.items():  # hardly any absent n-gram seems present
        monkeypatch.setattr(ns, name, size)
    rows = documents()
    trained, others = [t for _, t in rows[:150]], rows[150:]
    ns.store_model(spark.createDataFrame([(t,) for t in trained], "text string"), str(tmp_path / "model"))
    asked = spark.createDataFrame([(n, i, t) for n, (i, t) in enumerate(others)], "place long, score long, text string")
    got = {r.document.place: r for r in ns.score_with_model(asked, str(tmp_path / "model")).collect()}
    assert len(got) == len(others)
    want = slow_scores(trained, [t for _, t in others])
    assert all(got[n].n_tokens == len(words(t)) for n, (_, t) in enumerate(others))
    assert sum(got[n].score == pytest.approx(want[n]) for n in got) > 0.98 * len(want)


def test_stored_model_of_no_texts(spark, tmp_path):
    none = spark.createDataFrame([], "text string")
    ns.store_model(none, str(tmp_path / "model"))
    assert ns.score_with_model(none, str(tmp_path / "model")).count() == 0
    assert ns.score_with_model(spark.createDataFrame([("a b",)], "text string"), str(tmp_path / "model")).first().score == pytest.approx(3 * math.log10(0.6 * 0.05))
