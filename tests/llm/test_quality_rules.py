import random

import pytest
from pyspark.sql import functions as F

from freshlake.llm import quality_rules as qr

TEXTS = [
    None, "", " \n\t\x0b", "one", "a b c d e", "a b c d e a b c d e", "a " * 30, "x a b c d e y a b c d e z a b c d e",
    "same line\nsame line\n\n\n same line\nother", "Ärger & 50% #1 <b> 🙂 $x|y*", "a b\tc\nd e\ra b\x0cc d e", "w1 w2 w3 w4 w5 w6 " * 4,
    " ".join(f"long{i % 2500}" for i in range(6000)),
]


def slow_statistics(text):
    words = [w for w in "".join(" " if c in " \t\n\x0b\f\r" else c for c in text or "").split(" ") if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_counts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = docs.select("i", qr.text_statistics(F.col("text")).alias("s")).select("i", *[f"s.{n}" for n in names]).collect()
    for r in rows:
        assert tuple(r[1:]) == slow_statistics(TEXTS[r.i]), r.i


def documents(spark):
    """Made-up documents of three sources; every tenth is full of symbols."""
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
        rows.append((i, " ".join(w + "##" if i % 10 == 0 else w for w in words), rng.choice(["en", "de"]), rng.choice(["a", "b", None]), 1))
    rows += [(600, None, None, None, 1), (601, "too short", "en", "rare", 1), (602, " ".join(f"fine{i}" for i in range(40)), "xx", "rare", 1), rows[5]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, stats int")


def test_outliers_go_and_clean_documents_stay(spark):
    docs = documents(spark)
    got = qr.quality_verdicts(docs).collect()
    assert len(got) == 604
    for r in got:
        want = r.doc_id == 602 or (r.doc_id < 600 and r.doc_id % 10 != 0)
        assert r.kept == want, r
    kept = qr.keep_good(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in got if r.kept)
    assert qr.quality_verdicts(docs.limit(0)).count() == 0


def test_outliers_of_rare_languages_go(spark):
    """One language has two documents, one of them full of symbols."""
    rare = [(700, " ".join(f"odd{i}##" for i in range(40)), "yy", "rare", 1), (701, " ".join(f"fair{i}" for i in range(40)), "yy", "rare", 1)]
    docs = documents(spark)
    got = {r.doc_id: r.kept for r in qr.quality_verdicts(docs.union(spark.createDataFrame(rare, docs.schema))).collect()}
    assert not got[700] and got[701] and got[602]


def test_estimate_equals_the_moments_of_the_core(spark):
    rng = random.Random(2)
    rows = [("g", *[rng.randint(0, 90) for _ in qr.FEATURES], rng.randint(1, 3)) for _ in range(300)]
    cells = spark.createDataFrame(rows, "peers string, " + ", ".join(f"{f} long" for f in qr.FEATURES) + ", n long")
    model = qr._estimate(cells).first()
    import numpy as np
    x = np.repeat([r[1:-1] for r in rows], [r[-1] for r in rows], axis=0).astype(float)
    cov = qr.CORE_FACTOR * np.cov(x.T, bias=True) + np.diag([s**2 for s in qr.LEAST_SPREAD.values()])
    factor = np.linalg.cholesky(cov)
    for i in range(5):
        assert model[f"m{i}"] == pytest.approx(x[:, i].mean())
        for j in range(i + 1):
            assert model[f"c{i}_{j}"] == pytest.approx(factor[i, j])
    point = cells.limit(1).join(spark.createDataFrame([model]), "peers").select(*qr.FEATURES, qr._squared_distance()).first()
    away = np.array(point[:5]) - x.mean(axis=0)
    assert point[5] == pytest.approx(away @ np.linalg.solve(cov, away))


def test_least_determinant_equals_plain_version(spark):
    """Two thirds of the points lie together, the others spread out on one side, so that the starts differ."""
    import numpy as np
    rng = np.random.default_rng(9)
    x = np.vstack([rng.normal(50, 6, (200, 5)), rng.normal(400, 90, (100, 5))]).round().astype(int)
    rows = [("g", *map(int, v), 1) for v in x]
    cells = spark.createDataFrame(rows, "peers string, " + ", ".join(f"{f} long" for f in qr.FEATURES) + ", n long")
    floor, found = np.diag([s**2 for s in qr.LEAST_SPREAD.values()]), []
    least = np.maximum(1.4826 * np.median(np.abs(x - np.median(x, axis=0)), axis=0), list(qr.LEAST_SPREAD.values()))
    for share in qr.STARTS:
        mean, cov = np.quantile(x, share, axis=0), np.diag(least**2)
        for _ in range(3):
            away = x - mean
            far = np.round(1000 * np.log1p((away * np.linalg.solve(cov, away.T).T).sum(axis=1)))
            core = x[far <= np.quantile(far, qr.CORE_SHARE)]
            mean, cov = core.mean(axis=0), qr.CORE_FACTOR * np.cov(core.T, bias=True) + floor
        found.append((np.linalg.det(cov), mean, np.linalg.cholesky(cov)))
    _, mean, factor = min(found, key=lambda f: f[0])
    assert len({round(f[0]) for f in found}) > 1
    model = qr.least_determinant(cells).first()
    for i in range(5):
        assert model[f"m{i}"] == pytest.approx(mean[i])
        assert [model[f"c{i}_{j}"] for j in range(i + 1)] == pytest.approx(factor[i, : i + 1])
