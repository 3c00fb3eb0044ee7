import random
from zlib import crc32

import numpy as np

from freshlake.llm import quality_classifier as qc


def documents(n=600):
    """Made-up texts; bad ones are shouted, repeat words or are full of marks."""
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    rows = []
    for i in range(n):
        words, bad = rng.choices(vocabulary, k=rng.randint(12, 90)), rng.random() < 0.3
        if bad:
            spoil = rng.choice([lambda w: w + "!!", lambda w: f"{w} {w}", lambda w: f"{w} |"])
            words = [spoil(w) for w in words]
        rows.append((i, " ".join(words), int(not bad)))
    return rows


def test_features_are_scaled_and_see_repetition():
    place, value = qc.features(b"One one two!! two??")
    assert np.isclose((value**2).sum(), 1) and len(place) == len(set(place)) and place.max() < qc.PLACES
    assert set(qc.features(b"new new")[0]) & set(qc.features(b"other other")[0])
    assert len(qc.features(None)[0]) == len(qc.features(b" \n")[0]) == 0


def test_held_out_documents_are_told_apart(spark, tmp_path):
    rows = documents()
    odd = [(900, None), (901, ""), (902, "word " * 60_000), (5, rows[5][1]), (None, "no id")]
    spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, y) for i, _, y in rows] + [(900, None), (7777, 1), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    got = qc.document_quality_scores(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    truth = {i: y for i, _, y in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in got if r.doc_id is not None)
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.9
    assert len({r.score for r in got if r.doc_id == 5}) == len({r.score for r in got if r.doc_id in (900, 901)}) == 1


def test_no_labels_give_even_scores(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    weights = qc.fit(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert docs.select(qc.score(spark, docs.text, weights)).first()[0] == 0.5
