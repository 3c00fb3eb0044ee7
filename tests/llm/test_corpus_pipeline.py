import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark):
    """Made-up documents: clean ones, copies, some with other spacing, junk, personal data and odd rows."""
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(120))
    clean = [text() for _ in range(120)]
    texts = clean + clean[:20] + [t.replace(" ", "  ") for t in clean[20:30]]
    texts += [" ".join(w + "***" for w in text().split()) for _ in range(10)] + ["again and again " * 50, "short", None, ""]
    texts += [text() + " mail someone@example.com today"]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["web", "books", None]), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA), clean


def test_stages_keep_clean_documents_once_and_drop_the_rest(spark, tmp_path):
    docs, clean = documents(spark)
    at = docs
    seen = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        at = stage(spark, at, str(tmp_path))
        assert at.dtypes == docs.dtypes
        seen.append(sorted(r.doc_id for r in at.collect()))
    good = list(range(150)) + [164]
    assert seen == [sorted(good + [0]), list(range(120)) + [164], list(range(120)) + [164]]
    masked = at.where("doc_id = 164").first()
    assert masked.text.endswith("mail [EMAIL] today") and masked.n_chars == len(masked.text)


def test_whole_run(spark, tmp_path):
    docs, clean = documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "token_ids"] and out.where(F.size("token_ids") == 0).count() == 0
    assert 150 < out.count() < 210  # half as many words again as 121 documents hold


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
