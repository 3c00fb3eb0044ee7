import random

import pytest
from pyspark.sql import functions as F

from freshlake.llm import source_mix as sm


def slow_least_repeats(supply, quotas, max_copies):
    """Words that can be routed with at most 1, 2, ... uses of every pattern, by maximum flow over single words."""
    totals = []
    for copies in range(1, max_copies + 1):
        slots = [s for s, n in quotas.items() for _ in range(n)]
        words = [p for p, n in supply.items() for _ in range(n * copies)]
        owner = {}

        def place(i, seen):
            for w, p in enumerate(words):
                if slots[i] in p and w not in seen:
                    seen.add(w)
                    if w not in owner or place(owner[w], seen):
                        owner[w] = i
                        return True
            return False

        totals.append(sum(place(i, set()) for i in range(len(slots))))
    return totals


def test_routes_fill_quotas_with_least_repetition():
    rng = random.Random(3)
    for _ in range(60):
        sources = ["a", "b", None][: rng.randint(1, 3)]
        supply = {}
        for _ in range(rng.randint(1, 4)):
            supply[tuple(sorted(rng.sample(sources, rng.randint(1, len(sources))), key=str))] = rng.randint(0, 5)
        quotas = {s: rng.randint(0, 9) for s in sources}
        used = sm.route_words(supply, quotas, 2)
        once, twice = slow_least_repeats(supply, quotas, 2)
        assert sum(used.values()) == twice
        assert sum(max(0, used[p] - supply[p]) for p in supply) == twice - once


def test_targets_stop_at_twice_the_size():
    assert sm.share_out({"a": 10, "b": 100, None: 100}) == {"a": 20, "b": pytest.approx((315 - 20) * 2 / 3), None: pytest.approx((315 - 20) / 3)}
    assert sm.share_out({"a": 0}) == {"a": 0} and sm.share_out({}) == {}


def documents(spark):
    """Made-up documents of 0 to 2,000 words in three sources, one of them null."""
    rng = random.Random(5)
    rows = [(i, "w " * int(10 ** rng.uniform(0, 3.3)), rng.choice(["a", "b", None]), i) for i in range(900)]
    rows += [(900, None, "a", 1), (901, "", "empty", 1), (7, "same id again", "b", 2), (None, "no id", "b", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_mix_comes_near_its_targets(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    got = sm.document_mix(spark, str(tmp_path)).toPandas()
    assert len(got) == 904 and (got["taken"] <= 2 * got["size"]).all() and (got["taken"] % got["size"].clip(lower=1) == 0).all()
    for (target, size), rows in got.groupby(["target", "source_size"]):
        assert rows["size"].sum() == size and abs(rows["taken"].sum() - target) <= 10
    again = sm.document_mix(spark, str(tmp_path)).toPandas()
    assert sorted(map(str, again.itertuples(index=False))) == sorted(map(str, got.itertuples(index=False)))


def test_mixed_rows_keep_their_columns_and_repeat(spark):
    docs = documents(spark)
    mixed = sm.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.select(F.sum(sm.count_words(F.col("text")))).first()[0]
    total = docs.select(F.sum(sm.count_words(F.col("text")))).first()[0]
    assert abs(words - 1.5 * total) <= 30
    assert mixed.groupBy("doc_id", "size").count().agg(F.max("count")).first()[0] == 2
    assert sm.mix_documents(docs.limit(0)).count() == 0


def test_overlapping_sources_share_their_documents(spark):
    rows = [(i, 10, ["a"] if i < 50 else ["b", "a", "b"]) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    plan = sm.plan_mix(docs, {"a": 500, "b": 500}, F.col("sources"))
    assert sm.count_copies(docs, plan, F.col("sources")).where("copies = 1").count() == 100
