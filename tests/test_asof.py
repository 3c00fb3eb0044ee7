import pytest

from freshlake.operators.asof import join_as_of

ENTRY = "k string, v long, form string"


def joined(spark, facts, entries):
    out = join_as_of(spark.createDataFrame(facts, "k string, v long, n int"), spark.createDataFrame(entries, ENTRY), "k", "v", ["form"], "since")
    return sorted((r.n, r.form, r.since) for r in out.collect())


def test_each_fact_takes_the_last_entry_before_it(spark):
    entries = [("a", 10, "x"), ("a", 20, None), ("a", 20, None), ("b", 15, "y"), (None, 5, "z"), ("a", None, "never")]
    facts = [("a", 9, 1), ("a", 10, 2), ("a", 19, 3), ("a", 25, 4), ("a", 25, 4), ("A", 25, 5), (None, 25, 6), ("b", None, 7)]
    assert joined(spark, facts, entries) == [(1, None, None), (2, "x", 10), (3, "x", 10), (4, None, 20), (4, None, 20), (5, None, None), (6, None, None), (7, None, None)]


def test_contradicting_entries_fail(spark):
    with pytest.raises(Exception, match="two different entries"):
        joined(spark, [("a", 9, 1)], [("a", 1, "x"), ("a", 1, "y")])
