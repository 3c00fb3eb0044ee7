"""Upsert semantics: the merge contract and agreement with a dictionary model."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from freshlake.operators.upsert import upsert, upsert_counts

SCHEMA = "k string, v bigint"


def run(spark, target, source, **kw):
    t = None if target is None else spark.createDataFrame(target, SCHEMA)
    out = upsert(t, spark.createDataFrame(source, SCHEMA), ["k"], **kw)
    return sorted(out.collect(), key=lambda r: (r.k is None, r.k or "", r.v if r.v is not None else -1))


def test_update_insert_keep(spark):
    assert [tuple(r) for r in run(spark, [("a", 1), ("b", 2)], [("b", 3), ("c", 4)])] == [("a", 1), ("b", 3), ("c", 4)]


def test_null_overwrites(spark):
    assert [tuple(r) for r in run(spark, [("a", 1)], [("a", None)])] == [("a", None)]


def test_empty_source_and_absent_target(spark):
    assert [tuple(r) for r in run(spark, [("a", 1)], [])] == [("a", 1)]
    assert [tuple(r) for r in run(spark, None, [("a", 1)])] == [("a", 1)]


def test_null_keys_never_match(spark):
    assert [tuple(r) for r in run(spark, [(None, 1)], [(None, 2)])] == [(None, 1), (None, 2)]


def test_repeated_source_key_fails(spark):
    with pytest.raises(Exception, match="several source rows"):
        run(spark, [("a", 1)], [("a", 2), ("a", 3)])


def test_unlisted_columns(spark):
    t = spark.createDataFrame([("a", 1, "x")], "k string, v bigint, w string")
    s = spark.createDataFrame([("a", 2, "y"), ("b", 3, "z")], "k string, v bigint, w string")
    out = sorted(tuple(r) for r in upsert(t, s, ["k"], update_cols=["v"], insert_cols=["k", "v"]).collect())
    assert out == [("a", 2, "x"), ("b", 3, None)]


def test_counts(spark):
    t = spark.createDataFrame([("a", 1), ("b", 2), (None, 5)], SCHEMA)
    s = spark.createDataFrame([("b", 3), ("c", 4)], SCHEMA)
    r = upsert_counts(t, s, ["k"]).first()
    assert (r.updated, r.inserted, r.untouched) == (1, 1, 1)


keys = st.sampled_from(["a", "b", "c", "d", "e"])
tables = st.dictionaries(keys, st.one_of(st.none(), st.integers(-5, 5)), max_size=5)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=tables, source=tables)
def test_matches_dictionary_model_and_is_idempotent(spark, target, source):
    model = dict(target)
    model.update(source)
    once = run(spark, list(target.items()), list(source.items()))
    assert {r.k: r.v for r in once} == model and len(once) == len(model)
    twice = upsert(spark.createDataFrame([tuple(r) for r in once], SCHEMA), spark.createDataFrame(list(source.items()), SCHEMA), ["k"])
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once), key=str)


def test_null_keys_and_unlisted_columns_together(spark):
    t = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 9, "n")], "k string, v bigint, w string")
    s = spark.createDataFrame([("b", 3, "q"), ("c", None, "r"), (None, 7, "m")], "k string, v bigint, w string")
    out = upsert(t, s, ["k"], update_cols=["v"])
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("a", 1, "x"), ("b", 3, "y"), ("c", None, "r"), (None, 9, "n"), (None, 7, "m")], key=str)


def test_older_versions_never_overwrite(spark):
    schema = "k string, v bigint, w string"
    t = spark.createDataFrame([("a", 5, "x"), ("b", 5, "y"), ("c", None, "z"), ("d", 5, "same")], schema)
    s = spark.createDataFrame([("a", 4, "old"), ("b", 6, "new"), ("c", 1, "first"), ("d", 5, "same")], schema)
    out = upsert(t, s, ["k"], version="v", same_version_must_agree=True)
    assert sorted(map(tuple, out.collect())) == [("a", 5, "x"), ("b", 6, "new"), ("c", 1, "first"), ("d", 5, "same")]
    other = spark.createDataFrame([("d", 5, "other")], schema)
    assert ("d", 5, "other") in [tuple(r) for r in upsert(t, other, ["k"], version="v").collect()]
    with pytest.raises(Exception, match="two different rows"):
        upsert(t, other, ["k"], version="v", same_version_must_agree=True).collect()
