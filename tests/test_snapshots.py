"""Snapshot promotion, flattening, history and current state on small made-up envelopes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freshlake.operators import snapshots as s
from freshlake.specs import BIKE_STATUS, STATION_STATUS
from helpers import bike, bike_envelopes


def keys(df, col="bike_id"):
    return sorted((r[col], r["last_updated"]) for r in df.collect())


def test_promotion_keeps_newest_and_absent_keys(spark):
    env = bike_envelopes(spark, [(0, 100, [bike("a"), bike("b")], "f1"), (20, 200, [bike("b"), bike("c")], "f2")])
    assert keys(s.feed_history(BIKE_STATUS, env)) == [("a", 100), ("b", 100), ("b", 200), ("c", 200)]
    assert keys(s.feed_current(BIKE_STATUS, env)) == [("a", 100), ("b", 200), ("c", 200)]


def test_late_envelope_never_enters(spark):
    env = bike_envelopes(spark, [(0, 200, [bike("b"), bike("c")], "f1"), (20, 150, [bike("d")], "f2")])
    assert keys(s.feed_history(BIKE_STATUS, env)) == [("b", 200), ("c", 200)]
    # The backfill takes every envelope, late ones included.
    assert keys(s.feed_backfill(BIKE_STATUS, env)) == [("b", 200), ("c", 200), ("d", 150)]


def test_envelopes_landed_together_judge_each_other(spark):
    # Both land at the same instant: the older one is outdated by the newer one.
    env = bike_envelopes(spark, [(0, 300, [bike("x")], "f1"), (0, 250, [bike("y")], "f2")])
    assert keys(s.feed_history(BIKE_STATUS, env)) == [("x", 300)]


def test_identical_repeats_collapse_and_split_snapshots_join(spark):
    env = bike_envelopes(spark, [
        (0, 200, [bike("b"), bike("b"), bike("c")], "f1"),
        (5, 200, [bike("a"), bike("b")], "f2"),
        (5, 200, [bike("a"), bike("b")], "f2"),  # the same file landed twice
    ])
    assert keys(s.feed_history(BIKE_STATUS, env)) == [("a", 200), ("b", 200), ("c", 200)]


def test_conflicting_rows_at_newest_version_fail(spark):
    env = bike_envelopes(spark, [(0, 200, [bike("b", lat=1.0), bike("b", lat=2.0)], "f1")])
    with pytest.raises(Exception, match="two different rows"):
        s.feed_current(BIKE_STATUS, env).collect()


def test_empty_and_null_payloads(spark):
    env = bike_envelopes(spark, [(0, 100, [bike("a")], "f1"), (10, 200, [], "f2"), (20, 200, None, "f3"),
                                 (30, None, [bike("z")], "f4")])
    assert keys(s.feed_history(BIKE_STATUS, env)) == [("a", 100)]
    found = s.empty_snapshots(BIKE_STATUS, env).collect()
    assert [(r.feed, r.last_updated, r.envelopes) for r in found] == [("free_bike_status", 200, 2)]


def test_newest_envelope_is_one_file(spark):
    env = bike_envelopes(spark, [(0, 200, [bike("a")], "f1"), (5, 200, [bike("b")], "f2"), (1, 100, [bike("c")], "f3")])
    top = s.newest_envelope(env).collect()
    assert [r.source_file for r in top] == ["f2"]
    assert sorted(r.source_file for r in s.latest_snapshot(env).collect()) == ["f1", "f2"]


def test_flatten_types_flags_and_timestamps(spark):
    env = bike_envelopes(spark, [(0, 1707566400, [bike("a", reserved="1", disabled="TRUE"), bike("b", reserved="0", disabled="false")], "f")])
    rows = {r.bike_id: r for r in s.flatten_entities(BIKE_STATUS, env).collect()}
    assert rows["a"].is_reserved is True and rows["a"].is_disabled is True
    assert rows["b"].is_reserved is False and rows["b"].is_disabled is False
    assert rows["a"].rental_uris == '{"app":"app://a"}'
    ts = s.flatten_entities(BIKE_STATUS, env).select(F.date_format("last_updated_ts", "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert ts == "2024-02-10 12:00:00"


def test_absent_field_gives_typed_null(spark):
    schema = ("source_file string, landed_at timestamp, data struct<stations:array<struct<station_id:string,"
              "num_bikes_available:bigint,is_installed:string,last_reported:bigint>>>, last_updated bigint, ttl bigint, version string")
    env = spark.createDataFrame(
        [("f", dt.datetime(2024, 5, 6), {"stations": [("s1", 3, "true", 1707566000)]}, 1707566400, 60, "2.3")], schema)
    flat = s.flatten_entities(STATION_STATUS, env)
    row = flat.first()
    assert row.num_scooters_available is None and row.is_installed == 1
    assert dict(flat.dtypes)["num_scooters_available"] == "bigint"
    assert flat.columns == STATION_STATUS.history_columns


def test_running_max_spans_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 5, 6, 23), 5), (dt.datetime(2024, 5, 7, 1), 3), (dt.datetime(2024, 5, 7, 2), 9),
         (dt.datetime(2024, 5, 9, 0), None)], "t timestamp, v bigint")
    got = sorted((r.t, r.m) for r in s.running_max(df, "t", "v", "m").collect())
    assert [m for _, m in got] == [5, 5, 9, 9]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_polls_are_not_shuffled_to_learn_which_are_promoted(spark):
    """A poll holds thousands of bikes, so it stays where it is even if the marks exceed the broadcast limit."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, -1)
    try:
        polls = bike_envelopes(spark, [(0, 200, [bike("a")], "f1"), (5, 100, [bike("b")], "f2"), (9, 300, [bike("c")], "f3")])
        kept = s.promote(polls)
        assert "SortMergeJoin" not in _plan(kept)
        assert sorted(r.last_updated for r in kept.collect()) == [200, 300]
    finally:
        spark.conf.set(key, before)


def test_entities_are_counted_from_one_field(spark, workdir):
    rows = [(0, 100, [bike("a"), bike(None)], "f1"), (5, 200, [], "f2"), (9, 300, None, "f3")]
    bike_envelopes(spark, rows).write.parquet(f"{workdir}/polls")
    polls = spark.read.parquet(f"{workdir}/polls")
    sizes = s.snapshot_sizes(BIKE_STATUS, polls)
    assert "bike_id" in _plan(sizes) and "rental_uris" not in _plan(sizes)
    assert sorted(tuple(r) for r in sizes.collect()) == [(100, 2, 1), (200, 0, 1), (300, 0, 1)]


def test_current_state_looks_at_newest_versions_only(spark):
    """Bike a has two places at version 100, which is the newest of bike b but not its own."""
    polls = bike_envelopes(spark, [(0, 100, [bike("a"), bike("a", lat=1.0), bike("b")], "f1"), (5, 200, [bike("a", lat=2.0)], "f2")])
    got = s.feed_current(BIKE_STATUS, polls)
    assert sorted((r.bike_id, r.last_updated, r.lat) for r in got.collect()) == [("a", 200, 2.0), ("b", 100, 45.0)]


def test_first_landed_rows_compare_only_shared_versions(spark):
    env = bike_envelopes(spark, [
        (0, 100, [bike("a"), bike("b")], "f1"),
        (1, 200, [bike("a"), bike("a"), bike("b")], "f2"),
        (2, 300, [bike("a")], "f3"), (3, 300, [bike("a"), bike("c")], "f4"),
        (4, 400, [], "f5"),
    ])
    rows = s.first_landed_rows(BIKE_STATUS, env.where("last_updated < 300"), env.where("last_updated >= 300"))
    first = {row.last_updated: row.landed_at for row in env.where("source_file != 'f4'").collect()}
    later = env.where("source_file = 'f4'").first().landed_at
    got = sorted((row.bike_id, row.last_updated, row.landed_at) for row in rows.collect())
    assert got == [("a", 100, first[100]), ("a", 200, first[200]), ("a", 300, first[300]),
                   ("b", 100, first[100]), ("b", 200, first[200]), ("c", 300, later)]


def test_history_of_plain_versions_is_not_shuffled(spark):
    """Most versions come in one poll without repeats; their rows go on without being compared."""
    rows = s.feed_history(BIKE_STATUS, bike_envelopes(spark, [(0, 100, [bike("a")], "f1"), (1, 200, [bike("a")], "f2")]))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    plain = plan.split("LeftSemi")
    assert len(plain) == 2 and "Aggregate" not in plain[0]
