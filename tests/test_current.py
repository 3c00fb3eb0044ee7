"""Named current-state refreshes from history, and history append modes."""

import os

from freshlake.operators.current import current_bike_status, current_directory, current_vehicle_types
from freshlake.operators.directory import accepted_records
from freshlake.operators.snapshots import flatten_bike_status, flatten_vehicle_types, promote
from freshlake.plans import directory
from freshlake.session import read_input
from freshlake.sources.sinks import append_history
from helpers import bike, bike_envelopes


def test_refresh_from_history_keeps_absent_keys(spark):
    old = flatten_bike_status(bike_envelopes(spark, [(0, 100, [bike("a"), bike("b")], "f1")]))
    new = flatten_bike_status(bike_envelopes(spark, [(20, 200, [bike("b", lat=1.0), bike("c"), bike("c")], "f2")]))
    first = current_bike_status(None, old)
    second = current_bike_status(first, old.unionByName(new))
    got = sorted((r.bike_id, r.last_updated, r.lat) for r in second.collect())
    assert got == [("a", 100, 45.0), ("b", 200, 1.0), ("c", 200, 45.0)]
    assert "last_updated_ts" not in second.columns


def test_vehicle_types_refresh_into_current(spark, sf001):
    env = read_input(spark, sf001, "vehicle_type_feed")
    history = flatten_vehicle_types(promote(env))
    cur = current_vehicle_types(None, history)
    assert cur.count() == history.where(f"last_updated = {history.agg({'last_updated': 'max'}).first()[0]}").distinct().count()


def test_current_directory_from_cleansed(spark, sf001):
    got = current_directory(None, accepted_records(read_input(spark, sf001, "listing_landed")))
    want = directory.directory_current(spark, sf001)  # the load job's current state
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_history_append_modes(spark, workdir):
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    path = os.path.join(workdir, "h")
    assert append_history(spark, rows, path, mode="append") == 1
    assert append_history(spark, rows, path, mode="append") == 1
    assert append_history(spark, rows, path) == 0
    assert spark.read.parquet(path).count() == 2
