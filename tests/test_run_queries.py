"""Queries without reference SQL, checked against brute-force counts over the same tables."""

import os
from collections import Counter

import pytest

from freshlake.plans import feeds, streams
from freshlake.specs import BIKE_STATUS, STATION_STATUS
from oracle import duckdb_rows


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _first_run_counts(sf, spec, table_sql_name):
    """Per landing instant, history rows it appends first (brute force in Python)."""
    flat_sql = feeds._FLAT[table_sql_name]
    sql = f"""SELECT * FROM (SELECT {flat_sql}, landed_at FROM (
        SELECT unnest(data.{spec.array_field}) AS e, last_updated, landed_at FROM ({feeds._promoted(spec.table)})))"""
    cols, rows = duckdb_rows(sf, sql)
    first = {}
    for r in rows:
        key, at = r[:-1], r[-1]
        if key not in first or at < first[key]:
            first[key] = at
    return Counter(Counter(first.values()).values())


@pytest.mark.parametrize("spec,query,flat", [
    (BIKE_STATUS, streams.streaming_bike_current_state, "bike"),
    (STATION_STATUS, streams.streaming_station_status_current_state, "station_status"),
])
def test_streaming_current_state_brute_force(spark, sf, spec, query, flat):
    sql = f"""SELECT {feeds._FLAT[flat]}, landed_at FROM (
        SELECT unnest(data.{spec.array_field}) AS e, last_updated, landed_at FROM {spec.table}
        WHERE last_updated IS NOT NULL)"""
    cols, rows = duckdb_rows(sf, sql)
    keep = list(spec.current_columns)
    best = {}
    for r in rows:
        rec = dict(zip(cols, r))
        if rec[spec.key] is None:
            continue
        rank = (rec["last_updated"], rec["landed_at"])
        cur = best.get(rec[spec.key])
        if cur is None or rank > cur[0]:
            best[rec[spec.key]] = (rank, rec)
    got = {r[spec.key]: r.asDict() for r in query(spark, sf).collect()}
    assert set(got) == set(best)
    for k, (_, rec) in best.items():
        for c in ("last_updated",) + tuple(c for c in keep if c in ("lat", "num_bikes_available", "is_renting")):
            assert got[k][c] == rec[c], (k, c)


def test_streaming_bike_ingest_once_brute_force(spark, sf):
    cols, rows = duckdb_rows(sf, "SELECT source_file, landed_at, last_updated FROM bike_feed")
    first = {}
    for f, at, v in rows:
        if f not in first or at < first[f][0]:
            first[f] = (at, v)
    got = {r.source_file: r.last_updated for r in streams.streaming_bike_feed_ingest_once(spark, sf).collect()}
    assert got == {f: v for f, (_, v) in first.items()}
