"""Stockout incidents from a stream that stops and goes on; the polls are made up for the test."""

import os
import random
import time
from collections import defaultdict

from freshlake.streaming.incidents import Incident, read_alerts, read_incidents, stream_incidents, take_up
from freshlake.streaming.ingest import landed_stream

HOUR, GAP = 3600, 6 * 3600
START = 1_715_000_000


def sessions(versions, gap=GAP):
    out = []
    for v in sorted(set(versions)):
        if out and v - out[-1][-1] < gap:
            out[-1].append(v)
        else:
            out.append([v])
    return [(x[0], x[-1], len(x)) for x in out]


def test_incidents_in_any_order_equal_sessions():
    for seed in range(30):
        rng = random.Random(seed)
        versions = [rng.randrange(0, 200) * 1800 for _ in range(40)]
        held, raised, gone = [], [], []
        for start in range(0, 40, 7):
            held, changed, lost = take_up(held, set(versions[start : start + 7]), GAP)
            raised += [x.alert for x, new in changed if new]
            gone += [x.alert for x in lost]
        assert [(x.first, x.last, x.snapshots) for x in held] == sessions(versions)
        assert len(set(raised)) == len(raised) and sorted({x.alert for x in held}) == sorted(set(raised) - set(gone))


def test_known_snapshots_change_nothing():
    held = [Incident(5, 5, 9, 1, [9])]
    assert take_up(held, {9}, GAP) == (held, [], [])


def polls(seed):
    """Landed polls of three stations over nine days, in landing order; some come up to two days late."""
    rng = random.Random(seed)
    rows = []
    for n in range(220):
        version = START + n * HOUR
        count = lambda: rng.choice([0, 0, 3, None]) if n // 40 % 2 else rng.choice([2, 3, 4])
        stations = [(s, count(), count()) for s in ("a", "b", None)] + [("A", 1, 1)]
        rows.append((n + (rng.randrange(48) if n % 9 == 0 else 0), version, {"stations": stations}))
    return [(version, data) for _, version, data in sorted(rows, key=lambda r: r[:2])] + [(None, rows[0][2]), (START, None)]


def test_restarted_stream_equals_sessions(spark, workdir):
    landed = polls(4)
    schema = "last_updated long, data struct<stations: array<struct<station_id: string, num_bikes_available: long, num_docks_available: long>>>"
    landing, table = os.path.join(workdir, "landing"), os.path.join(workdir, "table")
    parts = [landed[i : i + 60] for i in range(0, len(landed), 60)]
    parts.append(parts[-1])  # landed twice
    for stop in (2, len(parts)):
        for n in range(0 if stop == 2 else 2, stop):
            spark.createDataFrame(parts[n], schema).coalesce(1).write.parquet(os.path.join(landing, f"p{n}"))
            time.sleep(1.1)  # files are taken by modification time
        stream = landed_stream(spark, landing, spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
        stream_incidents(stream, table, os.path.join(workdir, "checkpoint")).awaitTermination()

    out = defaultdict(set)
    for version, data in landed:
        for station, bikes, docks in (data or {"stations": []})["stations"] if version else []:
            if station and bikes == 0:
                out[station, "no_bikes"].add(version)
            if station and docks == 0:
                out[station, "no_docks"].add(version)
    want = sorted((*key, *x) for key, versions in out.items() for x in sessions(versions))
    got = read_incidents(spark, table).selectExpr("station_id", "kind", "unix_timestamp(started_at) a", "unix_timestamp(last_out_at) b", "snapshots")
    assert sorted(map(tuple, got.collect())) == want and len(want) > 8
    alerts = [(r.station_id, r.kind, r.alert) for r in read_alerts(spark, table).collect()]
    assert len(alerts) == len(set(alerts)) >= len(want)
