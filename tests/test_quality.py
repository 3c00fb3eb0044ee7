"""Data-quality operators on small made-up envelopes."""

from pyspark.sql import functions as F

from freshlake.plans.quality import late_envelopes
from freshlake.specs import BIKE_STATUS
from helpers import bike, bike_envelopes


def test_late_envelopes_and_how_far_behind(spark):
    env = bike_envelopes(spark, [
        (0, 100, [bike("a")], "f1"),
        (10, 300, [bike("a")], "f2"),
        (20, 250, [bike("b")], "f3"),   # lands after 300: late by 50 seconds
        (20, 250, [bike("b")], "f3"),   # the same file landed twice
        (30, 300, [bike("c")], "f4"),   # same version as the newest: not late
        (40, None, [bike("d")], "f5"),  # no version: never judged
    ])
    got = [(r.source_file, r.last_updated, r.newest_seen, r.seconds_behind) for r in late_envelopes(BIKE_STATUS, env).collect()]
    assert got == [("f3", 250, 300, 50)]


def test_late_envelopes_across_days(spark):
    # The newer version landed on an earlier day than the late one.
    env = bike_envelopes(spark, [(0, 500, [bike("a")], "f1"), (60 * 30, 400, [bike("b")], "f2")])
    env = env.withColumn("landed_at", F.when(F.col("source_file") == "f2", F.col("landed_at") + F.expr("INTERVAL 2 DAYS"))
                         .otherwise(F.col("landed_at")))
    got = [(r.source_file, r.seconds_behind) for r in late_envelopes(BIKE_STATUS, env).collect()]
    assert got == [("f2", 100)]


def test_bike_dwell_spells(spark, workdir):
    import os

    from freshlake.plans.quality import bike_dwell_times

    # Made-up polls: bike a stays, moves, comes back; bike b never stays twice.
    polls = [(0, 100, [bike("a", lat=45.0001), bike("b", lat=40.0)], "f1"),
             (20, 200, [bike("a", lat=45.0002), bike("b", lat=41.0)], "f2"),
             (40, 300, [bike("a", lat=46.0)], "f3"),
             (60, 400, [bike("a", lat=45.0), bike("b", lat=41.0)], "f4")]
    folder = os.path.join(workdir, "tables")
    bike_envelopes(spark, polls).write.parquet(os.path.join(folder, "bike_feed.parquet"))
    got = [(r.bike_id, r.first_seen, r.last_seen, r.snapshots, r.seconds) for r in bike_dwell_times(spark, folder).collect()]
    assert sorted(got) == [("a", 100, 200, 2, 100), ("b", 200, 400, 2, 200)]


STATION = "struct<station_id:string,name:string,lat:double,lon:double,num_bikes_available:bigint,num_docks_available:bigint,last_reported:bigint>"
DAY = 86_400


def tables(spark, workdir, status=(), described=(), bikes=(), types=()):
    """A folder of made-up feed tables; stations and types as tuples of the fields above, by version."""
    import os

    from helpers import T0

    folder = os.path.join(workdir, "tables")
    def put(name, data, polls):
        rows = [(f"{name}{i}", T0.replace(minute=i), {data.split(":")[0]: found}, v, 60, "2.3") for i, (v, found) in enumerate(polls)]
        schema = f"source_file string, landed_at timestamp, data struct<{data}>, last_updated bigint, ttl bigint, version string"
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    put("station_status_feed", f"stations:array<{STATION}>", status)
    put("station_info_feed", f"stations:array<{STATION}>", described)
    put("vehicle_type_feed", "vehicle_types:array<struct<vehicle_type_id:string>>", types)
    bike_envelopes(spark, bikes).write.parquet(os.path.join(folder, "bike_feed.parquet"))
    return folder


def test_station_findings_by_hand(spark, workdir):
    from freshlake.plans import feeds, quality

    s = lambda i, bikes=1, docks=1, reported=None, name=None, lat=1.0: (i, name, lat, 2.0, bikes, docks, reported)
    folder = tables(spark, workdir,
        status=[(100, [s("a", 2, 4, 90), s("x", 1, 1, None)]), (200, [s("a", 4, 0, 300), s("x", 3, 1, 200)]), (3 * DAY, [s("a", 6, 1, 100)]), (3 * DAY, [s("a", 8, 1, 3 * DAY)])],
        described=[(100, [s("a", name="old")]), (200, [s("a", name="old")]), (300, [s("a", name="new", lat=1.5)])],
        bikes=[(0, 100, [bike("b1", vtype="1"), bike("b2", vtype="9"), bike("b3", vtype=None)], "f1"), (5, 200, [bike("b2", vtype="9"), bike("b4", vtype="9")], "f2")],
        types=[(100, [("1",)])])
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    assert rows(quality.undescribed_station_findings(spark, folder)) == [("x", 2, 100, 200)]
    assert rows(quality.unknown_vehicle_type_findings(spark, folder)) == [("9", 2, 2)]
    assert rows(quality.station_information_changes(spark, folder)) == [("a", 300, 200, "old", "new", 1.0, 1.5, 2.0, 2.0)]
    assert [(r.station_id, r.last_updated, r.lag_seconds, r.issue) for r in quality.station_report_lag_findings(spark, folder).orderBy("station_id", "last_updated").collect()] == [
        ("a", 200, -100, "future"), ("a", 3 * DAY, 3 * DAY - 100, "stale"), ("x", 100, None, "missing")]
    # Two different rows at one version are one snapshot.
    daily = {(r.station_id, str(r.day)): (r.snapshots, r.min_bikes, r.mean_bikes, r.max_bikes) for r in quality.station_occupancy_daily(spark, folder).collect()}
    assert daily == {("a", "1970-01-01"): (2, 2, 3.0, 4), ("x", "1970-01-01"): (2, 1, 2.0, 3), ("a", "1970-01-04"): (1, 6, 7.0, 8)}
    assert rows(feeds.bike_upsert_metrics(spark, folder)) == [(100, 0, 3, 0), (200, 1, 1, 2)]
    assert rows(feeds.station_status_upsert_metrics(spark, folder))[:2] == [(100, 0, 2, 0), (200, 2, 0, 0)]


def test_directory_findings_by_hand(spark, workdir):
    import os

    from freshlake.operators.directory import directory_history_rows, validity_periods
    from freshlake.plans import directory, quality
    from freshlake.session import read_input
    from freshlake.specs import DIRECTORY_RAW_FIELDS

    # Made-up listing: day 8 repeats an id and is rejected; b is away on day 9.
    days = {6: [("a", "pub", "u.s. micro"), ("b", "bar", "bar")], 7: [("a", "PUB ", "u.s. micro"), ("b", "bar", "bar")],
            8: [("a", "x", "bar"), ("a", "x", "bar")], 9: [("a", "inn", "u.s. micro"), (None, "no id", None)], 10: [("b", "bar", "bar"), ("a", "inn", "u.s. micro")]}
    cols = list(DIRECTORY_RAW_FIELDS) + ["source_file"]
    rows = [tuple({"id": i, "name": n, "brewery_type": t, "country": "X", "source_file": f"r/PART_1_AT_2024_05_{d:02d}.json"}.get(c) for c in cols) for d, found in days.items() for i, n, t in found]
    folder = os.path.join(workdir, "tables")
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).write.parquet(os.path.join(folder, "listing_landed.parquet"))
    changes = [(r.id, str(r.date_ref_carga), str(r.previous_date), r.old_name, r.new_name) for r in quality.listing_type_changes(spark, folder).collect()]
    assert changes == [("a", "2024-05-09", "2024-05-07", "Pub", "Inn")]
    metrics = sorted((str(r.date_ref_carga), r.updated, r.inserted, r.untouched) for r in directory.directory_upsert_metrics(spark, folder).collect())
    assert metrics == [("2024-05-06", 0, 2, 0), ("2024-05-07", 2, 0, 0), ("2024-05-09", 1, 0, 1), ("2024-05-10", 2, 0, 0)]
    periods = validity_periods(directory_history_rows(read_input(spark, folder, "listing_landed")))
    want = [("a", "Inn", "2024-05-09", "None"), ("a", "Pub", "2024-05-06", "2024-05-09"), ("b", "Bar", "2024-05-06", "2024-05-09"), ("b", "Bar", "2024-05-10", "None")]
    assert sorted((r.id, r.name, str(r.valid_from), str(r.valid_to)) for r in periods.collect()) == want
    assert directory.directory_validity_periods(spark, folder).count() == 4
    report = directory.directory_type_report(spark, folder).first()  # the type's name has dots
    assert report["u.s. micro"] == 1 and report.Total == 2
