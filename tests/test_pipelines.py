"""Raw landing folders to tables: JSON files in, the same tables as the one-plan queries out."""

import json
import os
from collections import Counter
from freshlake.specs import BIKE_STATUS


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_a_failing_feed_does_not_stop_the_others(spark, workdir):
    import pytest

    from freshlake.operators.checks import CheckFailed
    from freshlake.plans.jobs import Warehouse, refresh_feeds_shared, refreshed_feeds
    from freshlake.specs import STATION_STATUS
    from helpers import bike, bike_envelopes

    good = bike_envelopes(spark, [(0, 100, [bike("a")], "f1")])
    status = "source_file string, landed_at timestamp, data struct<stations:array<struct<station_id:string,num_bikes_available:long>>>, last_updated long, ttl long, version string"
    row = good.first()
    torn = spark.createDataFrame([("f1", row.landed_at, {"stations": [("s", 1), ("s", 2)]}, 100, 60, "2.3")], status)  # two rows for one key
    wh = Warehouse(os.path.join(workdir, "wh"))
    with pytest.raises(CheckFailed, match="station_status"):
        refresh_feeds_shared(spark, {BIKE_STATUS.feed: good, STATION_STATUS.feed: torn}, [STATION_STATUS, BIKE_STATUS], wh)
    got = {r.type: r.history_rows for r in refreshed_feeds(spark, [BIKE_STATUS, STATION_STATUS], wh).collect()}
    assert got == {"free_bike_status": 1, "station_status": 0}
