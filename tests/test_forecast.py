"""Station forecasts on made-up levels."""

import os
import random

from pyspark.sql import functions as F

from freshlake.plans import forecast as fc

LEVELS = "station_id string, last_updated long, bikes long"
DAY = 86_400


def error(spark, root, rows):
    got = fc.forecast_levels(spark.createDataFrame(rows, LEVELS), root)
    assert got.count() == len(rows)
    return got.agg(F.avg(F.abs(F.col("forecast") - F.col("bikes")))).first()[0]


def test_hours_that_differ_are_learned(spark, workdir):
    rng = random.Random(1)
    level = lambda s, t: 10 * s + (8 if t % DAY // 3600 >= 12 else 0) + rng.choice([-1, 0, 1]) + 1
    rows = [(f"s{s}", t, level(s, t)) for s in range(3) for t in range(0, 8 * DAY, 3600)]
    fc.fit_forecast(spark.createDataFrame([r for r in rows if r[1] < 7 * DAY], LEVELS), os.path.join(workdir, "m"))
    assert error(spark, os.path.join(workdir, "m"), [r for r in rows if r[1] >= 7 * DAY]) < 1.0


def test_levels_that_stay_are_repeated(spark, workdir):
    level = lambda t: 40 if t > 5.5 * DAY else 2  # the station was enlarged
    rows = [("s", t, level(t)) for t in range(0, 8 * DAY, 3600)]
    fc.fit_forecast(spark.createDataFrame([r for r in rows if r[1] < 7 * DAY], LEVELS), os.path.join(workdir, "m"))
    assert error(spark, os.path.join(workdir, "m"), [r for r in rows if r[1] >= 7 * DAY]) < 1e-9


def test_unknown_stations_and_no_history(spark, workdir):
    one, none = os.path.join(workdir, "one"), os.path.join(workdir, "none")
    fc.fit_forecast(spark.createDataFrame([("a", 0, 4), ("b", 0, 8)], LEVELS), one)
    fc.fit_forecast(spark.createDataFrame([], LEVELS), none)
    ask = spark.createDataFrame([("a", 3600), ("new", 3600)], "station_id string, last_updated long")
    assert {r.station_id: r.forecast for r in fc.forecast_levels(ask, one).collect()} == {"a": 4.0, "new": 6.0}
    assert {r.forecast for r in fc.forecast_levels(ask, none).collect()} == {0.0}
