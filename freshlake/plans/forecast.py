"""Forecast of the bikes available at each station, learned from its earlier levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlake.operators import snapshots as s
from freshlake.plans.stations import DAY, agreed_levels
from freshlake.session import read_input, scratch_path, stored
from freshlake.sources.sinks import read_latest, write_version
from freshlake.specs import STATION_STATUS

#: Weights of a station's last level that are tried against its usual one.
LAST_LEVEL_WEIGHTS = [i / 10 for i in range(11)]


def _hour(epoch: str) -> Column:
    return F.floor(F.pmod(epoch, F.lit(DAY)) / 3600).cast("int")


def usual_levels(levels: DataFrame) -> DataFrame:
    """``station_id``, ``hour`` (of the day, UTC), ``usual`` and ``last``: the level expected in each hour, and the last one seen.

    An hour's own mean counts as far as hours truly differ: it is drawn towards the station's mean by the share of
    its variance that chance explains, so few or noisy observations say little about an hour."""
    hours = levels.groupBy("station_id", _hour("last_updated").alias("hour")).agg(
        F.count("*").alias("n"), F.avg("bikes").alias("mean"), F.var_pop("bikes").alias("spread"))
    station = levels.groupBy("station_id").agg(F.avg("bikes").alias("level"), F.max_by("bikes", "last_updated").alias("last"))
    hours = stored(hours.join(station.select("station_id", "level"), "station_id"), "station-hours")
    n, groups, stations, within, between = hours.agg(
        F.sum("n"), F.count("*"), F.countDistinct("station_id"), F.sum(F.col("n") * F.col("spread")),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("level"), 2))).first()
    chance = within / (n - groups) if n and n > groups else None
    real = max(0.0, between - (groups - stations) * chance) / n if chance is not None else 0.0
    trust = F.lit(real) / (F.lit(real) + F.lit(chance) / F.col("n")) if real and chance else F.lit(1.0 if real else 0.0)
    own = hours.select("station_id", "hour", (F.col("level") + trust * (F.col("mean") - F.col("level"))).alias("own"))
    every = station.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return every.join(own, ["station_id", "hour"], "left").select("station_id", "hour", F.coalesce("own", "level").alias("usual"), "last")


def _weight_of_last(levels: DataFrame) -> float:
    """How much a station's last level should count for the day after, by the least error on the newest day of
    ``levels`` when learned from the days before."""
    newest = levels.agg(F.max(F.floor(F.col("last_updated") / DAY))).first()[0]
    if newest is None:
        return 0.0
    day = F.floor(F.col("last_updated") / DAY)
    tried = levels.where(day == newest).withColumn("hour", _hour("last_updated")).join(usual_levels(levels.where(day < newest)), ["station_id", "hour"])
    error = lambda w: F.avg(F.abs(w * F.col("last") + (1 - w) * F.col("usual") - F.col("bikes")))
    errors = tried.agg(*[error(w).alias(str(i)) for i, w in enumerate(LAST_LEVEL_WEIGHTS)]).first()
    return 0.0 if errors[0] is None else min(zip(errors, LAST_LEVEL_WEIGHTS))[1]


def fit_forecast(levels: DataFrame, root: str, run_id: str = "1") -> None:
    """Learns from ``levels`` (``station_id``, ``last_updated``, ``bikes``) and stores the model as a version of the table at
    ``root``: the level forecast for each station and hour, and one row without a station for stations not seen yet."""
    levels = stored(levels.select("station_id", "last_updated", "bikes"), "station-levels")
    w = _weight_of_last(levels)
    known = usual_levels(levels).select("station_id", "hour", F.greatest(F.lit(0.0), w * F.col("last") + (1 - w) * F.col("usual")).alias("forecast"))
    others = levels.agg(F.greatest(F.lit(0.0), F.coalesce(F.avg("bikes"), F.lit(0.0))).alias("forecast"))
    write_version(known.unionByName(others, allowMissingColumns=True), root, run_id)


def forecast_levels(times: DataFrame, root: str) -> DataFrame:
    """``times`` (``station_id``, ``last_updated`` and more) with the ``forecast`` of the model stored at ``root``."""
    model = read_latest(times.sparkSession, root)
    unknown = model.where("station_id IS NULL").first()["forecast"]
    found = times.withColumn("hour", _hour("last_updated")).join(model, ["station_id", "hour"], "left")
    return found.withColumn("forecast", F.coalesce("forecast", F.lit(unknown))).drop("hour")


def station_availability_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes observed at each station on the latest day, beside the forecast learned from the days before."""
    rows = s.flatten_entities(STATION_STATUS, s.promote(read_input(spark, tables_dir, STATION_STATUS.table)), with_timestamps=False)
    levels = stored(agreed_levels(rows, "num_bikes_available").withColumnRenamed("num_bikes_available", "bikes"), "observed-levels")
    day = F.floor(F.col("last_updated") / DAY)
    latest = levels.agg(F.max(day)).first()[0]
    root = f"{scratch_path(spark, 'station-forecast')}/model"
    fit_forecast(levels.where(day < F.lit(latest)), root)
    judged = forecast_levels(levels.where(day == F.lit(latest)), root)
    return judged.select("station_id", F.timestamp_seconds("last_updated").alias("observed_at"), "bikes", "forecast")
