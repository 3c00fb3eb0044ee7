"""Queries on the fleet of bikes: where they pile up, and how many are in use over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshlake.operators import snapshots as s
from freshlake.operators.clusters import hotspots
from freshlake.plans.jobs import new_run_id, snapshot_day
from freshlake.plans.mobility import usable_bikes
from freshlake.session import read_input, scratch_path
from freshlake.sources.sinks import read_daily_partitions, write_daily_partition
from freshlake.specs import BIKE_STATUS

#: Size of a day's summary as a power of two: 2^15 registers keep estimates within about 3 percent.
SUMMARY_SIZE = 15


def free_bike_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotspots of free-floating bikes in the latest snapshot. Bikes reported at two places are left out."""
    at = F.struct("lat", "lon")
    bikes = usable_bikes(read_input(spark, tables_dir, BIKE_STATUS.table)).groupBy("bike_id").agg(F.min(at).alias("at"), F.max(at).alias("other"))
    found = hotspots(bikes.where("at = other").select(F.col("bike_id").alias("id"), "at.*"))
    return found.select(F.col("id").alias("hotspot_id"), F.col("members").alias("bikes"), "lat", "lon")


def write_bike_summaries(history: DataFrame, path: str, run_id: str) -> int:
    """Writes one small summary of the different bikes for each day in ``history``; other days stay as they are.
    Returns the number of days."""
    days = history.where("bike_id IS NOT NULL").groupBy(snapshot_day(F.col("last_updated")).alias("day"))
    return write_daily_partition(days.agg(F.hll_sketch_agg("bike_id", SUMMARY_SIZE).alias("bikes")), path, run_id, "day")


def bikes_by_period(summaries: DataFrame) -> DataFrame:
    """The estimated number of different bikes from each day to each later one, from daily summaries alone: each
    first day takes up one summary after the other."""
    last = summaries.agg(F.max("day").alias("last"))
    periods = summaries.select(F.col("day").alias("first_day")).join(F.broadcast(last)).select("first_day", F.explode(F.sequence("first_day", "last")).alias("day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = periods.join(summaries, "day").select("first_day", F.col("day").alias("last_day"), F.hll_union_agg("bikes").over(so_far).alias("bikes"))
    return merged.withColumn("bikes", F.hll_sketch_estimate("bikes").cast("double"))


def active_bikes_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different bikes seen in any period of days."""
    history = s.flatten_entities(BIKE_STATUS, s.promote(read_input(spark, tables_dir, BIKE_STATUS.table)), with_timestamps=False)
    path = scratch_path(spark, "bike-summaries")
    write_bike_summaries(history, path, new_run_id())
    schema = spark.createDataFrame([], "bikes binary, day date").schema
    return bikes_by_period(read_daily_partitions(spark, path, schema, "day"))
