"""Queries on how well stations serve: levels averaged over time, and levels that are unusual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshlake.operators import snapshots as s
from freshlake.plans.feeds import STATION_STATUS_HISTORY_SQL
from freshlake.session import read_input, scratch_path, stored
from freshlake.sources.sinks import read_latest, write_version
from freshlake.specs import STATION_STATUS

DAY = 86_400


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.flatten_entities(STATION_STATUS, s.promote(read_input(spark, tables_dir, STATION_STATUS.table)), with_timestamps=False)


def agreed_levels(rows: DataFrame, *counts: str) -> DataFrame:
    """One row per station and version with its ``counts``. Versions where one of them is null, or where the
    station's rows contradict each other, are left out."""
    one = [c for name in counts for c in (F.min(name).alias(name), F.max(name).alias(f"_{name}"), F.count(name).alias(f"_n_{name}"))]
    found = rows.where("station_id IS NOT NULL").groupBy("station_id", "last_updated").agg(F.count("*").alias("_rows"), *one)
    for name in counts:
        found = found.where((F.col(name) == F.col(f"_{name}")) & (F.col(f"_n_{name}") == F.col("_rows")))
    return found.select("station_id", "last_updated", *counts)


def service_levels(rows: DataFrame) -> DataFrame:
    """Bikes and docks of each station and day, averaged over time, and how long it had none.

    Numbers hold from their version until the station's next one; the time between is cut at midnight UTC. A
    station's window holds one row per version."""
    levels = agreed_levels(rows, "num_bikes_available", "num_docks_available").toDF("station_id", "since", "bikes", "docks")
    spans = levels.withColumn("until", F.lead("since").over(Window.partitionBy("station_id").orderBy("since"))).where("until IS NOT NULL")
    days = F.sequence(F.floor(F.col("since") / DAY), F.floor((F.col("until") - 1) / DAY))
    cut = spans.withColumn("n", F.explode(days)).withColumn("seconds", F.least("until", (F.col("n") + 1) * DAY) - F.greatest("since", F.col("n") * DAY))
    mean = lambda count: (F.sum(F.col(count) * F.col("seconds")) / F.sum("seconds")).alias(f"mean_{count}")
    without = lambda count: F.sum(F.when(F.col(count) == 0, F.col("seconds")).otherwise(0)).alias(f"seconds_without_{count}")
    out = cut.groupBy("station_id", F.date_from_unix_date(F.col("n").cast("int")).alias("day"))
    return out.agg(F.sum("seconds").alias("seconds_covered"), mean("bikes"), mean("docks"), without("bikes"), without("docks"))


def station_service_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service level of each station per day."""
    return service_levels(_status(spark, tables_dir))


def unusual_levels(rows: DataFrame, times: float = 5.0) -> tuple[DataFrame, DataFrame]:
    """The usual number of bikes by station, weekday or weekend, and hour, and the observations far from it.

    The usual level is the median and its spread the median distance from it; an observation more than
    ``times`` the spread away is unusual. Medians are taken from how often each number of bikes occurs, so their
    memory doesn't grow with the observations."""
    at = F.timestamp_seconds("last_updated")
    slot = ["station_id", "weekend", "hour"]
    seen = agreed_levels(rows, "num_bikes_available").select(
        "station_id", (F.pmod(F.floor(F.col("last_updated") / DAY) + 3, F.lit(7)) >= 5).alias("weekend"),  # day 0 was a Thursday
        F.floor(F.pmod("last_updated", F.lit(DAY)) / 3600).cast("int").alias("hour"), at.alias("observed_at"), F.col("num_bikes_available").alias("bikes"))
    seen = stored(seen, "observations")
    middle = seen.groupBy(*slot).agg(F.count("*").alias("observations"), F.percentile("bikes", F.lit(0.5)).alias("median_bikes"))
    away = seen.join(middle, slot).withColumn("away", F.abs(F.col("bikes") - F.col("median_bikes")))
    usual = stored(away.groupBy(*slot).agg(F.first("observations").alias("observations"), F.first("median_bikes").alias("median_bikes"), F.percentile("away", F.lit(0.5)).alias("spread")), "usual-levels")
    far = seen.join(usual.drop("observations"), slot).where(F.abs(F.col("bikes") - F.col("median_bikes")) > times * F.col("spread"))
    return usual, far


def station_usual_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual number of bikes at each station by hour, and how often it strayed far from that. The unusual
    observations are written to a table of their own, ``unusual_levels`` in the run's folder, each with its usual level."""
    usual, far = unusual_levels(_status(spark, tables_dir))
    root = f"{scratch_path(spark, 'station-levels')}/unusual_levels"
    write_version(far, root, "1")
    slot = ["station_id", "weekend", "hour"]
    found = read_latest(spark, root, far.schema).groupBy(*slot).agg(F.count("*").alias("unusual"), F.max("observed_at").alias("latest_unusual_at"))
    out = usual.join(found, slot, "left").withColumn("unusual", F.coalesce("unusual", F.lit(0)))
    return out.select(*slot, "observations", "median_bikes", "spread", "unusual", "latest_unusual_at")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables registered as views), used by the tests.
# ---------------------------------------------------------------------------------------------

STATION_SERVICE_LEVELS_SQL = f"""
WITH levels AS (
  SELECT station_id, last_updated AS since, min(num_bikes_available) AS bikes, min(num_docks_available) AS docks
  FROM ({STATION_STATUS_HISTORY_SQL}) WHERE station_id IS NOT NULL GROUP BY ALL
  HAVING count(*) = count(num_bikes_available) AND count(*) = count(num_docks_available)
     AND min(num_bikes_available) = max(num_bikes_available) AND min(num_docks_available) = max(num_docks_available)),
spans AS (SELECT *, lead(since) OVER (PARTITION BY station_id ORDER BY since) AS until FROM levels),
cut AS (SELECT *, unnest(range(since // 86400, (until - 1) // 86400 + 1)) AS n FROM spans WHERE until IS NOT NULL),
timed AS (SELECT *, least(until, (n + 1) * 86400) - greatest(since, n * 86400) AS seconds FROM cut)
SELECT station_id, DATE '1970-01-01' + CAST(n AS INTEGER) AS day, CAST(sum(seconds) AS BIGINT) AS seconds_covered,
       sum(bikes * seconds) / sum(seconds) AS mean_bikes, sum(docks * seconds) / sum(seconds) AS mean_docks,
       CAST(coalesce(sum(seconds) FILTER (WHERE bikes = 0), 0) AS BIGINT) AS seconds_without_bikes,
       CAST(coalesce(sum(seconds) FILTER (WHERE docks = 0), 0) AS BIGINT) AS seconds_without_docks
FROM timed GROUP BY station_id, n
"""

STATION_USUAL_LEVELS_SQL = f"""
WITH seen AS (
  SELECT station_id, make_timestamp(last_updated * 1000000) AS seen_at, min(num_bikes_available) AS bikes
  FROM ({STATION_STATUS_HISTORY_SQL}) WHERE station_id IS NOT NULL GROUP BY station_id, last_updated
  HAVING count(*) = count(num_bikes_available) AND min(num_bikes_available) = max(num_bikes_available)),
slots AS (SELECT *, isodow(seen_at) >= 6 AS weekend, CAST(hour(seen_at) AS INTEGER) AS hour FROM seen),
middle AS (SELECT station_id, weekend, hour, median(bikes) AS m FROM slots GROUP BY ALL),
away AS (SELECT s.*, m, abs(bikes - m) AS away FROM slots s JOIN middle USING (station_id, weekend, hour)),
spread AS (SELECT station_id, weekend, hour, median(away) AS spread FROM away GROUP BY ALL)
SELECT station_id, weekend, hour, count(*) AS observations, CAST(any_value(m) AS DOUBLE) AS median_bikes,
       CAST(any_value(spread) AS DOUBLE) AS spread, count(*) FILTER (WHERE away > 5 * spread) AS unusual,
       max(seen_at) FILTER (WHERE away > 5 * spread) AS latest_unusual_at
FROM away JOIN spread USING (station_id, weekend, hour) GROUP BY station_id, weekend, hour
"""
