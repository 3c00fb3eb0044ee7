"""Data-quality queries over the feeds: late envelopes, stations never described, and vehicle
types missing from the catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshlake.operators import directory as d

from freshlake.operators import snapshots as s
from freshlake.operators.joins import join_stored
from freshlake.session import read_input
from freshlake.specs import BIKE_STATUS, FEEDS, STATION_INFORMATION, STATION_STATUS, VEHICLE_TYPES, FeedSpec


def late_envelopes(spec: FeedSpec, envelopes: DataFrame) -> DataFrame:
    """Envelopes that landed after a newer version had already landed, so they never reach
    history: ``feed``, ``source_file``, ``landed_at``, ``last_updated``, ``newest_seen`` (the
    greatest version landed at or before them) and ``seconds_behind``."""
    v = spec.version_col
    marks = s.running_max(envelopes.select("landed_at", v), "landed_at", v, "newest_seen")
    rows = join_stored(envelopes.where(F.col(v).isNotNull()).select("source_file", "landed_at", v), marks, "landed_at")
    return rows.where(F.col(v) < F.col("newest_seen")).select(
        F.lit(spec.feed).alias("feed"), "source_file", "landed_at", F.col(v).alias("last_updated"), "newest_seen",
        (F.col("newest_seen") - F.col(v)).alias("seconds_behind"),
    ).dropDuplicates(["feed", "source_file", "landed_at"])


def late_envelope_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late envelopes of all five feeds."""
    return reduce(DataFrame.unionByName, [late_envelopes(spec, read_input(spark, tables_dir, spec.table)) for spec in FEEDS])


def _keys_by_version(spark: SparkSession, tables_dir: str, spec: FeedSpec, key: str | None = None) -> DataFrame:
    key = key or spec.key
    env = s.promote(read_input(spark, tables_dir, spec.table), spec.version_col)
    return s.explode_entities(env, f"data.{spec.array_field}", [F.col(spec.version_col)]).select(
        F.col(f"e.{key}").alias(key), F.col(spec.version_col)
    ).where(F.col(key).isNotNull())


def undescribed_station_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations reported by the promoted status snapshots that no promoted station-information
    snapshot describes: ``station_id``, ``snapshots`` (status versions holding it),
    ``first_seen`` and ``last_seen`` versions."""
    status = _keys_by_version(spark, tables_dir, STATION_STATUS)
    described = _keys_by_version(spark, tables_dir, STATION_INFORMATION).select("station_id").distinct()
    missing = status.join(described, "station_id", "left_anti")
    return missing.groupBy("station_id").agg(
        F.countDistinct("last_updated").alias("snapshots"),
        F.min("last_updated").alias("first_seen"),
        F.max("last_updated").alias("last_seen"),
    )


def unknown_vehicle_type_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle types used by bikes in promoted snapshots but absent from every promoted vehicle
    type catalogue: ``vehicle_type_id``, ``bikes`` (distinct bikes) and ``snapshots``."""
    bikes = s.explode_entities(
        s.promote(read_input(spark, tables_dir, BIKE_STATUS.table)), "data.bikes", [F.col("last_updated")]
    ).select(F.col("e.vehicle_type_id").alias("vehicle_type_id"), F.col("e.bike_id").alias("bike_id"), "last_updated")
    catalogue = _keys_by_version(spark, tables_dir, VEHICLE_TYPES).select("vehicle_type_id").distinct()
    # A handful of types covers all bikes, so each is counted before it meets the catalogue.
    used = bikes.where(F.col("vehicle_type_id").isNotNull()).groupBy("vehicle_type_id").agg(
        F.countDistinct("bike_id").alias("bikes"), F.countDistinct("last_updated").alias("snapshots")
    )
    return used.join(catalogue, "vehicle_type_id", "left_anti")


def station_information_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renames and moves: per station, each promoted version whose name or position differs from
    the station's previous promoted version. ``station_id``, ``last_updated``,
    ``previous_updated``, then old and new ``name``, ``lat`` and ``lon``.

    The comparison runs in a window per station over its versions (one row per version, so a
    station's window grows with the number of snapshots, not with the data volume)."""
    spec = STATION_INFORMATION
    flat = s.flatten_entities(spec, s.promote(read_input(spark, tables_dir, spec.table)), with_timestamps=False)
    # One row per station and version (identical repeats collapse; the greatest row wins ties).
    per_version = flat.where(F.col("station_id").isNotNull()).groupBy("station_id", "last_updated").agg(
        F.max(F.struct("name", "lat", "lon")).alias("r")
    )
    w = Window.partitionBy("station_id").orderBy("last_updated")
    prev = per_version.select(
        "station_id", "last_updated", F.lag("last_updated").over(w).alias("previous_updated"),
        F.lag("r").over(w).alias("p"), "r",
    )
    changed = F.col("previous_updated").isNotNull() & (
        ~F.col("p.name").eqNullSafe(F.col("r.name"))
        | ~F.col("p.lat").eqNullSafe(F.col("r.lat"))
        | ~F.col("p.lon").eqNullSafe(F.col("r.lon"))
    )
    return prev.where(changed).select(
        "station_id", "last_updated", "previous_updated",
        F.col("p.name").alias("old_name"), F.col("r.name").alias("new_name"),
        F.col("p.lat").alias("old_lat"), F.col("r.lat").alias("new_lat"),
        F.col("p.lon").alias("old_lon"), F.col("r.lon").alias("new_lon"),
    )


def listing_type_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing id, accepted load dates where its cleansed type or name differs from the
    previous accepted date holding the id: ``id``, ``date_ref_carga``, ``previous_date``, old
    and new ``brewery_type`` and ``name``. Accepted dates hold each id once, so an id's window
    has one row per load date."""
    rows = d.accepted_records(read_input(spark, tables_dir, "listing_landed")).where(F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy(d.LOAD_DATE)
    prev = rows.select(
        "id", d.LOAD_DATE, F.lag(d.LOAD_DATE).over(w).alias("previous_date"),
        F.lag("brewery_type").over(w).alias("old_type"), F.col("brewery_type").alias("new_type"),
        F.lag("name").over(w).alias("old_name"), F.col("name").alias("new_name"),
    )
    changed = F.col("previous_date").isNotNull() & (
        ~F.col("old_type").eqNullSafe(F.col("new_type")) | ~F.col("old_name").eqNullSafe(F.col("new_name"))
    )
    return prev.where(changed)


def station_occupancy_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day of the snapshot version: how many promoted status snapshots hold
    it, and the minimum, mean and maximum bikes and docks available. One aggregation with
    partial aggregation before the shuffle."""
    spec = STATION_STATUS
    flat = s.flatten_entities(spec, s.promote(read_input(spark, tables_dir, spec.table)), with_timestamps=False)
    day = F.date_from_unix_date(F.floor(F.col("last_updated") / F.lit(86400)).cast("int")).alias("day")
    rows = flat.where(F.col("station_id").isNotNull()).select(
        "station_id", day, "last_updated", "num_bikes_available", "num_docks_available"
    ).distinct()
    return rows.groupBy("station_id", "day").agg(
        F.countDistinct("last_updated").alias("snapshots"),
        F.min("num_bikes_available").alias("min_bikes"),
        F.avg("num_bikes_available").alias("mean_bikes"),
        F.max("num_bikes_available").alias("max_bikes"),
        F.min("num_docks_available").alias("min_docks"),
        F.avg("num_docks_available").alias("mean_docks"),
        F.max("num_docks_available").alias("max_docks"),
    )


def station_report_lag_findings(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 86400) -> DataFrame:
    """Station status rows of promoted snapshots whose ``last_reported`` is missing, later than
    the feed version, or more than ``max_lag_seconds`` behind it (such as a dead clock near
    1970): ``station_id``, ``last_updated``, ``last_reported``, ``lag_seconds`` and ``issue``
    (``missing``, ``future`` or ``stale``)."""
    spec = STATION_STATUS
    flat = s.flatten_entities(spec, s.promote(read_input(spark, tables_dir, spec.table)), with_timestamps=False)
    rows = flat.where(F.col("station_id").isNotNull()).select("station_id", "last_updated", "last_reported").distinct()
    lag = F.col("last_updated") - F.col("last_reported")
    issue = (
        F.when(F.col("last_reported").isNull(), F.lit("missing"))
        .when(lag < 0, F.lit("future"))
        .when(lag > F.lit(max_lag_seconds), F.lit("stale"))
    )
    return rows.select("station_id", "last_updated", "last_reported", lag.alias("lag_seconds"), issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def bike_dwell_times(spark: SparkSession, tables_dir: str, decimals: int = 3) -> DataFrame:
    """Spells where a bike stayed at one position: runs of its consecutive promoted snapshots
    (consecutive among the snapshots holding it) with the same ``lat`` and ``lon`` rounded to
    ``decimals`` places (3 is about 110 m, which absorbs GPS jitter), at least two snapshots
    long. ``bike_id``, ``lat``, ``lon`` (rounded), ``first_seen``, ``last_seen``, ``snapshots``
    and ``seconds`` (last minus first version). Rows without a position are left out.

    Gaps and islands: a window per bike marks where the position changes and a running count of
    the marks numbers the spells; then one aggregation per spell. A bike's window holds one row
    per snapshot, so it grows with time, not with the data volume."""
    spec = BIKE_STATUS
    flat = s.flatten_entities(spec, s.promote(read_input(spark, tables_dir, spec.table)), with_timestamps=False)
    known = flat.where(F.col("bike_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "bike_id", "last_updated", F.round("lat", decimals).alias("lat"), F.round("lon", decimals).alias("lon"))
    # One position per bike and version (the greatest, if a version holds two). A poll has a bike once, so there is
    # nothing to sum up before the shuffle; dealt out by bike, rows need no other one for the windows and spells.
    per_version = known.repartition("bike_id").groupBy("bike_id", "last_updated").agg(F.max(F.struct("lat", "lon")).alias("p"))
    w = Window.partitionBy("bike_id").orderBy("last_updated")
    moved = F.coalesce(~F.lag("p").over(w).eqNullSafe(F.col("p")), F.lit(True)).cast("int")
    spells = per_version.withColumn("_moved", moved).withColumn(
        "_spell", F.sum("_moved").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    out = spells.groupBy("bike_id", "_spell").agg(
        F.first("p.lat").alias("lat"), F.first("p.lon").alias("lon"), F.min("last_updated").alias("first_seen"),
        F.max("last_updated").alias("last_seen"), F.count(F.lit(1)).alias("snapshots"),
    )
    return out.where(F.col("snapshots") >= 2).select(
        "bike_id", "lat", "lon", "first_seen", "last_seen", "snapshots",
        (F.col("last_seen") - F.col("first_seen")).alias("seconds"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables registered as views), used by the tests.
# ---------------------------------------------------------------------------------------------


def _late_sql(feed: str, table: str) -> str:
    return f"""SELECT DISTINCT '{feed}' AS feed, source_file, landed_at, last_updated, newest_seen,
        newest_seen - last_updated AS seconds_behind
    FROM (SELECT *, max(last_updated) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS newest_seen
          FROM {table})
    WHERE last_updated < newest_seen"""


LATE_ENVELOPE_FINDINGS_SQL = " UNION ALL ".join(_late_sql(spec.feed, spec.table) for spec in FEEDS)


def _promoted_keys_sql(table: str, array: str, key: str) -> str:
    return f"""SELECT e.{key} AS {key}, last_updated FROM (
        SELECT unnest(data.{array}) AS e, last_updated FROM (
            SELECT *, max(last_updated) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _mx
            FROM {table}) WHERE last_updated IS NOT NULL AND last_updated >= _mx)
    WHERE e.{key} IS NOT NULL"""


UNDESCRIBED_STATION_FINDINGS_SQL = f"""
SELECT station_id, count(DISTINCT last_updated) AS snapshots, min(last_updated) AS first_seen, max(last_updated) AS last_seen
FROM ({_promoted_keys_sql('station_status_feed', 'stations', 'station_id')}) s
WHERE station_id NOT IN (SELECT station_id FROM ({_promoted_keys_sql('station_info_feed', 'stations', 'station_id')}))
GROUP BY station_id
"""

UNKNOWN_VEHICLE_TYPE_FINDINGS_SQL = f"""
WITH bikes AS (
  SELECT e.vehicle_type_id AS vehicle_type_id, e.bike_id AS bike_id, last_updated FROM (
    SELECT unnest(data.bikes) AS e, last_updated FROM (
      SELECT *, max(last_updated) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _mx
      FROM bike_feed) WHERE last_updated IS NOT NULL AND last_updated >= _mx))
SELECT vehicle_type_id, count(DISTINCT bike_id) AS bikes, count(DISTINCT last_updated) AS snapshots
FROM bikes
WHERE vehicle_type_id IS NOT NULL
  AND vehicle_type_id NOT IN (SELECT vehicle_type_id FROM ({_promoted_keys_sql('vehicle_type_feed', 'vehicle_types', 'vehicle_type_id')}))
GROUP BY vehicle_type_id
"""


STATION_INFORMATION_CHANGES_SQL = """
WITH flat AS (
  SELECT e.station_id AS station_id, e.name AS name, e.lat AS lat, e.lon AS lon, last_updated FROM (
    SELECT unnest(data.stations) AS e, last_updated FROM (
      SELECT *, max(last_updated) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _mx
      FROM station_info_feed) WHERE last_updated IS NOT NULL AND last_updated >= _mx)),
per_version AS (
  SELECT station_id, last_updated, max((name, lat, lon)) AS r FROM flat WHERE station_id IS NOT NULL
  GROUP BY station_id, last_updated),
prev AS (
  SELECT station_id, last_updated, lag(last_updated) OVER w AS previous_updated, lag(r) OVER w AS p, r
  FROM per_version WINDOW w AS (PARTITION BY station_id ORDER BY last_updated))
SELECT station_id, last_updated, previous_updated, p[1] AS old_name, r[1] AS new_name,
       p[2] AS old_lat, r[2] AS new_lat, p[3] AS old_lon, r[3] AS new_lon
FROM prev
WHERE previous_updated IS NOT NULL
  AND (p[1] IS DISTINCT FROM r[1] OR p[2] IS DISTINCT FROM r[2] OR p[3] IS DISTINCT FROM r[3])
"""

STATION_OCCUPANCY_DAILY_SQL = """
WITH rows AS (
  SELECT DISTINCT e.station_id AS station_id, CAST(make_timestamp(last_updated * 1000000) AS DATE) AS day, last_updated,
         e.num_bikes_available AS b, e.num_docks_available AS k
  FROM (SELECT unnest(data.stations) AS e, last_updated FROM (
      SELECT *, max(last_updated) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _mx
      FROM station_status_feed) WHERE last_updated IS NOT NULL AND last_updated >= _mx)
  WHERE e.station_id IS NOT NULL)
SELECT station_id, day, count(*) AS snapshots, min(b) AS min_bikes, avg(b) AS mean_bikes, max(b) AS max_bikes,
       min(k) AS min_docks, avg(k) AS mean_docks, max(k) AS max_docks
FROM rows GROUP BY station_id, day
"""

STATION_REPORT_LAG_FINDINGS_SQL = """
WITH rows AS (
  SELECT DISTINCT e.station_id AS station_id, last_updated, e.last_reported AS last_reported
  FROM (SELECT unnest(data.stations) AS e, last_updated FROM (
      SELECT *, max(last_updated) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _mx
      FROM station_status_feed) WHERE last_updated IS NOT NULL AND last_updated >= _mx)
  WHERE e.station_id IS NOT NULL)
SELECT station_id, last_updated, last_reported, last_updated - last_reported AS lag_seconds,
       CASE WHEN last_reported IS NULL THEN 'missing'
            WHEN last_updated - last_reported < 0 THEN 'future'
            WHEN last_updated - last_reported > 86400 THEN 'stale' END AS issue
FROM rows
WHERE last_reported IS NULL OR last_updated - last_reported < 0 OR last_updated - last_reported > 86400
"""

BIKE_DWELL_TIMES_SQL = """
WITH rows AS (
  SELECT e.bike_id AS bike_id, last_updated, round(e.lat, 3) AS lat, round(e.lon, 3) AS lon
  FROM (SELECT unnest(data.bikes) AS e, last_updated FROM (
      SELECT *, max(last_updated) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _mx
      FROM bike_feed) WHERE last_updated IS NOT NULL AND last_updated >= _mx)
  WHERE e.bike_id IS NOT NULL AND e.lat IS NOT NULL AND e.lon IS NOT NULL),
per_version AS (
  SELECT bike_id, last_updated, max((lat, lon)) AS p FROM rows GROUP BY bike_id, last_updated),
marked AS (
  SELECT *, CASE WHEN lag(p) OVER w IS NOT DISTINCT FROM p THEN 0 ELSE 1 END AS moved
  FROM per_version WINDOW w AS (PARTITION BY bike_id ORDER BY last_updated)),
spelled AS (
  SELECT *, sum(moved) OVER (PARTITION BY bike_id ORDER BY last_updated ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
  FROM marked)
SELECT bike_id, any_value(p)[1] AS lat, any_value(p)[2] AS lon, min(last_updated) AS first_seen,
       max(last_updated) AS last_seen, count(*) AS snapshots, max(last_updated) - min(last_updated) AS seconds
FROM spelled GROUP BY bike_id, spell HAVING count(*) >= 2
"""
