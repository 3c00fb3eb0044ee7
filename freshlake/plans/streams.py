"""Named queries that run the streaming jobs over a landed table until it is drained and return
the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshlake.functions.typed import epoch_to_timestamp
from freshlake.session import scratch_path
from freshlake.specs import BIKE_STATUS, STATION_STATUS, FeedSpec
from freshlake.streaming.current_state import latest_state_folder, stream_current_state
from freshlake.streaming.incidents import read_incidents, stream_incidents
from freshlake.streaming.ingest import ingest_new_files, landed_stream, read_ingested


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def run_current_state_stream(spark: SparkSession, spec: FeedSpec, source_path: str, work: str) -> DataFrame:
    """Drain the landed envelopes at ``source_path`` through the current-state stream; the state
    table and checkpoint live under ``work``. Returns the current-state table."""
    schema = spark.read.parquet(source_path).schema
    query = stream_current_state(spec, landed_stream(spark, source_path, schema), f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    folder = latest_state_folder(spark, f"{work}/table")
    if folder is None:
        return spark.createDataFrame([], spec.current_schema())
    return spark.read.schema(spec.current_schema()).parquet(folder)


def streaming_bike_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike current state maintained by the stream over the bike feed landings."""
    return run_current_state_stream(spark, BIKE_STATUS, _table_path(tables_dir, BIKE_STATUS.table),
                                    scratch_path(spark, "bike-current-stream"))


def streaming_station_status_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station status current state maintained by the stream over the station status landings."""
    return run_current_state_stream(spark, STATION_STATUS, _table_path(tables_dir, STATION_STATUS.table),
                                    scratch_path(spark, "station-status-current-stream"))


def run_ingest_stream(spark: SparkSession, source_path: str, work: str, one_row_per_file: bool, transform=None) -> DataFrame:
    """Drain the landing rows at ``source_path`` into a table under ``work`` once per file."""
    schema = spark.read.parquet(source_path).schema
    table = f"{work}/table"
    query = ingest_new_files(landed_stream(spark, source_path, schema), table, f"{work}/checkpoint",
                             one_row_per_file=one_row_per_file, transform=transform)
    query.awaitTermination()
    out_schema = transform(spark.createDataFrame([], schema)).schema if transform else schema
    return read_ingested(spark, table, out_schema)


def _bronze_shape(rows: DataFrame) -> DataFrame:
    return rows.select("source_file", "landed_at", "data", "last_updated", "ttl", "version",
                       epoch_to_timestamp("last_updated").alias("last_updated_ts"))


def streaming_bike_feed_ingest_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze table of the bike feed loaded by the ingest-once stream."""
    return run_ingest_stream(spark, _table_path(tables_dir, BIKE_STATUS.table), scratch_path(spark, "bike-bronze-stream"),
                             one_row_per_file=True, transform=_bronze_shape)


def streaming_listing_ingest_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory records loaded by the ingest-once stream: each landing file's records once."""
    return run_ingest_stream(spark, _table_path(tables_dir, "listing_landed"), scratch_path(spark, "listing-stream"),
                             one_row_per_file=False)


def streaming_stockout_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents during which a station kept running out of bikes or docks, as the stream follows them."""
    source, work = _table_path(tables_dir, STATION_STATUS.table), scratch_path(spark, "stockout-stream")
    envelopes = landed_stream(spark, source, spark.read.parquet(source).schema)
    stream_incidents(envelopes, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return read_incidents(spark, f"{work}/table")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables registered as views), used by the tests.
# ---------------------------------------------------------------------------------------------

STREAMING_LISTING_INGEST_ONCE_SQL = """
SELECT * FROM listing_landed
QUALIFY landed_at = min(landed_at) OVER (PARTITION BY source_file)
"""

STREAMING_STOCKOUT_INCIDENTS_SQL = """
WITH seen AS (SELECT unnest(data.stations) AS s, last_updated AS v FROM station_status_feed WHERE last_updated IS NOT NULL),
outs AS (SELECT s.station_id AS station_id, 'no_bikes' AS kind, v FROM seen WHERE s.num_bikes_available = 0
         UNION SELECT s.station_id, 'no_docks', v FROM seen WHERE s.num_docks_available = 0),
starts AS (SELECT *, CASE WHEN v - lag(v) OVER w < 21600 THEN 0 ELSE 1 END AS b FROM outs WHERE station_id IS NOT NULL
           WINDOW w AS (PARTITION BY station_id, kind ORDER BY v)),
numbered AS (SELECT *, sum(b) OVER (PARTITION BY station_id, kind ORDER BY v) AS n FROM starts)
SELECT station_id, kind, make_timestamp(min(v) * 1000000) AS started_at, make_timestamp(max(v) * 1000000) AS last_out_at, count(*) AS snapshots
FROM numbered GROUP BY station_id, kind, n
"""
