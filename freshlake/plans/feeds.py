"""Named queries of the polled feeds: history, current state, newest envelope, backfills,
snapshot row checks and upsert metrics.

History and current state are the tables the refresh job writes when it catches up on every
landing in one run. Refreshing landing by landing, in the order they landed, gives the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlake.operators import snapshots as s
from freshlake.operators.landing import land_envelopes
from freshlake.operators.metrics import upsert_metrics
from freshlake.plans.jobs import Warehouse, refresh_feed, refreshed_feeds
from freshlake.plans.pipelines import shared_feed_pipeline
from freshlake.session import path_exists, read_input, scratch_path
from freshlake.sources.sinks import read_latest
from freshlake.specs import BIKE_STATUS, FEEDS, PRICING_PLANS, STATION_INFORMATION, STATION_STATUS, VEHICLE_TYPES, FeedSpec


def _envelopes(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    return read_input(spark, tables_dir, spec.table)


def refreshed_warehouse(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> Warehouse:
    """Run the feed refresh over all landings of one feed, as one catch-up run, into a new
    warehouse folder: bronze append, row check, history append, current-state upsert, run log."""
    warehouse = Warehouse(scratch_path(spark, f"{spec.feed}-refresh"))
    refresh_feed(spark, spec, _envelopes(spark, tables_dir, spec), warehouse)
    return warehouse


def feed_history_query(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    """History of one feed as the refresh job writes it: distinct flattened entities of every
    promoted envelope (``snapshots.feed_history`` computes the same table without writing)."""
    warehouse = refreshed_warehouse(spark, tables_dir, spec)
    path = warehouse.path("silver", spec.history_table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], spec.history_schema())
    return spark.read.schema(spec.stored_history_schema()).parquet(path).select(*spec.history_columns)


def feed_current_query(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    """Current state of one feed as the refresh job leaves it: each key's values at its newest
    promoted version (``snapshots.feed_current`` computes the same table without writing)."""
    warehouse = refreshed_warehouse(spark, tables_dir, spec)
    current = read_latest(spark, warehouse.path("gold", spec.current_table), spec.current_schema())
    return current if current is not None else spark.createDataFrame([], spec.current_schema())


def bike_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat typed history of bikes, one row per distinct entity per promoted snapshot."""
    return feed_history_query(spark, tables_dir, BIKE_STATUS)


def bike_status_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each bike."""
    return feed_current_query(spark, tables_dir, BIKE_STATUS)


def station_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat typed history of station status."""
    return feed_history_query(spark, tables_dir, STATION_STATUS)


def station_status_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of each station."""
    return feed_current_query(spark, tables_dir, STATION_STATUS)


def station_information_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat typed history of station descriptions."""
    return feed_history_query(spark, tables_dir, STATION_INFORMATION)


def station_information_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current description of each station."""
    return feed_current_query(spark, tables_dir, STATION_INFORMATION)


def pricing_plan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat typed history of pricing plans."""
    return feed_history_query(spark, tables_dir, PRICING_PLANS)


def pricing_plan_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current values of each pricing plan."""
    return feed_current_query(spark, tables_dir, PRICING_PLANS)


def vehicle_type_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat typed history of vehicle types."""
    return feed_history_query(spark, tables_dir, VEHICLE_TYPES)


def vehicle_type_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current values of each vehicle type."""
    return feed_current_query(spark, tables_dir, VEHICLE_TYPES)


def shared_feed_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feeds refreshed from their landed JSON files through one shared bronze table, summed up per feed."""
    root = scratch_path(spark, "shared-refresh")
    landings, schemas = {}, {}
    for spec in FEEDS:
        envelopes = _envelopes(spark, tables_dir, spec)
        landings[spec.feed] = f"{root}/landing/{spec.feed}"
        schemas[spec.feed] = envelopes.drop("source_file", "landed_at").schema
        land_envelopes(envelopes, landings[spec.feed])
    shared_feed_pipeline(spark, landings, f"{root}/tables", list(FEEDS), schemas=schemas)
    return refreshed_feeds(spark, list(FEEDS), Warehouse(f"{root}/tables"))


def newest_envelope_entities(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    """Flattened entities of a feed's single newest envelope."""
    env = s.newest_envelope(_envelopes(spark, tables_dir, spec))
    return s.flatten_entities(spec, env).select(*spec.history_columns).distinct()


def bike_newest_envelope_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes of the newest bike envelope."""
    return newest_envelope_entities(spark, tables_dir, BIKE_STATUS)


def station_status_newest_envelope_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations of the newest status envelope."""
    return newest_envelope_entities(spark, tables_dir, STATION_STATUS)


def station_information_newest_envelope_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations of the newest description envelope."""
    return newest_envelope_entities(spark, tables_dir, STATION_INFORMATION)


def pricing_plan_newest_envelope_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans of the newest pricing envelope."""
    return newest_envelope_entities(spark, tables_dir, PRICING_PLANS)


def vehicle_type_newest_envelope_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types of the newest vehicle type envelope."""
    return newest_envelope_entities(spark, tables_dir, VEHICLE_TYPES)


def bike_status_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike history from every landed envelope, late and superseded ones included."""
    return s.feed_backfill(BIKE_STATUS, _envelopes(spark, tables_dir, BIKE_STATUS))


def station_status_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station status history from every landed envelope, late and superseded ones included."""
    return s.feed_backfill(STATION_STATUS, _envelopes(spark, tables_dir, STATION_STATUS))


def empty_snapshot_findings(spark: SparkSession, tables_dir: str, min_rows: int = 1) -> DataFrame:
    """Versions of each feed whose envelopes hold fewer than ``min_rows`` entities in total."""
    parts = [s.empty_snapshots(spec, _envelopes(spark, tables_dir, spec), min_rows) for spec in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def feed_upsert_metrics(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    """Per promoted snapshot holding entities: keys the current-state upsert updated, inserted
    and left untouched."""
    v = spec.version_col
    promoted = s.promote(_envelopes(spark, tables_dir, spec), v)
    loads = promoted.where(s.entity_count(spec, promoted) > 0).select(v)
    pairs = s.explode_entities(promoted, f"data.{spec.array_field}.{spec.key}", [F.col(v)], spec.key)  # reads no other field
    out = upsert_metrics(pairs, spec.key, v, loads, F.floor(F.col(v) / F.lit(86400)))
    return out.select(v, "updated", "inserted", "untouched")


def bike_upsert_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per promoted bike snapshot: bikes updated, inserted and left untouched."""
    return feed_upsert_metrics(spark, tables_dir, BIKE_STATUS)


def station_status_upsert_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per promoted station status snapshot: stations updated, inserted and left untouched."""
    return feed_upsert_metrics(spark, tables_dir, STATION_STATUS)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables registered as views), used by the tests.
# Flattening is spelled out per feed; promotion is a running maximum over landing order.
# ---------------------------------------------------------------------------------------------


def _bool_flag(c: str) -> str:
    return (f"CASE WHEN lower({c}) = 'true' THEN true WHEN lower({c}) = 'false' THEN false "
            f"WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN regexp_matches({c}, '[1-9]') END")


def _long_flag(c: str) -> str:
    return (f"CASE WHEN lower({c}) = 'true' THEN 1::BIGINT WHEN lower({c}) = 'false' THEN 0::BIGINT "
            f"WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END")


def _json_object(c: str, fields: list[str]) -> str:
    """Compact JSON object text of a struct, null fields left out, null staying null."""
    parts = ", ".join(
        f"CASE WHEN {c}.{f} IS NOT NULL THEN '\"{f}\":' || to_json({c}.{f}) END" for f in fields
    )
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE '{{' || concat_ws(',', {parts}) || '}}' END"


def _json_array(c: str, fields: list[str]) -> str:
    """Compact JSON array text of an array of structs."""
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE '[' || array_to_string(list_transform({c}, lambda x: "
            f"CASE WHEN x IS NULL THEN 'null' ELSE {_json_object('x', fields)} END), ',') || ']' END")


def _ts(c: str) -> str:
    return f"make_timestamp({c} * 1000000)"


_FLAT = {
    "bike": f"""e.bike_id, e.vehicle_type_id, e.lat, e.lon, e.current_range_meters,
        {_json_object('e.rental_uris', ['app'])} AS rental_uris,
        {_bool_flag('e.is_reserved')} AS is_reserved, {_bool_flag('e.is_disabled')} AS is_disabled,
        last_updated, {_ts('last_updated')} AS last_updated_ts""",
    "station_status": f"""e.station_id, e.num_bikes_available, e.num_bikes_disabled, e.num_docks_available,
        e.num_docks_disabled, e.num_ebikes_available, e.num_scooters_available, e.num_scooters_unavailable,
        {_long_flag('e.is_installed')} AS is_installed, {_long_flag('e.is_renting')} AS is_renting,
        {_long_flag('e.is_returning')} AS is_returning,
        {_json_array('e.vehicle_types_available', ['count', 'vehicle_type_id'])} AS vehicle_types_available,
        e.last_reported, last_updated, {_ts('last_updated')} AS last_updated_ts,
        {_ts('e.last_reported')} AS last_reported_ts""",
    "station_information": f"""e.station_id, e.name, e.short_name, e.lat, e.lon,
        {_json_object('e.rental_uris', ['app'])} AS rental_uris,
        last_updated, {_ts('last_updated')} AS last_updated_ts""",
    "pricing": f"""e.plan_id, e.name, e.description, e.currency, e.price,
        {_bool_flag('e.is_taxable')} AS is_taxable,
        {_json_array('e.per_min_pricing', ['start', 'rate'])} AS per_min_pricing, last_updated""",
    "vehicle": "e.vehicle_type_id, e.form_factor, e.propulsion_type, last_updated",
}


def _promoted(table: str) -> str:
    return f"""SELECT * FROM (
        SELECT *, max(last_updated) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _mx
        FROM {table}) WHERE last_updated IS NOT NULL AND last_updated >= _mx"""


def _flattened(rows_sql: str, array: str, flat: str) -> str:
    return f"SELECT {flat} FROM (SELECT unnest(data.{array}) AS e, last_updated FROM ({rows_sql}))"


def _history_sql(table: str, array: str, flat: str) -> str:
    return f"SELECT DISTINCT * FROM ({_flattened(_promoted(table), array, flat)})"


def _current_sql(table: str, array: str, flat: str, key: str, drop: tuple[str, ...]) -> str:
    exclude = f" EXCLUDE ({', '.join(drop)})" if drop else ""
    return f"""SELECT DISTINCT *{exclude} FROM ({_flattened(_promoted(table), array, flat)})
        WHERE {key} IS NOT NULL QUALIFY last_updated = max(last_updated) OVER (PARTITION BY {key})"""


BIKE_STATUS_HISTORY_SQL = _history_sql("bike_feed", "bikes", _FLAT["bike"])
BIKE_STATUS_CURRENT_SQL = _current_sql("bike_feed", "bikes", _FLAT["bike"], "bike_id", ("last_updated_ts",))
STATION_STATUS_HISTORY_SQL = _history_sql("station_status_feed", "stations", _FLAT["station_status"])
STATION_STATUS_CURRENT_SQL = _current_sql("station_status_feed", "stations", _FLAT["station_status"], "station_id", ())
STATION_INFORMATION_HISTORY_SQL = _history_sql("station_info_feed", "stations", _FLAT["station_information"])
STATION_INFORMATION_CURRENT_SQL = _current_sql(
    "station_info_feed", "stations", _FLAT["station_information"], "station_id", ("last_updated_ts",))
PRICING_PLAN_HISTORY_SQL = _history_sql("pricing_plan_feed", "plans", _FLAT["pricing"])
PRICING_PLAN_CURRENT_SQL = _current_sql("pricing_plan_feed", "plans", _FLAT["pricing"], "plan_id", ())
VEHICLE_TYPE_HISTORY_SQL = _history_sql("vehicle_type_feed", "vehicle_types", _FLAT["vehicle"])
VEHICLE_TYPE_CURRENT_SQL = _current_sql("vehicle_type_feed", "vehicle_types", _FLAT["vehicle"], "vehicle_type_id", ())

BIKE_NEWEST_ENVELOPE_ENTITIES_SQL = f"""SELECT DISTINCT * FROM ({_flattened(
    "SELECT * FROM bike_feed WHERE last_updated IS NOT NULL "
    "ORDER BY last_updated DESC, landed_at DESC, source_file DESC LIMIT 1", "bikes", _FLAT["bike"])})"""

BIKE_STATUS_BACKFILL_SQL = f"""SELECT DISTINCT * FROM ({_flattened(
    "SELECT * FROM bike_feed WHERE last_updated IS NOT NULL", "bikes", _FLAT["bike"])})"""
STATION_STATUS_BACKFILL_SQL = f"""SELECT DISTINCT * FROM ({_flattened(
    "SELECT * FROM station_status_feed WHERE last_updated IS NOT NULL", "stations", _FLAT["station_status"])})"""


def _empty_sql(feed: str, table: str, array: str) -> str:
    return f"""SELECT '{feed}' AS feed, last_updated, count(*) AS envelopes FROM {table}
        WHERE last_updated IS NOT NULL GROUP BY last_updated
        HAVING sum(coalesce(len(data.{array}), 0)) < 1"""


EMPTY_SNAPSHOT_FINDINGS_SQL = " UNION ALL ".join([
    _empty_sql("free_bike_status", "bike_feed", "bikes"),
    _empty_sql("station_status", "station_status_feed", "stations"),
    _empty_sql("station_information", "station_info_feed", "stations"),
    _empty_sql("system_pricing_plan", "pricing_plan_feed", "plans"),
    _empty_sql("vehicle_types", "vehicle_type_feed", "vehicle_types"),
])


def _metrics_sql(table: str, array: str, key: str) -> str:
    return f"""WITH p AS ({_promoted(table)}),
    loads AS (SELECT DISTINCT last_updated FROM p WHERE coalesce(len(data.{array}), 0) > 0),
    keys AS (SELECT DISTINCT e.{key} AS k, last_updated AS v
             FROM (SELECT unnest(data.{array}) AS e, last_updated FROM p) WHERE e.{key} IS NOT NULL),
    s AS (SELECT l.last_updated AS v, k.k FROM loads l JOIN keys k ON k.v = l.last_updated),
    t AS (SELECT l.last_updated AS v, k.k FROM loads l JOIN keys k ON k.v < l.last_updated GROUP BY ALL)
    SELECT l.last_updated,
      (SELECT count(*) FROM s JOIN t USING (v, k) WHERE s.v = l.last_updated) AS updated,
      (SELECT count(*) FROM s ANTI JOIN t USING (v, k) WHERE s.v = l.last_updated) AS inserted,
      (SELECT count(*) FROM t ANTI JOIN s USING (v, k) WHERE t.v = l.last_updated) AS untouched
    FROM loads l"""


BIKE_UPSERT_METRICS_SQL = _metrics_sql("bike_feed", "bikes", "bike_id")
STATION_STATUS_UPSERT_METRICS_SQL = _metrics_sql("station_status_feed", "stations", "station_id")

_REFRESHED = (
    (BIKE_STATUS, BIKE_STATUS_HISTORY_SQL, BIKE_STATUS_CURRENT_SQL),
    (STATION_STATUS, STATION_STATUS_HISTORY_SQL, STATION_STATUS_CURRENT_SQL),
    (STATION_INFORMATION, STATION_INFORMATION_HISTORY_SQL, STATION_INFORMATION_CURRENT_SQL),
    (PRICING_PLANS, PRICING_PLAN_HISTORY_SQL, PRICING_PLAN_CURRENT_SQL),
    (VEHICLE_TYPES, VEHICLE_TYPE_HISTORY_SQL, VEHICLE_TYPE_CURRENT_SQL),
)
SHARED_FEED_REFRESH_SQL = " UNION ALL ".join(f"""
SELECT '{spec.feed}' AS type, (SELECT count(DISTINCT (source_file, landed_at)) FROM {spec.table}) AS envelopes,
       (SELECT max(last_updated) FROM {spec.table}) AS newest_version, count(DISTINCT last_updated) AS snapshots,
       count(*) AS history_rows, (SELECT count(DISTINCT {spec.key}) FROM ({current})) AS current_keys
FROM ({history})""" for spec, history, current in _REFRESHED)
