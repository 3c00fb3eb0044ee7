"""Current-state refreshes: the newest snapshot of a history upserted into the current table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freshlake.operators.directory import LOAD_DATE, latest_per_id
from freshlake.operators.snapshots import current_state, latest_snapshot
from freshlake.operators.upsert import upsert
from freshlake.specs import BIKE_STATUS, PRICING_PLANS, STATION_INFORMATION, STATION_STATUS, VEHICLE_TYPES, FeedSpec


def refresh_current(spec: FeedSpec, target: DataFrame | None, history: DataFrame) -> DataFrame:
    """Upsert the history's newest snapshot (all rows at its greatest version, deduplicated
    after projection) into ``target`` on the feed key; ``target=None`` on the first load."""
    newest = latest_snapshot(history.select(*spec.current_columns), spec.version_col)
    return upsert(target, current_state(spec, newest), [spec.key], spec.update_columns, version=spec.version_col).select(*spec.current_columns)


def current_bike_status(target: DataFrame | None, history: DataFrame) -> DataFrame:
    """Bikes' current state refreshed from their history."""
    return refresh_current(BIKE_STATUS, target, history)


def current_station_information(target: DataFrame | None, history: DataFrame) -> DataFrame:
    """Station descriptions' current state refreshed from their history."""
    return refresh_current(STATION_INFORMATION, target, history)


def current_station_status(target: DataFrame | None, history: DataFrame) -> DataFrame:
    """Station status current state refreshed from its history (``last_reported_ts`` carried)."""
    return refresh_current(STATION_STATUS, target, history)


def current_pricing_plans(target: DataFrame | None, history: DataFrame) -> DataFrame:
    """Pricing plans' current state refreshed from their history."""
    return refresh_current(PRICING_PLANS, target, history)


def current_vehicle_types(target: DataFrame | None, history: DataFrame) -> DataFrame:
    """Vehicle types' current state refreshed from their history (into the current table)."""
    return refresh_current(VEHICLE_TYPES, target, history)


def current_directory(target: DataFrame | None, cleansed: DataFrame) -> DataFrame:
    """Directory current state: plain write when the table is absent, else an upsert on ``id``
    overwriting the other 13 columns, the load date included (it means "last seen")."""
    return upsert(target, latest_per_id(cleansed), ["id"], version=LOAD_DATE)
