"""Dataset descriptions: the five feeds and the directory listing.

A ``FeedSpec`` drives flattening, history, current state and upserts for one feed, so every feed
shares one code path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


# Partition column of stored feed history: the UTC day of the snapshot version.
SNAPSHOT_DATE = "snapshot_date"


@dataclass(frozen=True)
class Field:
    """One flattened entity field.

    ``kind`` is ``value`` (read as ``dtype``), ``bool_flag`` (text flag as boolean), ``long_flag``
    (text flag as long) or ``json`` (nested value as compact JSON text).
    """

    name: str
    kind: str = "value"
    dtype: str = "string"


@dataclass(frozen=True)
class FeedSpec:
    feed: str  # feed name, also the partition value of the shared bronze table
    table: str  # name of the landed envelope table
    array_field: str  # field of ``data`` that holds the entity array
    key: str  # entity key of the current-state table
    fields: tuple[Field, ...]  # entity fields, in output order
    epochs: tuple[tuple[str, str], ...]  # (timestamp column, epoch column), for history
    history_table: str
    current_table: str
    current_has_timestamps: bool  # whether the current-state table keeps the timestamp columns
    version_col: str = "last_updated"

    @property
    def entity_columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def history_columns(self) -> list[str]:
        return self.entity_columns + [self.version_col] + [ts for ts, _ in self.epochs]

    @property
    def current_columns(self) -> list[str]:
        cols = self.entity_columns + [self.version_col]
        if self.current_has_timestamps:
            cols += [ts for ts, _ in self.epochs]
        return cols

    @property
    def update_columns(self) -> list[str]:
        """Columns a current-state upsert overwrites on a match."""
        return [c for c in self.current_columns if c != self.key]

    def history_schema(self) -> T.StructType:
        return _schema(self, self.history_columns)

    def stored_history_schema(self) -> T.StructType:
        """The history as stored by the refresh job: partitioned by ``snapshot_date``."""
        return T.StructType(list(self.history_schema().fields) + [T.StructField(SNAPSHOT_DATE, T.DateType(), True)])

    def current_schema(self) -> T.StructType:
        return _schema(self, self.current_columns)


_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def _column_type(spec: FeedSpec, name: str) -> T.DataType:
    for f in spec.fields:
        if f.name == name:
            if f.kind == "bool_flag":
                return T.BooleanType()
            if f.kind == "long_flag":
                return T.LongType()
            if f.kind == "json":
                return T.StringType()
            return _TYPES[f.dtype]
    if name == spec.version_col:
        return T.LongType()
    return T.TimestampType()


def _schema(spec: FeedSpec, cols: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, _column_type(spec, c), True) for c in cols])


BIKE_STATUS = FeedSpec(
    feed="free_bike_status",
    table="bike_feed",
    array_field="bikes",
    key="bike_id",
    fields=(
        Field("bike_id"),
        Field("vehicle_type_id"),
        Field("lat", dtype="double"),
        Field("lon", dtype="double"),
        Field("current_range_meters", dtype="double"),
        Field("rental_uris", kind="json"),
        Field("is_reserved", kind="bool_flag"),
        Field("is_disabled", kind="bool_flag"),
    ),
    epochs=(("last_updated_ts", "last_updated"),),
    history_table="bike_status_history",
    current_table="bike_status_current",
    current_has_timestamps=False,
)

STATION_STATUS = FeedSpec(
    feed="station_status",
    table="station_status_feed",
    array_field="stations",
    key="station_id",
    fields=(
        Field("station_id"),
        Field("num_bikes_available", dtype="bigint"),
        Field("num_bikes_disabled", dtype="bigint"),
        Field("num_docks_available", dtype="bigint"),
        Field("num_docks_disabled", dtype="bigint"),
        Field("num_ebikes_available", dtype="bigint"),
        Field("num_scooters_available", dtype="bigint"),
        Field("num_scooters_unavailable", dtype="bigint"),
        Field("is_installed", kind="long_flag"),
        Field("is_renting", kind="long_flag"),
        Field("is_returning", kind="long_flag"),
        Field("vehicle_types_available", kind="json"),
        Field("last_reported", dtype="bigint"),
    ),
    epochs=(("last_updated_ts", "last_updated"), ("last_reported_ts", "last_reported")),
    history_table="station_status_history",
    current_table="station_status_current",
    current_has_timestamps=True,
)

STATION_INFORMATION = FeedSpec(
    feed="station_information",
    table="station_info_feed",
    array_field="stations",
    key="station_id",
    fields=(
        Field("station_id"),
        Field("name"),
        Field("short_name"),
        Field("lat", dtype="double"),
        Field("lon", dtype="double"),
        Field("rental_uris", kind="json"),
    ),
    epochs=(("last_updated_ts", "last_updated"),),
    history_table="station_information_history",
    current_table="station_information_current",
    current_has_timestamps=False,
)

PRICING_PLANS = FeedSpec(
    feed="system_pricing_plan",
    table="pricing_plan_feed",
    array_field="plans",
    key="plan_id",
    fields=(
        Field("plan_id"),
        Field("name"),
        Field("description"),
        Field("currency"),
        Field("price", dtype="double"),
        Field("is_taxable", kind="bool_flag"),
        Field("per_min_pricing", kind="json"),
    ),
    epochs=(),
    history_table="pricing_plan_history",
    current_table="pricing_plan_current",
    current_has_timestamps=False,
)

VEHICLE_TYPES = FeedSpec(
    feed="vehicle_types",
    table="vehicle_type_feed",
    array_field="vehicle_types",
    key="vehicle_type_id",
    fields=(
        Field("vehicle_type_id"),
        Field("form_factor"),
        Field("propulsion_type"),
    ),
    epochs=(),
    history_table="vehicle_type_history",
    current_table="vehicle_type_current",
    current_has_timestamps=False,
)

FEEDS: tuple[FeedSpec, ...] = (BIKE_STATUS, STATION_STATUS, STATION_INFORMATION, PRICING_PLANS, VEHICLE_TYPES)
FEEDS_BY_NAME = {s.feed: s for s in FEEDS}


# Directory records as the source sends them: every field is text.
DIRECTORY_RAW_FIELDS = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province",
    "postal_code", "country", "longitude", "latitude", "phone", "website_url", "state", "street",
)
DIRECTORY_RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in DIRECTORY_RAW_FIELDS])

# Cleansed directory columns, in stored order (history and current state).
DIRECTORY_COLUMNS = (
    "brewery_type", "city", "country", "id", "latitude", "longitude", "name", "phone",
    "postal_code", "state", "street", "website_url", "address", "date_ref_carga",
)
DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField(n, T.DoubleType() if n in ("latitude", "longitude") else
                      T.DateType() if n == "date_ref_carga" else T.StringType(), True)
        for n in DIRECTORY_COLUMNS
    ]
)

# Run log of table loads.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.TimestampType(), False),
        T.StructField("db", T.StringType(), False),
        T.StructField("table", T.StringType(), False),
        T.StructField("rows_inserted", T.LongType(), False),
        T.StructField("start_time", T.TimestampType(), False),
        T.StructField("end_time", T.TimestampType(), False),
    ]
)
