"""Snapshot operators for polled feeds.

A landed envelope (one poll) carries ``last_updated`` (the feed version, epoch seconds) and a
``data`` struct holding one array of entities. These operators decide which envelopes are promoted,
flatten their entities to typed rows and derive history and current state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshlake.functions.typed import epoch_to_timestamp, flag_to_boolean, flag_to_long, nested_to_text, typed_field
from freshlake.operators.joins import join_polls
from freshlake.operators.running import running_aggregate
from freshlake.session import stored
from freshlake.specs import (
    BIKE_STATUS,
    PRICING_PLANS,
    STATION_INFORMATION,
    STATION_STATUS,
    VEHICLE_TYPES,
    FeedSpec,
    Field,
)

LANDED_AT = "landed_at"


# ---------------------------------------------------------------------------------------------
# Choosing envelopes
# ---------------------------------------------------------------------------------------------


def select_feed(bronze: DataFrame, feed: str, type_col: str = "type") -> DataFrame:
    """Keep one feed of a shared bronze table partitioned by ``type`` (a partition filter)."""
    return bronze.where(F.col(type_col) == F.lit(feed))


def running_max(df: DataFrame, instant_col: str, value_col: str, out_col: str = "running_max") -> DataFrame:
    """For each distinct ``instant_col``, the greatest ``value_col`` over rows at or before it.

    Computed per day and then across days (see ``running_aggregate``), so no task sees every
    landing instant.
    """
    return running_aggregate(df, instant_col, value_col, F.to_date(F.col(instant_col)), "max", out_col)


def promote(envelopes: DataFrame, version_col: str = "last_updated", instant_col: str = LANDED_AT) -> DataFrame:
    """Envelopes promoted by replaying landings in arrival order.

    An envelope is promoted when no envelope landed at or before it has a greater version, so a
    late envelope (older than one already landed) never enters. Null versions are never promoted.
    All columns of the promoted envelopes are kept.
    """
    marks = running_max(envelopes.select(instant_col, version_col), instant_col, version_col, "_max_seen")
    joined = join_polls(envelopes.where(F.col(version_col).isNotNull()), stored(marks, "landing-marks"), instant_col)
    return joined.where(F.col(version_col) >= F.col("_max_seen")).drop("_max_seen")


def latest_snapshot(df: DataFrame, version_col: str = "last_updated") -> DataFrame:
    """Rows whose version equals the table-wide maximum; ties all survive, null never matches.

    The maximum is a one-row aggregate, so broadcasting it is safe and the table is not shuffled.
    """
    top = df.agg(F.max(version_col).alias(version_col))
    return df.join(F.broadcast(top), version_col, "left_semi")


def newest_envelope(envelopes: DataFrame, version_col: str = "last_updated",
                    tie_break: tuple[str, ...] = (LANDED_AT, "source_file")) -> DataFrame:
    """Exactly one envelope: the greatest version (null never chosen), then the greatest of each
    ``tie_break`` column. Identical copies of that envelope all come back (they are one file)."""
    order = [version_col, *tie_break]
    top = envelopes.where(F.col(version_col).isNotNull()).agg(F.max(F.struct(*order)).alias("_top")).select(
        *[F.col("_top").getField(c).alias(c) for c in order]
    )
    return envelopes.join(F.broadcast(top), order, "left_semi")


# ---------------------------------------------------------------------------------------------
# Flattening
# ---------------------------------------------------------------------------------------------


def explode_entities(df: DataFrame, array_path: str, carry: list[str], alias: str = "e") -> DataFrame:
    """One row per array element, carrying ``carry`` columns; a null or empty array gives no rows."""
    return df.select(*carry, F.explode(F.col(array_path)).alias(alias))


def _element_type(envelopes: DataFrame, spec: FeedSpec) -> T.StructType:
    data_type = envelopes.schema["data"].dataType
    names = data_type.fieldNames() if isinstance(data_type, T.StructType) else []
    if spec.array_field not in names:
        return T.StructType([])
    arr = data_type[spec.array_field].dataType
    return arr.elementType if isinstance(arr, T.ArrayType) and isinstance(arr.elementType, T.StructType) else T.StructType([])


def _field_expr(e: Column, element: T.StructType, f: Field) -> Column:
    if f.name not in element.fieldNames():
        target = {"bool_flag": "boolean", "long_flag": "bigint", "json": "string"}.get(f.kind, f.dtype)
        return F.lit(None).cast(target).alias(f.name)
    src = e.getField(f.name)
    src_type = element[f.name].dataType
    if f.kind == "bool_flag":
        out = flag_to_boolean(src) if isinstance(src_type, T.StringType) else (
            src if isinstance(src_type, T.BooleanType) else typed_field(src, "double") != 0)
    elif f.kind == "long_flag":
        out = flag_to_long(src) if isinstance(src_type, T.StringType) else typed_field(src, "bigint")
    elif f.kind == "json":
        out = nested_to_text(src) if isinstance(src_type, (T.StructType, T.ArrayType, T.MapType)) else typed_field(src, "string")
    else:
        want = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType()}[f.dtype]
        out = src if src_type == want else typed_field(src, f.dtype)
    return out.alias(f.name)


def flatten_entities(spec: FeedSpec, envelopes: DataFrame, with_timestamps: bool = True,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Flat typed rows, one per entity of each envelope, in the feed's column order.

    Absent entity fields become typed nulls; text flags are parsed; nested fields become compact
    JSON text. ``with_timestamps`` adds the epoch columns as UTC instants. ``carry`` keeps extra
    envelope columns (such as ``landed_at``) after the entity columns.
    """
    element = _element_type(envelopes, spec)
    v = spec.version_col
    exploded = explode_entities(
        envelopes, f"data.{spec.array_field}", [F.col(v).cast("bigint").alias(v), *[F.col(c) for c in carry]]
    )
    e = F.col("e")
    cols = [_field_expr(e, element, f) for f in spec.fields] + [F.col(v)]
    if with_timestamps:
        cols += [epoch_to_timestamp(F.col(epoch)).alias(ts) for ts, epoch in spec.epochs]
    return exploded.select(*cols, *[F.col(c) for c in carry])


def distinct_rows(df: DataFrame, first: str | None = None) -> DataFrame:
    """Whole-row dedup. Run it after projecting, so rows that differ only in a dropped field
    collapse too. Column ``first`` doesn't count; of equal rows its least value stays."""
    if first is None:
        return df.distinct()
    return df.groupBy(*[c for c in df.columns if c != first]).agg(F.min(first).alias(first))


# ---------------------------------------------------------------------------------------------
# History and current state
# ---------------------------------------------------------------------------------------------


def _plain_versions(spec: FeedSpec, batches: tuple[DataFrame, ...]) -> DataFrame:
    """Versions that a single envelope has, in which no entity key comes twice: all its flattened rows differ."""
    v, found = spec.version_col, []
    for envelopes in batches:
        differ = F.lit(False)
        if spec.key in _element_type(envelopes, spec).fieldNames():
            keys = F.col("data").getField(spec.array_field).getField(spec.key)
            differ = F.coalesce(F.size(keys) == F.size(F.array_distinct(keys)), F.lit(True))
        found.append(envelopes.select(v, differ.alias("differ")))
    versions = reduce(DataFrame.unionByName, found).groupBy(v).agg(F.count("*").alias("n"), F.min("differ").alias("differ"))
    return versions.where("n = 1 AND differ").select(v)


def first_landed_rows(spec: FeedSpec, *batches: DataFrame) -> DataFrame:
    """Each different flattened row of the envelopes in ``batches`` once, with the first instant it landed at as
    ``landed_at``.

    Only rows of one version can be equal. So rows are compared, which means to shuffle them, only for versions
    that several envelopes share or that hold a key twice."""
    plain = stored(_plain_versions(spec, batches), "plain-versions")

    def flat(how: str) -> DataFrame:
        kept = [envelopes.join(F.broadcast(plain), spec.version_col, how) for envelopes in batches]
        return reduce(DataFrame.unionByName, [flatten_entities(spec, part, carry=(LANDED_AT,)) for part in kept])

    cols = [*spec.history_columns, LANDED_AT]
    return flat("left_semi").select(*cols).unionByName(distinct_rows(flat("left_anti").select(*cols), first=LANDED_AT))


def feed_history(spec: FeedSpec, envelopes: DataFrame) -> DataFrame:
    """History rows: flattened entities of promoted envelopes, each distinct row once.

    Reruns, files landed twice and frozen feeds repeat identical rows, which collapse here.
    """
    return first_landed_rows(spec, promote(envelopes, spec.version_col)).select(*spec.history_columns)


def feed_backfill(spec: FeedSpec, envelopes: DataFrame) -> DataFrame:
    """History from every envelope with a version, promoted, late or superseded alike."""
    rows = envelopes.where(F.col(spec.version_col).isNotNull())
    return flatten_entities(spec, rows).select(*spec.history_columns).distinct()


def current_state(spec: FeedSpec, entities: DataFrame) -> DataFrame:
    """One row per non-null key with its values at the greatest version holding it.

    A single aggregation with map-side partial aggregation (no per-key group is ever materialised):
    per key it keeps the greatest ``(version, row)`` and the row at the greatest version with the
    smallest value. When those two rows differ, two different rows share the key's newest version
    and the job fails; identical repeats agree and collapse.

    Whole rows are only compared at versions that are the newest of some key. These are few, so most of
    the history is left out before it is sorted.
    """
    key, v = spec.key, spec.version_col
    cols = [c for c in spec.current_columns if c != key]
    row = F.struct(*[F.col(c) for c in cols])
    keyed = entities.where(F.col(key).isNotNull())
    newest = stored(keyed.groupBy(key).agg(F.max(v).alias("_newest")).select("_newest").distinct(), "newest-versions")
    agg = keyed.join(newest, F.col(v).eqNullSafe(F.col("_newest")), "left_semi").groupBy(key).agg(
        F.max(F.struct(F.col(v).alias("v"), row.alias("r"))).alias("hi"),
        F.min(F.struct((-F.col(v)).alias("v"), row.alias("r"))).alias("lo"),
    )
    conflict = ~F.col("hi.r").eqNullSafe(F.col("lo.r"))
    checked_key = F.when(
        conflict, F.raise_error(F.concat(F.lit(f"two different rows for one {key} at its newest version: "), F.col(key)))
    ).otherwise(F.col(key)).alias(key)
    return agg.select(checked_key, *[F.col("hi.r").getField(c).alias(c) for c in cols]).select(*spec.current_columns)


def feed_current(spec: FeedSpec, envelopes: DataFrame) -> DataFrame:
    """Current state of a feed from all its landings: promote, flatten, keep each key's newest."""
    flat = flatten_entities(spec, promote(envelopes, spec.version_col), with_timestamps=spec.current_has_timestamps)
    return current_state(spec, flat)


# ---------------------------------------------------------------------------------------------
# Snapshot row checks
# ---------------------------------------------------------------------------------------------


def entity_count(spec: FeedSpec, envelopes: DataFrame) -> Column:
    """Number of entities in the payload of each of ``envelopes``; null data or a null array count 0.

    It is taken from one field of the entities, so that the others are not read."""
    arr = F.col("data").getField(spec.array_field)
    for name in _element_type(envelopes, spec).fieldNames()[:1]:
        arr = arr.getField(name)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def snapshot_sizes(spec: FeedSpec, envelopes: DataFrame) -> DataFrame:
    """Per non-null version: ``entities`` over all its envelopes and ``envelopes``, repeats included."""
    v = spec.version_col
    return (
        envelopes.where(F.col(v).isNotNull())
        .groupBy(v)
        .agg(F.sum(entity_count(spec, envelopes)).cast("bigint").alias("entities"), F.count(F.lit(1)).alias("envelopes"))
    )


def empty_snapshots(spec: FeedSpec, envelopes: DataFrame, min_rows: int = 1) -> DataFrame:
    """Versions whose envelopes hold fewer than ``min_rows`` entities in total: ``feed``,
    ``last_updated``, ``envelopes``."""
    return snapshot_sizes(spec, envelopes).where(F.col("entities") < min_rows).select(
        F.lit(spec.feed).alias("feed"), F.col(spec.version_col).alias("last_updated"), "envelopes"
    )


# ---------------------------------------------------------------------------------------------
# Named per-feed flattening
# ---------------------------------------------------------------------------------------------


def flatten_bike_status(bronze: DataFrame) -> DataFrame:
    """Bikes: two ids, position, range, ``rental_uris`` as JSON text, two boolean flags, version
    and its timestamp."""
    return flatten_entities(BIKE_STATUS, bronze)


def flatten_station_information(bronze: DataFrame) -> DataFrame:
    """Station descriptions: id, name, short name, position, ``rental_uris`` as JSON text,
    version and its timestamp."""
    return flatten_entities(STATION_INFORMATION, bronze)


def flatten_station_status(bronze: DataFrame) -> DataFrame:
    """Station status: id, seven counts, three flags as long, ``vehicle_types_available`` as
    JSON text, two epochs and their timestamps."""
    return flatten_entities(STATION_STATUS, bronze)


def flatten_pricing_plans(bronze: DataFrame) -> DataFrame:
    """Pricing plans: id, name, description, currency, price, tax flag, ``per_min_pricing`` as
    JSON text and version; no timestamp column."""
    return flatten_entities(PRICING_PLANS, bronze)


def flatten_vehicle_types(bronze: DataFrame) -> DataFrame:
    """Vehicle types: id, form factor, propulsion and version; no timestamp column."""
    return flatten_entities(VEHICLE_TYPES, bronze)


# The table-wide newest envelopes (all ties kept) are the same rows as the newest snapshot.
latest_envelopes = latest_snapshot
