"""Directory listing operators: cleansing, per-day key checks, history and current state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlake.functions.dates import load_date_from_path
from freshlake.functions.text import (
    join_address,
    normalize_category,
    normalize_title,
    parse_decimal_comma,
    reset_out_of_range,
)
from freshlake.operators.checks import key_findings
from freshlake.specs import DIRECTORY_COLUMNS

LOAD_DATE = "date_ref_carga"


def shape_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                  rename: dict[str, str] | None = None, constants: dict[str, object] | None = None) -> DataFrame:
    """Select, drop, rename and add literal columns, in that order."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(rename)
    if constants:
        out = out.withColumns({k: F.lit(v) for k, v in constants.items()})
    return out


def cleanse_expressions(load_date: Column) -> list[Column]:
    """The cleansed directory columns, in stored order, as expressions over raw text fields."""
    lat = reset_out_of_range(parse_decimal_comma("latitude"), -90.0, 90.0)
    lon = reset_out_of_range(parse_decimal_comma("longitude"), -180.0, 180.0)
    return [
        normalize_category("brewery_type").alias("brewery_type"),
        normalize_title("city").alias("city"),
        normalize_title("country").alias("country"),
        F.col("id"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        normalize_title("name").alias("name"),
        F.col("phone"),
        F.col("postal_code"),
        normalize_title("state").alias("state"),
        normalize_title("street").alias("street"),
        F.col("website_url"),
        join_address("address_1", "address_2", "address_3").alias("address"),
        load_date.cast("date").alias(LOAD_DATE),
    ]


def cleanse_directory(raw: DataFrame, load_date: Column | None = None) -> DataFrame:
    """Cleansed, typed records, one per raw record (repeats stay), as one projection.

    The address joins the non-null lines; the type is trimmed and lower-cased; city, country,
    name, state and street are title-cased with spaces trimmed and collapsed; coordinates take a
    decimal comma, parse as double and become 0.0 out of range (NaN included); ``state_province``
    is dropped. ``load_date`` defaults to the date stamped in ``source_file``.
    """
    date = load_date if load_date is not None else load_date_from_path("source_file")
    return raw.select(*cleanse_expressions(date))


def with_load_date(raw: DataFrame, load_date: Column | None = None) -> DataFrame:
    """Raw records plus their load date (default: the date stamped in ``source_file``)."""
    return raw.withColumn(LOAD_DATE, load_date if load_date is not None else load_date_from_path("source_file"))


def duplicate_ids(raw: DataFrame, load_date: Column | None = None) -> DataFrame:
    """Per load date, ids held by more than one record, with ``count`` (null ids form one group)."""
    return key_findings(with_load_date(raw, load_date), [LOAD_DATE, "id"]).select(LOAD_DATE, "id", "count")


def rejected_dates(raw: DataFrame, load_date: Column | None = None) -> DataFrame:
    """Load dates whose records repeat an id (two null ids included)."""
    return duplicate_ids(raw, load_date).select(LOAD_DATE).distinct()


def accepted_records(raw: DataFrame, load_date: Column | None = None, rejected: list | None = None) -> DataFrame:
    """Cleansed records of the load dates that pass the key check; records without a load date
    are left out since they belong to no load. ``rejected`` passes dates already found (a short
    list, at most one entry per day) so the check is not computed again."""
    cleansed = cleanse_directory(raw, load_date).where(F.col(LOAD_DATE).isNotNull())
    if rejected is not None:
        return cleansed.where(~F.col(LOAD_DATE).isin(list(rejected))) if rejected else cleansed
    # One row per rejected date at most: small, so the planner broadcasts it when it is.
    return cleansed.join(rejected_dates(raw, load_date), LOAD_DATE, "left_anti")


def directory_history_rows(raw: DataFrame) -> DataFrame:
    """Every accepted date's full cleansed listing (what the daily history holds)."""
    return accepted_records(raw).select(*DIRECTORY_COLUMNS)


def latest_per_id(records: DataFrame) -> DataFrame:
    """Current state of accepted records: per non-null id the row of its latest load date; every
    null-id record stays as its own row. One aggregation with map-side partial aggregation."""
    cols = [c for c in DIRECTORY_COLUMNS if c != "id"]
    keyed = records.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*cols), F.col(LOAD_DATE)).alias("r")
    )
    latest = keyed.select("id", *[F.col("r").getField(c).alias(c) for c in cols])
    return latest.select(*DIRECTORY_COLUMNS).unionByName(
        records.where(F.col("id").isNull()).select(*DIRECTORY_COLUMNS)
    )


def latest_load_rows(records: DataFrame) -> DataFrame:
    """Rows of the latest load date present in ``records`` (a one-row maximum, broadcast)."""
    top = records.agg(F.max(LOAD_DATE).alias(LOAD_DATE))
    return records.join(F.broadcast(top), LOAD_DATE, "left_semi")


def validity_periods(history: DataFrame) -> DataFrame:
    """The daily history as periods: one row per id and longest run of successive load dates with equal
    values; ``valid_from`` is its first date and ``valid_to`` the first load date after it, null while
    it lasts. Load dates are those present in ``history``, of whatever id.

    An id's window holds one row per load date."""
    cols = [c for c in DIRECTORY_COLUMNS if c not in ("id", LOAD_DATE)]
    in_order = Window.orderBy(LOAD_DATE)  # one row per load date
    dates = history.select(LOAD_DATE).distinct().select(LOAD_DATE, F.row_number().over(in_order).alias("nth"), F.lead(LOAD_DATE).over(in_order).alias("next_date"))
    rows = history.where("id IS NOT NULL").join(dates, LOAD_DATE).select("id", LOAD_DATE, "nth", "next_date", F.struct(*cols).alias("values"))
    by_date = Window.partitionBy("id").orderBy(LOAD_DATE)
    same = (F.lag("nth").over(by_date) == F.col("nth") - 1) & F.lag("values").over(by_date).eqNullSafe(F.col("values"))
    rows = rows.withColumn("begins", F.when(same, 0).otherwise(1)).withColumn("period", F.sum("begins").over(by_date))
    periods = rows.groupBy("id", "period").agg(F.first("values").alias("values"), F.min(LOAD_DATE).alias("valid_from"), F.max_by("next_date", LOAD_DATE).alias("valid_to"))
    return periods.select("id", "values.*", "valid_from", "valid_to")


def extend_periods(held: DataFrame, days: DataFrame) -> DataFrame:
    """``held`` periods (as ``validity_periods`` gives them) taken on to later load dates, from the rows of these
    ``days`` alone: an open period goes on if its id has equal values on the first new date, and ends there if not."""
    first = days.agg(F.min(LOAD_DATE)).first()[0]
    values = [c for c in DIRECTORY_COLUMNS if c not in ("id", LOAD_DATE)]
    row = lambda df, name: df.select(F.col("id").alias(f"{name}_id"), F.struct(*values).alias(f"{name}_values"), F.col("valid_from").alias(f"{name}_from"), F.col("valid_to").alias(f"{name}_to"))
    before, new = row(held.where("valid_to IS NULL"), "old"), row(validity_periods(days), "new")
    goes_on = (F.col("old_id") == F.col("new_id")) & (F.col("new_from") == F.lit(first)) & F.col("old_values").eqNullSafe(F.col("new_values"))
    met = before.join(new, goes_on, "full_outer")
    ended = F.col("new_id").isNull()
    taken_on = met.select(F.coalesce("old_id", "new_id").alias("id"), F.when(ended, F.col("old_values")).otherwise(F.col("new_values")).alias("values"),
                          F.coalesce("old_from", "new_from").alias("valid_from"), F.when(ended, F.lit(first)).otherwise(F.col("new_to")).alias("valid_to"))
    return held.where("valid_to IS NOT NULL").select("id", *values, "valid_from", "valid_to").unionByName(taken_on.select("id", "values.*", "valid_from", "valid_to"))
