"""Dates read from landing paths and run instants."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Stamp written into landing file names, such as PART_3_AT_2024_05_06.json.
LOAD_STAMP_PATTERN = r"_AT_([0-9]{4}_[0-9]{2}_[0-9]{2})"
# Any yyyy_MM_dd stamp, such as extracted_at_2024_05_06T18_44.json.
DATE_STAMP_PATTERN = r"([0-9]{4}_[0-9]{2}_[0-9]{2})"
STAMP_FORMAT = "yyyy_MM_dd"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse_stamp(text: Column, fmt: str) -> Column:
    # try_to_timestamp gives null for impossible dates such as 2024_02_30 and for empty text.
    return F.to_date(F.try_to_timestamp(F.nullif(text, F.lit("")), F.lit(fmt)))


def load_date_from_path(path: ColumnOrName, pattern: str = LOAD_STAMP_PATTERN, fmt: str = STAMP_FORMAT) -> Column:
    """The load date stamped into a landing path (``..._AT_yyyy_MM_dd...``); null when absent."""
    return _parse_stamp(F.regexp_extract(_col(path), pattern, 1), fmt)


def landing_date(path: ColumnOrName, pattern: str = DATE_STAMP_PATTERN, fmt: str = STAMP_FORMAT) -> Column:
    """The first date stamp in the file-name part of a path (after the last ``/``).

    Null when there is no stamp or the stamp is not a real calendar date.
    """
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    return _parse_stamp(F.regexp_extract(name, pattern, 1), fmt)


def path_region(path: ColumnOrName) -> Column:
    """The folder before the first ``/`` of a landing path."""
    return F.substring_index(_col(path), "/", 1)


def load_date_of(instant: dt.datetime, tz: str = "America/Sao_Paulo") -> dt.date:
    """Calendar date of ``instant`` in time zone ``tz``; a naive ``instant`` is taken as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(ZoneInfo(tz)).date()


def stamp_load_date(df: DataFrame, instant: dt.datetime, tz: str = "America/Sao_Paulo", name: str = "date_ref_carga") -> DataFrame:
    """Add the run's calendar date in time zone ``tz`` as a date column ``name``.

    The run instant is one scalar, so its local date is worked out once and added as a literal;
    the result does not depend on the session time zone.
    """
    return df.withColumn(name, F.lit(load_date_of(instant, tz)))


def fill_zero(df: DataFrame, cols: list[str]) -> DataFrame:
    """Empty (null) count cells become 0."""
    return df.na.fill(0, subset=cols) if cols else df
