"""Retention of landed raw files by the date in their names. Nothing is deleted here: the
operator says which files are expired so a caller can archive or drop them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlake.functions.dates import landing_date


def retention_flags(files: DataFrame, as_of: dt.date, days: int = 7, path_col: str = "source_file") -> DataFrame:
    """``path_col``, ``stamp_date`` (first yyyy_MM_dd in the file name, null when absent or not a
    real date) and ``expired``: stamped on or before ``as_of - days``. Undated files are kept."""
    cutoff = as_of - dt.timedelta(days=days)
    stamp = landing_date(path_col)
    return files.select(F.col(path_col), stamp.alias("stamp_date")).withColumn(
        "expired", F.coalesce(F.col("stamp_date") <= F.lit(cutoff), F.lit(False))
    )


def apply_retention(files: DataFrame, as_of: dt.date, days: int = 7, path_col: str = "source_file") -> tuple[DataFrame, DataFrame]:
    """Split files into (kept, expired) by ``retention_flags``."""
    flagged = retention_flags(files, as_of, days, path_col)
    return flagged.where(~F.col("expired")), flagged.where(F.col("expired"))


def split_by_date(df: DataFrame, date_col: str, as_of: dt.date, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Split a table with a date column into (kept, expired) rows: expired when dated on or
    before ``as_of - days``, undated rows kept. On a table partitioned by ``date_col`` both
    filters are partition filters, so no data file is opened to decide."""
    cutoff = F.lit(as_of - dt.timedelta(days=days))
    expired = F.col(date_col) <= cutoff
    return df.where(F.col(date_col).isNull() | ~expired), df.where(expired)
