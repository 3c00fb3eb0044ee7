"""Run log: one row per table load with the rows it inserted and its real start and end."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlake.session import path_exists
from freshlake.specs import AUDIT_SCHEMA


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def audit_rows(counts: DataFrame, db: str, table: str, start: dt.datetime, end: dt.datetime,
               rows_col: str = "rows_inserted") -> DataFrame:
    """Audit rows for the loads in ``counts`` (one row per load with ``rows_col``): ``id`` is
    the load's start time."""
    return counts.select(
        F.lit(start).cast("timestamp").alias("id"),
        F.lit(db).alias("db"),
        F.lit(table).alias("table"),
        F.col(rows_col).cast("bigint").alias("rows_inserted"),
        F.lit(start).cast("timestamp").alias("start_time"),
        F.lit(end).cast("timestamp").alias("end_time"),
    )


def audit_load(spark: SparkSession, log_path: str, db: str, table: str, rows_inserted: int,
               start: dt.datetime, end: dt.datetime | None = None) -> None:
    """Append one audit row for a finished load; ``end`` defaults to now."""
    end = end or now_utc()
    append_audit(spark.createDataFrame([(start, db, table, int(rows_inserted), start, end)], AUDIT_SCHEMA), log_path)


def append_audit(rows: DataFrame, log_path: str) -> None:
    """Append prepared audit rows to the run log.

    Each append goes to a folder of its own under ``log_path``: jobs running at the same time
    (such as several feed refreshes) never share a write's temporary folder.
    """
    folder = f"{log_path.rstrip('/')}/append-{uuid.uuid4().hex}"
    rows.select(*[f.name for f in AUDIT_SCHEMA.fields]).coalesce(1).write.mode("errorifexists").parquet(folder)


def read_audit(spark: SparkSession, log_path: str) -> DataFrame:
    """The run log (every append folder), typed and empty when nothing has been logged yet."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).option("recursiveFileLookup", "true").parquet(log_path)
