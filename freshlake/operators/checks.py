"""Data checks. Each returns its findings as a DataFrame; the ``require_*`` wrappers raise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(Exception):
    """A data check found rows that a load must not accept."""


def key_findings(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row, with ``count``. Nulls form one group: two null keys are a
    finding, one is not. Partial aggregation runs map-side, so a hot key costs no more than any."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def require_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise before any write when a key occurs twice."""
    bad = key_findings(df, keys).limit(5).collect()
    if bad:
        raise CheckFailed(f"duplicate keys {keys}: {[tuple(r) for r in bad]}")


def require_min_rows(df: DataFrame, n: int = 1) -> None:
    """Raise unless ``df`` has at least ``n`` rows; reads no more than ``n`` rows."""
    if df.limit(n).count() < n:
        raise CheckFailed(f"expected at least {n} row(s)")


def skip_if_empty(df: DataFrame, write) -> bool:
    """Call ``write(df)`` unless ``df`` is empty; an empty batch writes nothing and is no error.

    Returns whether it wrote.
    """
    if df.isEmpty():
        return False
    write(df)
    return True


def reconcile_counts(landed: DataFrame, expected: int) -> DataFrame:
    """One row: ``landed`` records, ``expected`` and whether they match."""
    return landed.agg(F.count(F.lit(1)).alias("landed")).select(
        "landed", F.lit(expected).cast("bigint").alias("expected"), (F.col("landed") == F.lit(expected)).alias("matches")
    )


def require_reconciled(findings: DataFrame, match_col: str = "matches") -> None:
    """Raise when any reconciliation row does not match."""
    bad = findings.where(~F.coalesce(F.col(match_col), F.lit(False))).limit(5).collect()
    if bad:
        raise CheckFailed(f"landed records differ from the source's totals: {[r.asDict() for r in bad]}")


def file_count_profile(landed: DataFrame, file_col: str = "source_file") -> DataFrame:
    """How many files hold each number of records: ``records``, ``files``."""
    per_file = landed.groupBy(file_col).agg(F.count(F.lit(1)).alias("records"))
    return per_file.groupBy("records").agg(F.count(F.lit(1)).alias("files"))


# Names used by the jobs' step lists.
check_unique = require_unique
check_min_rows = require_min_rows
