"""Running (prefix) aggregates over an ordered key without a single-task window.

A plain ``Window.orderBy(...)`` with no partition puts every row into one task. Here rows are first
reduced to one per distinct order value, grouped into buckets (such as days), and the prefix is
assembled from a running total over the per-bucket totals (one row per bucket) plus a running
total within each bucket, partitioned by bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"max": F.max, "sum": F.sum}


def running_aggregate(df: DataFrame, order_col: str, value_col: str, bucket: Column,
                      how: str = "max", out_col: str = "running") -> DataFrame:
    """One row per distinct ``order_col``: the ``how`` (``max`` or ``sum``) of ``value_col`` over
    all rows whose ``order_col`` is at or before it. ``bucket`` must be a monotone function of
    ``order_col`` (for example its day)."""
    agg = _AGGS[how]
    per_key = df.groupBy(order_col).agg(agg(value_col).alias("_v")).withColumn("_b", bucket)
    per_bucket = per_key.groupBy("_b").agg(agg("_v").alias("_bv"))
    before = per_bucket.select(
        "_b", agg("_bv").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior")
    )
    # With an ORDER BY the default frame is RANGE UNBOUNDED PRECEDING .. CURRENT ROW (ties included).
    within = per_key.select(order_col, "_b", agg("_v").over(Window.partitionBy("_b").orderBy(order_col)).alias("_in"))
    joined = within.join(before, "_b")
    if how == "max":
        total = F.greatest(F.col("_in"), F.col("_prior"))
    else:
        total = F.col("_in") + F.coalesce(F.col("_prior"), F.lit(0))
    return joined.select(order_col, total.alias(out_col))
