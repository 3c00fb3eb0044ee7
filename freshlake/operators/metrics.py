"""Per-load upsert metrics computed from the whole key history in one pass.

For each load ``v`` in ascending order, with ``S`` the keys present at ``v`` and ``T`` the keys
present at any earlier load: updated = |S and T|, inserted = |S minus T|, untouched = |T minus S|.
Instead of replaying loads one by one, each key's first load is found once; then
inserted(v) = keys first seen at v, |T(v)| = running sum of inserted over earlier loads, and
updated(v) = |S(v)| - inserted(v).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlake.operators.running import running_aggregate


def upsert_metrics(entities: DataFrame, key: str, load_col: str, loads: DataFrame, bucket: Column) -> DataFrame:
    """``entities`` holds (``key``, ``load_col``) for every accepted row; null keys are left out.
    ``loads`` lists the loads to report (one column ``load_col``). ``bucket`` is a monotone
    function of ``load_col`` used to split the running sum (for example the day)."""
    seen_at = entities.where(F.col(key).isNotNull()).select(key, load_col)
    # Nearly all pairs differ, so they are shuffled as they are: tables of them before the shuffle would fill the memory.
    pairs = seen_at.repartition(key, load_col).distinct()
    present = pairs.groupBy(load_col).agg(F.count(F.lit(1)).alias("_present"))
    first_seen = seen_at.groupBy(key).agg(F.min(load_col).alias(load_col))
    inserted = first_seen.groupBy(load_col).agg(F.count(F.lit(1)).alias("inserted"))
    per_load = (
        loads.select(load_col).distinct()
        .join(present, load_col, "left")
        .join(inserted, load_col, "left")
        .select(load_col, F.coalesce("_present", F.lit(0)).alias("_present"),
                F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"))
    )
    seen = running_aggregate(per_load, load_col, "inserted", bucket, "sum", "_seen_through")
    out = per_load.join(seen, load_col).select(
        load_col,
        (F.col("_present") - F.col("inserted")).cast("bigint").alias("updated"),
        "inserted",
        (F.col("_seen_through") - F.col("inserted") - (F.col("_present") - F.col("inserted"))).cast("bigint").alias("untouched"),
    )
    return out.orderBy(load_col)
