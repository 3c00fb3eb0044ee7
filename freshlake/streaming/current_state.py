"""Current state kept fresh as feed envelopes stream in.

A streaming aggregation keeps, per key, the greatest ``(version, landed_at, row)``: a late
envelope never replaces a newer value but does add a key not seen before. The state lives in the
checkpoint, so a restart resumes where it stopped. Each micro-batch emits the keys it changed
(update mode) and upserts them into the current-state table, writing one new folder per batch
next to the previous one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshlake.operators.snapshots import flatten_entities
from freshlake.operators.upsert import upsert
from freshlake.session import list_subfolders, path_exists, stored
from freshlake.specs import FeedSpec

VERSION_PREFIX = "batch="


def current_state_updates(spec: FeedSpec, envelopes: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregation: per non-null key, the row at its greatest version, the
    latest landing winning ties."""
    v = spec.version_col
    flat = flatten_entities(spec, envelopes, with_timestamps=spec.current_has_timestamps, carry=("landed_at",))
    cols = [c for c in spec.current_columns if c != spec.key]
    best = F.max(F.struct(F.col(v).alias("_v"), F.col("landed_at").alias("_at"), F.struct(*cols).alias("r")))
    agg = flat.where(F.col(spec.key).isNotNull() & F.col(v).isNotNull()).groupBy(spec.key).agg(best.alias("m"))
    return agg.select(spec.key, *[F.col("m.r").getField(c).alias(c) for c in cols])


def batch_folder(root: str, batch_id: int) -> str:
    """A new folder for one attempt at batch ``batch_id``; a replayed batch gets another one."""
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{batch_id:012d}.{time.time_ns():020d}"


def latest_state_folder(spark, root: str, before: int | None = None) -> str | None:
    """Newest committed batch folder of the state table (only batches before ``before``)."""
    names = sorted((n for n in list_subfolders(spark, root) if n.startswith(VERSION_PREFIX)), reverse=True)
    for name in names:
        if before is not None and int(name[len(VERSION_PREFIX):].split(".")[0]) >= before:
            continue
        folder = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


def stream_current_state(spec: FeedSpec, envelopes: DataFrame, table_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``table_root`` current. Each batch writes a new folder from
    the newest committed folder of an earlier batch, so a replayed batch gives the same table
    and nothing is overwritten."""
    updates = current_state_updates(spec, envelopes)
    schema = spec.current_schema()

    def upsert_batch(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = stored(changed, "stream-changes")  # the upsert reads it several times
        previous = latest_state_folder(spark, table_root, before=batch_id)
        target = spark.read.schema(schema).parquet(previous) if previous else None
        merged = upsert(target, changed, [spec.key]).select(*spec.current_columns)
        merged.write.mode("errorifexists").parquet(batch_folder(table_root, batch_id))

    writer = updates.writeStream.outputMode("update").foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
