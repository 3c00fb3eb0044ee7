"""Stockout incidents from the live stream of station status.

An incident is a time during which a station kept running out of bikes or docks. Each is followed by a
number, its alert, from the first snapshot seen of it. The state of a station holds only incidents that a
snapshot can still change, and lives in the stream's checkpoint. What changes is written per batch: a
batch replayed after a failure is not written twice, so an alert is raised once, and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from freshlake.session import path_exists
from freshlake.streaming.ingest import BATCH_COL

GAP_SECONDS = 6 * 3600

#: How far behind the newest snapshot a late one still counts.
LATE = "3 days 1 second"

CHANGES = "station_id string, kind string, alert long, first long, last long, snapshots long, raised boolean, gone boolean"
_STATE = "incidents array<struct<alert: long, first: long, last: long, settled: long, recent: array<long>>>"


@dataclass
class Incident:
    """``recent`` holds the snapshots that may come again; older ones are only counted, as ``settled``."""

    alert: int | None
    first: int
    last: int
    settled: int = 0
    recent: list[int] = field(default_factory=list)

    @property
    def snapshots(self) -> int:
        return self.settled + len(self.recent)


def take_up(held: list[Incident], seen: set[int], gap: int) -> tuple[list[Incident], list[tuple[Incident, bool]], list[Incident]]:
    """Adds the snapshots ``seen`` to a station's incidents. Returns all incidents; those that changed, with
    whether they are new; and those that became part of another."""
    new = seen - {v for x in held for v in x.recent}
    line = sorted([*held, *[Incident(None, v, v, 0, [v]) for v in new]], key=lambda x: x.first)
    out, changed, gone = [], {}, []
    for x in line:
        if out and x.first - out[-1].last < gap:
            whole = out[-1]
            known = [y for y in (whole, x) if y.alert is not None]
            if len(known) == 2:
                first, second = sorted(known, key=lambda y: y.alert)
                gone.append(Incident(second.alert, second.first, second.last))
                known = [first]
            out[-1] = Incident(known[0].alert if known else None, whole.first, max(whole.last, x.last), whole.settled + x.settled, whole.recent + x.recent)
            changed[len(out) - 1] = True
        else:
            out.append(x)
            changed[len(out) - 1] = x.alert is None
    told = []
    for i, x in enumerate(out):
        if changed[i]:
            told.append((x, x.alert is None))
            x.alert = x.first if x.alert is None else x.alert
    return out, told, gone


def _follow(gap: int):
    def follow(key: tuple, batches: Iterator, state: GroupState) -> Iterator:
        import pandas as pd

        held = [Incident(x[0], x[1], x[2], x[3], list(x[4])) for x in state.get[0]] if state.exists else []
        seen = {int(v) for rows in batches for v in rows["last_updated"]}
        incidents, changed, gone = take_up(held, seen, gap)
        rows = [(*key, x.alert, x.first, x.last, x.snapshots, new, False) for x, new in changed]
        rows += [(*key, x.alert, x.first, x.last, 0, False, True) for x in gone]

        settled = max(0, state.getCurrentWatermarkMs() // 1000)  # no snapshot up to here comes any more
        left = []
        for x in incidents:
            recent = [v for v in x.recent if v > settled]
            if x.last + gap > settled:
                left.append(Incident(x.alert, x.first, x.last, x.snapshots - len(recent), recent))
        if left:
            state.update(([astuple(x) for x in left],))
            state.setTimeoutTimestamp((min(x.last for x in left) + gap) * 1000 + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(rows, columns=["station_id", "kind", "alert", "first", "last", "snapshots", "raised", "gone"])

    return follow


def stockouts(envelopes: DataFrame) -> DataFrame:
    """Each station and snapshot without bikes (``no_bikes``) or without docks (``no_docks``), repeats included."""
    timed = envelopes.where("last_updated IS NOT NULL").select("last_updated", F.timestamp_seconds("last_updated").alias("at"), "data").withWatermark("at", LATE)
    station = timed.select("at", "last_updated", F.explode("data.stations").alias("s"))
    kinds = F.array(F.when(F.col("s.num_bikes_available") == 0, "no_bikes"), F.when(F.col("s.num_docks_available") == 0, "no_docks"))
    rows = station.where("s.station_id IS NOT NULL").select("at", "last_updated", "s.station_id", F.explode(F.array_compact(kinds)).alias("kind"))
    return rows


def stream_incidents(envelopes: DataFrame, table_path: str, checkpoint: str, gap_seconds: int = GAP_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Follows the stockouts in a stream of station status envelopes and writes every change of an incident
    under ``table_path``; see ``read_incidents`` and ``read_alerts``. A snapshot less than ``gap_seconds`` after the one
    before belongs to the same incident."""
    changes = stockouts(envelopes).groupBy("station_id", "kind").applyInPandasWithState(_follow(gap_seconds), CHANGES, _STATE, "update", GroupStateTimeout.EventTimeTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{table_path.rstrip('/')}/{BATCH_COL}={batch_id}"
        if not path_exists(batch.sparkSession, f"{folder}/_SUCCESS"):
            batch.write.mode("append").parquet(folder)

    writer = changes.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _changes(spark: SparkSession, table_path: str) -> DataFrame:
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], f"{CHANGES}, {BATCH_COL} int")
    return spark.read.schema(f"{CHANGES}, {BATCH_COL} int").parquet(table_path)


def read_incidents(spark: SparkSession, table_path: str) -> DataFrame:
    """All incidents as they stand, open ones included."""
    latest = F.max_by(F.struct("first", "last", "snapshots", "gone"), F.col(BATCH_COL)).alias("x")
    found = _changes(spark, table_path).groupBy("station_id", "kind", "alert").agg(latest).where("NOT x.gone")
    return found.select("station_id", "kind", F.timestamp_seconds("x.first").alias("started_at"), F.timestamp_seconds("x.last").alias("last_out_at"), "x.snapshots")


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per alert, with the start known when it was raised."""
    return _changes(spark, table_path).where("raised").select("station_id", "kind", "alert", F.timestamp_seconds("first").alias("started_at"), BATCH_COL)
