"""End-to-end jobs that write tables: the directory load and the feed refreshes.

A job takes the landed rows of one run (one day's listing, one poll, or everything pending for a
catch-up) and a warehouse folder. Its table layout under the warehouse is::

    bronze/<feed>                     landed envelopes, appended once per file
    bronze/shared                     all feeds in one table, partitioned by type
    silver/<history table>            append-only history, partitioned by snapshot_date
    silver/brewery_daily              directory history: date partitions, one run folder inside
                                      each; a rerun of a date adds a newer run folder
    silver/log_table                  run log, one folder per append
    silver/runs/<history table>       which feed runs began and ended
    gold/<current table>/run=<id>     current state, one folder per run
    silver/brewery/run=<id>
    gold/country_type_report/run=<id>   report, one version per run

No run deletes or overwrites what an earlier run wrote: readers take the newest committed
version (``read_latest``, ``read_daily_partitions``), and an upsert never writes over the folder
it reads.

Every step is one Spark job over all rows of the run; nothing loops over rows on the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlake.operators import directory as d
from freshlake.operators import snapshots as s
from freshlake.operators.checks import CheckFailed
from freshlake.operators.reports import category_report
from freshlake.operators.upsert import upsert
from freshlake.sources.audit import append_audit, audit_rows, now_utc
from freshlake.sources.catalog import publish_partition, publish_version, refresh_partitions
from freshlake.sources.sinks import (
    RUN_COL,
    ENVELOPE_COLUMNS,
    bronze_rows,
    landing_keys,
    landings_of,
    read_bronze,
    daily_partition_runs,
    null_safe_on,
    read_daily_partitions,
    read_latest,
    replace_table,
    write_counted,
    write_daily_partition,
    unstored_keys,
    write_version,
    next_version,
)
from freshlake.session import list_subfolders, make_folder, path_exists, stored
from freshlake.specs import DIRECTORY_COLUMNS, DIRECTORY_SCHEMA, SNAPSHOT_DATE, FeedSpec


@dataclass
class Warehouse:
    """Paths of the job tables under one root folder. With ``publish`` the jobs also point the
    catalog entries made by ``sources.catalog.setup_tables`` (same names, same root) at each
    newly committed version."""

    root: str
    publish: bool = False

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def log(self) -> str:
        return self.path("silver", "log_table")


@dataclass
class RunResult:
    run_id: str
    written: dict[str, int] = field(default_factory=dict)
    rejected: list = field(default_factory=list)


def snapshot_day(epoch: Column) -> Column:
    """UTC calendar day of an epoch-seconds version (independent of the session time zone)."""
    return F.date_from_unix_date(F.floor(epoch / F.lit(86400)).cast("int"))


def utc_day(epoch: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=epoch // 86400)


def new_run_id(now: dt.datetime | None = None) -> str:
    """Run ids sort in run order: UTC time to the microsecond."""
    return (now or now_utc()).strftime("%Y%m%dT%H%M%S%f")


# ---------------------------------------------------------------------------------------------
# Directory
# ---------------------------------------------------------------------------------------------


def run_directory_load(spark: SparkSession, landed: DataFrame, warehouse: Warehouse,
                       run_id: str | None = None, load_date: Column | None = None,
                       fail_on_rejected: bool = False, keep_periods: bool = False) -> RunResult:
    """Load the landed listing records of one or more load dates.

    Steps: cleanse; reject each load date whose records repeat an id (two null ids included)
    before any write; skip an empty batch; write each accepted date as its history partition
    (replacing an earlier write of that date); write the current state on the first load and
    upsert it on later ones; replace the country report with the latest history date; append
    one audit row per accepted date and table. ``load_date`` says where a record's load date
    comes from (default: the ``_AT_yyyy_MM_dd`` stamp in ``source_file``). With
    ``fail_on_rejected`` a rejected date fails the whole run before anything is written (a daily
    run); otherwise rejected dates are skipped and listed in the result (a catch-up run).

    With ``keep_periods`` the load also takes the periods during which each listing stood unchanged on to
    its dates (``read_periods``).

    Several dates in one run give the same tables as running them one by one in date order:
    the history partitions are independent, and one upsert of each id's latest row equals the
    chain of daily upserts.
    """
    run_id = run_id or new_run_id()
    result = RunResult(run_id)
    started = now_utc()

    # Rejected dates are few (at most one per day), so they come to the driver as a list.
    result.rejected = sorted(r[0] for r in d.rejected_dates(landed, load_date).collect() if r[0] is not None)
    if fail_on_rejected and result.rejected:
        raise CheckFailed(f"load dates with a repeated id, nothing written: {result.rejected}")
    accepted = d.accepted_records(landed, load_date, rejected=result.rejected).select(*DIRECTORY_COLUMNS)
    history_path = warehouse.path("silver", "brewery_daily")
    rows = write_daily_partition(accepted, history_path, run_id, d.LOAD_DATE)
    result.written["brewery_daily"] = rows
    if rows == 0:
        return result  # an empty batch writes nothing else and is not an error
    history_done = now_utc()

    # Read the batch back from the partitions this run wrote (found from folder names): the
    # lineage is cut at the history table.
    runs = daily_partition_runs(spark, history_path, d.LOAD_DATE)
    batch_dates = sorted(date for date, run in runs.items() if run == run_id)
    batch = read_daily_partitions(spark, history_path, DIRECTORY_SCHEMA, d.LOAD_DATE, batch_dates)
    per_date = batch.groupBy(d.LOAD_DATE).agg(F.count(F.lit(1)).alias("rows_inserted"))
    if warehouse.publish:
        for date in batch_dates:
            publish_partition(spark, "silver", "brewery_daily", {d.LOAD_DATE: date},
                              f"{history_path}/{d.LOAD_DATE}={date}/{RUN_COL}={run_id}")

    current_root = warehouse.path("silver", "brewery")
    target = read_latest(spark, current_root, DIRECTORY_SCHEMA)
    if target is not None:
        # Records without an id match nothing, so a rerun of their date replaces them as a whole.
        loaded_again = F.col("id").isNull() & F.col(d.LOAD_DATE).cast("string").isin(batch_dates)
        target = target.where(~loaded_again)
    merged = upsert(target, d.latest_per_id(batch), ["id"], version=d.LOAD_DATE).select(*DIRECTORY_COLUMNS)
    result.written["brewery"] = write_version(merged, current_root, run_id, [d.LOAD_DATE])
    if warehouse.publish:
        publish_version(spark, "silver", "brewery", next_version(current_root, run_id), partition_by=(d.LOAD_DATE,))
    current_done = now_utc()
    if keep_periods:
        _write_periods(spark, warehouse, run_id, runs, batch)

    # The report reads only the newest date's partition.
    newest = max(runs)
    report_rows = read_daily_partitions(spark, history_path, DIRECTORY_SCHEMA, d.LOAD_DATE, [newest])
    report = category_report(report_rows, "country", "brewery_type", F.max(d.LOAD_DATE))
    report_root = warehouse.path("gold", "country_type_report")
    result.written["country_type_report"] = replace_table(report, report_root, run_id, ["dat_ref_carga"])
    if warehouse.publish:
        publish_version(spark, "gold", "country_type_report", next_version(report_root, run_id),
                        schema=report.schema, partition_by=("dat_ref_carga",))

    append_audit(
        audit_rows(per_date, "silver", "brewery_daily", started, history_done).unionByName(
            audit_rows(per_date, "silver", "brewery", history_done, current_done)
        ),
        warehouse.log,
    )
    return result


def _write_periods(spark: SparkSession, warehouse: Warehouse, run_id: str, runs: dict[str, str], batch: DataFrame) -> None:
    """Brings the validity periods up to date. Each version says which run of each load date it rests on
    (``basis``): if these are all earlier dates, the batch extends it; otherwise, as after a late or repeated date,
    all periods are worked out anew from the history."""
    root = warehouse.path("silver", "brewery_periods")
    basis = lambda dates: hashlib.sha256(repr(sorted(dates.items())).encode()).hexdigest()
    earlier = {date: run for date, run in runs.items() if run != run_id}
    new = [date for date, run in runs.items() if run == run_id]
    held = read_latest(spark, root)
    last = held.select("basis").first() if held is not None and earlier and min(new) > max(earlier) else None
    if last is not None and last[0] == basis(earlier):
        periods = d.extend_periods(held, batch)
    else:
        periods = d.validity_periods(read_daily_partitions(spark, warehouse.path("silver", "brewery_daily"), DIRECTORY_SCHEMA, d.LOAD_DATE))
    write_version(periods.withColumn("basis", F.lit(basis(runs))), root, run_id)


def read_periods(spark: SparkSession, warehouse: Warehouse) -> DataFrame | None:
    """The validity periods after the last load that kept them, or None."""
    held = read_latest(spark, warehouse.path("silver", "brewery_periods"))
    return None if held is None else held.drop("basis")


# ---------------------------------------------------------------------------------------------
# Feeds
# ---------------------------------------------------------------------------------------------


class _Bronze:
    """A feed's bronze table: its own folder, or its partition of the shared table. Each row says which
    run stored it (``load_run``) and whether it was ``promoted`` when it landed."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, spec: FeedSpec, shared: bool):
        self.spark, self.feed = spark, spec.feed if shared else None
        self.path = warehouse.path("bronze", "shared" if shared else spec.feed)

    def read(self, widened: bool = False) -> DataFrame | None:
        return read_bronze(self.spark, self.path, self.feed, widened)

    def append(self, landings: DataFrame, run_id: str) -> int:
        rows = bronze_rows(landings, carry=("promoted",)).withColumn(RUN_COL, F.lit(run_id))
        path = self.path if self.feed is None else f"{self.path}/type={self.feed}"
        return write_counted(rows, lambda df: df.write.mode("append").parquet(path))


class _Runs:
    """Marks of a feed's runs: a folder for each run that began to write, and one for each that ended
    well. What the runs without the second stored in bronze is taken up by the next run."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, spec: FeedSpec):
        self.spark, self.root = spark, warehouse.path("silver", "runs", spec.history_table)

    def unfinished(self) -> list[str]:
        done = set(list_subfolders(self.spark, f"{self.root}/done"))
        return [r for r in list_subfolders(self.spark, f"{self.root}/begun") if r not in done]

    def begin(self, run_id: str) -> None:
        make_folder(self.spark, f"{self.root}/begun/{run_id}")

    def finish(self, run_ids: list[str]) -> None:
        for run_id in run_ids:
            make_folder(self.spark, f"{self.root}/done/{run_id}")

    def reject(self, polls: list[tuple[int, int]]) -> None:
        """Remembers the landing instant (in microseconds) and version of rejected polls, which no table holds."""
        for landed_at, version in polls:
            make_folder(self.spark, f"{self.root}/rejected/{landed_at}.{version}")

    def rejected(self) -> list[tuple[int, int]]:
        return [tuple(map(int, name.split("."))) for name in list_subfolders(self.spark, f"{self.root}/rejected")]


def _judge_landings(spec: FeedSpec, keys: DataFrame, bronze: DataFrame | None, rejected: list[tuple[int, int]]) -> DataFrame:
    """``keys`` (with version and ``entities`` of each landing) plus ``promoted``: whether no envelope
    landed by then, in this batch or before, has a greater version. Envelopes ``rejected`` before count too.

    Stored envelopes landed before the batch's first instant only matter through their greatest
    version, one scalar; those landed inside the batch's range join the batch in the running
    maximum. So a run never regroups the whole bronze history."""
    v = spec.version_col
    seen, earlier = keys.select("landed_at", v), None
    if bronze is not None:
        lo = keys.agg(F.min("landed_at")).first()[0]
        earlier = bronze.where(F.col("landed_at") <= F.lit(lo)).agg(F.max(v)).first()[0]
        seen = bronze.where(F.col("landed_at") > F.lit(lo)).select("landed_at", v).unionByName(seen)
    if rejected:
        known = keys.sparkSession.createDataFrame(rejected, "at long, version long")
        seen = seen.unionByName(known.select(F.timestamp_micros("at").alias("landed_at"), F.col("version").alias(v)))
    marks = s.running_max(seen, "landed_at", v, "_greatest")
    greatest = F.greatest("_greatest", F.lit(earlier)) if earlier is not None else F.col("_greatest")
    promoted = F.coalesce(F.col(v) >= greatest, F.lit(False)).alias("promoted")
    return keys.join(marks, "landed_at").select(*keys.columns, promoted)


def refresh_feed(spark: SparkSession, spec: FeedSpec, landed: DataFrame, warehouse: Warehouse,
                 run_id: str | None = None, min_rows: int = 1, shared_bronze: bool = False) -> RunResult:
    """Refresh one feed from newly landed envelopes.

    Steps: keep landings not yet in bronze; promote those no earlier landing outdates; reject each
    poll (landing instant) whose newest snapshot holds fewer than ``min_rows`` entities, and fail,
    writing to no table, when the run holds only such polls; fail likewise on two different rows for one
    key and version; append the other envelopes to bronze with ``last_updated_ts``; append flattened rows the
    history does not hold yet; upsert the current state on the feed key, never replacing a newer version;
    append one audit row per landing instant that added history rows.

    A run that fails a check leaves nothing for later runs but the version of a rejected poll, which still
    outdates older ones. A run that stops halfway is made up for by the next one, which takes up what it had
    stored. A rerun over the same landings changes no table. ``shared_bronze`` keeps the envelopes in the one
    bronze table of all feeds, partitioned by ``type``. That table keeps every landing: a rejected poll is stored
    there as one that promotes nothing, and does not fail the run.
    """
    run_id = run_id or new_run_id()
    result = RunResult(run_id)
    started = now_utc()
    v = spec.version_col
    bronze, runs = _Bronze(spark, warehouse, spec, shared_bronze), _Runs(spark, warehouse, spec)
    landed = landed.select(*ENVELOPE_COLUMNS)

    # One small row per landing decides everything up to the bronze append.
    held = bronze.read()
    facts = [F.max(v).alias(v), F.max(s.entity_count(spec, landed)).alias("entities")]
    everything = stored(landing_keys(landed, *facts), "landings")
    keys = everything if held is None else stored(unstored_keys(everything, held), "new-landings")
    if not keys.isEmpty():
        keys = stored(_judge_landings(spec, keys, held, runs.rejected()), "judged-landings")
        polls = keys.where("promoted").groupBy("landed_at").agg(F.sum("entities").alias("entities"), F.max(v).alias("version"))
        short = F.when(F.col("entities") < min_rows, F.struct(F.unix_micros("landed_at").alias("at"), "landed_at", "version"))
        all_polls, empty = polls.agg(F.count("*"), F.sort_array(F.collect_list(short))).first()  # one entry per rejected poll
        if empty:
            result.rejected = [poll.landed_at for poll in empty]
            in_empty = F.unix_micros("landed_at").isin([poll.at for poll in empty])
            if shared_bronze:
                keys = keys.withColumn("promoted", F.col("promoted") & ~in_empty)
            else:
                runs.reject([(poll.at, poll.version) for poll in empty])
                if all_polls == len(empty) and everything.count() == keys.count():
                    raise CheckFailed(f"{spec.feed}: newest snapshot has fewer than {min_rows} entities; nothing written")
                keys = keys.where(~in_empty)

    stopped, parts = runs.unfinished(), []
    new = None if keys.isEmpty() else landings_of(landed, keys.drop(v, "entities"))
    if new is not None:
        parts.append(new.where("promoted"))
    if stopped and held is not None:
        parts.append(bronze.read(widened=True).where(F.col(RUN_COL).isin(stopped) & F.col("promoted")))
    if parts:
        _write_promoted(spark, spec, parts, new, bronze, runs, warehouse, result, started)
        if warehouse.publish and shared_bronze:
            publish_partition(spark, "bronze", "shared", {"type": spec.feed}, f"{bronze.path}/type={spec.feed}")
    runs.finish(runs.unfinished())
    return result


def _write_promoted(spark: SparkSession, spec: FeedSpec, promoted: list[DataFrame], new: DataFrame | None, bronze: _Bronze,
                    runs: _Runs, warehouse: Warehouse, result: RunResult, started: dt.datetime) -> None:
    """Bronze from the ``new`` envelopes; history, current state and run log from the ``promoted`` ones."""
    v, cols = spec.version_col, spec.history_columns
    history_path, current_root = warehouse.path("silver", spec.history_table), warehouse.path("gold", spec.current_table)

    # Each distinct flattened row of this run, with the first landing instant that promoted it;
    # stored once, since history, current state and the run log all read it.
    rows = stored(s.first_landed_rows(spec, *promoted).withColumnRenamed("landed_at", "_run"), "flat-rows")
    oldest, newest = rows.agg(F.min(v), F.max(v)).first()
    merged = None
    if newest is not None:
        # Contradicting rows fail here, before any table is written.
        target = read_latest(spark, current_root, spec.current_schema())
        source = s.current_state(spec, rows.select(*spec.current_columns))
        merged = upsert(target, source, [spec.key], spec.update_columns, version=v, same_version_must_agree=True)
        if target is not None:
            merged.write.format("noop").mode("overwrite").save()
    if new is not None:
        runs.begin(result.run_id)

    def write_bronze() -> None:
        if new is not None:
            result.written["bronze"] = bronze.append(new, result.run_id)

    def write_history() -> tuple[DataFrame, dt.datetime]:
        fresh = rows
        if path_exists(spark, history_path):
            # A stored row can only equal a new one at the same version: read just the days of this
            # run's versions (partition pruning) and its version range (row-group filter).
            held = (
                spark.read.schema(spec.stored_history_schema()).parquet(history_path)
                .where(F.col(SNAPSHOT_DATE).between(utc_day(oldest), utc_day(newest)))
                .where(F.col(v).between(oldest, newest))
                .select(*cols)
            )
            # Stored before the append: read after it, the anti-join would find nothing new.
            fresh = stored(rows.join(held, null_safe_on(rows, held, cols), "left_anti"), "new-history")
        result.written[spec.history_table] = write_counted(
            fresh.select(*cols, snapshot_day(F.col(v)).alias(SNAPSHOT_DATE)).hint("rebalance", SNAPSHOT_DATE),
            lambda df: df.write.mode("append").partitionBy(SNAPSHOT_DATE).parquet(history_path),
        )
        return fresh, now_utc()

    def write_current() -> None:
        result.written[spec.current_table] = write_version(merged.select(*spec.current_columns), current_root, result.run_id)

    if merged is None:
        return write_bronze()  # every landing was late: the newest snapshot is one already promoted

    # The tables don't read each other, and each write can be repeated, so they run side by side. If one
    # fails, the run stays unfinished and the next one makes up for it.
    with ThreadPoolExecutor(3) as pool:
        writes = [pool.submit(inheritable_thread_target(spark)(write)) for write in (write_bronze, write_history, write_current)]
    _, (fresh, history_done), _ = [write.result() for write in writes]
    if warehouse.publish:
        refresh_partitions(spark, "silver", spec.history_table)
        publish_version(spark, "gold", spec.current_table, next_version(current_root, result.run_id))

    per_run = fresh.groupBy("_run").agg(F.count(F.lit(1)).alias("rows_inserted"))
    table = spec.history_table.removesuffix("_history")
    append_audit(audit_rows(per_run, "silver", table, started, history_done), warehouse.log)


def refresh_feeds_shared(spark: SparkSession, landings: dict[str, DataFrame], specs: list[FeedSpec],
                         warehouse: Warehouse, run_id: str | None = None, min_rows: int = 1) -> dict[str, RunResult]:
    """Refresh any subset of feeds through one shared bronze table partitioned by ``type``. Feeds run side by side,
    each over its own partition. One that fails doesn't stop the others; its error is raised when all are done."""
    run_id = run_id or new_run_id()
    results, errors = {}, []
    with ThreadPoolExecutor(max(1, len(specs))) as pool:
        refresh = lambda spec: refresh_feed(spark, spec, landings[spec.feed], warehouse, run_id, min_rows, shared_bronze=True)
        started = {spec.feed: pool.submit(inheritable_thread_target(spark)(refresh), spec) for spec in specs}
    for feed, run in started.items():
        if run.exception() is None:
            results[feed] = run.result()
        else:
            errors.append((feed, run.exception()))
    if errors:
        raise CheckFailed(f"feeds not refreshed: {[f'{feed}: {error}' for feed, error in errors]}") from errors[0][1]
    return results


def refreshed_feeds(spark: SparkSession, specs: list[FeedSpec], warehouse: Warehouse) -> DataFrame:
    """What the tables behind the shared bronze table hold, one row per feed, loaded or not: ``envelopes`` in bronze
    and their ``newest_version``, ``snapshots`` and ``history_rows`` in the history, ``current_keys`` in the current state."""
    columns = "type string, envelopes long, newest_version long, snapshots long, history_rows long, current_keys long"
    parts = [spark.createDataFrame([(spec.feed, 0, None, 0, 0, 0) for spec in specs], columns)]
    for spec in specs:
        v, history = spec.version_col, warehouse.path("silver", spec.history_table)
        bronze, current = _Bronze(spark, warehouse, spec, shared=True).read(), read_latest(spark, warehouse.path("gold", spec.current_table))
        found = []
        if bronze is not None:
            found.append(bronze.agg(F.count("*").alias("envelopes"), F.max(v).alias("newest_version")))
        if path_exists(spark, history):
            stored_rows = spark.read.schema(spec.stored_history_schema()).parquet(history)
            found.append(stored_rows.agg(F.countDistinct(v).alias("snapshots"), F.count("*").alias("history_rows")))
        if current is not None:
            found.append(current.agg(F.countDistinct(spec.key).alias("current_keys")))
        parts += [part.withColumn("type", F.lit(spec.feed)) for part in found]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy("type").agg(*[F.max(c).alias(c) for c in parts[0].columns[1:]])
