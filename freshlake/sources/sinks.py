"""Table sinks: bronze appends, history appends, daily partitions and whole-table replaces.

Tables are plain Parquet folders addressed by path. Sinks only add files: a replace writes a new
run folder that readers take as the newest version, and a rerun of a daily partition writes a
newer run folder inside that date. So no write deletes another run's files or writes over a path
its own plan reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freshlake.functions.typed import epoch_to_timestamp
from freshlake.operators.joins import join_polls
from freshlake.session import list_subfolders, path_exists, stored

ENVELOPE_COLUMNS = ("source_file", "landed_at", "data", "last_updated", "ttl", "version")


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    on = None
    for c in cols:
        cond = left[c].eqNullSafe(right[c])
        on = cond if on is None else on & cond
    return on


def write_counted(df: DataFrame, write) -> int:
    """Run ``write`` on ``df`` and return the rows it wrote, counted during the write itself."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def bronze_rows(landed: DataFrame, version_col: str = "last_updated", carry: tuple[str, ...] = ()) -> DataFrame:
    """Landed envelopes as bronze rows: the envelope fields, ``last_updated_ts`` and ``carry``."""
    cols = [c for c in ENVELOPE_COLUMNS if c in landed.columns]
    return landed.select(*cols, epoch_to_timestamp(F.col(version_col)).alias("last_updated_ts"), *carry)


LANDING_KEYS = ["source_file", "landed_at"]


def landing_keys(landed: DataFrame, *facts: Column) -> DataFrame:
    """One row per landing (file and instant): how many ``copies`` it has, and ``facts``, aggregates
    over them. Only the columns named are read, so payloads stay where they are."""
    return landed.groupBy(*LANDING_KEYS).agg(F.count(F.lit(1)).alias("copies"), *facts)


def unstored_keys(keys: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """``keys`` of landings that ``bronze`` does not hold yet. Only stored rows inside the batch's
    landing-time range can match, so the stored scan is limited to that range."""
    if bronze is None:
        return keys
    lo, hi = keys.agg(F.min("landed_at"), F.max("landed_at")).first()
    if lo is None:
        return keys
    seen = bronze.select(*LANDING_KEYS).where(F.col("landed_at").between(F.lit(lo), F.lit(hi))).distinct()
    return keys.join(seen, LANDING_KEYS, "left_anti")


def landings_of(landed: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``landed`` that ``keys`` (stored, from ``landing_keys``) lists, each landing once, with
    the other columns of ``keys``. Payloads are compared or moved only for landings with copies."""
    facts = keys.drop("copies")
    if keys.where("copies > 1").isEmpty():
        return join_polls(landed, facts, LANDING_KEYS)
    once = join_polls(landed, keys.where("copies = 1").drop("copies"), LANDING_KEYS)
    repeated = join_polls(landed, keys.where("copies > 1").drop("copies"), LANDING_KEYS)
    return once.unionByName(repeated.dropDuplicates(LANDING_KEYS))


def new_landings(landed: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """Landed rows whose (file, landing instant) is not in ``bronze`` yet; copies of one landing
    collapse."""
    keys = stored(unstored_keys(landing_keys(landed), bronze), "landing-keys")
    return landings_of(landed, keys).select(*landed.columns)


def read_bronze(spark: SparkSession, bronze_path: str, feed: str | None = None, widened: bool = False) -> DataFrame | None:
    """A feed's stored bronze rows, or None before the first load. With ``feed`` the path is the
    shared table of all feeds, of which only that feed's partition is read, under its own schema.
    ``widened`` gives all fields that any append brought, for which it reads every file's schema."""
    path = bronze_path if feed is None else f"{bronze_path.rstrip('/')}/type={feed}"
    return spark.read.option("mergeSchema", widened).parquet(path) if path_exists(spark, path) else None


def ingest_feed(spark: SparkSession, landed: DataFrame, bronze_path: str) -> int:
    """Append a feed's newly landed envelopes to its bronze table; files already stored are
    skipped, so a rerun adds nothing. Returns the rows appended."""
    rows = bronze_rows(new_landings(landed, read_bronze(spark, bronze_path)))
    return write_counted(rows, lambda d: d.write.mode("append").parquet(bronze_path))


def ingest_feed_shared(spark: SparkSession, landed: DataFrame, feed: str, bronze_path: str) -> int:
    """As ``ingest_feed``, into one bronze table for all feeds, partitioned by ``type``."""
    rows = bronze_rows(new_landings(landed, read_bronze(spark, bronze_path, feed))).withColumn("type", F.lit(feed))
    return write_counted(rows, lambda d: d.write.mode("append").partitionBy("type").parquet(bronze_path))


def append_evolving(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Append rows whose schema may be wider than the table's; read the table back with
    ``mergeSchema`` so older rows show new fields (nested ones too) as null."""
    def write(d: DataFrame) -> None:
        w = d.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    return write_counted(df, write)


def rows_not_stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Distinct ``rows`` that the table at ``path`` does not hold yet (null-safe on every
    column)."""
    fresh = rows.distinct()
    if not path_exists(spark, path):
        return fresh
    held = spark.read.parquet(path).select(*rows.columns)
    return fresh.join(held, null_safe_on(fresh, held, rows.columns), "left_anti")


def append_history(spark: SparkSession, rows: DataFrame, path: str, mode: str = "new") -> int:
    """Append flattened rows to a history table. Returns the rows appended.

    ``mode="new"`` appends only rows the history does not hold yet, so a rerun, a file landed
    twice or an unchanged feed adds nothing; ``mode="append"`` appends every row as given, so
    each rerun repeats them."""
    if mode not in ("new", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    out = rows_not_stored(spark, rows, path) if mode == "new" else rows
    return write_counted(out, lambda d: d.write.mode("append").parquet(path))


# ---------------------------------------------------------------------------------------------
# Versioned tables: a run never deletes or overwrites what earlier runs wrote
# ---------------------------------------------------------------------------------------------

VERSION_PREFIX = "run="
RUN_COL = "load_run"
SUCCESS_MARKER = "_SUCCESS"


def next_version(root: str, run_id: str) -> str:
    """Folder for the version written by run ``run_id`` (ids must sort in run order)."""
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{run_id}"


def latest_version(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """Path of the newest committed run folder of a versioned table (one whose write finished,
    so it holds the commit marker), or None. ``before`` limits it to runs sorting before that id."""
    runs = sorted((n for n in list_subfolders(spark, root) if n.startswith(VERSION_PREFIX)), reverse=True)
    for name in runs:
        if before is not None and name[len(VERSION_PREFIX):] >= before:
            continue
        folder = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{folder}/{SUCCESS_MARKER}"):
            return folder
    return None


def write_version(df: DataFrame, root: str, run_id: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as run ``run_id``'s version of the table at ``root``; returns its rows.

    Readers take the newest committed version, so this replaces the table's rows (and schema)
    for them without deleting earlier versions."""
    def write(d: DataFrame) -> None:
        w = d.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(next_version(root, run_id))

    return write_counted(df.hint("rebalance", *partition_by) if partition_by else df, write)


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None when it has none."""
    folder = latest_version(spark, root)
    if folder is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def replace_table(df: DataFrame, root: str, run_id: str, partition_by: list[str] | None = None) -> int:
    """Replace all rows and the schema of a table as readers see it (earlier partitions go
    too): a new version that ``read_latest`` returns from now on."""
    return write_version(df, root, run_id, partition_by)


def write_daily_partition(df: DataFrame, path: str, run_id: str, date_col: str = "date_ref_carga") -> int:
    """Write each load date present in ``df`` as that date's partition. A rerun of a date writes
    a newer run folder inside the date, which replaces the earlier one for
    ``read_daily_partitions``; other dates are untouched and nothing is deleted.

    Rows are rebalanced by date before the write: adaptive execution packs small dates into
    few files and splits a large date over several tasks."""
    rows = df.withColumn(RUN_COL, F.lit(run_id)).hint("rebalance", date_col)
    return write_counted(rows, lambda d: d.write.mode("append").partitionBy(date_col, RUN_COL).parquet(path))


def daily_partition_runs(spark: SparkSession, path: str, date_col: str = "date_ref_carga") -> dict[str, str]:
    """Newest run of each date partition, from folder names alone (one listing call)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{date_col}=*/{RUN_COL}=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    latest: dict[str, str] = {}
    for status in fs.globStatus(pattern) or []:
        run = status.getPath().getName()[len(RUN_COL) + 1:]
        date = status.getPath().getParent().getName()[len(date_col) + 1:]
        if run > latest.get(date, ""):
            latest[date] = run
    return latest


def read_daily_partitions(spark: SparkSession, path: str, schema, date_col: str = "date_ref_carga",
                          dates: list[str] | None = None) -> DataFrame:
    """Rows of each date's newest run (optionally only ``dates``, as ``yyyy-MM-dd`` text).

    The (date, run) pairs become a partition filter, so older runs and other dates are never
    read."""
    from pyspark.sql import types as T

    latest = daily_partition_runs(spark, path, date_col)
    if dates is not None:
        latest = {d: r for d, r in latest.items() if d in set(dates)}
    full = T.StructType(list(schema.fields) + [T.StructField(RUN_COL, T.StringType(), True)])
    if not latest:
        return spark.createDataFrame([], schema)
    pair = F.concat_ws("/", F.col(date_col).cast("string"), F.col(RUN_COL))
    keep = pair.isin([f"{date}/{run}" for date, run in latest.items()])
    return spark.read.schema(full).parquet(path).where(keep).drop(RUN_COL)
