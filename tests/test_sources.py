"""Readers, sinks, catalog setup and the run log, through a fresh folder per test."""

import datetime as dt
import json
import os
from pyspark.sql import types as T

from freshlake.sources.audit import audit_load, read_audit
from freshlake.sources.catalog import TableDef, ensure_table
from freshlake.sources.sinks import (
    append_history,
    daily_partition_runs,
    latest_version,
    read_daily_partitions,
    read_latest,
    replace_table,
    write_daily_partition,
)


def test_history_daily_partition_and_replace(spark, workdir):
    hist = os.path.join(workdir, "h")
    rows = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    assert append_history(spark, rows, hist) == 2
    assert append_history(spark, rows, hist) == 0
    daily = os.path.join(workdir, "d")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("date_ref_carga", T.DateType())])
    day = spark.createDataFrame([("a", dt.date(2024, 5, 6)), ("b", dt.date(2024, 5, 7))], schema)
    write_daily_partition(day, daily, "001")
    # A rerun of one day replaces that day only, and nothing is deleted.
    write_daily_partition(spark.createDataFrame([("c", dt.date(2024, 5, 6))], schema), daily, "002")
    got = sorted((r.k, r.date_ref_carga) for r in read_daily_partitions(spark, daily, schema).collect())
    assert got == [("b", dt.date(2024, 5, 7)), ("c", dt.date(2024, 5, 6))]
    assert daily_partition_runs(spark, daily) == {"2024-05-06": "002", "2024-05-07": "001"}
    assert os.path.exists(os.path.join(daily, "date_ref_carga=2024-05-06", "load_run=001"))
    rep = os.path.join(workdir, "r")
    replace_table(day, rep, "001", ["date_ref_carga"])
    replace_table(day.where("k = 'b'"), rep, "002", ["date_ref_carga"])  # earlier partitions go too
    assert [r.k for r in read_latest(spark, rep).collect()] == ["b"]
    # An unfinished version (no commit marker) is never read.
    os.makedirs(os.path.join(rep, "run=003"))
    assert latest_version(spark, rep).endswith("run=002")


def test_ensure_table_is_idempotent(spark, workdir):
    root = os.path.join(workdir, "wh")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS scratch_db LOCATION '{root}/scratch_db'")
    t = TableDef("scratch_db", "extra_t", T.StructType([T.StructField("a", T.IntegerType())]), ())
    spark.sql("DROP TABLE IF EXISTS scratch_db.extra_t")
    assert ensure_table(spark, t, os.path.join(root, "scratch_db", "extra_t")) is True
    assert ensure_table(spark, t, os.path.join(root, "scratch_db", "extra_t")) is False
    spark.sql("INSERT INTO scratch_db.extra_t VALUES (1)")
    assert spark.table("scratch_db.extra_t").count() == 1


def test_audit_load(spark, workdir):
    log = os.path.join(workdir, "log")
    start = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)
    audit_load(spark, log, "silver", "brewery", 10, start)
    r = read_audit(spark, log).first()
    assert (r.db, r.table, r.rows_inserted) == ("silver", "brewery", 10) and r.id == r.start_time <= r.end_time
