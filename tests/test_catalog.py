"""Catalog entries made by the setup follow the jobs' newest versions; no file is deleted."""

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from freshlake.functions.dates import load_date_from_path
from freshlake.operators import directory as d_ops
from freshlake.operators import snapshots
from freshlake.plans import directory
from freshlake.plans.jobs import Warehouse, refresh_feed, refresh_feeds_shared, run_directory_load
from freshlake.session import read_input
from freshlake.sources.catalog import setup_tables, table_definitions
from freshlake.specs import BIKE_STATUS, FEEDS, PRICING_PLANS


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def fresh_catalog(spark):
    # Entries left by other tests point at other folders; dropping external entries keeps files.
    for db in ("bronze", "silver", "gold"):
        if spark.catalog.databaseExists(db):
            for t in spark.catalog.listTables(db):
                spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{t.name}`")


def test_catalog_follows_job_versions(spark, sf001, workdir):
    fresh_catalog(spark)
    root = os.path.join(workdir, "wh")
    schemas = {s.table: read_input(spark, sf001, s.table).schema for s in FEEDS}
    created = setup_tables(spark, root, table_definitions(schemas)).collect()
    assert all(r.created for r in created)
    assert spark.table("gold.bike_status_current").count() == 0

    wh = Warehouse(root, publish=True)
    landed = read_input(spark, sf001, "listing_landed").withColumn("_d", load_date_from_path("source_file"))
    dates = sorted(r[0] for r in landed.select("_d").distinct().collect() if r[0] is not None)
    for i, batch in enumerate([dates[:7], dates[7:], dates[7:]]):
        run_directory_load(spark, landed.where(F.col("_d").isin(batch)).drop("_d"), wh, run_id=f"{i:03d}")
    raw = read_input(spark, sf001, "listing_landed")
    history = d_ops.directory_history_rows(raw)
    cols = history.columns
    assert bag(spark.table("silver.brewery_daily").select(*cols)) == bag(history)
    assert bag(spark.table("silver.brewery").select(*cols)) == bag(d_ops.latest_per_id(d_ops.accepted_records(raw)))
    report = directory.type_report_rows(spark, sf001)
    assert bag(spark.table("gold.country_type_report").select(*report.columns)) == bag(report)

    bikes = read_input(spark, sf001, BIKE_STATUS.table)
    instants = sorted(r[0] for r in bikes.select("landed_at").distinct().collect())
    for i, t in enumerate(instants):
        refresh_feed(spark, BIKE_STATUS, bikes.where(F.col("landed_at") == t), wh, run_id=f"{i:03d}")
    assert bag(spark.table("gold.bike_status_current")) == bag(snapshots.feed_current(BIKE_STATUS, bikes))
    assert bag(spark.table("silver.bike_status_history").select(*BIKE_STATUS.history_columns)) == bag(
        snapshots.feed_history(BIKE_STATUS, bikes))

    refresh_feeds_shared(spark, {PRICING_PLANS.feed: read_input(spark, sf001, PRICING_PLANS.table)}, [PRICING_PLANS], wh)
    assert spark.table("bronze.shared").where(F.col("type") == PRICING_PLANS.feed).count() > 0

    # Every version written is still on disk.
    assert len(glob.glob(os.path.join(root, "silver", "brewery", "run=*"))) == 3
    assert len(glob.glob(os.path.join(root, "silver", "brewery_daily", "date_ref_carga=*", "load_run=*"))) > len(dates) - 2


def test_setup_leaves_existing_tables(spark, sf001, workdir):
    fresh_catalog(spark)
    schemas = {s.table: read_input(spark, sf001, s.table).schema for s in FEEDS}
    root = os.path.join(workdir, "wh")
    setup_tables(spark, root, table_definitions(schemas))
    again = setup_tables(spark, os.path.join(workdir, "other"), table_definitions(schemas)).collect()
    assert not any(r.created for r in again)
    assert spark.sql("DESCRIBE TABLE EXTENDED silver.log_table").where("col_name = 'Location'").first()[1].endswith("wh/silver/log_table")
