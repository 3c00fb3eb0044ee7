"""Listing extraction: from the pages a source returned to landed files, checked against its total."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshlake.functions.dates import fill_zero
from freshlake.operators.checks import CheckFailed
from freshlake.session import read_input, scratch_path, stored
from freshlake.specs import DIRECTORY_RAW_FIELDS

RECORDS_PER_FILE = 1_000


@dataclass
class Extraction:
    records: DataFrame  #: the raw fields as text, and ``source_file``
    failures: DataFrame  #: ``region``, ``run_date``, ``reason``, ``reported_total``, ``records_found``


def extract_listing(runs: DataFrame, replies: DataFrame, per_file: int = RECORDS_PER_FILE) -> Extraction:
    """Records of every complete extraction, and what is wrong with the others.

    Per region and day the last successful attempt counts. It is complete if its total and page size
    are given, each page from 1 to the last was answered with status 200 and a JSON array, and the
    records number the total. Records keep page and array order, which sets the file they go to. A
    page's offset comes from the counts of the pages before it, so no task reads an extraction whole.
    """
    last = Window.partitionBy("region", "run_date").orderBy(F.desc("attempt"), F.desc("run_id"))
    chosen = runs.where("http_status = 200").withColumn("r", F.row_number().over(last)).where("r = 1").drop("r", "http_status")
    usable = F.col("reported_total").isNotNull() & (F.col("per_page") > 0)
    pages = F.when(usable, F.ceil(F.col("reported_total") / F.when(F.col("per_page") > 0, F.col("per_page")))).otherwise(0).cast("int")
    chosen = stored(chosen.select("run_id", "region", "run_date", "reported_total", usable.alias("usable"), pages.alias("pages")), "extractions")

    fields = ", ".join(f"{c}: string" for c in DIRECTORY_RAW_FIELDS)
    is_array = F.col("body").rlike(r"^\s*\[") & F.expr("try_parse_json(body)").isNotNull()
    found = F.when((F.col("http_status") == 200) & is_array, F.from_json("body", f"array<struct<{fields}>>"))
    answers = replies.join(chosen.select("run_id", "pages"), "run_id").where(F.col("page").between(1, F.col("pages")))
    answers = answers.dropDuplicates(["run_id", "page"]).select("run_id", "page", found.alias("found"))
    answers = stored(answers.withColumn("n", F.size("found")), "extraction-pages")  # null, so -1 or null, for a bad reply

    good = F.col("found").isNotNull()
    per_run = answers.groupBy("run_id").agg(F.count("*").alias("answered"), F.count(F.when(~good, 1)).alias("bad"), F.sum(F.when(good, F.col("n")).otherwise(0)).alias("records_found"))
    judged = fill_zero(chosen.join(per_run, "run_id", "left"), ["answered", "bad", "records_found"])
    reason = (
        F.when(~F.col("usable"), "no total or page size")
        .when(F.col("answered") < F.col("pages"), "page without a reply")
        .when(F.col("bad") > 0, "page without a list of records")
        .when(F.col("records_found") != F.col("reported_total"), "records differ from the reported total")
    )
    judged = stored(judged.withColumn("reason", reason), "judged-extractions")

    before = Window.partitionBy("run_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offsets = answers.select("run_id", "page", "n").withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    complete = judged.where("reason IS NULL").select("run_id", "region", "run_date")
    rows = answers.join(offsets, ["run_id", "page"]).join(complete, "run_id").select("*", F.posexplode("found").alias("at", "record"))
    number = (F.floor((F.col("before") + F.col("at")) / per_file) + 1).cast("string")
    name = F.concat("region", F.lit("/PART_"), number, F.lit("_AT_"), F.date_format("run_date", "yyyy_MM_dd"), F.lit(".json"))
    return Extraction(rows.select("record.*", name.alias("source_file")), judged.where("reason IS NOT NULL").select("region", "run_date", "reason", "reported_total", "records_found"))


def land_listing(records: DataFrame, root: str) -> None:
    """Write each record as a line of JSON to the file it belongs to, ``<root>/source_file=<name>/part-*``.

    One task writes a file whole. Readers get ``source_file`` back from the folder, and one day's files without
    opening the others."""
    records.repartition("source_file").write.option("ignoreNullFields", "false").partitionBy("source_file").json(root)


def run_extraction(spark: SparkSession, runs: DataFrame, replies: DataFrame, root: str, strict: bool = False) -> Extraction:
    """Extract, then land the files under ``root``. ``strict`` raises, before anything lands, if any
    extraction failed."""
    found = extract_listing(runs, replies)
    if strict and (failed := found.failures.orderBy("region", "run_date").limit(5).collect()):
        raise CheckFailed(f"incomplete extractions, nothing landed: {[r.asDict() for r in failed]}")
    records = stored(found.records, "extracted-records")
    land_listing(records, root)
    return Extraction(records, found.failures)


def listing_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all complete extractions, landed as files and returned with the file each is in."""
    runs, replies = (read_input(spark, tables_dir, t) for t in ("listing_runs", "listing_replies"))
    return run_extraction(spark, runs, replies, scratch_path(spark, "listing-extraction")).records
