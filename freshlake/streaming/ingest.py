"""Incremental loads from a landing area: each landing file ingested exactly once.

The file source's checkpoint records which files were read, so a second run reads nothing new.
Each micro-batch keeps, per ``source_file``, its earliest landing and leaves it out only if the table
holds that file from an earlier landing, so a landing whose rows come in several batches is loaded
whole. Every batch has a folder of its own, and one that was committed is not written again: a batch
replayed after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from freshlake.operators.joins import join_polls
from freshlake.session import decode_few_rows, path_exists, stored

BATCH_COL = "load_batch"


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed rows from Parquet files under ``path``.

    ``path`` is a landing folder (files in nested folders included), or one Parquet file (read
    through its folder with a file-name filter). Files are taken oldest first.
    """
    decode_few_rows(spark)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.option("recursiveFileLookup", "true").parquet(path)


def json_landing_stream(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of records from JSON landing files under ``path`` (nested folders included):
    each file's path becomes ``source_file`` and its modification time ``landed_at``."""
    reader = (spark.readStream.schema(schema).option("multiLine", multi_line)
              .option("recursiveFileLookup", "true").option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path).select(
        "*", F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def first_landings(batch: DataFrame, file_col: str = "source_file", order_col: str = "landed_at") -> DataFrame:
    """One small row per file in ``batch``: its earliest landing instant and the ``copies``, the rows landed then."""
    landings = batch.where(F.col(order_col).isNotNull()).groupBy(file_col, order_col).agg(F.count("*").alias("copies"))
    first = F.min(F.struct(order_col, "copies")).alias("first")
    return landings.groupBy(file_col).agg(first).select(file_col, f"first.{order_col}", "first.copies")


def rows_landed(batch: DataFrame, firsts: DataFrame, file_col: str = "source_file", order_col: str = "landed_at",
                one_row_per_file: bool = False) -> DataFrame:
    """The rows of ``batch`` that landed as ``firsts`` (stored, from ``first_landings``) says.

    With ``one_row_per_file`` a row may hold a whole poll. So rows stay where they are, and only copies from one
    instant, which collapse to one row, are brought together."""
    keys = [file_col, order_col]
    if not one_row_per_file:
        return batch.join(firsts.select(*keys), keys, "left_semi").select(*batch.columns)
    once, copied = [join_polls(batch, firsts.where(which).select(*keys), keys).select(*batch.columns) for which in ("copies = 1", "copies > 1")]
    return once if firsts.where("copies > 1").isEmpty() else once.unionByName(copied.dropDuplicates([file_col]))


def ingest_new_files(stream: DataFrame, table_path: str, checkpoint: str, file_col: str = "source_file",
                     order_col: str = "landed_at", one_row_per_file: bool = False, transform=None,
                     available_now: bool = True) -> StreamingQuery:
    """Append each landing file's rows to ``table_path`` once.

    Read the table back with ``read_ingested``. ``transform`` shapes the kept rows before the append (for example adding
    ``last_updated_ts``). With ``available_now`` the query processes what has landed and stops.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{table_path.rstrip('/')}/{BATCH_COL}={batch_id}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return
        firsts = stored(first_landings(batch, file_col, order_col), "first-landings")
        if path_exists(spark, table_path):
            first, last = firsts.agg(F.min(file_col), F.max(file_col)).first()
            held = spark.read.parquet(table_path).where(F.col(file_col).between(F.lit(first), F.lit(last)))
            held = held.groupBy(file_col).agg(F.min(order_col).alias("_held"))
            # Of a file that counts as one row, a second row is a copy even from the same instant.
            earlier = F.col("_held") <= F.col(order_col) if one_row_per_file else F.col("_held") < F.col(order_col)
            firsts = stored(firsts.join(held, file_col, "left").where(~F.coalesce(earlier, F.lit(False))).drop("_held"), "new-landings")
        rows = rows_landed(batch, firsts, file_col, order_col, one_row_per_file)
        if transform is not None:
            rows = transform(rows)
        rows.write.mode("append").parquet(folder)

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str, schema: T.StructType, file_col: str = "source_file",
                  order_col: str = "landed_at") -> DataFrame:
    """The ingested rows: of each file those of its earliest landing, should that have been read after a
    later one. Empty before the first load."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(table_path).select(*schema.names)
    firsts = rows.groupBy(file_col).agg(F.min(order_col).alias("_first"), F.max(order_col).alias("_last")).where("_first < _last")
    late = firsts.select(F.col(file_col).alias("_file"), "_first")
    # Few files are read out of order. They go to every task, so that the table is not shuffled.
    return rows.join(F.broadcast(late), (F.col(file_col) == F.col("_file")) & (F.col(order_col) > F.col("_first")), "left_anti")
