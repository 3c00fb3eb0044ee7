"""Session helpers: where jobs keep scratch tables and stream checkpoints, and table loading."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession


_ROOT_LOCK = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep scratch tables and stream checkpoints there, so they survive a lost executor. Only a
    local-mode session with no setting gets a fresh folder of its own; a cluster session without
    the setting is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    with _ROOT_LOCK:
        root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
        if root:
            if not sc.getCheckpointDir():
                sc.setCheckpointDir(root)  # so DataFrame.checkpoint() writes there too
            return sc.getCheckpointDir()
        if sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="freshlake-"))
            return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and return it read back.

    What follows starts from the stored rows: they are computed once, survive a lost executor, and
    give Spark their true size when it plans joins."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a Parquet file that are decoded together.
DECODED_ROWS = 16


def decode_few_rows(spark: SparkSession) -> None:
    """Let the session's Parquet reader decode few rows at a time.

    One landed row holds a whole poll with thousands of entities. By default Spark decodes up to 4,096
    rows together, and so many polls don't fit an executor's memory."""
    key = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.set(key, min(DECODED_ROWS, int(spark.conf.get(key))))


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    decode_few_rows(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` (used as a marker) in the Hadoop file system of the session."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when ``path`` is absent."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

