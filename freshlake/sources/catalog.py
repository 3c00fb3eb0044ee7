"""Catalog setup and publishing.

``setup_tables`` creates the databases and empty typed tables of the jobs when absent, at the
jobs' own folders (``<warehouse>/<database>/<table>``), leaving existing ones alone. Tables are
external: the catalog only points at files, so dropping or re-pointing an entry never deletes
data.

The jobs write versioned folders and then publish them, so catalog readers always see the newest
committed version: a versioned table's location moves to its newest run folder (its partitions
re-registered), a daily history's date partitions point at their newest run, and a partitioned
append table registers new partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from freshlake.session import path_exists
from freshlake.specs import AUDIT_SCHEMA, DIRECTORY_SCHEMA, FEEDS, SNAPSHOT_DATE


@dataclass(frozen=True)
class TableDef:
    """One table: ``kind`` is ``append`` (files only ever added), ``versioned`` (one run folder
    per write) or ``daily`` (date partitions holding one run folder per write)."""

    database: str
    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    kind: str = "append"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} LOCATION '{location}'")


def _create(spark: SparkSession, database: str, name: str, schema: T.StructType, partition_by, location: str) -> None:
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(database)}.{_quote(name)} ({cols}) "
        f"USING parquet{parts} LOCATION '{location}'"
    )


def ensure_table(spark: SparkSession, table: TableDef, location: str) -> bool:
    """Create an empty Parquet table at ``location`` unless one of that name exists; an existing
    table is left alone. Returns whether it created the table."""
    if spark.catalog.tableExists(table.name, table.database):
        return False
    _create(spark, table.database, table.name, table.schema, table.partition_by, location)
    if table.partition_by and table.kind != "daily" and path_exists(spark, location):
        spark.sql(f"ALTER TABLE {_quote(table.database)}.{_quote(table.name)} RECOVER PARTITIONS")
    return True


def _partition_spec(values: dict[str, str]) -> str:
    return ", ".join(f"{_quote(k)} = '{v}'" for k, v in values.items())


def publish_version(spark: SparkSession, database: str, name: str, folder: str,
                    schema: T.StructType | None = None, partition_by: tuple[str, ...] = ()) -> bool:
    """Point a registered table at a newly committed version folder; nothing when the table is
    not in the catalog. With ``schema`` the entry is re-created with that schema (a report whose
    columns follow the data); partitions are re-registered from the new folder."""
    if not spark.catalog.tableExists(name, database):
        return False
    ident = f"{_quote(database)}.{_quote(name)}"
    if schema is not None:
        spark.sql(f"DROP TABLE {ident}")  # external: the entry goes, the files stay
        _create(spark, database, name, schema, partition_by, folder)
    else:
        spark.sql(f"ALTER TABLE {ident} SET LOCATION '{folder}'")
        for row in spark.sql(f"SHOW PARTITIONS {ident}").collect() if partition_by else []:
            values = dict(part.split("=", 1) for part in row[0].split("/"))
            spark.sql(f"ALTER TABLE {ident} DROP IF EXISTS PARTITION ({_partition_spec(values)})")
    if partition_by:
        spark.sql(f"ALTER TABLE {ident} RECOVER PARTITIONS")
    return True


def refresh_partitions(spark: SparkSession, database: str, name: str) -> bool:
    """Register partitions that appends added to a registered partitioned table."""
    if not spark.catalog.tableExists(name, database):
        return False
    spark.sql(f"ALTER TABLE {_quote(database)}.{_quote(name)} RECOVER PARTITIONS")
    return True


def publish_partition(spark: SparkSession, database: str, name: str, values: dict[str, str], folder: str) -> bool:
    """Point one partition of a registered table at ``folder`` (adding it when new)."""
    if not spark.catalog.tableExists(name, database):
        return False
    ident = f"{_quote(database)}.{_quote(name)}"
    spec = _partition_spec(values)
    spark.sql(f"ALTER TABLE {ident} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {ident} PARTITION ({spec}) SET LOCATION '{folder}'")
    return True


def merge_struct(a: T.DataType, b: T.DataType) -> T.DataType:
    """Union of two nested types: fields of both structs, merged recursively (also inside
    arrays); ``a`` wins where the two disagree on a leaf type."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fields = {f.name: f for f in a.fields}
        out = [T.StructField(f.name, merge_struct(f.dataType, b[f.name].dataType) if f.name in b.fieldNames() else f.dataType, True)
               for f in a.fields]
        out += [T.StructField(f.name, f.dataType, True) for f in b.fields if f.name not in fields]
        return T.StructType(out)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(merge_struct(a.elementType, b.elementType), True)
    return a


#: What a feed refresh adds to an envelope.
BRONZE_FIELDS = [
    T.StructField("last_updated_ts", T.TimestampType(), True),
    T.StructField("promoted", T.BooleanType(), True),
    T.StructField("load_run", T.StringType(), True),
]


def bronze_schema(landed: T.StructType) -> T.StructType:
    """A feed's bronze schema: its landed envelope plus the columns that the refresh adds."""
    return T.StructType(list(landed.fields) + BRONZE_FIELDS)


def report_schema() -> T.StructType:
    """The fixed columns of the country report; one count column per type is added by each run."""
    return T.StructType([
        T.StructField("country", T.StringType(), True),
        T.StructField("Total", T.LongType(), True),
        T.StructField("dat_ref_carga", T.DateType(), True),
    ])


def table_definitions(landed_schemas: dict[str, T.StructType]) -> list[TableDef]:
    """Every table of the feed and directory jobs, named as the jobs' folders are.
    ``landed_schemas`` maps each feed's landed table name to its schema, which fixes the payload
    shape of its bronze table."""
    defs: list[TableDef] = []
    shared_data: T.DataType | None = None
    for spec in FEEDS:
        landed = landed_schemas.get(spec.table)
        if landed is not None:
            defs.append(TableDef("bronze", spec.feed, bronze_schema(landed)))
            data = landed["data"].dataType
            shared_data = data if shared_data is None else merge_struct(shared_data, data)
        defs.append(TableDef("silver", spec.history_table, spec.stored_history_schema(), (SNAPSHOT_DATE,)))
        defs.append(TableDef("gold", spec.current_table, spec.current_schema(), kind="versioned"))
    if shared_data is not None:
        shared = T.StructType([
            T.StructField("source_file", T.StringType(), True),
            T.StructField("landed_at", T.TimestampType(), True),
            T.StructField("data", shared_data, True),
            T.StructField("last_updated", T.LongType(), True),
            T.StructField("ttl", T.LongType(), True),
            T.StructField("version", T.StringType(), True),
            *BRONZE_FIELDS,
            T.StructField("type", T.StringType(), True),
        ])
        defs.append(TableDef("bronze", "shared", shared, ("type",)))
    defs += [
        TableDef("silver", "brewery_daily", DIRECTORY_SCHEMA, ("date_ref_carga",), kind="daily"),
        TableDef("silver", "brewery", DIRECTORY_SCHEMA, ("date_ref_carga",), kind="versioned"),
        TableDef("gold", "country_type_report", report_schema(), ("dat_ref_carga",), kind="versioned"),
        TableDef("silver", "log_table", AUDIT_SCHEMA),
    ]
    return defs


def setup_tables(spark: SparkSession, root: str, definitions: list[TableDef]) -> DataFrame:
    """Create the databases under the warehouse ``root`` and each absent table at
    ``<root>/<database>/<table>`` (a versioned table at its newest committed run folder, a
    daily table with each date pointing at its newest run). Returns one row per table:
    ``database``, ``table``, ``location``, ``columns``, ``partition_by``, ``kind`` and
    ``created`` (false when it already existed)."""
    from freshlake.sources.sinks import daily_partition_runs, latest_version, RUN_COL

    root = root.rstrip("/")
    for db in sorted({t.database for t in definitions}):
        ensure_database(spark, db, f"{root}/{db}")
    rows = []
    for t in definitions:
        table_root = f"{root}/{t.database}/{t.name}"
        location = (latest_version(spark, table_root) or table_root) if t.kind == "versioned" else table_root
        created = ensure_table(spark, t, location)
        if created and t.kind == "daily":
            date_col = t.partition_by[0]
            for date, run in daily_partition_runs(spark, table_root, date_col).items():
                publish_partition(spark, t.database, t.name, {date_col: date},
                                  f"{table_root}/{date_col}={date}/{RUN_COL}={run}")
        rows.append((t.database, t.name, location, len(t.schema.fields), ",".join(t.partition_by), t.kind, created))
    schema = ("database string, table string, location string, columns int, partition_by string, "
              "kind string, created boolean")
    return spark.createDataFrame(rows, schema)
