"""End-to-end jobs and named queries over the landed tables.

Each named query takes ``(spark, tables_dir)``, where ``tables_dir`` holds the landed tables as
``<name>.parquet``, and returns a DataFrame. Jobs write tables under a folder given by the caller.
"""
