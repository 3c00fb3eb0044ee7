"""As-of joins: facts with the entry of a changing catalogue that was valid at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlake.operators.joins import join_stored


def one_entry_each(entries: DataFrame, key: str, version: str, values: list[str]) -> DataFrame:
    """``entries`` as one row per ``key`` and ``version`` with ``entry``, a struct of ``values``. Null keys and
    versions are left out; two different entries for one key and version fail the job."""
    entry = F.struct(*values)
    once = entries.where(F.col(key).isNotNull() & F.col(version).isNotNull()).groupBy(key, version).agg(F.min(entry).alias("entry"), F.max(entry).alias("other"))
    told = F.concat(F.lit(f"two different entries for one {key} and {version}: "), F.col(key).cast("string"))
    checked = F.when(F.col("entry").eqNullSafe(F.col("other")), F.col(key)).otherwise(F.raise_error(told))
    return once.select(checked.alias(key), version, "entry")


def join_as_of(facts: DataFrame, entries: DataFrame, key: str, version: str, values: list[str], version_as: str) -> DataFrame:
    """All rows of ``facts`` with ``values`` of the newest of ``entries`` for their ``key`` at or before their own
    ``version``, and that entry's version as ``version_as``; nulls where there is none.

    The entry is looked up once for each key and version that occur together, however many facts have them: these
    pairs and the entries are put in order per key, and each pair takes the last entry before it. So a
    key's window grows with the number of versions, not with the facts.
    """
    known = one_entry_each(entries, key, version, values).withColumnRenamed("entry", "_entry")
    pairs = facts.where(F.col(key).isNotNull() & F.col(version).isNotNull()).select(key, version).distinct()
    line = pairs.unionByName(known.withColumn("_from", F.col(version)), allowMissingColumns=True)
    until_now = Window.partitionBy(key).orderBy(version)  # entries of the same version included
    last = lambda c: F.last(c, ignorenulls=True).over(until_now)
    valid = line.select(key, version, F.col("_from").isNull().alias("_asked"), last("_from").alias(version_as), last("_entry").alias("_entry"))
    valid = valid.where("_asked").drop("_asked")
    out: list[Column] = [F.col("_entry").getField(v).alias(v) for v in values]
    return join_stored(facts, valid, [key, version], "left").select(*[facts[c] for c in facts.columns], *out, version_as)
