"""Upsert of a current-state table as a join, with SQL MERGE semantics.

A match overwrites the listed columns (nulls included), unmatched source rows are inserted, target
rows missing from the source stay. Keys compare with ``=``, so a null key never matches: such
rows pass through (target) or are inserted (source). Two source rows for one non-null key are an
error. The result is a new DataFrame; write it to a new path, never over the one it reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlake.session import stored


def _any_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str],
           update_cols: list[str] | None = None, insert_cols: list[str] | None = None,
           version: str | None = None, same_version_must_agree: bool = False) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; the result has the target's columns.

    ``target=None`` means the table does not exist yet: the source is written as is (still
    checked for repeated keys). ``update_cols`` defaults to every non-key target column and
    ``insert_cols`` to every target column; unlisted columns keep their value on update and are
    null on insert. Extra source columns are ignored.

    With ``version`` a match overwrites only where the source's version is not older than the
    target's, so loads may come in any order. ``same_version_must_agree`` makes it an error when
    both sides hold different values for one key and version.

    The source is stored once: it is read several times, and with its true size known Spark can send a
    small one to every task and leave the target unshuffled.
    """
    first_load = target is None
    if first_load:
        target = source.limit(0)
    cols = target.columns
    types = {c: target.schema[c].dataType for c in cols}
    update_cols = [c for c in cols if c not in keys] if update_cols is None else list(update_cols)
    insert_cols = list(cols) if insert_cols is None else list(insert_cols)
    needed = [c for c in cols if c in keys or c in update_cols or c in insert_cols]
    payload = [c for c in needed if c not in keys]
    src = source.select(*[F.col(c) for c in needed])

    # Rows with a null key never match; split them off so they neither join nor count as repeats.
    tgt_keyed, tgt_null = target.where(~_any_null(keys)), target.where(_any_null(keys))
    src_keyed, src_null = src.where(~_any_null(keys)), src.where(_any_null(keys))

    # One row per source key; a repeated key fails the job when the row is produced.
    src_one = src_keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*[F.col(c) for c in payload])).alias("_r")
    )
    repeated = F.col("_n") > 1
    src_one = src_one.select(
        *[F.when(repeated, F.raise_error(F.lit(f"several source rows for one key on {keys}")))
          .otherwise(F.col(k)).alias(k) for k in keys[:1]],
        *[F.col(k) for k in keys[1:]],
        *[F.col("_r").getField(c).alias(c) for c in payload],
        F.lit(True).alias("_in_s"),
    )
    src_one = stored(src_one, "upsert-source")

    def inserted(rows: DataFrame) -> DataFrame:
        return rows.select(*[(F.col(c) if c in insert_cols and c in needed else F.lit(None)).cast(types[c]).alias(c)
                             for c in cols])

    if first_load:
        return inserted(src_one).unionByName(inserted(src_null))

    t, s = tgt_keyed.alias("t"), src_one.alias("s")
    matched = F.col("s._in_s").isNotNull()
    if version is not None:
        newer = F.col(f"s.{version}") >= F.col(f"t.{version}")
        matched = matched & F.coalesce(newer, F.col(f"t.{version}").isNull())
        if same_version_must_agree:
            differs = reduce(lambda a, b: a | b, [~F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in update_cols], F.lit(False))
            clash = F.raise_error(F.concat(F.lit(f"two different rows for one key on {keys} at version "), F.col(f"t.{version}").cast("string")))
            matched = F.when(F.col("s._in_s").isNotNull() & (F.col(f"s.{version}") == F.col(f"t.{version}")) & differs, clash.cast("boolean")).otherwise(matched)
    overwrite = F.when(matched, True).otherwise(False).alias("_overwrite")
    joined = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "left_outer").select(overwrite, F.struct("t.*").alias("t"), *[F.col(f"s.{c}").alias(f"_s_{c}") for c in update_cols])
    kept = joined.select(*[
        (F.when(F.col("_overwrite"), F.col(f"_s_{c}")).otherwise(F.col("t")[c]) if c in update_cols else F.col("t")[c]).cast(types[c]).alias(c)
        for c in cols
    ])
    merged = kept.unionByName(inserted(src_one.join(tgt_keyed.select(*keys), keys, "left_anti")))
    return merged.unionByName(tgt_null).unionByName(inserted(src_null))


def upsert_counts(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """What an upsert of ``source`` into ``target`` does: ``updated``, ``inserted``, ``untouched``
    non-null keys (one row)."""
    s = source.where(~_any_null(keys)).select(*keys).distinct().withColumn("_s", F.lit(1))
    if target is None:
        return s.agg(F.lit(0).cast("bigint").alias("updated"), F.count(F.lit(1)).alias("inserted"),
                     F.lit(0).cast("bigint").alias("untouched"))
    t = target.where(~_any_null(keys)).select(*keys).distinct().withColumn("_t", F.lit(1))
    j = t.join(s, keys, "full_outer")
    return j.agg(
        F.count(F.when(F.col("_t").isNotNull() & F.col("_s").isNotNull(), 1)).alias("updated"),
        F.count(F.when(F.col("_t").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("_s").isNull(), 1)).alias("untouched"),
    )
