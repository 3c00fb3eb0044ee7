"""Crosstab reports: row counts per group and one count column per category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per group (rows, not distinct ids)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def category_values(df: DataFrame, column: str) -> list:
    """Distinct values of ``column``, ascending with null last. They reach the driver, as each
    becomes a column of the report."""
    values = [r[0] for r in df.select(column).distinct().collect()]
    return sorted(v for v in values if v is not None) + ([None] if None in values else [])


def _cell_names(values: list, reserved: set[str]) -> list[str]:
    names = ["null" if v is None else str(v) for v in values]
    clash = [n for n in names if n.lower() in reserved]
    if clash:
        raise ValueError(f"category value(s) {clash} collide with the report's own columns")
    if len({n.lower() for n in names}) != len(names):
        raise ValueError(f"category values {names} give duplicate column names")
    return names


def _cells(column: str, values: list, names: list[str]) -> list[Column]:
    return [
        F.count(F.when(F.col(column).isNull() if v is None else F.col(column) == F.lit(v), 1)).alias(n)
        for v, n in zip(values, names)
    ]


def pivot_counts(df: DataFrame, row: str, column: str, values: list | None = None,
                 total: str | None = None, extra: list[Column] | None = None) -> DataFrame:
    """One row per ``row`` value (null its own row) and one count column per ``column`` value,
    named by the value (``null`` for null), 0 where empty.

    With ``total``, a column of that name counts all rows of the group. ``extra`` adds more
    aggregates of the same grouping. One aggregation computes every cell (a conditional count per
    category) with partial aggregation before the shuffle, so a large group costs no more than a
    small one.
    """
    if values is None:
        values = category_values(df, column)
    reserved = {row.lower()} | ({total.lower()} if total else set())
    names = _cell_names(values, reserved)
    aggs = ([F.count(F.lit(1)).alias(total)] if total else []) + _cells(column, values, names) + (extra or [])
    return df.groupBy(row).agg(*aggs)


def attach_totals(totals: DataFrame, breakdown: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of per-group totals to a per-group breakdown; keys match null-safely, so a
    null group keeps its real counts."""
    on = None
    for k in keys:
        cond = totals[k].eqNullSafe(breakdown[k])
        on = cond if on is None else on & cond
    joined = totals.join(breakdown, on, "left")
    rest = [c for c in breakdown.columns if c not in keys]
    return joined.select(*[totals[k] for k in keys], *[c for c in totals.columns if c not in keys],
                         *[breakdown[c] for c in rest])


def order_by_total(df: DataFrame, total: str = "Total", row: str = "country") -> DataFrame:
    """Largest total first, then the row key ascending with null last."""
    return df.orderBy(F.col(total).desc(), F.col(row).asc_nulls_last())


def category_report(df: DataFrame, row: str, column: str, load_date: dt.date | Column,
                    date_col: str = "dat_ref_carga", total: str = "Total", values: list | None = None) -> DataFrame:
    """``row``, ``total``, one count column per category in ascending order (null last), and the
    load date as ``date_col``; largest total first. Cells of a row sum to its total.

    ``load_date`` is a date, or an aggregate expression over ``df`` (such as the max of its date
    column) evaluated in the same aggregation.
    """
    if values is None:
        values = category_values(df, column)
    if date_col.lower() in {"null" if v is None else str(v).lower() for v in values}:
        raise ValueError(f"a category is named like the report column {date_col}")
    if isinstance(load_date, Column):
        rep = pivot_counts(df, row, column, values, total, extra=[load_date.cast("date").alias(date_col)])
    else:
        rep = pivot_counts(df, row, column, values, total).withColumn(date_col, F.lit(load_date).cast("date"))
    return order_by_total(rep, total, row)
