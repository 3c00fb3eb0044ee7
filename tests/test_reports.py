"""Crosstab report: counts, null handling, ordering and name collisions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freshlake.operators.reports import category_report, count_by, pivot_counts

ROWS = [("X", "micro"), ("X", "micro"), ("X", "nano"), ("Y", "nano"), ("Y", None), (None, "micro")]


def test_report_counts_and_order(spark):
    df = spark.createDataFrame(ROWS, "country string, brewery_type string")
    rep = category_report(df, "country", "brewery_type", dt.date(2024, 5, 6))
    assert rep.columns == ["country", "Total", "micro", "nano", "null", "dat_ref_carga"]
    got = [tuple(r) for r in rep.collect()]
    assert got == [
        ("X", 3, 2, 1, 0, dt.date(2024, 5, 6)),
        ("Y", 2, 0, 1, 1, dt.date(2024, 5, 6)),
        (None, 1, 1, 0, 0, dt.date(2024, 5, 6)),
    ]
    for r in got:
        assert r[1] == sum(r[2:5])


def test_report_date_as_aggregate(spark):
    df = spark.createDataFrame([(r[0], r[1], dt.date(2024, 5, 7)) for r in ROWS], "country string, brewery_type string, d date")
    rep = category_report(df, "country", "brewery_type", F.max("d"))
    assert {r.dat_ref_carga for r in rep.collect()} == {dt.date(2024, 5, 7)}


@pytest.mark.parametrize("bad", ["Total", "country", "total"])
def test_report_rejects_colliding_type(spark, bad):
    df = spark.createDataFrame([("X", bad)], "country string, brewery_type string")
    with pytest.raises(ValueError):
        category_report(df, "country", "brewery_type", dt.date(2024, 5, 6))


def test_count_by_and_pivot(spark):
    df = spark.createDataFrame(ROWS, "country string, brewery_type string")
    assert sorted((r[0] or "", r[1]) for r in count_by(df, ["country"]).collect()) == [("", 1), ("X", 3), ("Y", 2)]
    p = pivot_counts(df, "country", "brewery_type", ["micro"])
    assert p.columns == ["country", "micro"]


def test_attach_totals_keeps_null_group_counts(spark):
    df = spark.createDataFrame(ROWS, "country string, brewery_type string")
    totals = count_by(df, ["country"], "Total")
    breakdown = pivot_counts(df, "country", "brewery_type")
    from freshlake.operators.reports import attach_totals

    got = {r.country: tuple(r)[1:] for r in attach_totals(totals, breakdown, ["country"]).collect()}
    assert got[None] == (1, 1, 0, 0) and got["X"] == (3, 2, 1, 0)
