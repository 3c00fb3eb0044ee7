"""Landing checks: page plans, file chunks, reconciliation, key findings, empty batches and
retention."""

import datetime as dt
import glob
import os

import pytest

from freshlake.operators.checks import (
    CheckFailed,
    key_findings,
    reconcile_counts,
    require_min_rows,
    require_reconciled,
    require_unique,
    skip_if_empty,
)
from freshlake.operators.retention import apply_retention


def test_reconcile(spark):
    landed = spark.range(2350)
    assert reconcile_counts(landed, 2350).first().matches is True
    bad = reconcile_counts(landed, 2351)
    with pytest.raises(CheckFailed):
        require_reconciled(bad)


def test_key_findings_null_group(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "id string")
    assert sorted((r.id or "", r["count"]) for r in key_findings(df, ["id"]).collect()) == [("", 2), ("a", 2)]
    with pytest.raises(CheckFailed):
        require_unique(df, ["id"])
    require_unique(spark.createDataFrame([("a",), (None,)], "id string"), ["id"])


def test_empty_batch_and_min_rows(spark):
    empty = spark.createDataFrame([], "id string")
    calls = []
    assert skip_if_empty(empty, calls.append) is False and calls == []
    with pytest.raises(CheckFailed):
        require_min_rows(empty, 1)
    require_min_rows(spark.range(1), 1)


def test_retention(spark):
    files = spark.createDataFrame([("a/BKP_2024_02_03",), ("a/BKP_2024_02_04",), ("a/junk",), ("2024_01_01/x.json",)], "source_file string")
    kept, expired = apply_retention(files, dt.date(2024, 2, 10), 7)
    assert [r.source_file for r in expired.collect()] == ["a/BKP_2024_02_03"]
    assert sorted(r.source_file for r in kept.collect()) == ["2024_01_01/x.json", "a/BKP_2024_02_04", "a/junk"]


def test_retention_on_date_partitions_prunes(spark, workdir):
    from freshlake.operators.retention import split_by_date

    path = os.path.join(workdir, "landed")
    rows = [(1, dt.date(2024, 2, 3)), (2, dt.date(2024, 2, 4)), (3, None)]
    spark.createDataFrame(rows, "n int, d date").write.partitionBy("d").parquet(path)
    kept, expired = split_by_date(spark.read.parquet(path), "d", dt.date(2024, 2, 10), 7)
    assert [r.n for r in expired.collect()] == [1]
    assert sorted(r.n for r in kept.collect()) == [2, 3]
    plan = expired._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(d" in plan
