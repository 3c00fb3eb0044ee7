"""Listing extraction from made-up page replies."""

import datetime as dt
import glob
import json
import os

import pytest
from freshlake.plans.extraction import extract_listing

DAY = dt.date(2024, 5, 6)
RUNS = "run_id long, region string, run_date date, attempt int, per_page int, http_status int, reported_total long"
REPLIES = "run_id long, page int, http_status int, body string"


def page(first, n):
    return json.dumps([{"id": f"i{k}", "name": "same", "extra": 1} for k in range(first, first + n)])


@pytest.fixture
def tables(spark):
    runs = [
        (1, "r1", DAY, 1, 50, 500, None), (2, "r1", DAY, 2, 2, 200, 5), (3, "r1", DAY, 1, 2, 200, 99),  # the second attempt counts
        (4, "short", DAY, 1, 2, 200, 4), (5, "gap", DAY, 1, 2, 200, 4), (6, "object", DAY, 1, 2, 200, 1), (7, "limit", DAY, 1, 2, 200, 2),
        (8, "total", DAY, 1, 2, 200, None), (9, "size", DAY, 1, 0, 200, 3), (10, "none", DAY, 1, 2, 200, 0), (11, "broken", DAY, 1, 2, 200, 2),
    ]
    replies = [
        (2, 1, 200, page(0, 2)), (2, 2, 200, page(2, 2)), (2, 2, 200, page(2, 2)), (2, 3, 200, "\n " + page(4, 1)), (2, 4, 200, page(9, 1)),
        (4, 1, 200, page(0, 2)), (4, 2, 200, page(2, 1)), (5, 1, 200, page(0, 2)), (6, 1, 200, '{"id": "x"}'), (7, 1, 429, None),
        (11, 1, 200, '[{"id": "a"}, {"id": '),
    ]
    return spark.createDataFrame(runs, RUNS), spark.createDataFrame(replies, REPLIES)


def test_complete_extractions_keep_their_order_and_others_are_reported(tables):
    found = extract_listing(*tables, per_file=2)
    got = sorted((r.source_file, r.id) for r in found.records.collect())
    assert got == [("r1/PART_1_AT_2024_05_06.json", "i0"), ("r1/PART_1_AT_2024_05_06.json", "i1"), ("r1/PART_2_AT_2024_05_06.json", "i2"),
                   ("r1/PART_2_AT_2024_05_06.json", "i3"), ("r1/PART_3_AT_2024_05_06.json", "i4")]
    assert {r.region: (r.reason, r.records_found) for r in found.failures.collect()} == {
        "short": ("records differ from the reported total", 3), "gap": ("page without a reply", 2), "object": ("page without a list of records", 0),
        "limit": ("page without a list of records", 0), "total": ("no total or page size", 0), "size": ("no total or page size", 0),
        "broken": ("page without a list of records", 0)}
