"""The paged listing source: page planning, parallel fetch and reply checks, with pages written
from the landed listing."""

import json
import os

import pytest

from freshlake.sources.paged import PagedListingSource, page_ranges, records_of
from freshlake.session import read_input
from freshlake.specs import DIRECTORY_RAW_FIELDS


def test_page_ranges():
    assert len(page_ranges(2351, 50, 1)) == 48
    assert page_ranges(120, 50, 2) == [(1, 2), (3, 3)]
    assert page_ranges(0, 50, 1) == []
    with pytest.raises(ValueError):
        page_ranges(10, 0, 1)


def test_reply_checks():
    assert records_of(200, [{"id": "a"}], 1) == [{"id": "a"}]
    with pytest.raises(RuntimeError):
        records_of(429, None, 1)
    with pytest.raises(RuntimeError):
        records_of(200, "text", 1)


def test_reads_every_page_back(spark, sf001, workdir):
    landed = read_input(spark, sf001, "listing_landed").where("source_file like '%_AT_2024_05_06%'")
    rows = [r.asDict() for r in landed.select(*DIRECTORY_RAW_FIELDS).collect()]
    per_page = 7
    base = os.path.join(workdir, "pages")
    os.makedirs(base)
    with open(os.path.join(base, "meta.json"), "w") as f:
        json.dump({"total": len(rows)}, f)
    for i in range(0, len(rows), per_page):
        with open(os.path.join(base, f"page_{i // per_page + 1}.json"), "w") as f:
            json.dump(rows[i:i + per_page], f)
    spark.dataSource.register(PagedListingSource)
    df = (spark.read.format("paged_listing").option("fetcher", "freshlake.sources.paged:file_fetcher")
          .option("base", base).option("per_page", per_page).option("pages_per_partition", 3).load())
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted(tuple(r[n] for n in DIRECTORY_RAW_FIELDS) for r in rows)
    n_pages = -(-len(rows) // per_page)
    assert df.rdd.getNumPartitions() == -(-n_pages // 3)
