"""Paged extraction of a listing as a Spark data source.

The driver asks the source for its record count once, plans pages 1 to ceil(total / per_page) and
splits them into page ranges; executors fetch their ranges in parallel. A reply that is not 200,
a body that is not an object or array, or a count reply without ``total`` fails the read.

A fetcher is a function ``fetch(page, per_page, options) -> (status, body)`` named by the
``fetcher`` option as ``module:function``; ``page`` is None for the count request. Two fetchers
are included: ``http_fetcher`` (``url`` option, ``page`` and ``per_page`` query parameters,
``meta_url`` for the count) and ``file_fetcher`` (``base`` option: ``meta.json`` and
``page_<n>.json`` files, each a JSON array or JSON lines).

Usage::

    spark.dataSource.register(PagedListingSource)
    df = (spark.read.format("paged_listing")
          .option("fetcher", "freshlake.sources.paged:http_fetcher")
          .option("url", "https://example.org/v1/listing").option("per_page", 50).load())
"""

from __future__ import annotations

import importlib
import json
import math
import os
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from freshlake.specs import DIRECTORY_RAW_SCHEMA


class PageRangePartition(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


def load_fetcher(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def records_of(status: int, body, page) -> list:
    """The records of one page reply, or an error for a failed or malformed reply."""
    if status != 200:
        raise RuntimeError(f"page {page}: reply status {status}")
    if isinstance(body, list):
        return body
    if isinstance(body, dict):
        found = body.get("data", body.get("records"))
        if isinstance(found, list):
            return found
    raise RuntimeError(f"page {page}: reply body is neither an object nor an array")


def page_ranges(total: int, per_page: int, pages_per_partition: int) -> list[tuple[int, int]]:
    """Pages 1 to ceil(total / per_page), cut into ranges of ``pages_per_partition``."""
    if per_page <= 0:
        raise ValueError("per_page must be positive")
    n = math.ceil(total / per_page) if total > 0 else 0
    return [(first, min(first + pages_per_partition - 1, n)) for first in range(1, n + 1, pages_per_partition)]


class PagedListingReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.options = dict(options)
        self.per_page = int(self.options.get("per_page", 50))
        self.pages_per_partition = int(self.options.get("pages_per_partition", 1))

    def partitions(self):
        status, body = load_fetcher(self.options["fetcher"])(None, self.per_page, self.options)
        if status != 200 or not isinstance(body, dict) or body.get("total") is None:
            raise RuntimeError(f"count request failed or has no total: status {status}")
        return [PageRangePartition(a, b) for a, b in page_ranges(int(body["total"]), self.per_page, self.pages_per_partition)]

    def read(self, partition: PageRangePartition):
        fetch = load_fetcher(self.options["fetcher"])
        names = self.schema.fieldNames()
        for page in range(partition.first, partition.last + 1):
            for rec in records_of(*fetch(page, self.per_page, self.options), page):
                yield tuple(None if rec.get(n) is None else str(rec.get(n)) for n in names)


class PagedListingSource(DataSource):
    """``spark.read.format("paged_listing")``: records of a paged listing, all fields as text."""

    @classmethod
    def name(cls) -> str:
        return "paged_listing"

    def schema(self):
        return self.options.get("schema") or DIRECTORY_RAW_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")

    def reader(self, schema: StructType) -> DataSourceReader:
        return PagedListingReader(schema, self.options)


def http_fetcher(page, per_page, options):
    """GET ``url?page=<n>&per_page=<k>`` (or ``meta_url`` for the count) and parse JSON."""
    if page is None:
        url = options["meta_url"]
    else:
        url = options["url"] + "?" + urllib.parse.urlencode({"page": page, "per_page": per_page})
    with urllib.request.urlopen(url, timeout=float(options.get("timeout", 30))) as reply:
        return reply.status, json.loads(reply.read().decode("utf-8"))


def file_fetcher(page, per_page, options):
    """Read ``meta.json`` or ``page_<n>.json`` under the ``base`` folder; a missing page is a
    404 reply."""
    path = os.path.join(options["base"], "meta.json" if page is None else f"page_{page}.json")
    if not os.path.exists(path):
        return 404, None
    with open(path, encoding="utf-8") as f:
        text = f.read()
    try:
        return 200, json.loads(text)
    except json.JSONDecodeError:
        return 200, [json.loads(line) for line in text.splitlines() if line.strip()]


def read_paged(spark, fetcher: str, per_page: int = 50, pages_per_partition: int = 1, **options):
    """Read a paged listing: the count request on the driver, page ranges fetched on executors.

    ``fetcher`` names the fetch function as ``module:function``; other options go to it."""
    spark.dataSource.register(PagedListingSource)
    reader = (spark.read.format(PagedListingSource.name()).option("fetcher", fetcher)
              .option("per_page", per_page).option("pages_per_partition", pages_per_partition))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
