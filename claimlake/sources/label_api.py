"""A paged HTTP JSON API (``skip``/``limit``) as a parallel Spark source.

The driver fetches the first page only to learn the reported total; the pages up to
``min(total, max_records)`` are then split into input partitions that executors fetch
in parallel, so no record passes through the driver.  An HTTP error fails the task
(Spark retries it, then fails the job), and each request has a timeout.  A partition
stops at an empty page; a paged API returns empty pages for every later skip too, so
stopping per partition gives the same records as stopping the whole scan.

Usage::

    spark.dataSource.register(LabelApiDataSource)
    df = (spark.read.format("label_api")
          .option("url_template", "https://host/label.json?limit={limit}&skip={skip}")
          .load())
"""

from __future__ import annotations

import datetime as _dt
import json
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "position bigint, record_json string, fetched_at timestamp"


def fetch_page(url_template: str, skip: int, limit: int, timeout: float) -> dict:
    """One page of the API as parsed JSON; HTTP errors raise."""
    url = url_template.format(skip=skip, limit=limit)
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


class PageRange(InputPartition):
    """The skips one task fetches."""

    def __init__(self, skips: list[int]):
        self.skips = skips


class LabelApiReader(DataSourceReader):
    def __init__(self, schema, options: dict):
        self.url_template = options["url_template"]
        self.page_size = int(options.get("page_size", 100))
        self.max_records = options.get("max_records")
        self.timeout = float(options.get("timeout", 30))
        self.max_partitions = int(options.get("max_partitions", 16))
        first = fetch_page(self.url_template, 0, self.page_size, self.timeout)
        total = int(((first.get("meta") or {}).get("results") or {}).get("total") or 0)
        self.cap = total if self.max_records is None else min(total, int(self.max_records))

    def partitions(self) -> list[PageRange]:
        skips = list(range(0, self.cap, self.page_size))
        if not skips:
            return [PageRange([])]
        n = max(1, min(self.max_partitions, len(skips)))
        size = -(-len(skips) // n)
        return [PageRange(skips[i : i + size]) for i in range(0, len(skips), size)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for skip in partition.skips:
            page = fetch_page(self.url_template, skip, self.page_size, self.timeout)
            fetched = _dt.datetime.now(_dt.timezone.utc)
            records = page.get("results") or []
            if not records:
                return
            for i, rec in enumerate(records):
                position = skip + i
                if position >= self.cap:
                    return
                yield (position, json.dumps(rec, ensure_ascii=False), fetched)


class LabelApiDataSource(DataSource):
    """Records of a ``skip``/``limit`` paged JSON API with ``meta.results.total``."""

    @classmethod
    def name(cls) -> str:
        return "label_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> LabelApiReader:
        return LabelApiReader(schema, self.options)
