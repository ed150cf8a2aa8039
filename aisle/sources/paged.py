"""A paginated JSON API as a Spark data source.

Register it once, then read a listing's pages like any other source::

    spark.dataSource.register(page_source(http_transport()))
    spark.read.format("catalog_pages").options(url="https://…/bakery.json?page={page}", pages=40).load()

Options: ``url`` and, for POST requests, ``payload`` (``{page}`` stands for the page number),
``pages`` (number of the last page), ``first`` (default 1), ``pages_per_partition`` (default 10)
and ``header.<name>`` for each header.  Every partition requests its own range of pages.  Land the
result before it is used twice, since each action sends the requests again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from aisle.sources.fetch import Transport

SCHEMA = "page int, url string, status int, body string, error string, fetched_at timestamp"


class PageRange(InputPartition):
    """Pages from ``first`` to ``last``, both included."""

    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


class PageReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport: Transport):
        self._url, self._payload = options["url"], options.get("payload")
        self._headers = {k.removeprefix("header."): v for k, v in options.items() if k.startswith("header.")}
        self._first, self._last = int(options.get("first", 1)), int(options["pages"])
        self._size = int(options.get("pages_per_partition", 10))
        self._send = transport
        if self._size < 1:
            raise ValueError("pages_per_partition must be at least 1")

    def partitions(self) -> list[PageRange]:
        return [PageRange(first, min(first + self._size - 1, self._last)) for first in range(self._first, self._last + 1, self._size)]

    def read(self, partition: PageRange | None) -> Iterator[tuple]:
        if partition is None:  # a source without pages
            return
        for page in range(partition.first, partition.last + 1):
            url = self._url.replace("{page}", str(page))
            payload = self._payload and self._payload.replace("{page}", str(page))
            status, body, error = self._send("POST" if payload else "GET", url, self._headers, payload)
            yield page, url, status, body, error, dt.datetime.now(dt.timezone.utc)


def page_source(transport: Transport) -> type[DataSource]:
    """The data source ``catalog_pages``, which sends its requests with ``transport``."""

    class CatalogPages(DataSource):
        @classmethod
        def name(cls) -> str:
            return "catalog_pages"

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return PageReader(dict(self.options), transport)

    return CatalogPages
