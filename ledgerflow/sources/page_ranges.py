"""A Spark data source that reads long API scans in parallel, with one partition per page range.

Each range starts at a page number and follows `next` links until it reaches the start URL of another range.
Every link in the pagination chain is therefore covered, even if the table has grown or shrunk since its pages
were counted. Pages unreachable from the chain are also logged, and `traverse_scans` ignores them. If links
differ from the first URL by more than the page number, the records are the same but there is no speedup.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

FIRST_PAGE = "page=1"
# Page numbers are logged as 32-bit integers.
MAX_PAGES = 1 << 30
# Fetches pages from a start URL until it reaches one of the stop URLs, and yields the response log.
PageFetcher = Callable[[str, Collection[str]], Iterator[pa.RecordBatch]]


@dataclass
class PageRangeReader(DataSourceReader):
    """Reads one page range per partition.

    Filters are encoded in the URLs. `pushFilters` is not implemented because Spark 4.1 reuses readers across queries.
    """

    follow: PageFetcher
    n_pages: Mapping[str, int]
    range_pages: int

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition((url, start_url))
            for url in self.n_pages
            for start_url in self._starts(url)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        first_url, start_url = partition.value
        return self.follow(start_url, set(self._starts(first_url)) - {start_url})

    def _starts(self, first_url: str) -> list[str]:
        start_pages = range(1, max(self.n_pages[first_url], 1) + 1, self.range_pages)
        return [page_url(first_url, page) for page in start_pages]


def page_url(first_url: str, page: int) -> str:
    """Return the URL of `page` for the scan that starts at `first_url`."""
    return f"{first_url.removesuffix(FIRST_PAGE)}page={page}"


def find_last_page(has_next_page: Callable[[int], bool]) -> int:
    """Find the first page that does not link to the following page, using exponential search.

    A scan of n pages takes about 2 log2(n) probes. A page that fails mid-scan may be mistaken for the last. If
    every probed page has a next page, the length is unknown and 1 is returned, so a single task reads the scan.
    """
    low, high = 0, 1
    while has_next_page(high):
        if high >= MAX_PAGES:
            return 1
        low, high = high, 2 * high
    return bisect_left(
        range(high), True, lo=low + 1, key=lambda page: not has_next_page(page)
    )


def read_page_ranges(
    spark: SparkSession,
    fetcher: PageFetcher,
    log_schema: StructType,
    page_counts: Mapping[str, int],
    range_pages: int,
) -> DataFrame:
    """Return the response log for the scans in `page_counts`, which is keyed by each scan's first URL.

    Materialize the result immediately: every evaluation sends the requests again.
    """
    if (
        range_pages < 1
        or not page_counts
        or not all(url.endswith(FIRST_PAGE) for url in page_counts)
    ):
        raise ValueError(
            f"ranges need at least one page, and scans whose urls end in {FIRST_PAGE}"
        )
    source_name = f"paged_api_{uuid.uuid4().hex}"

    # `fetcher` holds credentials, so capture it in the class closure. Options would be visible in query plans.
    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return log_schema

        def reader(self, schema: StructType) -> PageRangeReader:
            return PageRangeReader(
                fetcher,
                json.loads(self.options["n_pages"]),
                int(self.options["range_pages"]),
            )

    spark.dataSource.register(PagedApi)
    return spark.read.format(source_name).load(
        n_pages=json.dumps(dict(page_counts)), range_pages=range_pages
    )
