"""Requests to the paginated REST API.

A scan is a row with `scan_id`, `dataset`, `table_name` and `filters`, a list of `field` and
`wanted` pairs. Reading has two steps. `fetch_responses` makes the requests on executors and stores
every response. `pages.traverse_scans` uses joins to turn that log, new or archived, into records, so
reusing or recomputing the result never calls the API again.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count, islice
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urljoin, urlsplit
from urllib.request import Request

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.functions.parsing import text_or_empty
from ledgerflow.operators.joins import lookup_join
from ledgerflow.sources.http import (
    NETWORK_ERRORS,
    USER_AGENT,
    Opener,
    open_url,
    url_quoted,
)
from ledgerflow.sources.page_ranges import (
    FIRST_PAGE,
    find_last_page,
    page_url,
    read_page_ranges,
)
from ledgerflow.storage import materialize, materialize_with_metrics

OK = 200
TOO_MANY_REQUESTS = 429
RETRY_WAIT_SECONDS = 5.0
RANGES_PER_CONNECTION = 4

_LOG_SCHEMA = pa.schema(
    [
        ("scan_id", pa.int64()),
        ("request_no", pa.int32()),
        ("page_no", pa.int32()),
        ("url", pa.string()),
        ("requested_at", pa.timestamp("us", "UTC")),
        ("status", pa.int32()),
        ("body", pa.string()),
        ("user_agent", pa.string()),
        ("token_sent", pa.bool_()),
        ("failure", pa.string()),
    ]
)
_FAILURE_REASONS = {None: "no_response", TOO_MANY_REQUESTS: "throttled", OK: "bad_body"}
_REQUESTS_PER_BATCH = 64


@dataclass(frozen=True)
class ApiClient:
    """Client for the paginated API. The token is sent only to the host of `base_url`.

    Throttled requests are retried indefinitely unless `max_retries` is set. With `resolve_links`,
    a relative `next` link is resolved against `base_url`; the log still records the original link.
    """

    base_url: str
    token: str | None = field(default=None, repr=False)
    user_agent: str = USER_AGENT
    retry_wait_seconds: float = RETRY_WAIT_SECONDS
    max_retries: int | None = None
    opener: Opener = open_url
    resolve_links: bool = False

    def scan(self, url: str | None, stop_urls: Collection[str] = ()) -> Iterator[dict]:
        """Follow `next` links from `url`, stopping before any of `stop_urls`, and yield each request with its response.

        Only throttled requests are retried.
        """
        visited, request_counter = set(), count(1)
        while url and url not in visited and url not in stop_urls:
            visited.add(url)
            for attempt in count():
                response = self._get(url)
                yield {
                    "request_no": next(request_counter),
                    "page_no": len(visited),
                    **response,
                }
                if (
                    response["status"] != TOO_MANY_REQUESTS
                    or attempt == self.max_retries
                ):
                    break
                time.sleep(self.retry_wait_seconds)
            url = _next_url(response)

    def n_pages(self, start_url: str) -> int:
        """Estimate the page count of the scan starting at `start_url` by probing a few pages."""

        def has_next_page(page: int) -> bool:
            url = page_url(start_url, page)
            response = next(
                (
                    entry
                    for entry in self.scan(url)
                    if entry["status"] != TOO_MANY_REQUESTS
                ),
                None,
            )
            # A server that ignores page numbers, or wraps around after the last page, won't link to `page + 1`.
            query = (response and _next_url(response) or "").partition("?")[2]
            return dict(parse_qsl(query)).get("page") == str(page + 1)

        return find_last_page(has_next_page)

    def _get(self, url: str) -> dict:
        """Send a GET and return the request metadata and response; `status` is None if there was no response."""
        scheme, host = urlsplit(self.base_url)[:2]
        metadata = {
            "url": url,
            "requested_at": datetime.now(UTC),
            "user_agent": self.user_agent,
            "token_sent": False,
        }
        try:
            request_url = urljoin(self.base_url, url) if self.resolve_links else url
            request = Request(request_url, headers={"User-Agent": self.user_agent})
            if self.token and request_url.startswith(f"{scheme}://{host}/"):
                request.add_unredirected_header("Authorization", f"Token {self.token}")
                metadata["token_sent"] = True
            try:
                response = self.opener(request)
            except HTTPError as error:
                response = error
            with response:
                return {
                    **metadata,
                    "status": getattr(response, "status", OK),
                    "body": _text(response.read()),
                }
        except NETWORK_ERRORS:
            return {**metadata, "status": None, "body": None}


def _text(content: bytes | None) -> str | None:
    try:
        return None if content is None else content.decode()
    except UnicodeDecodeError:
        return None


def _parse_page(response: dict) -> dict | None:
    """Return the parsed body of a 200 response if it is a JSON object with a `results` list, otherwise None."""
    try:
        # `int` rejects NaN and Infinity, which are not valid JSON.
        page = (
            json.loads(response["body"] or "", parse_constant=int)
            if response["status"] == OK
            else None
        )
    except (ValueError, RecursionError):
        return None
    return (
        page
        if isinstance(page, dict) and isinstance(page.get("results"), list)
        else None
    )


def _next_url(response: dict) -> str | None:
    next_link = (_parse_page(response) or {}).get("next")
    return next_link if isinstance(next_link, str) else None


def first_url(base_url: str) -> Column:
    """Build a scan's start URL. Filters are added only to this request; `next` links are used as is."""
    query_params = F.transform(
        "filters",
        lambda pair: F.concat(
            text_or_empty(pair["field"]), F.lit("="), url_quoted(pair["wanted"])
        ),
    )
    path = F.concat_ws(
        "/",
        F.lit(base_url.rstrip("/")),
        F.lit("dataset"),
        "dataset",
        "table_name",
        F.lit("data/?"),
    )
    return F.concat(path, F.concat_ws("&", query_params, F.lit(FIRST_PAGE)))


def request_scans(
    scans: DataFrame, client: ApiClient, connections: int = 8
) -> DataFrame:
    """Run at most `connections` scans at a time and return one row per request. Materialize the result immediately.

    Each row holds the request metadata (never the token) and the response. `failure` is set in the last row of a
    scan that didn't end on a valid page. A single task fetches all pages of a scan.
    """

    def run_scan(scan: dict) -> Iterator[dict]:
        last_entry = None
        for request in client.scan(scan["url"]):
            if last_entry:
                yield last_entry
            last_entry = {"scan_id": scan["scan_id"], **request}
        yield {
            **last_entry,
            "failure": (
                None
                if _parse_page(last_entry)
                else _FAILURE_REASONS.get(last_entry["status"], "http_error")
            ),
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_log_batches(
            request
            for batch in batches
            for scan in batch.to_pylist()
            for request in run_scan(scan)
        )

    start_urls = scans.select(
        "scan_id", first_url(client.base_url).alias("url")
    ).repartition(connections, "scan_id")
    return start_urls.mapInArrow(fetch_partition, from_arrow_schema(_LOG_SCHEMA))


def count_pages(scans: DataFrame, client: ApiClient, connections: int = 8) -> DataFrame:
    """Fill in missing `n_pages` in `scans` by probing the API, so that even a first read can be parallelized.

    Scans with the same start URL are probed once. The counts are stored, but the probed pages are not.
    """

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "probed",
                pa.array(map(client.n_pages, batch["start"].to_pylist()), pa.int64()),
            )

    known_count = (
        F.col("n_pages") if "n_pages" in scans.columns else F.lit(None).cast("long")
    )
    scans_with_url = scans.withColumn("start", first_url(client.base_url))
    urls_to_probe = (
        scans_with_url.where(known_count.isNull())
        .select("start")
        .repartition(connections, "start")
        .distinct()
    )
    with_counts = lookup_join(
        scans_with_url,
        urls_to_probe.mapInArrow(probe_partition, "start string, probed long"),
        ["start"],
        "left",
    )
    return with_counts.withColumn("n_pages", F.coalesce(known_count, "probed")).drop(
        "start", "probed"
    )


def fetch_responses(
    scans: DataFrame, client: ApiClient, connections: int = 8
) -> DataFrame:
    """Fetch and materialize the responses for `pages.traverse_scans`. Scans are deduplicated by start URL.

    If `scans` has `n_pages`, from the last audit or `count_pages`, long scans are split into page ranges
    that several tasks fetch in parallel. The count is only a hint and doesn't affect the resulting records.
    """
    page_count_hint = F.col("n_pages") if "n_pages" in scans.columns else F.lit(1)
    scans_with_url = scans.withColumns(
        {
            "start": first_url(client.base_url),
            "n_pages": F.greatest(page_count_hint, F.lit(1)),
        }
    )
    unique_scans, metrics = materialize_with_metrics(
        scans_with_url.dropDuplicates(["start"]), total=F.sum("n_pages")
    )
    pages_per_range = math.ceil(
        (metrics["total"] or 1) / (RANGES_PER_CONNECTION * connections)
    )
    is_long = F.col("n_pages") > pages_per_range

    def fetch_range(url: str, stop_urls: Collection[str]) -> Iterator[pa.RecordBatch]:
        return _to_log_batches(client.scan(url, stop_urls))

    responses = _materialize_responses(
        request_scans(unique_scans.where(~is_long), client, connections), 0
    )
    # Safe to collect: there are fewer long scans than page ranges.
    if long_scans := dict(
        unique_scans.where(is_long).select("start", "n_pages").collect()
    ):
        range_log = read_page_ranges(
            scans.sparkSession,
            fetch_range,
            from_arrow_schema(_LOG_SCHEMA),
            long_scans,
            pages_per_range,
        )
        responses = responses.union(
            _materialize_responses(range_log.coalesce(connections), 1)
        )
    return responses


def _materialize_responses(request_log: DataFrame, parity: int) -> DataFrame:
    response_id = (2 * F.monotonically_increasing_id() + parity).alias("response_id")
    return materialize(
        request_log.where("status IS NOT NULL").select(
            response_id, "url", "requested_at", "status", "body"
        )
    )


def _to_log_batches(requests: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(requests, _REQUESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _LOG_SCHEMA)
