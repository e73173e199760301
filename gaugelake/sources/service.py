"""HTTP client for the remote observation service, called from within Spark tasks."""

from __future__ import annotations

import time
import urllib.request
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugelake.domain import PAGE_SIZE, RETRYABLE_STATUSES
from gaugelake.schemas import PAGE_KEY, RESPONSE

_ATTEMPT_SCHEMA = StructType(
    [column for column in RESPONSE if column.name != "page_id"]
)


class Reply(NamedTuple):
    """Result of one request attempt. ``status`` is None if no response was received."""

    status: int | None = None
    body: str | None = None
    retry_after: str | None = None


def http_get(url: str, token: str, timeout_s: float) -> Reply:
    """Send a single GET request. The token is not forwarded on redirects."""
    request = urllib.request.Request(url)
    request.add_unredirected_header("token", token)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout_s)
        except HTTPError as error:
            response = error
        with response:
            body = response.read().decode(errors="replace")
            return Reply(response.status, body, response.headers.get("Retry-After"))
    except (OSError, HTTPException):
        return Reply()


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limits per failure type and backoff settings for page requests."""

    after_error_status: int = 5
    after_no_answer: int = 3
    first_pause_s: float = 0.5
    longest_pause_s: float = 120.0

    def pause_s(self, failure_count: int, retry_after: str | None) -> float:
        """Return the Retry-After delay in seconds, falling back to capped exponential backoff."""
        retry_after_s = _parse_retry_after(retry_after)
        if retry_after_s is not None:
            return retry_after_s
        return min(self.first_pause_s * 2 ** (failure_count - 1), self.longest_pause_s)


def _parse_retry_after(retry_after: str | None) -> float | None:
    """Parse a Retry-After header (seconds or an HTTP date) into a delay in seconds from now."""
    text = (retry_after or "").strip()
    if text.isdecimal():
        return float(text)
    try:
        return max(parsedate_to_datetime(text).timestamp() - time.time(), 0.0)
    except ValueError:
        return None


@dataclass(frozen=True)
class Service:
    """Service client and its settings. ``connections`` is the number of concurrent page requests."""

    url: str
    dataset: str
    token: str = field(repr=False)
    timeout_s: float = 60.0
    page_size: int = PAGE_SIZE
    connections: int = 10
    area_parameter: str = "areaid"
    retry: RetryPolicy = field(default_factory=RetryPolicy)
    get: Callable[[str, str, float], Reply] = http_get

    def page_url(
        self, area_id: int | None, start_day: date, end_day: date, offset: int
    ) -> str:
        """Build the URL for one page. If ``area_id`` is None, the request covers all areas."""
        query = {
            "datasetid": self.dataset,
            "startdate": start_day,
            "enddate": end_day,
            "offset": offset,
            "limit": self.page_size,
        }
        if area_id is not None:
            query[self.area_parameter] = area_id
        return f"{self.url}?{urlencode(query)}"

    def attempts(self, url: str) -> Iterator[Reply]:
        """Request ``url``, yielding each response until one is non-retryable or retries run out.

        Retries also stop if Retry-After exceeds the maximum backoff, to avoid blocking a task
        for hours. The page is then left for a later download.
        """
        max_retries = {
            True: self.retry.after_error_status,
            False: self.retry.after_no_answer,
        }
        failures: Counter[bool] = Counter()
        while True:
            response = self.get(url, self.token, self.timeout_s)
            yield response
            has_status = response.status is not None
            if has_status and response.status not in RETRYABLE_STATUSES:
                return
            failures[has_status] += 1
            delay_s = self.retry.pause_s(failures.total(), response.retry_after)
            if (
                failures[has_status] > max_retries[has_status]
                or delay_s > self.retry.longest_pause_s
            ):
                return
            time.sleep(delay_s)


def fetch_pages(pages: DataFrame, service: Service) -> DataFrame:
    """Fetch ``pages`` and return one row per request attempt, including failed attempts.

    ``pages`` must have request_id, page_offset, area_id, start_day and end_day. It is repartitioned
    by page key so that one large request can use all connections. Every action on the result calls
    the service again, so write it once and read it back.
    """
    arrow_schema = to_arrow_schema(_ATTEMPT_SCHEMA)

    def fetch_page(page: dict) -> pa.RecordBatch:
        url = service.page_url(
            page["area_id"], page["start_day"], page["end_day"], page["page_offset"]
        )
        attempts = [
            {
                **page,
                "fetched_at": datetime.now(UTC),
                "http_status": status,
                "body": body,
            }
            for status, body, _ in service.attempts(url)
        ]
        return pa.RecordBatch.from_pylist(attempts, arrow_schema)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (fetch_page(page) for batch in batches for page in batch.to_pylist())

    return (
        pages.select(*PAGE_KEY, "area_id", "start_day", "end_day")
        .repartition(service.connections, *PAGE_KEY)
        .mapInArrow(fetch_partition, _ATTEMPT_SCHEMA)
    )
