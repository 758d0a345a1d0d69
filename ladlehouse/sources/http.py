"""Poll an API with limit/offset pagination from the executors.

The API does not report a total count, so pages are fetched in rounds that double in size, over a fixed number of
connections that each stop at their first empty page. Each round is checkpointed before it is inspected, so
downstream steps never refetch a page.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ladlehouse.operators.increments import union_all
from ladlehouse.scratch import materialize_with_metrics
from ladlehouse.sources.pages import PAGE_SIZE

# Takes a URL, headers and a timeout in seconds; returns the status and body, or raises OSError.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]

_RESPONSE_SCHEMA = "page_offset bigint, http_status int, body string, size int"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "page_offset": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "size": pa.int32(),
    }
)

# Client errors that a retry cannot fix.
_NON_RETRYABLE_STATUSES = (400, 401, 403, 404)


class PollFailed(Exception):
    """Raised when a poll cannot reach the end of the paginated results."""


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Send a GET request without forwarding credentials on redirects. This is the default transport."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, ""
    except (HTTPException, UnicodeDecodeError) as error:
        raise OSError("The response was cut off or garbled") from error


@dataclass(frozen=True)
class PagedService:
    """Configuration for a paginated API: base URL, authentication `headers`, rate limits and retries.

    Each connection pauses between pages and retries failed pages with exponential backoff. If pagination has not
    ended after `max_pages`, the API is assumed to be faulty and the poll fails.
    """

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    pause_seconds: float = 0.5
    timeout_seconds: float = 30.0
    attempts: int = 4
    max_pages: int = 100_000_000
    transport: Transport = http_get


def poll(
    spark: SparkSession,
    service: PagedService,
    endpoint: str,
    parameters: Mapping[str, str],
    first_offset: int = 0,
) -> DataFrame:
    """Fetch all pages of an endpoint from `first_offset` and return the recorded responses as one complete poll."""
    response_dfs: list[DataFrame] = []
    start_page, num_pages = 0, 4 * service.connections
    while start_page < service.max_pages:
        end_page = min(start_page + num_pages, service.max_pages)
        offsets = range(
            first_offset + start_page * PAGE_SIZE,
            first_offset + end_page * PAGE_SIZE,
            PAGE_SIZE,
        )
        connection_ids = spark.range(
            service.connections, numPartitions=service.connections
        )
        response_df, metrics = materialize_with_metrics(
            connection_ids.mapInArrow(
                partial(_fetch_partition, service, endpoint, parameters, offsets),
                _RESPONSE_SCHEMA,
            ),
            empty="min(if(size = 0, page_offset, NULL))",
            failed="min(if(size IS NULL, page_offset, NULL))",
            status="min_by(http_status, if(size IS NULL, page_offset, NULL))",
        )
        response_dfs.append(response_df)
        if metrics["failed"] is not None and (
            metrics["empty"] is None or metrics["failed"] < metrics["empty"]
        ):
            raise PollFailed(
                f"{endpoint}: no page at offset {metrics['failed']}, last status {metrics['status']}"
            )
        if metrics["empty"] is not None:
            return union_all(response_dfs).selectExpr(
                "page_offset AS response_id",
                "0L AS poll_id",
                f"'{endpoint}' AS endpoint",
                "page_offset",
                "http_status",
                "body",
                "convert_timezone('UTC', localtimestamp()) AS fetched_ts",
            )
        start_page, num_pages = end_page, 2 * num_pages
    raise PollFailed(
        f"{endpoint}: the list has not ended after {service.max_pages} pages"
    )


def _fetch_partition(
    service: PagedService,
    endpoint: str,
    parameters: Mapping[str, str],
    offsets: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for connection_id in (
        row_id for batch in batches for row_id in batch.column("id").to_pylist()
    ):
        for offset in offsets[connection_id :: service.connections]:
            query = urlencode({**parameters, "limit": PAGE_SIZE, "offset": offset})
            page = _fetch_page(service, f"{service.base_url}/{endpoint}?{query}")
            yield pa.RecordBatch.from_pylist(
                [{"page_offset": offset, **page}], schema=_RESPONSE_ARROW_SCHEMA
            )
            if not page.get("size"):
                break
            time.sleep(service.pause_seconds)


def _fetch_page(service: PagedService, url: str) -> dict[str, object]:
    status = None
    for attempt in range(service.attempts):
        if attempt:
            time.sleep(service.pause_seconds * 2**attempt)
        try:
            status, body = service.transport(
                url, service.headers, service.timeout_seconds
            )
            records = json.loads(body) if status == 200 else None
        except (OSError, ValueError):
            continue
        if isinstance(records, list):
            return {"http_status": status, "body": body, "size": len(records)}
        if status in _NON_RETRYABLE_STATUSES:
            break
    return {"http_status": status}
