"""Execute a DataFrame of HTTP requests on the executors. Failures are returned as rows, not raised."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.settings import FetchPolicy
from feedmill.sources.payloads import load_json
from feedmill.sources.responses import FIRST_ERROR_STATUS

Transport = Callable[[str, dict[str, str], float], tuple[int, str]]
"""``(url, headers, timeout) -> (status, body)``. Raises ``OSError`` if no response is received."""

_ATTEMPT_COLUMNS = "attempt int, status_code int, body string, error_message string, fetched_at timestamp"
_BUFFERED_REQUESTS_PER_THREAD = 32


def http_get(url: str, headers: dict[str, str], timeout: float) -> tuple[int, str]:
    """Send a GET request (the default transport). URLs can come from listings, so only HTTP(S) is allowed."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP URL: {url}")
    try:
        response = urlopen(Request(url, headers=headers), timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


def fetch(
    requests: DataFrame,
    policy: FetchPolicy = FetchPolicy(),
    transport: Transport = http_get,
) -> DataFrame:
    """GET each request's ``endpoint`` and return one row per attempt, including the request's columns.

    Requests are retried with exponential backoff until they succeed with valid JSON or exhaust ``attempts``.
    Every action on the result resends the requests, so materialize it before reuse.
    """
    schema = StructType([*requests.schema, *StructType.fromDDL(_ATTEMPT_COLUMNS)])
    total_threads = (
        policy.threads * requests.sparkSession.sparkContext.defaultParallelism
    )
    max_in_flight = min(total_threads, policy.max_in_flight or total_threads)
    arrow_schema = to_arrow_schema(schema)
    threads = min(policy.threads, max_in_flight)
    headers = {"User-Agent": policy.user_agent}
    timeout = policy.timeout_seconds
    fetch_request = partial(
        _fetch_with_retries,
        lambda url: transport(url, headers, timeout),
        policy.backoff_seconds,
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_requests = (
            request for batch in batches for request in batch.to_pylist()
        )
        with ThreadPoolExecutor(threads) as pool:
            for chunk in batched(
                pending_requests, threads * _BUFFERED_REQUESTS_PER_THREAD
            ):
                rows = [
                    row
                    for attempts in pool.map(fetch_request, chunk)
                    for row in attempts
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        requests.repartition(max_in_flight // threads)
        .mapInArrow(fetch_partition, schema)
        .drop("attempts")
    )


def _fetch_with_retries(
    get: Callable[[str], tuple[int, str]], backoff_seconds: float, request: dict
) -> list[dict]:
    """Send a request, retrying with exponential backoff, and return one record per attempt."""
    attempts = []
    while len(attempts) < request["attempts"] and not (
        attempts and _has_json_body(attempts[-1])
    ):
        if attempts:
            time.sleep(backoff_seconds * 2 ** (len(attempts) - 1))
        result = _fetch_once(get, request["endpoint"])
        attempts.append(
            {
                **request,
                **result,
                "attempt": len(attempts) + 1,
                "fetched_at": datetime.now(UTC),
            }
        )
    return attempts


def _fetch_once(get: Callable[[str], tuple[int, str]], url: str) -> dict:
    try:
        status, body = get(url)
    except (OSError, HTTPException, ValueError, LookupError) as error:
        return {
            "status_code": None,
            "body": None,
            "error_message": str(error) or type(error).__name__,
        }
    return {"status_code": status, "body": body, "error_message": None}


def _has_json_body(attempt: dict) -> bool:
    if attempt["status_code"] is None or attempt["status_code"] >= FIRST_ERROR_STATUS:
        return False
    try:
        load_json(attempt["body"])
    except ValueError:
        return False
    return True
