"""Fetch responses from the market-data API, or replay recorded ones, using a shared retry policy."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from typing import Protocol
from urllib.parse import urlencode

import pyarrow as pa
import requests
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    upper,
    url_encode,
    when,
    xxhash64,
)

from marketlake.functions.text import fill_null, render_template
from marketlake.operators.keyed import join_lookup, top_n_per_key
from marketlake.schemas import FEED_RESPONSES, FETCHED_CALLS

# Spark config key for the API base URL.
SERVICE_URL_KEY = "spark.marketlake.feed.url"

# Endpoints requested for each ticker: the previous bar and the five latest articles.
ENDPOINT_PATHS = {
    "quote": "/v2/aggs/ticker/{ticker}/prev",
    "news": "/v2/reference/news?ticker={ticker}&limit=5&order=desc",
}

# HTTP status and body. Both are None after a timeout or connection error.
HttpResponse = tuple[int | None, str | None]

_ATTEMPT_SCHEMA = pa.schema(
    {
        "fetch_id": pa.int64(),
        "endpoint": pa.string(),
        "ticker": pa.string(),
        "page_cursor": pa.string(),
        "attempt": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
    }
)
_RESPONSES_PER_BATCH = 500


@dataclass(frozen=True)
class RetryPolicy:
    """Retry with exponential backoff after a timeout, a connection error or one of `statuses`."""

    retries: int = 4
    statuses: tuple[int, ...] = (429, 500, 502, 503, 504)
    first_wait_seconds: float = 1.5

    def calls_for_retry(self, status: Column) -> Column:
        return status.isNull() | status.isin(*self.statuses)

    def attempts(
        self, send_request: Callable[[], HttpResponse]
    ) -> Iterator[HttpResponse]:
        """Send a request with retries and yield the response to each attempt."""
        for retry in range(self.retries + 1):
            if retry:
                time.sleep(self.first_wait_seconds * 2 ** (retry - 1))
            status, body = send_request()
            yield status, body
            if status is not None and status not in self.statuses:
                return


class Transport(Protocol):
    """API client interface. Each task connects once and gets a function that maps a request path to a response."""

    def connect(self) -> AbstractContextManager[Callable[[str], HttpResponse]]: ...


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport with keep-alive. The API key is read from the executor environment to keep it out of query plans."""

    base_url: str
    timeout_seconds: float = 10.0
    key_variable: str = "MARKETLAKE_FEED_KEY"
    new_session: Callable[[], requests.Session] = requests.Session

    @classmethod
    def configured(cls, spark: SparkSession) -> HttpTransport:
        base_url = spark.conf.get(SERVICE_URL_KEY, None)
        if not base_url:
            raise ValueError(
                f"set {SERVICE_URL_KEY} to the address of the market-data service"
            )
        return cls(base_url)

    @contextmanager
    def connect(self) -> Iterator[Callable[[str], HttpResponse]]:
        with self.new_session() as session:
            if api_key := os.environ.get(self.key_variable):
                session.headers["Authorization"] = f"Bearer {api_key}"
            yield partial(self._get, session)

    def _get(self, session: requests.Session, path: str) -> HttpResponse:
        try:
            response = session.get(
                self.base_url.rstrip("/") + path, timeout=self.timeout_seconds
            )
        except (
            requests.Timeout,
            requests.ConnectionError,
            requests.exceptions.ChunkedEncodingError,
        ):
            return None, None
        return response.status_code, response.content.decode("utf-8", errors="replace")


class ResponseSource(Protocol):
    """Source of API responses for the fetch stage."""

    def answers(self, fetched_ids: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return one feed response per attempt for each call whose `fetch_id` is not in `fetched_ids`."""


@dataclass(frozen=True)
class RecordedResponseSource:
    """Replays previously recorded responses."""

    responses: DataFrame

    def answers(self, fetched_ids: DataFrame, policy: RetryPolicy) -> DataFrame:
        return join_lookup(
            self.responses, fetched_ids, "fetch_id", "left_anti"
        ).distinct()


@dataclass(frozen=True)
class LiveResponseSource:
    """Sends `calls` to the live API, with at most `concurrency` requests in flight across the cluster.

    Every evaluation resends the requests, so write the result before using it. The requests are read-only, so
    Spark can safely retry a failed task.
    """

    calls: DataFrame
    transport: Transport
    concurrency: int = 8

    def answers(self, fetched_ids: DataFrame, policy: RetryPolicy) -> DataFrame:
        pending = self.calls.join(fetched_ids, "fetch_id", "left_anti").repartition(
            self.concurrency, "path"
        )
        schema = ", ".join(
            f"{name} {FEED_RESPONSES.types[name]}" for name in _ATTEMPT_SCHEMA.names
        )
        return (
            pending.mapInArrow(
                partial(_fetch_partition, self.transport, policy), schema
            )
            .withColumn("fetch_id", _make_page_id(col("fetch_id")))
            .withColumn("response_id", xxhash64("fetch_id", "attempt"))
            .select(*FEED_RESPONSES.columns)
        )


def _fetch_partition(
    transport: Transport, policy: RetryPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with transport.connect() as get:
        attempts = (
            attempt
            for batch in batches
            for call in batch.to_pylist()
            for attempt in _fetch_with_retries(get, policy, call)
        )
        for chunk in batched(attempts, _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _ATTEMPT_SCHEMA)


def _fetch_with_retries(
    get: Callable[[str], HttpResponse], policy: RetryPolicy, call: dict
) -> Iterator[dict]:
    """Yield one record per attempt, paginating the company listing until the cursor is missing or repeats."""
    cursor, seen_cursors = None, set()
    while cursor not in seen_cursors:
        seen_cursors.add(cursor)
        path = call["path"] + (f"&{urlencode({'cursor': cursor})}" if cursor else "")
        for attempt, (status, body) in enumerate(
            policy.attempts(partial(get, path)), start=1
        ):
            response = {
                "attempt": attempt,
                "http_status": status,
                "body": body,
                "fetched_at": datetime.now(UTC),
            }
            yield {**call, "page_cursor": cursor, **response}
        cursor = (
            _parse_next_cursor(body)
            if call["endpoint"] == "companies" and status == 200
            else None
        )


def _parse_next_cursor(body: str | None) -> str | None:
    try:
        cursor = json.loads(body)["next_cursor"]
    except (ValueError, TypeError, KeyError):
        return None
    return str(cursor) if cursor else None


def plan_listing(
    spark: SparkSession, path: str, run_time: datetime, page_size: int = 200
) -> DataFrame:
    """Build the API call for the first page of the company listing at `path`."""
    first_page = f"{path}{'&' if '?' in path else '?'}page_size={page_size}"
    call = {
        "ticker": lit(None).cast("string"),
        "endpoint": lit("companies"),
        "path": lit(first_page),
    }
    return (
        spark.range(1)
        .withColumns(call)
        .drop("id")
        .withColumn("fetch_id", _make_call_id(run_time))
    )


def plan_calls(
    tickers: DataFrame, run_time: datetime, paths: Mapping[str, str] = ENDPOINT_PATHS
) -> DataFrame:
    """Build one API call per ticker and endpoint."""
    calls = (
        struct(
            lit(endpoint).alias("endpoint"),
            render_template(path, ticker=url_encode("ticker")).alias("path"),
        )
        for endpoint, path in paths.items()
    )
    symbols = tickers.select(upper("ticker").alias("ticker")).distinct()
    return symbols.select("ticker", inline(array(*calls))).withColumn(
        "fetch_id", _make_call_id(run_time)
    )


def filter_by_run(responses: DataFrame, run_time: datetime) -> DataFrame:
    """Return the responses to the calls planned for `run_time`."""
    return responses.filter(col("fetch_id") == _make_page_id(_make_call_id(run_time)))


def _make_call_id(run_time: datetime) -> Column:
    """Derive a deterministic call ID from the run time, so a restarted run can identify its own calls."""
    return xxhash64(lit(run_time), "endpoint", "ticker")


def _make_page_id(call_id: Column) -> Column:
    cursor = col("page_cursor")
    return when(cursor.isNull(), call_id).otherwise(xxhash64(call_id, cursor))


def select_final_responses(
    attempts: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return each call's final response under the retry policy, with its `attempts` count and `outcome`."""
    allowed_attempts = top_n_per_key(
        attempts,
        ["fetch_id"],
        ["attempt", "response_id"],
        policy.retries + 1,
        "attempts",
    )
    status = col("http_status")
    attempt_number = col("attempts")
    is_retryable = policy.calls_for_retry(status)
    # Take the first non-retryable response, or the last response if all are retryable.
    final = top_n_per_key(
        allowed_attempts,
        ["fetch_id"],
        [is_retryable, when(is_retryable, -attempt_number).otherwise(attempt_number)],
        1,
        "_place",
    )
    outcome = (
        when(status == 200, "ok").when(is_retryable, "gave_up").otherwise("refused")
    )
    return final.withColumns({"ticker": upper("ticker"), "outcome": outcome}).select(
        *FETCHED_CALLS.columns
    )


def compute_telemetry(responses: DataFrame) -> DataFrame:
    """Return one row of client health metrics. Success and rate-limit counts use each call's last attempt."""
    calls = (
        responses.select(
            "response_id", "fetch_id", "attempt", "http_status", "fetched_at"
        )
        .distinct()
        .groupBy("fetch_id")
        .agg(
            (count("*") - 1).alias("retries"),
            max_by("http_status", struct("attempt", "response_id")).alias("status"),
            F.max(struct("fetched_at", "response_id", "http_status")).alias("newest"),
        )
    )
    return calls.agg(
        count("*").alias("total_calls"),
        count_if(col("status") == 200).alias("status_200"),
        count_if(col("status") == 429).alias("rate_limits_hit"),
        fill_null(F.sum("retries"), 0).alias("retries"),
        F.max("newest")["http_status"].alias("last_status"),
        F.max("newest")["fetched_at"].alias("last_call_timestamp"),
    )
