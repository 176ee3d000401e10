"""These tests use a fake service, URL and API key; no requests are sent over the network."""

import io
import json
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace

import pytest
import requests

from marketlake.plans import ingest
from marketlake.schemas import COMPANIES, FEED_RESPONSES
from marketlake.sources import fetch
from marketlake.sources.fetch import HttpTransport, RetryPolicy
from tests.support import at_hour, select_values_by_key, select_values

# HTTP statuses returned on successive attempts for each ticker; None simulates a timeout.
STATUS_SEQUENCES = {
    "FINE": [200],
    "A.B&C": [200],
    "BUSY": [429, None, 200],
    "DOWN": [503] * 9,
    "GONE": [404, 200],
}
STATUS_SEQUENCES["SLOW"] = [None, 200]


class ScriptedService(requests.adapters.BaseAdapter):
    def __init__(self):
        super().__init__()
        self.asked = Counter()

    def send(self, request, timeout, **_):
        statuses = next(
            statuses
            for ticker, statuses in STATUS_SEQUENCES.items()
            if requests.utils.quote(ticker) in request.url
        )
        status = statuses[self.asked[request.url]]
        self.asked[request.url] += 1
        if status is None:
            raise requests.Timeout
        echo = {
            "url": request.url,
            "timeout": timeout,
            "key": request.headers.get("Authorization"),
        }
        response = requests.Response()
        response.status_code, response.raw = status, io.BytesIO(
            json.dumps({"results": [{"c": 5}], **echo}).encode()
        )
        return response

    def close(self):
        pass


def scripted_session():
    session = requests.Session()
    session.mount("https://", ScriptedService())
    return session


TRANSPORT = HttpTransport("https://feed.example/", new_session=scripted_session)
LIVE_FETCH_OPTIONS = {
    "transport": TRANSPORT,
    "policy": RetryPolicy(first_wait_seconds=0),
    "concurrency": 2,
}


def test_requests_include_api_key_and_timeout(monkeypatch):
    monkeypatch.setenv("MARKETLAKE_FEED_KEY", "not-a-real-key")
    with TRANSPORT.connect() as get:
        _, body = get("/FINE")
    echoed = select_values([json.loads(body)], "url", "timeout", "key")
    assert echoed == [("https://feed.example/FINE", 10, "Bearer not-a-real-key")]


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(fetch.time, "sleep", delays.append)
    assert len(list(RetryPolicy().attempts(lambda: (500, "")))) == 5
    assert delays == [1.5, 3, 6, 12]


def test_live_fetch_persists_every_attempt_for_ingest_jobs(workspace):
    workspace.add(COMPANIES, [{"ticker": ticker} for ticker in STATUS_SEQUENCES])
    calls = workspace.run(ingest.feed_fetch_live, **LIVE_FETCH_OPTIONS)
    for endpoint in ("quote", "news"):
        assert select_values_by_key(
            (call for call in calls if call["endpoint"] == endpoint),
            "ticker",
            "attempts",
            "outcome",
        ) == {
            "FINE": (1, "ok"),
            "A.B&C": (1, "ok"),
            "BUSY": (3, "ok"),
            "DOWN": (5, "gave_up"),
            "GONE": (1, "refused"),
            "SLOW": (2, "ok"),
        }
    assert select_values(
        workspace.run(ingest.fetch_telemetry), "total_calls", "status_200", "retries"
    ) == [(12, 8, 14)]
    assert set(select_values(workspace.run(ingest.bronze_prices_ingest), "ticker")) == {
        "FINE",
        "A.B&C",
        "BUSY",
        "SLOW",
    }


def test_live_fetch_is_idempotent_per_run_time(workspace):
    workspace.add(COMPANIES, [{"ticker": "FINE"}])
    first_run, restarted_run, later_run = (
        workspace.run(
            ingest.feed_fetch_live, run_time=at_hour(hour), **LIVE_FETCH_OPTIONS
        )
        for hour in (0, 0, 1)
    )
    assert restarted_run == first_run and len(first_run) == len(later_run) == 2
    assert (
        len(set(select_values(first_run + later_run, "fetch_id")))
        == len(workspace.read(FEED_RESPONSES))
        == 4
    )


def test_configured_service_is_called_with_default_backoff(
    workspace, configure, monkeypatch
):
    original_configured = HttpTransport.configured
    configure({fetch.SERVICE_URL_KEY: "https://configured.example"})
    monkeypatch.setattr(
        HttpTransport,
        "configured",
        lambda s: replace(original_configured(s), new_session=scripted_session),
    )
    workspace.add(COMPANIES, [{"ticker": "SLOW"}])
    assert all(
        "https://configured.example/v2/" in call["body"]
        for call in workspace.run(ingest.feed_fetch_live)
    )
    first, second = sorted(
        row["fetched_at"]
        for row in workspace.read(FEED_RESPONSES)
        if row["endpoint"] == "quote"
    )
    assert (second - first).total_seconds() >= 1.5


class CyclicListingService:
    """A fake paginated API with three pages of one company each. The last page's cursor points back to the second."""

    @contextmanager
    def connect(self):
        pages_by_cursor = {"": ("A", "b"), "b": ("B", "c"), "c": ("C", "b")}

        def get(path):
            ticker, next_cursor = pages_by_cursor[
                path.removeprefix("/companies?page_size=200").removeprefix("&cursor=")
            ]
            return 200, json.dumps(
                {"items": [{"ticker": ticker}], "next_cursor": next_cursor}
            )

        yield get


def test_paginated_listing_fetches_each_page_once(workspace):
    assert (
        len(
            workspace.run(
                ingest.feed_fetch_live,
                listing_path="/companies",
                transport=CyclicListingService(),
            )
        )
        == 3
    )
    assert select_values(workspace.run(ingest.feed_page_items), "ticker") == [
        "A",
        "B",
        "C",
    ]


def test_live_fetch_requires_service_url(workspace):
    with pytest.raises(ValueError, match=fetch.SERVICE_URL_KEY):
        workspace.run(ingest.feed_fetch_live)


def test_replay_follows_retry_policy_and_skips_persisted_calls(workspace):
    recorded_statuses = {
        1: [500, None, 200],
        2: [403, 200],
        3: [429] * 5 + [200],
        4: [None],
    }
    workspace.add(
        FEED_RESPONSES,
        [
            {"fetch_id": fetch_id, "attempt": attempt, "http_status": status}
            for fetch_id, statuses in recorded_statuses.items()
            for attempt, status in enumerate(statuses, start=1)
        ],
    )
    expected = {1: (3, "ok"), 2: (1, "refused"), 3: (5, "gave_up"), 4: (1, "gave_up")}
    assert (
        select_values_by_key(
            workspace.run(ingest.feed_fetch_replay), "fetch_id", "attempts", "outcome"
        )
        == expected
    )
    workspace.add(
        FEED_RESPONSES,
        [
            {"response_id": 90 + fetch_id, "fetch_id": fetch_id, "http_status": 200}
            for fetch_id in (4, 5)
        ],
    )
    expected[5] = (1, "ok")
    assert (
        select_values_by_key(
            workspace.run(ingest.feed_fetch_replay), "fetch_id", "attempts", "outcome"
        )
        == expected
    )
