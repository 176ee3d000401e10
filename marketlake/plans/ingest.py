"""Jobs that fetch from the market data API and parse its responses into bronze tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlake import defaults
from marketlake.execution import run_concurrently, materialize
from marketlake.schemas import COMPANIES, FEED_RESPONSES, FETCHED_CALLS, PRICE_SNAPSHOTS
from marketlake.sources import fallback, feed, fetch, paging
from marketlake.sources.fetch import ResponseSource, RetryPolicy, Transport
from marketlake.sources.lake import Lake

BRONZE_PRICES_TABLE = "bronze_prices"
BRONZE_NEWS_TABLE = "bronze_news"


def feed_fetch_live(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    concurrency: int = 8,
    listing_path: str | None = None,
    transport: Transport | None = None,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch each company's previous bar and latest articles from the API, plus the listing at `listing_path` if set.

    Appends every attempt to `feed_responses` and returns the final response for each call. The job is idempotent:
    rerunning with the same `run_time` repeats no calls and returns the same responses.
    """
    lake = Lake(spark, data_dir, lake_dir)
    calls = fetch.plan_calls(lake.read(COMPANIES), run_time)
    if listing_path:
        calls = calls.unionByName(fetch.plan_listing(spark, listing_path, run_time))
    source = fetch.LiveResponseSource(
        calls, transport or fetch.HttpTransport.configured(spark), concurrency
    )
    lake.append(
        FEED_RESPONSES, source.answers(lake.read_or_empty(FEED_RESPONSES), policy)
    )
    return fetch.select_final_responses(
        fetch.filter_by_run(lake.read(FEED_RESPONSES), run_time), policy
    )


def feed_fetch_replay(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    source: ResponseSource | None = None,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Replay recorded calls under the retry policy and append each final response to `fetched_calls`.

    Skips calls already in `fetched_calls` and returns the full table.
    """
    lake = Lake(spark, data_dir, lake_dir)
    source = source or fetch.RecordedResponseSource(lake.read(FEED_RESPONSES))
    lake.append(
        FETCHED_CALLS,
        fetch.select_final_responses(
            source.answers(lake.read_or_empty(FETCHED_CALLS), policy), policy
        ),
    )
    return lake.read(FETCHED_CALLS)


def fetch_telemetry(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return a single row with counts of API calls, successes, rate limit hits and retries."""
    return fetch.compute_telemetry(Lake(spark, data_dir, lake_dir).read(FEED_RESPONSES))


def feed_validation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate raw responses, split them into `usable_responses` and `quarantined_responses`, and return the latter."""
    lake = Lake(spark, data_dir, lake_dir)
    validated = materialize(feed.validate(lake.read(FEED_RESPONSES)), "judged")
    is_usable = col("reason").isNull()
    quarantine_columns = (
        "response_id",
        "reason",
        "endpoint",
        "ticker",
        "http_status",
        "body",
        "fetched_at",
        "deliveries",
    )
    quarantined, _ = run_concurrently(
        spark,
        lambda: lake.replace(
            "quarantined_responses",
            validated.filter(~is_usable).select(*quarantine_columns),
        ),
        lambda: lake.replace(
            "usable_responses",
            validated.filter(is_usable).select(*FEED_RESPONSES.columns),
        ),
    )
    return quarantined


def feed_page_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Extract the items of the paginated company listing in order, following each cursor chain."""
    return paging.extract_page_items(
        Lake(spark, data_dir, lake_dir).read(FEED_RESPONSES)
    )


def bronze_prices_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    fill_gaps: bool = True,
) -> DataFrame:
    """Overwrite `bronze_prices` with the typed bar parsed from each usable quote response.

    Missing or unparseable values are filled with fixed defaults, or left null if `fill_gaps` is False.
    """
    lake = Lake(spark, data_dir, lake_dir)
    return lake.replace(
        BRONZE_PRICES_TABLE,
        feed.quotes(
            lake.read(FEED_RESPONSES), feed.QUOTE_DEFAULTS if fill_gaps else {}
        ),
    )


def bronze_news_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    id_format: str = feed.POSITIONAL_ID_FORMAT,
) -> DataFrame:
    """Overwrite `bronze_news` with the flattened articles from each usable news response."""
    lake = Lake(spark, data_dir, lake_dir)
    return lake.replace(
        BRONZE_NEWS_TABLE, feed.articles(lake.read(FEED_RESPONSES), id_format)
    )


def quote_fallback_fill(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite `current_quotes` with one quote per company, using a flagged fallback where the feed has none."""
    lake = Lake(spark, data_dir, lake_dir)
    fetched = feed.quotes(lake.read(FEED_RESPONSES))
    filled = fallback.current_quotes(
        lake.read(COMPANIES), fetched, lake.read(PRICE_SNAPSHOTS)
    )
    return lake.replace("current_quotes", filled)


def news_fallback_fill(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    templates: Sequence[tuple[int, str, str, str]] = defaults.PLACEHOLDER_ARTICLES,
) -> DataFrame:
    """Overwrite `bronze_news`, adding flagged placeholders for companies without news, and return the placeholders."""
    lake = Lake(spark, data_dir, lake_dir)
    fetched = materialize(feed.articles(lake.read(FEED_RESPONSES)), "articles")
    filled = fallback.with_placeholder_news(
        fetched, lake.read(COMPANIES), templates, run_time
    )
    placeholders = lake.replace(BRONZE_NEWS_TABLE, filled).filter(
        col("api_status") == fallback.FALLBACK_STATUS
    )
    return placeholders.select(
        "article_id",
        "ticker",
        "title",
        "description",
        "published_utc",
        "sentiment",
        "api_status",
    )
