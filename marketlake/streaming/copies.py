"""Streaming tables that replicate a feed at row level.

Records are deduplicated against the target table itself, so there is no state store that grows with the feed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from marketlake.execution import create_literal_df
from marketlake.operators import changes, news
from marketlake.schemas import (
    FEED_RESPONSES,
    NEWS_ARTICLES,
    WATCHLIST_CHANGES,
    WATCHLIST_TICKERS,
)
from marketlake.sources import feed
from marketlake.sources.lake import Lake
from marketlake.streaming.live_table import LiveTable
from marketlake.streaming.sinks import DailyLog, KeyedSink


def bronze_prices(lake: Lake) -> LiveTable:
    """Build the live table of valid quotes, deduplicated no matter how late a quote is redelivered."""
    schema = feed.quotes(create_literal_df(lake.spark, FEED_RESPONSES)).schema
    log = DailyLog(lake, "live_bronze_prices", schema, ["response_id"], "snapshot_time")
    return LiveTable(
        lake,
        log.name,
        FEED_RESPONSES,
        lambda responses: log.append_new(feed.quotes(responses)),
        log.read,
    )


def news_articles(lake: Lake) -> LiveTable:
    """Build the live table that merges fetched articles into the stored ones in fetch order, not arrival order.

    Each row tracks its first and last fetch. Both have null fields for a stored article, so it sorts before every
    fetch: its fixed columns are preserved and its revisable columns are overwritten.
    """
    sink = KeyedSink(lake, "live_news_articles", NEWS_ARTICLES.key, _merge_articles)

    def with_fetch_metadata(articles: DataFrame) -> DataFrame:
        fetch = struct(*news.FETCH_ORDER).cast(
            "struct<fetched_at: timestamp, response_id: bigint, item_index: int>"
        )
        return articles.select(
            *NEWS_ARTICLES.columns,
            fetch.alias("first_fetch"),
            fetch.alias("last_fetch"),
        )

    def write_batch(responses: DataFrame) -> None:
        batch = with_fetch_metadata(
            news.as_articles(feed.parse_articles_with_duplicates(responses))
        )
        if not lake.holds(sink.name):
            stored_articles = lake.read(NEWS_ARTICLES).withColumns(
                dict.fromkeys(news.FETCH_ORDER, lit(None))
            )
            batch = batch.unionByName(with_fetch_metadata(stored_articles))
        sink.upsert(_merge_articles(batch))

    return LiveTable(
        lake,
        sink.name,
        FEED_RESPONSES,
        write_batch,
        lambda: sink.read().select(*NEWS_ARTICLES.columns),
    )


def _merge_articles(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("article_id").agg(
        min_by(struct(*news.FIXED, "first_fetch"), "first_fetch").alias("first"),
        max_by(struct(*news.REVISABLE, "last_fetch"), "last_fetch").alias("last"),
    )
    return merged.select("article_id", "first.*", "last.*")


def build_watchlist_mirror(lake: Lake) -> LiveTable:
    """Build the live table of current watchlist entries from the change feed.

    Deletes are retained as tombstones and filtered out on read, so a late older change cannot restore a deleted entry.
    """
    get_latest_changes = partial(changes.deciding_changes, key=WATCHLIST_TICKERS.key)
    sink = KeyedSink(lake, "live_watchlists", WATCHLIST_TICKERS.key, get_latest_changes)

    def read() -> DataFrame:
        active_entries = sink.read().filter(col("change_type") != changes.DELETE)
        return active_entries.select(*WATCHLIST_TICKERS.columns, "commit_version")

    return LiveTable(
        lake,
        sink.name,
        WATCHLIST_CHANGES,
        lambda batch: sink.upsert(get_latest_changes(batch)),
        read,
    )
