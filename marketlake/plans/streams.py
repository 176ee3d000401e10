"""Streaming jobs that process all available input files and return the stream's output table.

A run with the same `lake_dir` resumes where the previous one stopped. To run a stream continuously instead, call
`start` on its `LiveTable`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake import defaults
from marketlake.operators.assistant.prompts import TickerRules
from marketlake.sources.lake import Lake
from marketlake.streaming import copies, requests, screener, signals, summaries


def stream_bronze_prices(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append incoming quotes to the bronze table exactly once."""
    return copies.bronze_prices(Lake(spark, data_dir, lake_dir)).catch_up()


def stream_news_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert incoming news into the articles table; the result is independent of arrival order."""
    return copies.news_articles(Lake(spark, data_dir, lake_dir)).catch_up()


def stream_watchlist_mirror(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain a replica of the watchlist entries by applying the change feed incrementally."""
    return copies.build_watchlist_mirror(Lake(spark, data_dir, lake_dir)).catch_up()


def stream_gold_analytics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update each ticker's gold summary as snapshots arrive."""
    return summaries.gold_summary(Lake(spark, data_dir, lake_dir)).catch_up()


def stream_change_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of watchlist changes by change type and ticker."""
    return summaries.build_change_counts(Lake(spark, data_dir, lake_dir)).catch_up()


def stream_tool_metrics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain hourly call counts and latencies by tool and status."""
    return summaries.build_tool_metrics(Lake(spark, data_dir, lake_dir)).catch_up()


def stream_macd(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain each ticker's current MACD, applying late-arriving bars in event-time order."""
    return signals.build_current_macd(Lake(spark, data_dir, lake_dir)).catch_up()


def stream_target_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for the watchlist price targets that the latest close has reached."""
    return signals.build_target_alerts(Lake(spark, data_dir, lake_dir)).catch_up()


def stream_watchlist_commands(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    chat_remark: str = "Added from chat",
    rules: TickerRules = TickerRules(),
) -> DataFrame:
    """Apply incoming form requests and chat commands to the stored watchlists with last-write-wins semantics."""
    return requests.build_watchlist_entries(
        Lake(spark, data_dir, lake_dir), rules, chat_remark, run_time
    ).catch_up()


def stream_quotes_to_screener(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest incoming quotes into the live price history, and maintain each ticker's latest quote and rating."""
    return screener.build_rated_quotes(Lake(spark, data_dir, lake_dir)).catch_up()
