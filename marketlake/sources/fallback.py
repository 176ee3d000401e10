"""Fallback rows, flagged by `api_status`, for companies with no quote or no news in the feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, min_by, struct

from marketlake.execution import union_all
from marketlake.functions.text import render_template, fallback_company_name
from marketlake.operators.prices import OHLCV, latest_quotes
from marketlake.sources.feed import LIVE_STATUS

FALLBACK_STATUS = "FALLBACK_SANDBOX"

# Used for companies with no price history.
DEFAULT_FALLBACK_QUOTE = {
    "open_price": 148.0,
    "high_price": 152.0,
    "low_price": 147.0,
    "close_price": 150.0,
    "volume": 15_000_000,
    "sector": "General",
}


def current_quotes(
    companies_df: DataFrame, bronze_prices_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return one quote per company: the latest live quote, else the latest historical quote, else a default.

    Only fallback rows have a `name` and `sector`; `api_status` distinguishes them from live rows.
    """
    live_df = latest_quotes(bronze_prices_df, "response_id").withColumn(
        "api_status", lit(LIVE_STATUS)
    )
    historical_df = latest_quotes(history_df).join(
        companies_df.select("ticker", "name", "sector"), "ticker"
    )
    default_df = companies_df.select(
        "ticker",
        fallback_company_name("ticker").alias("name"),
        *(lit(v).alias(name) for name, v in DEFAULT_FALLBACK_QUOTE.items()),
    )
    sources_by_priority = (
        live_df.join(companies_df, "ticker", "left_semi"),
        historical_df,
        default_df,
    )
    candidates_df = union_all(
        df.withColumn("_choice", lit(priority))
        for priority, df in enumerate(sources_by_priority)
    )
    preferred_quote = min_by(
        struct(*OHLCV, "name", "sector", "api_status"), "_choice"
    ).alias("_best")
    return (
        candidates_df.groupBy("ticker")
        .agg(preferred_quote)
        .select("ticker", "_best.*")
        .fillna({"api_status": FALLBACK_STATUS})
    )


def with_placeholder_news(
    bronze_news_df: DataFrame,
    companies_df: DataFrame,
    templates: Sequence[tuple[int, str, str, str]],
    now: datetime,
) -> DataFrame:
    """Return the fetched articles plus one placeholder per template for each company without news.

    Each template is a tuple of (ID number, sentiment, title, description). The last two may contain `{ticker}`.
    """
    placeholder_structs = (
        struct(
            render_template(f"{{ticker}}_news_{number}").alias("article_id"),
            render_template(title).alias("title"),
            render_template(description).alias("description"),
            lit(sentiment).alias("sentiment"),
        )
        for number, sentiment, title, description in templates
    )
    placeholders_df = companies_df.join(
        bronze_news_df.select("ticker").distinct(), "ticker", "left_anti"
    ).select(
        "ticker",
        inline(array(*placeholder_structs)),
        lit(now).alias("published_utc"),
        lit(now).alias("fetched_at"),
        lit(FALLBACK_STATUS).alias("api_status"),
    )
    return union_all(
        [bronze_news_df.withColumn("api_status", lit(LIVE_STATUS)), placeholders_df]
    )
