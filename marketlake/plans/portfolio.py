"""Watchlist reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import defaults
from marketlake.operators import portfolio
from marketlake.operators.indicators import STARTING_CAPITAL
from marketlake.operators.prices import compute_daily_returns
from marketlake.schemas import (
    COMPANIES,
    NEWS_ARTICLES,
    PRICE_SNAPSHOTS,
    WATCHLIST_TICKERS,
)
from marketlake.sources.lake import Lake
from marketlake.sources.price_history import newest_bars


def watchlist_enriched(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Enrich watchlist entries with company names and rank them newest first within each watchlist."""
    lake = Lake(spark, data_dir, lake_dir)
    return portfolio.enrich_entries(lake.read(WATCHLIST_TICKERS), lake.read(COMPANIES))


def watchlist_digest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Render each watchlist as a text digest with one line per entry."""
    lake = Lake(spark, data_dir, lake_dir)
    return portfolio.build_digests(lake.read(WATCHLIST_TICKERS), lake.read(COMPANIES))


def watchlist_membership(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    watchlist_id: str = defaults.WATCHLIST_ID,
) -> DataFrame:
    """Flag whether each company is on the given watchlist and count the watchlists that contain it."""
    lake = Lake(spark, data_dir, lake_dir)
    return portfolio.membership(
        lake.read(COMPANIES), lake.read(WATCHLIST_TICKERS), watchlist_id
    )


def target_deviation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the percentage deviation of each watchlist ticker's latest close from its buy and sell targets."""
    lake = Lake(spark, data_dir, lake_dir)
    return portfolio.compute_target_deviation(
        lake.read(WATCHLIST_TICKERS), newest_bars(lake)
    )


def watchlist_backtest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    capital: float = STARTING_CAPITAL,
) -> DataFrame:
    """Compute each watchlist's daily equity curve as an equal-weighted portfolio starting from `capital`."""
    lake = Lake(spark, data_dir, lake_dir)
    return portfolio.backtest_watchlists(
        lake.read(WATCHLIST_TICKERS),
        compute_daily_returns(lake.read(PRICE_SNAPSHOTS)),
        capital,
    )


def watchlist_health(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each watchlist's asset count, market beta and percentage of bullish articles."""
    lake = Lake(spark, data_dir, lake_dir)
    returns = compute_daily_returns(lake.read(PRICE_SNAPSHOTS))
    return portfolio.compute_health_metrics(
        lake.read(WATCHLIST_TICKERS), returns, lake.read(NEWS_ARTICLES)
    )
