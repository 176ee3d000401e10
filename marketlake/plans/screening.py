"""Stock screening jobs: ratings, snapshots, suggested targets, company profiles and the ticker selection list."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake import defaults
from marketlake.operators import companies, screening
from marketlake.schemas import COMPANIES
from marketlake.sources.lake import Lake
from marketlake.sources.price_history import newest_bars


def stock_screener(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rate each quoted ticker BUY, HOLD or SELL based on its latest price change and P/E ratio."""
    lake = Lake(spark, data_dir, lake_dir)
    return screening.rate_quotes(newest_bars(lake), lake.read(COMPANIES))


def ticker_snapshot(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each ticker's latest quote joined with the company name, sector and P/E ratio."""
    lake = Lake(spark, data_dir, lake_dir)
    return screening.snapshots(newest_bars(lake), lake.read(COMPANIES))


def default_targets(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Suggest a buy target 5% below and a sell target 15% above every company's latest close."""
    lake = Lake(spark, data_dir, lake_dir)
    return screening.suggest_targets(lake.read(COMPANIES), newest_bars(lake))


def company_profile(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each company's profile, with market cap and P/E ratio formatted as display labels."""
    return companies.profiles(Lake(spark, data_dir, lake_dir).read(COMPANIES))


def ticker_universe(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    featured: Sequence[str] = defaults.FEATURED_TICKERS,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return selectable tickers with list positions and labels, `featured` first; `names` supplies fallback names."""
    return companies.selection_list(
        Lake(spark, data_dir, lake_dir).read(COMPANIES), featured, names
    )
