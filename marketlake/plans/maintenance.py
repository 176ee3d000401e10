"""Jobs that merge feed data into the stored tables and maintain their integrity."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketlake import defaults
from marketlake.execution import run_concurrently, materialize, union_all
from marketlake.operators import companies, integrity, news, prices, watchlists
from marketlake.schemas import (
    AGENT_TOOL_CALLS,
    COMPANIES,
    COMPANY_TABLES,
    FEED_RESPONSES,
    LANDED_TABLES,
    NEWS_ARTICLES,
    PRICE_SNAPSHOTS,
    USER_REQUESTS,
    USERS,
    WATCHLIST_HEADERS,
    WATCHLIST_TICKERS,
)
from marketlake.sources import feed, merges
from marketlake.sources.lake import Lake
from marketlake.sources.price_history import append_quotes


def company_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's company listing into `companies` and return the table with each row's merge outcome."""
    lake = Lake(spark, data_dir, lake_dir)
    listings = feed.parse_listings(lake.read(FEED_RESPONSES))
    return merges.upsert(
        lake, COMPANIES, companies.listed_companies(listings), COMPANIES.values
    )


def company_ensure(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Insert a stub company for each unknown ticker in stored data or valid add requests, and return all companies."""
    lake = Lake(spark, data_dir, lake_dir)
    valid_adds, _ = watchlists.validate_add_requests(lake.read(USER_REQUESTS))
    sources = (
        valid_adds,
        *map(lake.read, (WATCHLIST_TICKERS, PRICE_SNAPSHOTS, NEWS_ARTICLES)),
    )
    referenced_tickers = union_all(df.select("ticker") for df in sources)
    all_companies = companies.ensure(
        lake.read(COMPANIES), referenced_tickers, run_time, names
    )
    return merges.store(lake, COMPANIES, all_companies, col("inserted"))


def price_snapshot_append(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append fetched quotes not yet in the price history, and return the history with each row's origin."""
    lake = Lake(spark, data_dir, lake_dir)
    existing = lake.read(PRICE_SNAPSHOTS)
    appended = append_quotes(
        lake, materialize(feed.quotes(lake.read(FEED_RESPONSES)), "quotes")
    )
    bar_columns = ("ticker", *prices.OHLCV, "snapshot_time")
    return union_all(
        df.select(
            lit(origin).alias("origin"), col(id_column).alias("source_id"), *bar_columns
        )
        for df, origin, id_column in (
            (existing, "stored", "id"),
            (appended, "feed", "response_id"),
        )
    )


def news_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    id_format: str = feed.POSITIONAL_ID_FORMAT,
) -> DataFrame:
    """Upsert the fetched articles into `news_articles` and return the table with each row's merge outcome."""
    lake = Lake(spark, data_dir, lake_dir)
    fetched = feed.parse_articles_with_duplicates(lake.read(FEED_RESPONSES), id_format)
    return merges.upsert(
        lake, NEWS_ARTICLES, news.fetched_articles(fetched), news.REVISABLE
    )


def constraint_check(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write all constraint violations to `constraint_violations` and return counts per table and rule.

    The users and watchlist header tables, and foreign keys referencing them, are checked only if those tables exist.
    """
    lake = Lake(spark, data_dir, lake_dir)
    optional_tables = filter(lake.holds, (USERS, WATCHLIST_HEADERS))
    tables = (*COMPANY_TABLES, AGENT_TOOL_CALLS, *LANDED_TABLES, *optional_tables)
    check = integrity.ConstraintCheck({table: lake.read(table) for table in tables})
    return check.summary(lake.replace("constraint_violations", check.violations()))


def company_cascade_delete(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Delete companies the feed marks as inactive, cascade to dependent rows, and return counts per table.

    Child tables are written before their parents, so an interrupted run leaves no orphans and a rerun completes it.
    """
    lake = Lake(spark, data_dir, lake_dir)
    delisted = (
        feed.parse_listings(lake.read(FEED_RESPONSES))
        .filter("delisted")
        .select("ticker")
        .distinct()
    )
    tables_before = {table: lake.read(table) for table in COMPANY_TABLES}
    for keys_by_table in integrity.get_cascade_keys(tables_before, COMPANIES, delisted):
        run_concurrently(
            spark,
            *(
                partial(merges.delete, lake, table, keys)
                for table, keys in keys_by_table.items()
            ),
        )
    return integrity.build_deletion_report(
        tables_before, {table: lake.read(table) for table in COMPANY_TABLES}
    )


def table_row_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the rows in `companies` and each of its dependent tables."""
    lake = Lake(spark, data_dir, lake_dir)
    return integrity.count_table_rows(
        {table.name: lake.read(table) for table in COMPANY_TABLES}
    )
