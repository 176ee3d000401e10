"""Jobs that maintain and query the watchlist replica in the lake and its change data feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlake import defaults
from marketlake.execution import run_concurrently, union_all
from marketlake.operators import changes
from marketlake.plans.audit import tool_call_metrics
from marketlake.schemas import (
    ANALYSIS_REPORTS,
    RESEARCH_NOTES,
    WATCHLIST_CHANGES,
    WATCHLIST_TICKERS,
)
from marketlake.sources.change_feed import append_commit, record_changes
from marketlake.sources.lake import Lake

WATCHLIST_REPLICA_TABLE = "watchlists"
CHANGE_COUNTS_TABLE = "analytics_watchlist_changes"


def watchlist_lake_sync(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Sync the watchlist replica and return the differences as the change feed's next commit."""
    lake = Lake(spark, data_dir, lake_dir)
    replica = lake.replace(WATCHLIST_REPLICA_TABLE, lake.read(WATCHLIST_TICKERS))
    return record_changes(
        lake, WATCHLIST_CHANGES, replica, WATCHLIST_TICKERS.key, run_time
    ).drop("commit_timestamp")


def watchlist_lake_overwrite(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the replica and return a commit that deletes all old entries and inserts all new ones.

    A missing replica is first restored from the change feed, so readers have one even if the overwrite fails.
    """
    lake = Lake(spark, data_dir, lake_dir, file_format)
    old_entries = changes.get_current_state(
        lake.read(WATCHLIST_CHANGES), WATCHLIST_TICKERS.key
    )
    if not lake.holds(WATCHLIST_REPLICA_TABLE):
        old_entries = lake.replace(WATCHLIST_REPLICA_TABLE, old_entries)
    new_entries = lake.replace(WATCHLIST_REPLICA_TABLE, lake.read(WATCHLIST_TICKERS))
    return append_commit(
        lake,
        WATCHLIST_CHANGES,
        changes.build_overwrite_changes(old_entries, new_entries),
        run_time,
    ).drop("commit_timestamp")


def change_feed_read(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    starting_versions: Sequence[int] = (0, 20),
) -> DataFrame:
    """Read the change feed once for each consumer's starting version.

    The feed is partitioned by version in the lake, so partition pruning skips older files when a consumer resumes.
    """
    lake = Lake(spark, data_dir, lake_dir)
    lake.adopt(WATCHLIST_CHANGES)
    feed = lake.read(WATCHLIST_CHANGES)
    return union_all(
        changes.since(feed, version).select(
            lit(version).cast("bigint").alias("starting_version"), "*"
        )
        for version in starting_versions
    )


def watchlist_change_counts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    starting_version: int | None = None,
) -> DataFrame:
    """Overwrite the table of change counts by type and ticker, from `starting_version` or over the whole feed."""
    lake = Lake(spark, data_dir, lake_dir)
    feed = lake.read(WATCHLIST_CHANGES)
    filtered_feed = (
        feed if starting_version is None else changes.since(feed, starting_version)
    )
    return lake.replace(
        CHANGE_COUNTS_TABLE, changes.counts(filtered_feed).drop("last_version")
    )


def watchlist_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 history of each entry, with validity ranges by version and timestamp."""
    return changes.history(
        Lake(spark, data_dir, lake_dir).read(WATCHLIST_CHANGES), WATCHLIST_TICKERS.key
    )


def watchlist_as_of(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    version: int = 20,
) -> DataFrame:
    """Return a snapshot of all watchlists as of the given change feed version."""
    feed = Lake(spark, data_dir, lake_dir).read(WATCHLIST_CHANGES)
    return changes.get_state_at_version(feed, WATCHLIST_TICKERS.key, version)


def change_analytics_job(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    starting_version: int = 0,
) -> DataFrame:
    """Overwrite the change count and tool metrics tables, and return a single summary row."""
    lake = Lake(spark, data_dir, lake_dir)
    counts, metrics = run_concurrently(
        spark,
        lambda: watchlist_change_counts(
            spark, data_dir, lake.root, starting_version=starting_version
        ),
        lambda: tool_call_metrics(spark, data_dir, lake.root),
    )
    tracked_tables = [
        lake.read(table)
        for table in (WATCHLIST_TICKERS, RESEARCH_NOTES, ANALYSIS_REPORTS)
    ]
    return changes.summarize_activity(counts, metrics, tracked_tables, run_time)
