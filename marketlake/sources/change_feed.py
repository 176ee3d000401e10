"""Keep a persisted change data feed in sync with its source table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.operators import changes
from marketlake.schemas import Table
from marketlake.sources.lake import Lake


def record_changes(
    lake: Lake, feed: Table | str, df: DataFrame, key: Sequence[str], now: datetime
) -> DataFrame:
    """Diff `df` against the feed's current state, then commit and return the changes.

    Diffing against the feed rather than the table's previous version ensures that no changes are lost if a run fails
    between the table write and the feed write.
    """
    previous_df = (
        changes.get_current_state(lake.read(feed), key)
        if lake.holds(feed)
        else df.limit(0)
    )
    return append_commit(lake, feed, changes.compute_diff(previous_df, df, key), now)


def replace_and_record(
    lake: Lake, table: str, df: DataFrame, now: datetime
) -> DataFrame:
    """Overwrite a table with `df`, record the change in its overwrite feed, and return the new table.

    The new feed version deletes all old rows and inserts the new ones. Old rows come from the inserts in the feed's
    latest version, so the feed stays consistent even if a run fails between the two writes, and no earlier version
    is read.
    """
    new_df = lake.replace(table, df)
    feed = get_overwrite_feed_name(table)
    prior_versions = lake.versions(feed)
    version = lake.note(feed).get("next_version", len(prior_versions))
    is_latest_insert = (col("change_type") == changes.INSERT) & (
        col("commit_version") == version - 1
    )
    old_df = (
        lake.read_version(prior_versions[-1]).filter(is_latest_insert)
        if prior_versions
        else new_df.limit(0)
    )
    commit_df = changes.with_commit_metadata(
        changes.build_overwrite_changes(old_df.select(*new_df.columns), new_df),
        version,
        now,
    )
    lake.append(feed, commit_df, {"next_version": version + 1})
    return new_df


def get_overwrite_feed_name(table: str) -> str:
    return f"{table}_overwrites"


def append_commit(
    lake: Lake, feed: Table | str, changes_df: DataFrame, now: datetime
) -> DataFrame:
    """Append changes to the feed as its next version and return them."""
    version = changes.next_version(lake.read(feed)) if lake.holds(feed) else 0
    return lake.append(feed, changes.with_commit_metadata(changes_df, version, now))
