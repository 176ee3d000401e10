"""Change data capture (CDC): build change feeds from table snapshots and replay them.

A feed row is a table row plus `change_type`, `commit_version` and `commit_timestamp`. An update is recorded as two
rows, a preimage and a postimage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lead, lit, struct, when

from marketlake.execution import union_all
from marketlake.functions.text import fill_null
from marketlake.operators import keyed
from marketlake.operators.series import Series

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"

COMMIT_COLUMNS = ("change_type", "commit_version", "commit_timestamp")


def compute_diff(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the minimal set of changes that turns `old_df` into `new_df`, using null-safe comparison."""
    old_row, new_row = col("_old"), col("_new")

    def build_image(row: Column, change_type: Column) -> Column:
        return struct(row.alias("_row"), change_type.alias("change_type"))

    images = array(
        build_image(old_row, when(new_row.isNull(), DELETE).otherwise(PREIMAGE)),
        build_image(new_row, when(old_row.isNull(), INSERT).otherwise(POSTIMAGE)),
    )
    return (
        keyed.full_join_by_key(old_df.select(*new_df.columns), new_df, key)
        .filter(~old_row.eqNullSafe(new_row))
        .select(*key, inline(images))
        .filter(col("_row").isNotNull())
        .select(*key, "_row.*", "change_type")
    )


def build_overwrite_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the changes for a full overwrite: a delete for every old row and an insert for every new row."""
    return old_df.withColumn("change_type", lit(DELETE)).unionByName(
        new_df.withColumn("change_type", lit(INSERT))
    )


def next_version(feed: DataFrame) -> int:
    return feed.agg(fill_null(F.max("commit_version") + 1, 0)).first()[0]


def with_commit_metadata(
    changes_df: DataFrame, version: int, now: datetime
) -> DataFrame:
    return changes_df.withColumns(
        {"commit_version": lit(version).cast("bigint"), "commit_timestamp": lit(now)}
    )


def since(feed: DataFrame, starting_version: int) -> DataFrame:
    """Return all changes committed at or after `starting_version`."""
    return feed.filter(col("commit_version") >= starting_version)


def counts(feed: DataFrame) -> DataFrame:
    """Return the row count and latest version per change type and ticker, for a batch or streaming feed."""
    return feed.groupBy("change_type", "ticker").agg(
        count("*").alias("change_count"), F.max("commit_version").alias("last_version")
    )


def summarize_activity(
    change_counts_df: DataFrame,
    tool_metrics_df: DataFrame,
    tracked_tables: Iterable[DataFrame],
    now: datetime,
) -> DataFrame:
    """Return one row with total changes, tool calls and rows in `tracked_tables`. `update_count` excludes preimages."""
    counts_df = union_all(
        [
            change_counts_df.select("change_type", "change_count"),
            tool_metrics_df.select("call_count"),
            *(df.select(lit(1).alias("tracked_row")) for df in tracked_tables),
        ]
    )
    change_types = {
        "insert_count": INSERT,
        "update_count": POSTIMAGE,
        "delete_count": DELETE,
    }
    metrics = {
        "watchlists_cdf_records": col("change_count"),
        "agent_tools_cdf_records": col("call_count"),
        **{
            name: when(col("change_type") == change_type, col("change_count"))
            for name, change_type in change_types.items()
        },
        "tracked_rows": col("tracked_row"),
    }
    return counts_df.agg(
        *(fill_null(F.sum(expr), 0).alias(name) for name, expr in metrics.items()),
        lit(now).alias("processed_at"),
        lit("SUCCESS").alias("status"),
    )


def deciding_changes(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compact the feed to the latest change per key, including deletes. The result replays to the same final state."""
    return keyed.get_latest_per_key(
        _drop_preimages(feed), key, ["commit_version", _precedence()]
    )


def get_current_state(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Reconstruct the current table state from the feed."""
    return (
        deciding_changes(feed, key)
        .filter(col("change_type") != DELETE)
        .drop(*COMMIT_COLUMNS)
    )


def get_state_at_version(
    feed: DataFrame, key: Sequence[str], version: int
) -> DataFrame:
    """Reconstruct the table state as of `version`, inclusive."""
    return get_current_state(feed.filter(col("commit_version") <= version), key)


def history(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build the SCD Type 2 history of each key, with rows valid over [`from_version`, `to_version`)."""

    def add_validity_end(df: DataFrame, window: WindowSpec) -> DataFrame:
        end_columns = {
            "to_version": lead("commit_version"),
            "valid_to": lead("commit_timestamp"),
        }
        return df.withColumns(
            {name: expr.over(window) for name, expr in end_columns.items()}
        )

    ranked_df = _drop_preimages(feed).withColumn("_precedence", _precedence())
    intervals_df = (
        Series.of(ranked_df, key, ["commit_version", "_precedence"])
        .sliding(add_validity_end, after=1)
        .result()
    )
    # A row superseded within the same commit was never valid.
    was_valid = (col("change_type") != DELETE) & ~col("to_version").eqNullSafe(
        col("commit_version")
    )
    return intervals_df.filter(was_valid).select(
        *(column for column in feed.columns if column not in COMMIT_COLUMNS),
        col("commit_version").alias("from_version"),
        "to_version",
        col("commit_timestamp").alias("valid_from"),
        "valid_to",
    )


def _drop_preimages(feed: DataFrame) -> DataFrame:
    return feed.filter(col("change_type").isin(DELETE, INSERT, POSTIMAGE))


def _precedence() -> Column:
    """Return the sort order of a key's changes within a commit: an overwrite deletes before it inserts."""
    return (
        when(col("change_type") == DELETE, 0)
        .when(col("change_type") == INSERT, 1)
        .otherwise(2)
    )
