"""Event-sourced command log for watchlist entries, shared by all jobs that modify watchlists.

An entry's state is derived by replaying its log in request order. Each batch logs its commands and replays the
affected entries, so the table does not depend on job order or on how late a request arrives. The log and the
entry table are both bucketed by entry key, and a batch reads and writes only the affected buckets.

The log is written ahead of the table and marked as applied afterwards. The next job recovers any unmarked batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from marketlake.execution import run_concurrently, materialize, union_all
from marketlake.operators import watchlists
from marketlake.operators.keyed import join_lookup
from marketlake.operators.user_requests import REQUEST_ORDER
from marketlake.operators.watchlists import ENTRY_KEY
from marketlake.schemas import WATCHLIST_COMMANDS, WATCHLIST_TICKERS
from marketlake.sources import files
from marketlake.sources.lake import Lake, TablePart


def apply(lake: Lake, commands: DataFrame) -> None:
    """Apply add, edit and remove commands exactly once, as if all requests so far had arrived in order."""
    _recover_interrupted_write(lake)
    batch_id = lake.next_number(WATCHLIST_COMMANDS)
    events = watchlists.commands_to_events(commands)
    if batch_id:
        events = materialize(
            filter_pending_commands(lake, materialize(events, "commands")),
            "new-commands",
        )
    affected_keys = events.select(*ENTRY_KEY)
    entries_part, log_part = run_concurrently(
        lake.spark,
        lambda: lake.part(WATCHLIST_TICKERS, affected_keys),
        lambda: lake.part(WATCHLIST_COMMANDS, affected_keys),
    )
    if not entries_part.buckets:
        return
    logged_events = log_part.read()
    history = _filter_by_entries(logged_events, affected_keys) if batch_id else None
    unlogged_writes = watchlists.find_unlogged_writes(
        _filter_by_entries(entries_part.read(), affected_keys), history, batch_id
    )
    new_events = union_all([unlogged_writes, events.distinct()]).withColumn(
        "batch", lit(batch_id).cast("bigint")
    )
    logged_events = log_part.replace(union_all([logged_events, new_events]))
    _write_entries(lake, entries_part, logged_events, batch_id)


def read_entries(lake: Lake) -> DataFrame:
    """Return the watchlist entries with all logged commands applied."""
    _recover_interrupted_write(lake)
    return lake.read(WATCHLIST_TICKERS)


def read_attributed_entries(lake: Lake) -> DataFrame:
    """Return `read_entries` with the `last_request_id` that wrote each entry in any run, or null if none did."""
    return watchlists.with_last_request(
        read_entries(lake), lake.read_or_empty(WATCHLIST_COMMANDS)
    )


def filter_pending_commands(lake: Lake, commands: DataFrame) -> DataFrame:
    """Return the commands that no job has logged yet."""
    if not lake.holds(WATCHLIST_COMMANDS):
        return commands
    logged_commands = (
        lake.part(WATCHLIST_COMMANDS, commands.select(*ENTRY_KEY))
        .read()
        .filter("revision = 0")
    )
    return join_lookup(
        commands, logged_commands.select("request_id"), "request_id", "left_anti"
    )


def filter_not_superseded(lake: Lake, commands: DataFrame) -> DataFrame:
    """Return the adds and removes newer than every logged one for their entry. These determine whether it exists."""
    if not lake.holds(WATCHLIST_COMMANDS):
        return commands
    order_key = struct(*REQUEST_ORDER)
    affected_keys = commands.select(*ENTRY_KEY)
    history = _filter_by_entries(
        lake.part(WATCHLIST_COMMANDS, affected_keys).read(), affected_keys
    ).filter("request_type != 'edit'")
    joined = join_lookup(
        commands,
        history.groupBy(*ENTRY_KEY).agg(F.max(order_key).alias("_settled")),
        ENTRY_KEY,
    )
    return joined.filter(
        col("_settled").isNull() | (order_key > col("_settled"))
    ).select(*commands.columns)


def _write_entries(
    lake: Lake, entries_part: TablePart, logged_events: DataFrame, batch_id: int
) -> None:
    affected_keys = logged_events.filter(col("batch") == batch_id).select(*ENTRY_KEY)
    rebuilt_entries = watchlists.fold_events(
        _filter_by_entries(logged_events, affected_keys) if batch_id else logged_events
    ).drop("last_request_id")
    entries_part.replace(
        entries_part.read()
        .join(affected_keys.distinct(), ENTRY_KEY, "left_anti")
        .unionByName(rebuilt_entries)
    )
    files.write_text(lake.spark, _get_applied_marker_path(lake), "")


def _recover_interrupted_write(lake: Lake) -> None:
    if lake.holds(WATCHLIST_COMMANDS) and not files.exists(
        lake.spark, _get_applied_marker_path(lake)
    ):
        logged_events = lake.read(WATCHLIST_COMMANDS)
        batch_id = lake.next_number(WATCHLIST_COMMANDS) - 1
        entries_part = lake.part(
            WATCHLIST_TICKERS,
            logged_events.filter(col("batch") == batch_id).select(*ENTRY_KEY),
        )
        _write_entries(lake, entries_part, logged_events, batch_id)


def _get_applied_marker_path(lake: Lake) -> str:
    return f"{lake.versions(WATCHLIST_COMMANDS)[-1].path}/_APPLIED"


def _filter_by_entries(df: DataFrame, entry_keys: DataFrame) -> DataFrame:
    return join_lookup(df, entry_keys.distinct(), ENTRY_KEY, "left_semi")
