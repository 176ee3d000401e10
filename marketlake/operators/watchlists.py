"""Apply batches of requests to watchlists.

The result is equivalent to applying the requests sequentially. It is computed with per-entry aggregations, so a burst
of requests for one entry is combined map-side.

An entry's history is a sequence of events: adds, edits, removes, and `stored` events for state that no request wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from marketlake.execution import create_literal_df, union_all
from marketlake.functions.text import normalize_ticker, is_valid_ticker
from marketlake.operators import keyed
from marketlake.operators.user_requests import (
    REQUEST_ORDER,
    filter_by_type,
    deduplicate_requests,
    split_rejected,
)
from marketlake.schemas import WATCHLIST_TICKERS

ENTRY_KEY = list(WATCHLIST_TICKERS.key)

# Columns a request can set, with the defaults used when an edit leaves them null.
FIELD_DEFAULTS = {"target_buy_price": 0.0, "target_sell_price": 0.0, "notes": ""}
EDITABLE_COLUMNS = list(FIELD_DEFAULTS)

# Sort order for an entry's events. Requests have revision 0, and events with a null request time sort first.
EVENT_ORDER = (*REQUEST_ORDER, "revision")

STARTER_NOTE = "Starter entry"


def build_starter_entries(
    spark: SparkSession,
    watchlist_id: str,
    targets: Sequence[tuple[str, float, float]],
    now: datetime,
) -> DataFrame:
    """Build watchlist entries from (ticker, buy target, sell target) tuples."""
    rows = [
        (watchlist_id, ticker, float(buy), float(sell), STARTER_NOTE, now)
        for ticker, buy, sell in targets
    ]
    return create_literal_df(spark, WATCHLIST_TICKERS, rows)


def seed(entries: DataFrame, starter_entries: DataFrame) -> DataFrame:
    """Insert any missing starter entries and flag them as `seeded`."""
    return keyed.insert_missing(entries, starter_entries, ENTRY_KEY, "seeded")


def validate_tickers(requests: DataFrame) -> DataFrame:
    """Return the raw ticker, normalised ticker and `is_valid` flag for each add request."""
    return (
        deduplicate_requests(filter_by_type(requests, "add"), "ticker")
        .select(
            "request_id",
            col("ticker").alias("raw_ticker"),
            normalize_ticker("ticker").alias("ticker"),
        )
        .withColumn("is_valid", is_valid_ticker("ticker"))
    )


def validate_add_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split add requests into those with a valid ticker and those rejected with a `reason`."""
    reason = when(~is_valid_ticker("ticker"), "invalid_ticker")
    return split_rejected(_clean_requests(requests, "add").withColumn("reason", reason))


def get_edit_requests(requests: DataFrame) -> DataFrame:
    return _clean_requests(requests, "edit").fillna(FIELD_DEFAULTS)


def get_remove_requests(requests: DataFrame) -> DataFrame:
    return deduplicate_requests(
        _clean_requests(requests, "remove"),
        "requested_at",
        "request_type",
        *ENTRY_KEY,
        *EDITABLE_COLUMNS,
    )


def get_removal_outcomes(
    entries: DataFrame, removes: DataFrame, effective_removes: DataFrame
) -> DataFrame:
    """Return each remove request's `status`. Only the first of the `effective_removes` per existing entry succeeds."""
    first_removes = effective_removes.groupBy(*ENTRY_KEY).agg(
        min_by("request_id", struct(*REQUEST_ORDER)).alias("request_id")
    )
    successes = first_removes.join(entries, ENTRY_KEY, "left_semi").select(
        "request_id", lit("SUCCESS").alias("status")
    )
    outcomes = removes.join(successes, "request_id", "left").fillna(
        {"status": "NOT_FOUND"}
    )
    return outcomes.select("request_id", *ENTRY_KEY, "status")


def build_form_commands(requests: DataFrame) -> DataFrame:
    """Return the add, edit and remove requests that can take effect, as input for `replay_commands`."""
    adds, _ = validate_add_requests(requests)
    commands = adds.unionByName(get_edit_requests(requests)).unionByName(
        _clean_requests(requests, "remove")
    )
    return commands.filter(col("ticker").isNotNull())


def replay_commands(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply add, edit and remove commands and return the resulting entries with their `last_request_id`."""
    return fold_events(
        union_all([find_unlogged_writes(entries), commands_to_events(commands)])
    )


def commands_to_events(commands: DataFrame) -> DataFrame:
    events = commands.select(
        *ENTRY_KEY, *EDITABLE_COLUMNS, "request_type", *REQUEST_ORDER
    )
    return events.withColumns(
        {"added_at": col("requested_at"), "revision": lit(0).cast("bigint")}
    )


def fold_events(history: DataFrame) -> DataFrame:
    """Reduce an event history to the current entries, each with the `last_request_id` that wrote it.

    An entry's latest remove discards all earlier events, including `stored` ones. Among the remaining events, the
    earliest add sets `added_at` and the latest write sets the values. Edits alone never create an entry.
    """
    event_order = struct(*EVENT_ORDER)
    request_type = col("request_type")
    last_removes = (
        history.filter(request_type == "remove")
        .groupBy(*ENTRY_KEY)
        .agg(F.max(event_order).alias("_removed"))
    )
    payload = struct(
        *EDITABLE_COLUMNS,
        when(request_type != "stored", col("request_id")).alias("last_request_id"),
    )
    added_at = min_by("added_at", when(request_type != "edit", event_order))
    return (
        keyed.join_lookup(
            history.filter(request_type != "remove"), last_removes, ENTRY_KEY
        )
        .filter(col("_removed").isNull() | (event_order > col("_removed")))
        .groupBy(*ENTRY_KEY)
        .agg(max_by(payload, event_order).alias("_last"), added_at.alias("added_at"))
        .filter(col("added_at").isNotNull())
        .select(*ENTRY_KEY, "added_at", "_last.*")
        .select(*WATCHLIST_TICKERS.columns, "last_request_id")
    )


def find_unlogged_writes(
    entries: DataFrame, history: DataFrame | None = None, batch_id: int = 0
) -> DataFrame:
    """Return the events needed to reconcile `history` with `entries`, e.g. after an export, seed or cascading delete.

    These sort after the entry's latest event, so later folds do not undo them. `batch_id` must increase on each call.
    """

    def event_columns(request_type: str, revision: int) -> dict[str, Column]:
        return {
            "request_type": lit(request_type),
            "revision": lit(revision).cast("bigint"),
        }

    if history is None:
        return entries.withColumns(event_columns("stored", 1))
    mismatches = keyed.full_join_by_key(
        fold_events(history).select(*entries.columns), entries, ENTRY_KEY
    ).filter("NOT _old <=> _new")
    last_positions = history.groupBy(*ENTRY_KEY).agg(
        F.max(struct(*REQUEST_ORDER)).alias("_end")
    )
    remove_event = when(
        col("_end").isNotNull(),
        _named_struct(event_columns("remove", 2 * batch_id + 1)),
    )
    stored_event = when(
        col("_new").isNotNull(),
        _named_struct(event_columns("stored", 2 * batch_id + 2)),
    )
    events = inline(array_compact(array(remove_event, stored_event)))
    return mismatches.join(last_positions, ENTRY_KEY, "left").select(
        *ENTRY_KEY, "_new.*", "_end.*", events
    )


def with_last_request(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Add `last_request_id` from each entry's latest event, or null unless that request wrote the current values."""
    last_events = keyed.collapse_by_key(
        history,
        ENTRY_KEY,
        EVENT_ORDER,
        last=["request_type", "request_id", *EDITABLE_COLUMNS],
    )
    last_writes = last_events.filter(col("request_type").isin("add", "edit"))
    last_writes = last_writes.select(
        *ENTRY_KEY, "request_id", struct(*EDITABLE_COLUMNS).alias("_written")
    )
    request_id = when(col("_written") == struct(*EDITABLE_COLUMNS), col("request_id"))
    return entries.join(last_writes, ENTRY_KEY, "left").select(
        *entries.columns, request_id.alias("last_request_id")
    )


def flag_written_by(
    entries: DataFrame, requests: DataFrame, flag_col: str
) -> DataFrame:
    """Replace `last_request_id` with a boolean `flag_col` indicating whether that request is in `requests`."""
    join_key = [*ENTRY_KEY, "last_request_id"]
    request_keys = (
        requests.select(*ENTRY_KEY, "request_id")
        .toDF(*join_key)
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return (
        entries.join(request_keys, join_key, "left")
        .fillna({flag_col: False})
        .select(*WATCHLIST_TICKERS.columns, flag_col)
    )


def with_upsert_outcomes(
    old_entries: DataFrame, new_entries: DataFrame, adds: DataFrame
) -> DataFrame:
    """Add an `outcome` column: 'inserted' for new keys, 'updated' if last written by an add, otherwise 'kept'."""
    existing_keys = old_entries.select(*ENTRY_KEY, lit(True).alias("_was_stored"))
    outcome = (
        when(isnull("_was_stored"), "inserted")
        .when(col("_was_added"), "updated")
        .otherwise("kept")
    )
    joined = flag_written_by(new_entries, adds, "_was_added").join(
        existing_keys, ENTRY_KEY, "left"
    )
    return joined.select(*WATCHLIST_TICKERS.columns, outcome.alias("outcome"))


def _named_struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _clean_requests(requests: DataFrame, request_type: str) -> DataFrame:
    filtered = filter_by_type(requests, request_type).select(
        *REQUEST_ORDER, "request_type", "user_id", *ENTRY_KEY, *EDITABLE_COLUMNS
    )
    return filtered.withColumn("ticker", normalize_ticker("ticker"))
