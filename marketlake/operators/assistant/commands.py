"""Derive the writes and per-prompt statuses for a batch of routed prompts, as if executed in request order."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)

from marketlake.execution import materialize, union_all
from marketlake.functions.text import case_when, fill_null, render_template
from marketlake.operators import audit, research
from marketlake.operators.assistant.prompts import (
    ADD,
    NOTE,
    OVERVIEW,
    REMOVE,
    REPORT,
    SEARCH,
    SHOW,
)
from marketlake.operators.companies import stubs
from marketlake.operators.keyed import join_lookup
from marketlake.operators.retrieval import search
from marketlake.operators.series import Series
from marketlake.operators.user_requests import REQUEST_ORDER
from marketlake.operators.watchlists import ENTRY_KEY

# The tools that each route calls, in order.
TOOLS_BY_ROUTE = {
    ADD: (audit.ADD_ENTRY,),
    REMOVE: (audit.REMOVE_ENTRY,),
    SHOW: (audit.GET_WATCHLIST,),
    NOTE: (audit.SAVE_NOTE,),
    REPORT: (audit.GET_SNAPSHOT, audit.SAVE_REPORT),
    SEARCH: (audit.SEARCH_NEWS,),
    OVERVIEW: (audit.GET_SNAPSHOT, audit.SEARCH_NEWS),
}
WRITE_TOOLS = (audit.ADD_ENTRY, audit.REMOVE_ENTRY, audit.SAVE_NOTE, audit.SAVE_REPORT)

ENTRY_REMARK = "Added by the assistant"
NOTE_TEMPLATES = {
    "title": "Assistant note on {ticker}",
    "content": "{prompt}",
    "tags": "Assistant,AI,Research",
}
REPORT_SUMMARY_TEMPLATE = "{recommendation} on {ticker}, as asked for in: {prompt}"

# Identifies a watchlist within one batch of prompts.
WATCHLIST_KEYS = ("batch", "watchlist_id")

# Event sort order: stored entries first, then prompts by request time and id.
TURN_ORDER_COLUMNS = ("_turn_time", "_turn_id")
_MIN_ORDER_SENTINEL = -(2**63)


def build_entry_commands(routed: DataFrame, remark: str = ENTRY_REMARK) -> DataFrame:
    """Convert add and remove prompts to the `watchlists.replay_commands` schema. An add clears the sell target."""
    return routed.filter(
        col("route").isin(ADD, REMOVE) & col("ticker").isNotNull()
    ).select(
        "request_id",
        "requested_at",
        col("route").alias("request_type"),
        *ENTRY_KEY,
        "target_buy_price",
        lit(None).cast("double").alias("target_sell_price"),
        lit(remark).alias("notes"),
    )


def with_touched_flag(entries: DataFrame, routed: DataFrame) -> DataFrame:
    """Add a `touched` flag for entries that match an add prompt in `routed` and carry the assistant's remark."""
    added = (
        routed.filter(col("route") == ADD)
        .select(*ENTRY_KEY, lit(ENTRY_REMARK).alias("remark"))
        .distinct()
    )
    is_touched = fill_null(col("notes") == col("remark"), False)
    return entries.join(added, ENTRY_KEY, "left").select(
        *entries.columns, is_touched.alias("touched")
    )


def with_listed_flag(routed: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `is_listed` to note and report prompts: true if the ticker is in `companies` or an earlier prompt added it."""
    request_order = struct(*REQUEST_ORDER)
    is_save = col("route").isin(NOTE, REPORT)
    # Existing companies have a null request time, so they sort before every prompt.
    listings = union_all(
        [routed.filter(col("route") == ADD), companies.select("ticker")]
    )
    save_prompts = join_lookup(
        routed.filter(is_save),
        listings.groupBy("ticker").agg(F.min(request_order).alias("since")),
        "ticker",
    )
    save_prompts = save_prompts.withColumn(
        "is_listed", fill_null(col("since") < request_order, False)
    ).drop("since")
    return union_all([routed.filter(~is_save), save_prompts])


def notes(routed: DataFrame) -> DataFrame:
    """Build a note for each note prompt on a known company."""
    note_prompts = routed.filter((col("route") == NOTE) & col("is_listed"))
    return research.build_notes(
        note_prompts.withColumns(
            {
                name: render_template(template)
                for name, template in NOTE_TEMPLATES.items()
            }
        )
    )


def build_reports(routed: DataFrame) -> DataFrame:
    """Build a report for each report prompt on a known company. Bull and bear cases are left null for an analyst."""
    null_string = lit(None).cast("string")
    text_columns = {
        "summary": render_template(REPORT_SUMMARY_TEMPLATE),
        "bull_case": null_string,
        "bear_case": null_string,
    }
    return research.reports_from(
        routed.filter((col("route") == REPORT) & col("is_listed")).withColumns(
            text_columns
        )
    )


def build_company_stubs(routed: DataFrame, now: datetime) -> DataFrame:
    """Build a company stub for each added ticker, to be inserted if the company does not exist."""
    return stubs(routed.filter(col("route") == ADD), now)


def with_turn_order(events: DataFrame) -> DataFrame:
    """Add the `TURN_ORDER_COLUMNS`. Rows without a request are stored entries and sort first."""
    order_exprs = (unix_micros("requested_at"), col("request_id"))
    return events.withColumns(
        {
            name: fill_null(expr, _MIN_ORDER_SENTINEL)
            for name, expr in zip(TURN_ORDER_COLUMNS, order_exprs)
        }
    )


def build_entry_events(
    entries: DataFrame, routed: DataFrame, commands: DataFrame
) -> DataFrame:
    """Union `commands` with the stored entries of the prompts' watchlists, adding `growth`, the change in list size.

    `commands` comes from `build_entry_commands`. An entry exists after any event except a remove, so each event
    depends only on the previous one.
    """
    is_present = (col("request_type") != REMOVE).cast("int")

    def add_growth(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "growth", is_present - lag(is_present, default=0).over(window)
        )

    commands = commands.withColumn("added_at", col("requested_at"))
    stored_entries = join_lookup(
        entries, routed.select("watchlist_id").distinct(), "watchlist_id", "left_semi"
    )
    events = with_turn_order(
        union_all([stored_entries.withColumn("request_type", lit("stored")), commands])
    )
    return (
        Series.of(materialize(events, "events"), ENTRY_KEY, TURN_ORDER_COLUMNS)
        .sliding(add_growth, before=1)
        .result()
    )


def get_removal_statuses(events: DataFrame) -> DataFrame:
    """Return the `status` of each remove event from `build_entry_events`."""
    status = when(col("growth") < 0, audit.SUCCESS).otherwise(audit.NOT_FOUND)
    return events.filter(col("request_type") == REMOVE).select(
        "request_id", status.alias("status")
    )


def showings(events: DataFrame, routed: DataFrame) -> DataFrame:
    """Return each show prompt with its `status` and its watchlist's `entry_count` as of that request."""
    show_prompts = with_turn_order(routed.filter(col("route") == SHOW)).select(
        *WATCHLIST_KEYS, *TURN_ORDER_COLUMNS, "request_id"
    )
    size_deltas = (
        events.filter(col("growth") != 0)
        .groupBy(*WATCHLIST_KEYS, *TURN_ORDER_COLUMNS)
        .agg(F.sum("growth").alias("growth"))
    )
    timeline = Series.of(
        materialize(union_all([show_prompts, size_deltas]), "timeline"),
        WATCHLIST_KEYS,
        TURN_ORDER_COLUMNS,
    )
    running_counts = timeline.running_sum(
        "entry_count", fill_null("growth", 0)
    ).result()
    status = when(col("entry_count") > 0, audit.SUCCESS).otherwise(audit.EMPTY)
    return (
        running_counts.filter(col("request_id").isNotNull())
        .drop("growth")
        .withColumn("status", status)
    )


def get_search_statuses(
    routed: DataFrame, index: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return the `status` of each prompt's news search. A search succeeds if any indexed chunk is in its scope."""
    scopes = search.get_searchable_tickers(index, articles).select(
        explode(array("ticker", lit(""))).alias("scope")
    )
    search_prompts = routed.filter(col("route").isin(SEARCH, OVERVIEW)).withColumn(
        "scope", fill_null("ticker", "")
    )
    joined = join_lookup(
        search_prompts,
        scopes.distinct().withColumn("status", lit(audit.SUCCESS)),
        "scope",
    )
    return joined.select("request_id", fill_null("status", audit.EMPTY).alias("status"))


def tools_for_route() -> Column:
    """Return an array column of the tool names called by each row's `route`."""
    return case_when(
        "route", {route: lit(list(tools)) for route, tools in TOOLS_BY_ROUTE.items()}
    )


def with_status(routed: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add the `status` of each prompt's last tool call.

    Prompts missing from `statuses` default to `SUCCESS`. Removes, and notes or reports on an unknown company,
    default to `NOT_FOUND` instead.
    """
    default_status = when(
        (col("route") == REMOVE) | ~col("is_listed"), audit.NOT_FOUND
    ).otherwise(audit.SUCCESS)
    return routed.join(statuses, "request_id", "left").withColumn(
        "status", coalesce("status", default_status)
    )


def build_audit_rows(
    routed: DataFrame,
    statuses: DataFrame,
    tools: Collection[str] = tuple(audit.CALL_TEMPLATES),
) -> DataFrame:
    """Build one audit row per call to any of `tools`, with its `request_id` and `call_no`."""
    status = when(col("tool_name") == audit.GET_SNAPSHOT, audit.SUCCESS).otherwise(
        col("status")
    )
    calls = (
        with_status(routed, statuses)
        .select("*", posexplode(tools_for_route()).alias("call_no", "tool_name"))
        .filter(col("tool_name").isin(*tools))
        .withColumns({"call_no": col("call_no") + 1, "status": status})
        .withColumnsRenamed({"prompt": "query_text", "requested_at": "created_at"})
    )
    return audit.log_rows(calls, tools, "request", "request_id", "call_no")
