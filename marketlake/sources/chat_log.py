"""The persisted chat log: the single source of truth for executing, auditing and answering prompts.

The first job to read a prompt routes it and stores it as a turn, along with the state of its watchlist in that
`batch`. The state each prompt saw can therefore be reconstructed later, and past prompts are never rerouted.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketlake.execution import run_concurrently, materialize
from marketlake.operators import watchlists
from marketlake.operators.assistant import commands, prompts
from marketlake.operators.keyed import join_lookup
from marketlake.schemas import (
    AGENT_TOOL_CALLS,
    ANALYSIS_REPORTS,
    COMPANIES,
    RESEARCH_NOTES,
    USER_REQUESTS,
)
from marketlake.sources import ledger
from marketlake.sources.lake import Lake

TURNS_TABLE = "chat_turns"
ENTRY_EVENTS_TABLE = "chat_entry_events"
APPLIED_REQUESTS_TABLE = "applied_requests"


class ChatLog(NamedTuple):
    """Routed prompts and the entry events for their batches (see `commands.build_entry_events`)."""

    turns: DataFrame
    events: DataFrame

    def without(self, processed_df: DataFrame) -> ChatLog:
        """Return the turns whose request_id is not in `processed_df`, along with the events for their watchlists."""
        turns_df = materialize(
            self.turns.join(
                processed_df.select("request_id"), "request_id", "left_anti"
            ),
            "open-turns",
        )
        return ChatLog(
            turns_df,
            join_lookup(
                self.events,
                turns_df.select(*commands.WATCHLIST_KEYS).distinct(),
                commands.WATCHLIST_KEYS,
                "left_semi",
            ),
        )


def ingest_prompts(lake: Lake, rules: prompts.TickerRules) -> ChatLog:
    """Append new prompts as a batch of turns and return the full chat log."""
    requests_df = lake.read(USER_REQUESTS)
    entries_df = ledger.read_entries(lake)
    listed_df = lake.read(COMPANIES)
    if lake.holds(TURNS_TABLE):
        requests_df = requests_df.join(
            lake.read(TURNS_TABLE).select("request_id"), "request_id", "left_anti"
        )
        # Replay earlier turns first, even if no job has applied them yet.
        pending_df = ledger.filter_pending_commands(
            lake, commands.build_entry_commands(lake.read(TURNS_TABLE))
        )
        entries_df = watchlists.replay_commands(
            entries_df, ledger.filter_not_superseded(lake, pending_df)
        ).select(*entries_df.columns)
        listed_df = listed_df.select("ticker").union(
            pending_df.filter(col("request_type") == prompts.ADD).select("ticker")
        )

    # Turns are written last; orphaned events from a run that failed before that write are ignored.
    batch_id = lit(uuid.uuid4().hex[:12])
    routed_df = materialize(
        prompts.with_routes(prompts.get_chat_requests(requests_df), rules).withColumn(
            "batch", batch_id
        ),
        "routed",
    )
    effective_commands_df = ledger.filter_not_superseded(
        lake, commands.build_entry_commands(routed_df)
    )
    lake.append(
        ENTRY_EVENTS_TABLE,
        commands.build_entry_events(
            entries_df, routed_df, effective_commands_df
        ).withColumn("batch", batch_id),
    )
    lake.append(TURNS_TABLE, commands.with_listed_flag(routed_df, listed_df))
    turns_df = lake.read(TURNS_TABLE)
    events_df = lake.read(ENTRY_EVENTS_TABLE)
    if lake.next_number(ENTRY_EVENTS_TABLE) > lake.next_number(TURNS_TABLE):
        events_df = join_lookup(
            events_df, turns_df.select("batch").distinct(), "batch", "left_semi"
        )
    return ChatLog(turns_df, events_df)


def apply_pending_turns(lake: Lake, chat_log: ChatLog, now: datetime) -> DataFrame:
    """Apply and audit the writes for all pending turns, then return the watchlist entries.

    Notes, reports and audit rows are deduplicated by ID, so retrying a partially failed run appends no duplicates.
    """
    turns_df, events_df = (
        chat_log.without(lake.read(APPLIED_REQUESTS_TABLE))
        if lake.holds(APPLIED_REQUESTS_TABLE)
        else chat_log
    )
    lake.append_new(COMPANIES, commands.build_company_stubs(turns_df, now))
    audit_df = commands.build_audit_rows(
        turns_df, commands.get_removal_statuses(events_df), commands.WRITE_TOOLS
    )
    run_concurrently(
        lake.spark,
        lambda: ledger.apply(lake, commands.build_entry_commands(turns_df)),
        lambda: lake.append_new(AGENT_TOOL_CALLS, audit_df, time="created_at"),
        lambda: lake.append_new(RESEARCH_NOTES, commands.notes(turns_df)),
        lambda: lake.append_new(ANALYSIS_REPORTS, commands.build_reports(turns_df)),
    )
    lake.append(APPLIED_REQUESTS_TABLE, turns_df.select("request_id"))
    return ledger.read_entries(lake)
