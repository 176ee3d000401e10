"""Apply user requests to the stored watchlists as they arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.execution import materialize, union_all
from marketlake.operators import companies, watchlists
from marketlake.operators.assistant import commands, prompts
from marketlake.schemas import COMPANIES, USER_REQUESTS, WATCHLIST_COMMANDS
from marketlake.sources import ledger
from marketlake.sources.lake import Lake
from marketlake.streaming.live_table import LiveTable


def build_watchlist_entries(
    lake: Lake, rules: prompts.TickerRules, chat_note: str, now: datetime
) -> LiveTable:
    """Build the live table of watchlist entries, applying form requests and chat commands together in request order.

    This stream writes to the same entries, command log and companies tables as the batch jobs, so a request applied
    by one is not reapplied by the other. A stub company is inserted before any entry references it.
    """

    def write_batch(requests: DataFrame) -> None:
        chat = commands.build_entry_commands(
            prompts.with_routes(prompts.get_chat_requests(requests), rules), chat_note
        )
        batch = materialize(
            union_all([watchlists.build_form_commands(requests), chat]), "commands"
        )
        lake.append_new(
            COMPANIES,
            companies.stubs(batch.filter(col("request_type") == prompts.ADD), now),
        )
        ledger.apply(lake, batch)

    return LiveTable(
        lake,
        WATCHLIST_COMMANDS.name,
        USER_REQUESTS,
        write_batch,
        lambda: ledger.read_attributed_entries(lake),
    )
