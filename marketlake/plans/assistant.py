"""Jobs that process chat prompts from the user requests, with results equivalent to sequential processing.

The last three jobs are idempotent and can run in any order; see `sources.chat_log`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake import defaults
from marketlake.execution import run_concurrently, materialize, union_all
from marketlake.operators.assistant import commands, prompts, replies
from marketlake.operators.assistant.prompts import TickerRules
from marketlake.operators.keyed import filter_to_batch_range
from marketlake.operators.retrieval.encoders import Encoder, get_configured_encoder
from marketlake.operators.retrieval.search import DIGEST_HITS
from marketlake.schemas import (
    AGENT_TOOL_CALLS,
    COMPANIES,
    NEWS_ARTICLES,
    NEWS_EMBEDDINGS,
    USER_REQUESTS,
)
from marketlake.sources import chat_log
from marketlake.sources.lake import Lake
from marketlake.sources.price_history import newest_bars
from marketlake.sources.search_index import SearchSpace

ANSWERS_TABLE = "prompt_answers"


def prompt_tickers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    rules: TickerRules = TickerRules(),
) -> DataFrame:
    """Extract the tickers mentioned in each prompt."""
    chat_requests = prompts.get_chat_requests(
        Lake(spark, data_dir, lake_dir).read(USER_REQUESTS)
    )
    return prompts.with_tickers(chat_requests, rules).select(
        "request_id", "tickers", "primary_ticker"
    )


def prompt_routes(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    rules: TickerRules = TickerRules(),
) -> DataFrame:
    """Classify each prompt into one of seven routes and extract the route's arguments."""
    routed = prompts.with_routes(
        prompts.get_chat_requests(Lake(spark, data_dir, lake_dir).read(USER_REQUESTS)),
        rules,
    )
    return routed.select(
        "request_id",
        "route",
        "ticker",
        "ticker_defaulted",
        "target_buy_price",
        "recommendation",
    )


def prompt_command_job(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    rules: TickerRules = TickerRules(),
) -> DataFrame:
    """Execute and audit the add, remove, note and report prompts, and return the final watchlist entries."""
    lake = Lake(spark, data_dir, lake_dir)
    prompt_log = chat_log.ingest_prompts(lake, rules)
    return commands.with_touched_flag(
        chat_log.apply_pending_turns(lake, prompt_log, run_time), prompt_log.turns
    )


def prompt_audit_log(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    rules: TickerRules = TickerRules(),
) -> DataFrame:
    """Append missing audit rows for the prompts' tool calls, and return both new and previously logged calls."""
    lake = Lake(spark, data_dir, lake_dir)
    turns, events = chat_log.ingest_prompts(lake, rules)
    statuses = [
        commands.get_removal_statuses(events),
        commands.showings(events, turns).select("request_id", "status"),
        commands.get_search_statuses(
            turns, lake.read(NEWS_EMBEDDINGS), lake.read(NEWS_ARTICLES)
        ),
    ]
    calls = materialize(commands.build_audit_rows(turns, union_all(statuses)), "calls")
    lake.append_new(AGENT_TOOL_CALLS, calls, time="created_at")
    logged_calls = filter_to_batch_range(
        lake.read(AGENT_TOOL_CALLS), calls, "created_at"
    )
    numbered_calls = calls.select("request_id", "call_no", "call_id").join(
        logged_calls, "call_id"
    )
    return numbered_calls.select(*calls.drop("execution_time_ms").columns)


def prompt_answers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    rules: TickerRules = TickerRules(),
    encoder: Encoder | None = None,
    part_lines: int = replies.PART_LINES,
) -> DataFrame:
    """Execute, audit and answer all unanswered prompts, and return every reply with its trace.

    Replies are split into parts numbered by `part_no`; only watchlists with over `part_lines` entries span several.
    News search is exact: it uses a stored inverted index for the word encoder and a full scan for a sentence model.
    """
    lake = Lake(spark, data_dir, lake_dir)
    prompt_log = chat_log.ingest_prompts(lake, rules)
    turns, events = (
        prompt_log.without(lake.read(ANSWERS_TABLE))
        if lake.holds(ANSWERS_TABLE)
        else prompt_log
    )

    def apply_turns_and_load_snapshots() -> tuple[DataFrame, DataFrame]:
        chat_log.apply_pending_turns(lake, prompt_log, run_time)
        companies = lake.read(COMPANIES)
        quotes = newest_bars(lake)
        return companies, materialize(
            replies.format_snapshots(turns, quotes, companies), "snapshots"
        )

    def resolve_show_requests() -> tuple[DataFrame, replies.WatchlistSnapshots]:
        show_requests = materialize(commands.showings(events, turns), "showings")
        return show_requests, replies.shown_entries(events, show_requests)

    def search_news() -> DataFrame:
        space = SearchSpace(lake, encoder or get_configured_encoder(spark))
        queries = space.with_vectors(replies.get_distinct_queries(turns))
        return materialize(
            replies.build_news_search_results(
                turns, queries, space.exact_hits(queries, DIGEST_HITS)
            ),
            "news",
        )

    (companies, snapshots), (show_requests, watchlist_snapshots), news = (
        run_concurrently(
            spark, apply_turns_and_load_snapshots, resolve_show_requests, search_news
        )
    )
    outcomes = union_all(
        [
            replies.get_watchlist_results(show_requests),
            news,
            commands.get_removal_statuses(events),
        ]
    )
    answers = materialize(
        replies.compose_answers(turns, outcomes, snapshots), "answers"
    )
    statuses = answers.select("request_id", "status")
    lake.append_new(
        AGENT_TOOL_CALLS, commands.build_audit_rows(turns, statuses), time="created_at"
    )
    # Successive listings of a watchlist are nearly identical, but only a codec with a large window can exploit that.
    lake.append(
        ANSWERS_TABLE,
        replies.with_watchlist_listings(
            answers, watchlist_snapshots, companies, part_lines
        ),
        compression="zstd",
    )
    return lake.read(ANSWERS_TABLE)
