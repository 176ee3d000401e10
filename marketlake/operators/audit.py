"""Build audit log rows and usage metrics for the assistant's tool calls."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    substring,
    when,
)

from marketlake.functions.text import case_when, render_template, deterministic_id
from marketlake.functions.times import utc_hour
from marketlake.operators.keyed import top_n_overall

SUCCESS = "SUCCESS"
EMPTY = "EMPTY"
NOT_FOUND = "NOT_FOUND"

# Tool names as recorded in the audit log.
SEARCH_NEWS = "tool_search_news_rag"
GET_SNAPSHOT = "tool_get_ticker_snapshot"
GET_WATCHLIST = "tool_get_watchlist"
ADD_ENTRY = "tool_add_to_watchlist"
REMOVE_ENTRY = "tool_remove_from_watchlist"
SAVE_NOTE = "tool_save_research_note"
SAVE_REPORT = "tool_generate_analysis_report"


class CallTemplates(NamedTuple):
    """Templates for a tool call's parameters and its result summary on success or failure."""

    parameters: str
    succeeded: str
    failed: str = "Nothing done"


CALL_TEMPLATES = {
    SEARCH_NEWS: CallTemplates(
        "query={query_text}, ticker={ticker}", "Found matching news", "No matching news"
    ),
    GET_SNAPSHOT: CallTemplates("ticker={ticker}", "Looked up {ticker}"),
    GET_WATCHLIST: CallTemplates(
        "watchlist_id={watchlist_id}",
        "Listed {watchlist_id}",
        "{watchlist_id} is empty",
    ),
    ADD_ENTRY: CallTemplates(
        "ticker={ticker}, buy={target_buy_price}", "Put {ticker} on {watchlist_id}"
    ),
    REMOVE_ENTRY: CallTemplates(
        "ticker={ticker}",
        "Took {ticker} off {watchlist_id}",
        "No {ticker} on {watchlist_id}",
    ),
    SAVE_NOTE: CallTemplates("ticker={ticker}", "Note on {ticker}", "Unknown company"),
    SAVE_REPORT: CallTemplates(
        "ticker={ticker}, rec={recommendation}", "Report on {ticker}", "Unknown company"
    ),
}

_MAX_TEXT_LENGTH = 255
_LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# 2**14 registers give the distinct counts a standard error of 0.8%; quantile ranks are off by at most 1 in 10,000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def log_rows(
    calls: DataFrame, tools: Collection[str], source: str, *key: str
) -> DataFrame:
    """Build audit rows for `calls` to the given tools. The leading `key` columns identify a call within its `source`.

    Batched calls have no individual latency, so it is left null and excluded from averages.
    """
    parameters, success_text, failure_text = (
        case_when(
            "tool_name",
            {
                tool: render_template(
                    getattr(CALL_TEMPLATES[tool], field), null_as="None"
                )
                for tool in tools
            },
        )
        for field in CallTemplates._fields
    )
    result = when(col("status") == SUCCESS, success_text).otherwise(failure_text)
    return calls.select(
        *key,
        deterministic_id("toolcall_", source, *key).alias("call_id"),
        "user_id",
        "tool_name",
        substring(parameters, 1, _MAX_TEXT_LENGTH).alias("parameters"),
        substring(result, 1, _MAX_TEXT_LENGTH).alias("result_summary"),
        "status",
        lit(None).cast("double").alias("execution_time_ms"),
        "created_at",
    )


def compute_call_metrics(calls: DataFrame) -> DataFrame:
    """Compute call count and mean latency by tool and status."""
    return calls.groupBy("tool_name", "status").agg(*_load())


def hourly_metrics(calls: DataFrame) -> DataFrame:
    """Compute call count and mean and max latency by UTC hour, tool and status, for batch or streaming input."""
    grouped = calls.groupBy(
        utc_hour("created_at").alias("hour_start"), "tool_name", "status"
    )
    return grouped.agg(*_load(), F.max("execution_time_ms").alias("max_latency_ms"))


def _load() -> tuple[Column, Column]:
    return count("*").alias("call_count"), avg("execution_time_ms").alias(
        "avg_latency_ms"
    )


def estimate_usage(calls: DataFrame) -> DataFrame:
    """Estimate distinct users and latency percentiles per tool in a single pass, using mergeable sketches."""
    quantiles = percentile_approx(
        "execution_time_ms", list(_LATENCY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return calls.groupBy("tool_name").agg(
        count("*").alias("call_count"),
        hll_sketch_estimate(hll_sketch_agg("user_id", _SKETCH_BITS)).alias(
            "distinct_users"
        ),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(_LATENCY_QUANTILES)
        ),
    )


def get_recent_calls(calls: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent calls across all users."""
    selected_df = calls.select(
        "call_id",
        "tool_name",
        "parameters",
        "status",
        "execution_time_ms",
        "created_at",
    )
    return top_n_overall(
        selected_df, [desc("created_at"), asc("call_id")], limit, "call_rank"
    )
