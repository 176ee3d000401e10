"""Rule-based parsing of chat prompts into tickers, routes and command arguments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    split,
    upper,
    when,
)

from marketlake import defaults
from marketlake.operators.user_requests import filter_by_type, deduplicate_requests

ADD = "add"
REMOVE = "remove"
SHOW = "show"
NOTE = "note"
REPORT = "report"
SEARCH = "search"
OVERVIEW = "overview"

# Uppercase words that should not be mistaken for tickers.
STOP_WORDS = (
    "ADD AND BUY CAN FOR GET HOLD MY NEWS NOTE RAG SELL SHOW THE THIS WITH".split()
)

_WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


@dataclass(frozen=True)
class TickerRules:
    """Known tickers, matched case-insensitively, and the defaults for prompts that mention no ticker.

    With `default_to_remove=None`, a remove prompt without a ticker is a no-op.
    """

    known: Sequence[str] = defaults.KNOWN_TICKERS
    default: str = defaults.TICKER
    default_to_remove: str | None = defaults.REMOVE_TICKER


def get_chat_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated chat requests, with null prompts replaced by empty strings."""
    deduplicated = deduplicate_requests(
        filter_by_type(requests, "chat"),
        "user_id",
        "watchlist_id",
        "requested_at",
        "prompt",
    )
    return deduplicated.fillna({"prompt": ""})


def with_tickers(prompts: DataFrame, rules: TickerRules = TickerRules()) -> DataFrame:
    """Add the `tickers` mentioned in each prompt, and the first of them as `primary_ticker`.

    Known tickers match case-insensitively and follow the order of `rules.known`. If none match, fall back to words
    of two to five uppercase letters, in order of appearance.
    """
    words = regexp_extract_all("prompt", lit(f"{_WORD_CHAR_PATTERN}+"), 0)
    known_matches = array_intersect(
        lit([ticker.upper() for ticker in rules.known]).cast("array<string>"),
        split(upper(array_join(words, " ")), " "),
    )
    word_end = f"(?!{_WORD_CHAR_PATTERN})"
    ticker_pattern = f"(?<!{_WORD_CHAR_PATTERN})(?!(?:{'|'.join(STOP_WORDS)}){word_end})[A-Z]{{2,5}}{word_end}"
    fallback_matches = regexp_extract_all("prompt", lit(ticker_pattern), 0)
    return (
        prompts.withColumn("tickers", known_matches)
        .withColumn(
            "tickers",
            when(array_size("tickers") > 0, col("tickers")).otherwise(fallback_matches),
        )
        .withColumn("primary_ticker", get("tickers", 0))
    )


def with_routes(prompts: DataFrame, rules: TickerRules = TickerRules()) -> DataFrame:
    """Add each prompt's `route`, `ticker`, `ticker_defaulted`, `target_buy_price` and `recommendation`.

    The first matching route is used. Keywords match as substrings, so 'address' matches 'add'.
    """

    def contains_any(*keywords: str) -> Column:
        return reduce(or_, (col("_lowered").contains(keyword) for keyword in keywords))

    has_ticker = col("primary_ticker").isNotNull()
    route_conditions = {
        ADD: contains_any("add")
        & (contains_any("watchlist", "portfolio") | has_ticker),
        REMOVE: contains_any("remove") & (contains_any("watchlist") | has_ticker),
        SHOW: contains_any("show") & contains_any("watchlist", "portfolio"),
        NOTE: contains_any("note") | (contains_any("save") & contains_any("research")),
        REPORT: contains_any("report", "recommend", "analyze"),
        SEARCH: contains_any("news", "search", "rag", "why", "explain", "about"),
    }
    route = col("route")
    default_ticker = when(route == REMOVE, rules.default_to_remove).when(
        ~route.isin(SHOW, SEARCH), rules.default
    )
    recommendation = (
        when(contains_any("buy"), "BUY")
        .when(contains_any("sell"), "SELL")
        .otherwise("HOLD")
    )
    return (
        with_tickers(prompts, rules)
        .withColumn("_lowered", lower("prompt"))
        .withColumn(
            "route",
            coalesce(
                *(
                    when(condition, name)
                    for name, condition in route_conditions.items()
                ),
                lit(OVERVIEW),
            ),
        )
        .select(
            *prompts.columns,
            "route",
            coalesce("primary_ticker", default_ticker).alias("ticker"),
            (~has_ticker & default_ticker.isNotNull()).alias("ticker_defaulted"),
            when(
                route == ADD,
                regexp_extract("prompt", _NUMBER_PATTERN, 0).try_cast("double"),
            ).alias("target_buy_price"),
            when(route == REPORT, recommendation).alias("recommendation"),
        )
    )
