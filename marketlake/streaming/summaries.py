"""Streaming aggregations. Spark's state store holds one row per group, and each batch upserts the updated groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from marketlake.operators import audit, changes, prices
from marketlake.schemas import (
    AGENT_TOOL_CALLS,
    PRICE_SNAPSHOTS,
    WATCHLIST_CHANGES,
    Table,
)
from marketlake.sources.lake import Lake
from marketlake.streaming.live_table import LiveTable
from marketlake.streaming.sinks import KeyedSink


def gold_summary(lake: Lake) -> LiveTable:
    def summarize(bars: DataFrame) -> DataFrame:
        return prices.build_gold_summary(prices.with_features(bars))

    return _running(
        lake, "live_stock_analytics", PRICE_SNAPSHOTS, summarize, ["ticker"]
    )


def build_change_counts(lake: Lake) -> LiveTable:
    return _running(
        lake,
        "live_change_counts",
        WATCHLIST_CHANGES,
        changes.counts,
        ["change_type", "ticker"],
    )


def build_tool_metrics(lake: Lake) -> LiveTable:
    key = ["hour_start", "tool_name", "status"]
    return _running(
        lake, "live_tool_metrics", AGENT_TOOL_CALLS, audit.hourly_metrics, key
    )


def _running(
    lake: Lake,
    name: str,
    source: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
) -> LiveTable:
    sink = KeyedSink(lake, name, key)
    return LiveTable(lake, name, source, sink.upsert, sink.read, prepare=aggregate)
