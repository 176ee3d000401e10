"""Jobs that analyse the assistant's tool-call audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import audit
from marketlake.schemas import AGENT_TOOL_CALLS
from marketlake.sources.lake import Lake

TOOL_METRICS_TABLE = "analytics_agent_metrics"


def tool_call_metrics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the metrics table with call counts and mean latencies by tool and status."""
    lake = Lake(spark, data_dir, lake_dir)
    return lake.replace(
        TOOL_METRICS_TABLE, audit.compute_call_metrics(lake.read(AGENT_TOOL_CALLS))
    )


def tool_usage_approx(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct user count and p50, p95 and p99 latency for each tool."""
    return audit.estimate_usage(Lake(spark, data_dir, lake_dir).read(AGENT_TOOL_CALLS))


def recent_tool_calls(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, count: int = 10
) -> DataFrame:
    """Return the most recent tool calls across all users."""
    return audit.get_recent_calls(
        Lake(spark, data_dir, lake_dir).read(AGENT_TOOL_CALLS), count
    )
