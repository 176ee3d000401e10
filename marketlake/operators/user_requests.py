"""Helpers for user requests, which are delivered at least once and may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Requests are applied in this order, regardless of arrival order.
REQUEST_ORDER = ("requested_at", "request_id")


def filter_by_type(requests: DataFrame, *request_types: str) -> DataFrame:
    """Return the requests of the given types, including redelivered duplicates."""
    return requests.filter(col("request_type").isin(*request_types))


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select `request_id` and the given columns, dropping redelivered duplicates."""
    return requests.select("request_id", *columns).distinct()


def split_rejected(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into (accepted, rejected). A request is rejected if its `reason` is not null."""
    is_accepted = col("reason").isNull()
    return requests.filter(is_accepted).drop("reason"), requests.filter(~is_accepted)
