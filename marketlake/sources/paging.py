"""Reassemble the ingested pages of a cursor-paginated listing in page order.

Page chains are traversed by pointer doubling (Wyllie, 1979): a table that maps each page to the page n steps ahead is
self-joined to get the page 2n steps ahead. The number of joins is logarithmic in the length of the longest chain, and
the joins involve only page ids.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, posexplode, struct, transform

from marketlake.execution import run_concurrently, materialize
from marketlake.functions.text import null_if_empty, fill_null
from marketlake.operators.keyed import join_lookup
from marketlake.operators.series import Series
from marketlake.sources.feed import parse_listing_pages

# Each write truncates the lineage; more doublings between writes mean fewer jobs but larger query plans.
_DOUBLINGS_PER_WRITE = 2


def extract_page_items(responses: DataFrame) -> DataFrame:
    """Return one row per listing item, with a zero-based `item_no` within its page chain."""
    items = transform(
        "payload.items", lambda item: struct(item["ticker"], item["name"])
    )
    pages = parse_listing_pages(responses).select(
        "response_id",
        "page_cursor",
        null_if_empty("payload.next_cursor").alias("next_cursor"),
        fill_null(array_size("payload.items"), 0).alias("item_count"),
        items.cast("array<struct<ticker: string, name: string>>").alias("items"),
    )
    pages = materialize(pages.distinct(), "pages")
    chain_pages = follow_chains(pages).join(
        pages.select("response_id", "item_count"), "response_id"
    )
    item_totals = Series.of(chain_pages, ["chain_id"], ["page_no"]).running_sum(
        "items_so_far", col("item_count")
    )
    return (
        item_totals.result()
        .join(pages.select("response_id", "items"), "response_id")
        .select("*", posexplode("items").alias("place", "item"))
        .select(
            "chain_id",
            (col("items_so_far") - col("item_count") + col("place")).alias("item_no"),
            "page_no",
            "response_id",
            "item.*",
        )
    )


def follow_chains(pages: DataFrame) -> DataFrame:
    """Return the `chain_id`, `response_id` and `page_no` of every page reachable from the start of a chain.

    A chain starts at each page that was requested without a cursor. It ends when no page matches its next cursor or
    when the next page would form a cycle. If several responses match a cursor, the one with the smallest id is used.
    """
    targets = pages.groupBy(col("page_cursor").alias("next_cursor")).agg(
        F.min("response_id").alias("target")
    )
    jumps = join_lookup(pages, targets, "next_cursor", "inner").select(
        "response_id", "target"
    )
    visited = pages.filter(col("page_cursor").isNull()).select(
        col("response_id").alias("chain_id"), "response_id", lit(0).alias("page_no")
    )
    # Invariant: `visited` holds each chain's first `stride` pages; `jumps` maps a page to the one `stride` steps ahead.
    stride = 1
    while True:
        for _ in range(_DOUBLINGS_PER_WRITE):
            next_pages = visited.join(jumps, "response_id").select(
                "chain_id",
                col("target").alias("response_id"),
                (col("page_no") + stride).alias("page_no"),
            )
            visited = visited.unionByName(next_pages)
            doubled_jumps = jumps.toDF("origin", "response_id").join(
                jumps, "response_id"
            )
            jumps = doubled_jumps.select(col("origin").alias("response_id"), "target")
            stride *= 2
        first_visits = visited.groupBy("chain_id", "response_id").agg(
            F.min("page_no").alias("page_no")
        )
        visited, jumps = run_concurrently(
            pages.sparkSession,
            partial(materialize, first_visits, "reached"),
            partial(materialize, jumps, "jumps"),
        )
        if visited.filter(col("page_no") == stride - 1).isEmpty():
            return visited
