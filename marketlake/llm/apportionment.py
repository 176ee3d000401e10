"""Capped proportional allocation and Sainte-Laguë seat apportionment.

Each algorithm has an in-memory version for lists and a distributed version for inputs too large for one process.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from marketlake.execution import materialize_lookup, materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def compute_capped_targets(
    caps: Sequence[int], weights: Sequence[float], total: Fraction
) -> list[float]:
    """Allocate `total` in proportion to `weights`, redistributing any excess until no share exceeds its cap."""
    weighted_caps = [
        (cap, Fraction(weight)) for cap, weight in zip(caps, weights) if weight
    ]
    per_weight, remaining_weight = Fraction(0), sum(
        weight for _, weight in weighted_caps
    )
    for cap, weight in sorted(weighted_caps, key=lambda pair: pair[0] / pair[1]):
        per_weight = total / remaining_weight
        total = total - min(cap, weight * per_weight)
        remaining_weight = remaining_weight - weight
    return [
        min(float(cap), weight * float(per_weight))
        for cap, weight in zip(caps, weights)
    ]


def with_capped_targets(parties_df: DataFrame, total: Fraction) -> DataFrame:
    """Add a `target` column to `parties_df` (cap, weight), as in `compute_capped_targets`.

    Each iteration collects one row per distinct weight to the driver.
    """
    cap = col("cap")
    weight = col("weight")
    per_weight = Fraction(0)
    while True:
        share = weight * float(per_weight)
        stats = (
            parties_df.groupBy(weight)
            .agg(count_if(share < cap), F.sum(when(share >= cap, cap)))
            .collect()
        )
        remaining_weight = sum(
            Fraction(group_weight) * n_uncapped for group_weight, n_uncapped, _ in stats
        )
        remaining_total = total - sum(capped_sum or 0 for *_, capped_sum in stats)
        if not remaining_weight or remaining_total <= per_weight * remaining_weight:
            return parties_df.withColumn("target", least(cap.cast("double"), share))
        per_weight = remaining_total / remaining_weight


def allocate_sainte_lague(
    votes: Sequence[float], seats: int, limits: Sequence[int]
) -> list[int]:
    """Assign each seat to the party with the highest quotient, `votes / (2 * allocated + 1)`.

    Parties that have reached their limit are skipped, and ties go to the lowest index.
    """
    # Allocate all but the last few seats in one step by rounding the shares for a slightly smaller house size.
    seats_per_vote = max(seats - len(votes), 0) / (sum(votes) or 1)
    allocated = [
        min(limit, math.floor(vote * seats_per_vote + 0.5))
        for vote, limit in zip(votes, limits)
    ]
    quotient_heap: list[tuple[float, int]] = []

    def push_quotient(party: int) -> None:
        if votes[party] and allocated[party] < limits[party]:
            heapq.heappush(
                quotient_heap, (-votes[party] / (2 * allocated[party] + 1), party)
            )

    for party in range(len(votes)):
        push_quotient(party)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and quotient_heap:
        _, party = heapq.heappop(quotient_heap)
        allocated[party], remaining_seats = allocated[party] + 1, remaining_seats - 1
        push_quotient(party)
    return allocated


def with_quotas(parties_df: DataFrame, seats: int) -> DataFrame:
    """Add a `quota` column of seats to `parties_df` (number, target, limit), as in `allocate_sainte_lague`.

    Targets are used as votes. Binary search finds the smallest house size whose rounded shares fill all seats. No party
    gains more than one seat over the next smaller house size, so only the quotients for those seats need ranking.
    """
    target = col("target")
    totals_df = parties_df.filter(target > 0).agg(
        count("*"), F.sum(ceil(target)), F.sum("limit")
    )
    n_parties, total_votes, capacity = totals_df.first()
    seats = min(seats, capacity or 0)
    if not seats:
        return parties_df.withColumn("quota", lit(0).cast("long"))

    def allocate_seats(house_size: int) -> Column:
        return least("limit", floor(target * house_size / total_votes + 0.5))

    @cache
    def count_allocated(house_size: int) -> int:
        return parties_df.agg(F.sum(allocate_seats(house_size))).first()[0]

    low = max(seats - n_parties, 0)
    high = seats + n_parties
    while count_allocated(high) < seats:
        low, high = high, 2 * high
    house_size = bisect_left(range(high), seats, low, key=count_allocated)

    base_quota = allocate_seats(house_size - 1)
    candidates_df = parties_df.filter(allocate_seats(house_size) > base_quota).select(
        "number", (target / (2 * base_quota + 1)).alias("quotient")
    )
    ranked_df = numbered(candidates_df, [desc("quotient"), asc("number")], "claim")
    extra_seats_df = ranked_df.filter(
        col("claim") < seats - count_allocated(house_size - 1)
    ).select("number", "claim")
    quota = base_quota + isnotnull("claim").cast("long")
    return parties_df.join(extra_seats_df, "number", "left").select(
        *parties_df.columns, quota.alias("quota")
    )


def numbered(df: DataFrame, sort_cols: Sequence[Column], output_col: str) -> DataFrame:
    """Add a zero-based global row number ordered by `sort_cols`, which must have no ties.

    Rows are numbered within range partitions, so only the partition counts pass through a global window.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id() % (1 << _ROW_BITS),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols), "ranges")
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets_df = materialize_lookup(
        indexed_df.groupBy("_range").count().select("_range", offset.alias("_start")),
        "range-starts",
    )
    return indexed_df.join(offsets_df, "_range").select(
        *df.columns, (col("_start") + col("_place")).alias(output_col)
    )
