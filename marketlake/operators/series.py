"""Exact, skew-tolerant window computations over ordered series of any length.

A window partitioned by ticker sends a ticker's whole history to one task, and a single ticker can account for a large
share of the table. This module splits long series into consecutive segments that run in parallel. Segments exchange
little data: a few overlap rows for a sliding frame, or one subtotal for a running aggregate.
Series of ordinary length are not split, and a table with no long series uses a plain window.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    lit,
    nanvl,
    product,
    row_number,
    sort_array,
    struct,
    when,
)

from marketlake.execution import (
    collect_if_small,
    optimizer_barrier,
    get_shuffle_parallelism,
    union_all,
)
from marketlake.operators.keyed import top_n_per_key

# Spark config key for the minimum segment size. Series up to roughly this many rows are never split.
MIN_SEGMENT_ROWS_KEY = "spark.marketlake.series.minSegmentRows"

SEGMENT_COLUMN = "_segment"
IS_SEGMENTED_COLUMN = "_is_cut"

_DEFAULT_MIN_SEGMENT_ROWS = 50_000
_PREFERRED_MAX_SEGMENT_ROWS = 5_000_000
_SAMPLES_PER_SEGMENT = 64

# Caps the data that this module collects or broadcasts, which is one small row per segment.
_MAX_BOUNDARIES = 400_000
# A longer IN list of keys would slow query planning and prune little data.
_MAX_FILTERED_KEYS = 200


@dataclass(frozen=True)
class Series:
    """A DataFrame with one series per `key`, ascending by `order`, in which each row is assigned to a segment."""

    rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    reach: int | None
    # Predicate that is true for every row of a segmented series and can be pushed down to the scan.
    may_be_cut: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        max_offset: int = 1,
    ) -> Series:
        """Split the long series in `df` into segments. This counts and samples `df`, so it should be materialised.

        The `key` and `order` columns must be non-null and together uniquely identify a row. `max_offset` is the
        largest lookback or lookahead, in rows, that a later `sliding` call will use.
        """
        max_offset = max(max_offset, _SAMPLES_PER_SEGMENT)
        segmentation = _find_segment_boundaries(df, key, order, max_offset)
        if segmentation is None:
            return cls.uncut(df, key, order)
        boundaries, max_boundary_count, key_filter = segmentation
        return cls(
            _assign_segments(df, key, order, boundaries, max_boundary_count),
            tuple(key),
            tuple(order),
            max_offset,
            key_filter,
        )

    @classmethod
    def uncut(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> Series:
        """Create unsegmented series from data that is short by construction, such as one row per calendar day."""
        return cls(
            df.withColumns({SEGMENT_COLUMN: lit(0), IS_SEGMENTED_COLUMN: lit(False)}),
            tuple(key),
            tuple(order),
            None,
        )

    @property
    def has_cuts(self) -> bool:
        return self.reach is not None

    @property
    def segment_key(self) -> list[str]:
        return [*self.key, SEGMENT_COLUMN]

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.segment_key).orderBy(*self.order)

    @property
    def cut_rows(self) -> DataFrame:
        """The rows that belong to segmented series."""
        return self.rows.filter(IS_SEGMENTED_COLUMN).filter(
            self.may_be_cut if self.has_cuts else lit(False)
        )

    def with_rows(self, df: DataFrame) -> Series:
        """Return a copy with the same segments over `df`, which must map 1:1 to `self.rows`. New columns come last."""
        columns = [
            column
            for column in dict.fromkeys([*self.rows.columns, *df.columns])
            if column in df.columns
        ]
        return replace(self, rows=df.select(*columns))

    def drop(self, *columns: str) -> Series:
        return self.with_rows(self.rows.drop(*columns))

    def result(self) -> DataFrame:
        return self.rows.drop(SEGMENT_COLUMN, IS_SEGMENTED_COLUMN)

    def sliding(
        self,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> Series:
        """Apply `transform`, whose window functions may read at most `before` preceding and `after` following rows."""
        if not self.has_cuts:
            return self.with_rows(transform(self.rows, self.window))
        if max(before, after) > self.reach:
            raise ValueError(f"the series were cut for a reach of {self.reach} rows")
        parts = [self.rows]
        if before:
            parts.append(
                self._lend([desc(column) for column in self.order], before, to=+1)
            )
        if after:
            parts.append(self._lend(self.order, after, to=-1))
        padded = union_all(
            part.withColumn("_is_own", lit(part is self.rows)) for part in parts
        )
        return self.with_rows(
            transform(padded, self.window).filter("_is_own").drop("_is_own")
        )

    def numbered(self, name: str) -> Series:
        """Add each row's 1-based row number within its series."""
        return self.running_sum(name, lit(1))

    def running_sum(self, name: str, value: Column) -> Series:
        return self._running(name, value, F.sum, operator.add)

    def running_max(self, name: str, value: Column) -> Series:
        return self._running(name, value, F.max, greatest)

    def running_product(self, name: str, value: Column) -> Series:
        df = self._running(name, value, product, operator.mul).rows
        # With finite factors, NaN only arises from 0 times an overflow to infinity, where the true product is 0.
        return self.with_rows(df.withColumn(name, nanvl(name, lit(0.0))))

    def _running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Series:
        """Compute a running aggregate within each segment, then `combine` it with the total of the preceding segments.

        The totals are broadcast, as there is only one row per segment.
        """
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.rows.withColumn(name, aggregate(value).over(running_window))
        if not self.has_cuts:
            return self.with_rows(df)
        prefix_window = (
            Window.partitionBy(*self.key)
            .orderBy(SEGMENT_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_totals = (
            self.cut_rows.groupBy(*self.segment_key)
            .agg(aggregate(value).alias("_total"))
            .select(
                *self.segment_key,
                aggregate(col("_total")).over(prefix_window).alias("_earlier"),
            )
        )
        prefix_total = col("_earlier")
        local_total = col(name)
        df = df.join(broadcast(prefix_totals), self.segment_key, "left")
        df = df.withColumn(
            name,
            coalesce(combine(prefix_total, local_total), local_total, prefix_total),
        )
        return self.with_rows(df.drop("_earlier"))

    def _lend(self, order: Sequence[Column | str], num_rows: int, to: int) -> DataFrame:
        """Return each segment's first `num_rows` rows by `order` as overlap rows for the segment at offset `to`."""
        overlap_rows = top_n_per_key(
            self.cut_rows, self.segment_key, order, num_rows, "_from_edge"
        )
        return overlap_rows.drop("_from_edge").withColumn(
            SEGMENT_COLUMN, col(SEGMENT_COLUMN) + to
        )


def _find_segment_boundaries(
    df: DataFrame, key: Sequence[str], order: Sequence[str], stride: int
) -> tuple[DataFrame, int, Column] | None:
    """Return each long series' sorted boundaries (`_cuts`), the largest boundary count and a filter on their keys.

    Return None if no series needs splitting. Every `stride`-th row of a sample ends a segment, so each segment but the
    last has at least `stride` rows. Sampling only affects load balancing; results do not depend on the boundaries.
    They are collected once, so that every branch of the plan and every retried task sees the same boundaries.
    """
    spark = df.sparkSession
    row_count = df.count()
    segment_rows = max(
        int(spark.conf.get(MIN_SEGMENT_ROWS_KEY, str(_DEFAULT_MIN_SEGMENT_ROWS))),
        min(
            row_count // (4 * get_shuffle_parallelism(spark)),
            _PREFERRED_MAX_SEGMENT_ROWS,
        ),
        math.ceil(2 * row_count / _MAX_BOUNDARIES),
        stride,
    )
    if row_count <= segment_rows:
        return None
    boundaries = (
        df.select(*key, struct(*order).alias("_cut"))
        .sample(stride / segment_rows, seed=0)
        .withColumn("_nth", row_number().over(Window.partitionBy(*key).orderBy("_cut")))
        .filter(col("_nth") % stride == 0)
        .groupBy(*key)
        .agg(
            sort_array(collect_list("_cut")).alias("_cuts"), count("*").alias("_count")
        )
    )
    collected = collect_if_small(boundaries, _MAX_BOUNDARIES)
    if collected is None:
        raise RuntimeError("the rows to cut grew between counting and sampling them")
    if not collected.num_rows:
        return None
    key_filter = lit(True)
    for name, dtype in df.select(*key).dtypes:
        if dtype == "string" and collected.num_rows <= _MAX_FILTERED_KEYS:
            key_filter &= col(name).isin(collected[name].unique().to_pylist())
    return (
        spark.createDataFrame(collected, boundaries.schema).drop("_count"),
        max(collected["_count"].to_pylist()),
        key_filter,
    )


def _assign_segments(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    boundaries: DataFrame,
    max_boundary_count: int,
) -> DataFrame:
    """Set each row's segment to the number of boundaries before it, by binary search with one projection per step."""
    segmented = df.join(broadcast(boundaries), list(key), "left").withColumn(
        SEGMENT_COLUMN, lit(0)
    )
    for power in reversed(range(max_boundary_count.bit_length())):
        step = 2**power
        is_after_boundary = get("_cuts", col(SEGMENT_COLUMN) + (step - 1)) < struct(
            *order
        )
        segmented = segmented.withColumn(
            SEGMENT_COLUMN,
            col(SEGMENT_COLUMN) + when(is_after_boundary, step).otherwise(0),
        )
    segmented = segmented.select(
        *df.columns, SEGMENT_COLUMN, col("_cuts").isNotNull().alias(IS_SEGMENTED_COLUMN)
    )
    # Stop the optimizer from inlining the search into one expression, which would double in size with every step.
    return segmented.withColumn(SEGMENT_COLUMN, optimizer_barrier(col(SEGMENT_COLUMN)))
