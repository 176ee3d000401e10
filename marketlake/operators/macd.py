"""Exponential moving averages (EMA) and MACD over series of any length.

The EMA recurrence is linear, so each segment of bars can be smoothed independently. The contribution of earlier
segments has a closed-form decay and is added afterwards as a correction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    count,
    lit,
    max_by,
    min_by,
    row_number,
    unix_micros,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlake.functions.text import fill_null
from marketlake.operators.series import SEGMENT_COLUMN, Series


class MacdAverages(NamedTuple):
    """The fast, slow and signal EMAs used by MACD, as scalars or columns."""

    fast: float | Column
    slow: float | Column
    signal: float | Column


_AVERAGE_COLUMNS = [f"_{name}" for name in MacdAverages._fields]
_OFFSET_COLUMNS = [f"_{name}_offset" for name in MacdAverages._fields]


@dataclass(frozen=True)
class MacdSpans:
    """EMA spans for MACD. Each EMA is seeded with the first value and uses a smoothing factor of 2 / (span + 1)."""

    fast: int = 12
    slow: int = 26
    signal: int = 9

    def __post_init__(self) -> None:
        if min(self.fast, self.slow, self.signal) < 1 or self.fast >= self.slow:
            raise ValueError(f"spans must be positive, with fast below slow: {self}")

    @property
    def retained(self) -> MacdAverages:
        """The per-bar decay factor (1 - alpha) of each EMA."""
        return MacdAverages(
            *(1 - 2 / (span + 1) for span in (self.fast, self.slow, self.signal))
        )

    def impulse(self, close: Column) -> MacdAverages:
        """Return the contribution of a close price to each EMA at its own bar."""
        fast, slow, signal = (1 - decay for decay in self.retained)
        return MacdAverages(
            close * fast, close * slow, close * (signal * (fast - slow))
        )

    def fade(self, contributions: MacdAverages, num_bars: int | Column) -> MacdAverages:
        """Return what remains of `contributions` in each EMA after decaying for `num_bars` bars."""
        fast, slow, signal = self.retained

        def signal_weight(decay: float) -> float | Column:
            if decay == signal:
                return (1 - signal) * num_bars * signal**num_bars
            return (
                (1 - signal)
                * decay
                / (decay - signal)
                * (decay**num_bars - signal**num_bars)
            )

        return MacdAverages(
            contributions.fast * fast**num_bars,
            contributions.slow * slow**num_bars,
            contributions.signal * signal**num_bars
            + contributions.fast * signal_weight(fast)
            - contributions.slow * signal_weight(slow),
        )

    def columns(self, averages: MacdAverages) -> dict[str, Column]:
        """Return the output indicator columns, keyed by name."""
        macd_line = averages.fast - averages.slow
        return {
            f"ema_{self.fast}": averages.fast,
            f"ema_{self.slow}": averages.slow,
            "macd": macd_line,
            "macd_signal": averages.signal,
            "macd_hist": macd_line - averages.signal,
        }


def with_macd(bars: Series, spans: MacdSpans = MacdSpans()) -> Series:
    """Add the fast and slow EMAs of `close_price`, plus `macd`, `macd_signal` and `macd_hist`, to every bar."""
    smoothed = _smooth_segments(bars, bars.rows, spans)
    averages = MacdAverages(*map(col, _AVERAGE_COLUMNS))
    if bars.has_cuts:
        # Safe to broadcast: there is one row per segment, and `Series` bounds the segment count.
        smoothed = smoothed.join(
            broadcast(_compute_segment_offsets(bars, spans)), bars.segment_key, "left"
        )
        decayed_offsets = spans.fade(
            MacdAverages(*map(col, _OFFSET_COLUMNS)), col("_position")
        )
        averages = MacdAverages(
            *(
                local + fill_null(offset, 0.0)
                for local, offset in zip(averages, decayed_offsets)
            )
        )
    return bars.with_rows(
        smoothed.withColumns(spans.columns(averages)).drop(
            "_position", *_AVERAGE_COLUMNS, *_OFFSET_COLUMNS
        )
    )


def with_ema(bars: Series, span: int) -> Series:
    """Add `ema_<span>`, the exponential moving average of `close_price`."""
    smoothed = with_macd(bars, MacdSpans(fast=span, slow=span + 1))
    return bars.with_rows(smoothed.rows.select(*bars.rows.columns, f"ema_{span}"))


def summarize_blocks(
    bars: DataFrame, block_key: Sequence[str], spans: MacdSpans
) -> DataFrame:
    """Aggregate each block of consecutive bars, such as a ticker's day, into one row of mergeable EMA state."""
    contributions = spans.impulse(col("close_price"))._asdict()
    bar_summaries = bars.withColumns(
        {"bar_count": lit(1), "first_close": col("close_price"), **contributions}
    )
    newest_first = {"_age": -unix_micros("snapshot_time"), "_tie": bitwise_not("id")}
    return _merge_summaries(
        Series.of(
            bar_summaries.withColumns(newest_first), block_key, list(newest_first)
        ),
        spans,
    )


def get_latest_from_summaries(summaries: DataFrame, spans: MacdSpans) -> DataFrame:
    """Compute each ticker's indicator columns at its latest bar from all of its daily summaries."""
    with_sort_key = summaries.withColumn("_age", -unix_micros("snapshot_time"))
    merged = _merge_summaries(Series.uncut(with_sort_key, ["ticker"], ["_age"]), spans)
    # Seeding with the first close is equivalent to an infinite history at that price.
    decayed_seed = spans.fade(
        MacdAverages(col("first_close"), col("first_close"), 0.0), col("bar_count")
    )
    averages = MacdAverages(
        *(col(name) + seed for name, seed in decayed_seed._asdict().items())
    )
    return merged.withColumns(spans.columns(averages)).drop(
        "first_close", *MacdAverages._fields
    )


def _merge_summaries(newest_first: Series, spans: MacdSpans) -> DataFrame:
    """Merge each series' partial summaries into one row, decaying each by the number of bars that follow it."""
    summaries = newest_first.running_sum("_bars_back", col("bar_count")).result()
    decayed = spans.fade(
        MacdAverages(*map(col, MacdAverages._fields)),
        col("_bars_back") - col("bar_count"),
    )
    return summaries.groupBy(*newest_first.key).agg(
        F.sum("bar_count").alias("bar_count"),
        F.max("snapshot_time").alias("snapshot_time"),
        max_by("first_close", "_bars_back").alias("first_close"),
        *(
            F.sum(contribution).alias(name)
            for name, contribution in decayed._asdict().items()
        ),
    )


def _smooth_segments(bars: Series, df: DataFrame, spans: MacdSpans) -> DataFrame:
    """Compute the EMAs of `df`, treating each segment as an independent series."""
    ordered = df.withColumn("_position", row_number().over(bars.window))
    ordered = ordered.sortWithinPartitions(*bars.segment_key, *bars.order)
    return ordered.mapInArrow(
        partial(_smooth_batches, spans.retained),
        _append_double_fields(ordered.schema, _AVERAGE_COLUMNS),
    )


def _smooth_batches(
    retained: MacdAverages, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the EMAs to each batch. Only three values carry over, so memory does not grow with series length."""
    state = MacdAverages(0.0, 0.0, 0.0)
    for batch in batches:
        closes = batch["close_price"].to_numpy()
        is_segment_start = batch["_position"].to_numpy() == 1
        fast = _exponential_average(closes, is_segment_start, retained.fast, state.fast)
        slow = _exponential_average(closes, is_segment_start, retained.slow, state.slow)
        signal = _exponential_average(
            fast - slow, is_segment_start, retained.signal, state.signal
        )
        state = MacdAverages(fast[-1], slow[-1], signal[-1])
        yield pa.record_batch(
            [*batch.columns, fast, slow, signal],
            [*batch.schema.names, *_AVERAGE_COLUMNS],
        )


def _exponential_average(
    values: np.ndarray, is_segment_start: np.ndarray, retained: float, previous: float
) -> np.ndarray:
    """Compute an EMA as a prefix scan, doubling each element's lookback on every pass.

    The scan runs on the difference between the EMA and the value, so rounding errors scale with the price changes
    and a constant series is exact.
    """
    decay = np.where(is_segment_start, 0.0, retained)
    deviation = -decay * np.diff(values, prepend=previous)
    for shift in 2 ** np.arange((len(values) - 1).bit_length()):
        deviation[shift:] += decay[shift:] * deviation[:-shift]
        decay[shift:] = decay[shift:] * decay[:-shift]
    return values + deviation


def _compute_segment_offsets(bars: Series, spans: MacdSpans) -> DataFrame:
    """Compute, per segment, the difference between the preceding full-series EMAs and the segment's own seed."""
    closes = bars.cut_rows.select(*bars.segment_key, *bars.order, "close_price")
    summaries = (
        _smooth_segments(bars, closes, spans)
        .groupBy(*bars.segment_key)
        .agg(
            count("*").alias("bar_count"),
            min_by("close_price", "_position").alias("first_close"),
            *(
                max_by(column, "_position").alias(name)
                for column, name in zip(_AVERAGE_COLUMNS, MacdAverages._fields)
            ),
        )
    )
    ordered = summaries.repartition(*bars.key).sortWithinPartitions(*bars.segment_key)
    with_offsets = ordered.mapInArrow(
        partial(_propagate_segment_state, spans),
        _append_double_fields(ordered.schema, _OFFSET_COLUMNS),
    )
    return with_offsets.select(*bars.segment_key, *_OFFSET_COLUMNS)


def _propagate_segment_state(
    spans: MacdSpans, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Propagate the full-series EMA state through the ordered segment summaries, appending each segment's offsets."""
    end_state = None
    for batch in batches:
        offsets = np.zeros((batch.num_rows, len(_OFFSET_COLUMNS)))
        for offset, segment in zip(offsets, batch.to_pylist()):
            if segment[SEGMENT_COLUMN]:
                offset[:] = end_state - (
                    segment["first_close"],
                    segment["first_close"],
                    0.0,
                )
            decayed_offset = spans.fade(MacdAverages(*offset), segment["bar_count"])
            end_state = np.add(
                [segment[name] for name in MacdAverages._fields], decayed_offset
            )
        yield pa.record_batch(
            [*batch.columns, *offsets.T], [*batch.schema.names, *_OFFSET_COLUMNS]
        )


def _append_double_fields(schema: StructType, names: Sequence[str]) -> StructType:
    return StructType([*schema, *(StructField(name, DoubleType()) for name in names)])
