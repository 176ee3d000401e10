"""Technical indicators.

Each function takes and returns a `Series`, so several indicators share one shuffle. Periods count bars, not days,
and the first bars of a series are computed over a partial window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, coalesce, col, lag, lit, stddev_samp, when

from marketlake.operators.macd import with_macd
from marketlake.operators.series import Series

STARTING_CAPITAL = 10_000.0
OVERBOUGHT = 70
OVERSOLD = 30
RSI_MEANS = ("avg_gain", "avg_loss")

# Added to the average loss to avoid division by zero when the price never falls.
_LOSS_EPSILON = 1e-6


def with_sma(bars: Series, period: int = 5) -> Series:
    """Add `sma_<period>`, the simple moving average of the close price."""

    def compute(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            f"sma_{period}", avg("close_price").over(window.rowsBetween(1 - period, 0))
        )

    return bars.sliding(compute, before=period - 1)


def with_bollinger_bands(
    bars: Series, period: int = 20, num_std: float = 2.0
) -> Series:
    """Add the rolling mean and sample standard deviation of the close, and bands `num_std` deviations from the mean."""
    mean_col = f"ma_{period}"
    std_col = f"std_{period}"

    def compute(df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(1 - period, 0)
        rolling_stats = {
            mean_col: avg("close_price").over(frame),
            std_col: coalesce(stddev_samp("close_price").over(frame), lit(0.0)),
        }
        band_offset = num_std * col(std_col)
        bands = {
            "upper_band": col(mean_col) + band_offset,
            "lower_band": col(mean_col) - band_offset,
        }
        return df.withColumns(rolling_stats).withColumns(bands)

    return bars.sliding(compute, before=period - 1)


def with_rsi(bars: Series, period: int = 14) -> Series:
    """Add `avg_gain`, `avg_loss` and `rsi_<period>`.

    Uses simple averages without Wilder's smoothing. The first bar counts as no change; a flat series has an RSI of 0.
    """

    def compute(df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(1 - period, 0)
        price_change = col("_move")
        averages = {
            "avg_gain": avg(when(price_change > 0, price_change).otherwise(0.0)).over(
                frame
            ),
            "avg_loss": avg(when(price_change < 0, -price_change).otherwise(0.0)).over(
                frame
            ),
        }
        relative_strength = col("avg_gain") / (col("avg_loss") + _LOSS_EPSILON)
        return (
            df.withColumn("_move", col("close_price") - lag("close_price").over(window))
            .withColumns(averages)
            .withColumn(f"rsi_{period}", 100 - 100 / (1 + relative_strength))
            .drop("_move")
        )

    return bars.sliding(compute, before=period)


def with_equity(
    series: Series, returns: Column, capital: float = STARTING_CAPITAL
) -> Series:
    """Add `equity`, the starting `capital` compounded by `returns` up to and including each row."""
    compounded = series.running_product("equity", 1 + returns)
    return compounded.with_rows(
        compounded.rows.withColumn("equity", capital * col("equity"))
    )


def with_chart_indicators(bars: Series) -> Series:
    """Add Bollinger Bands, RSI and MACD for the price chart, using the default periods."""
    return with_macd(with_rsi(with_bollinger_bands(bars)).drop(*RSI_MEANS))


def with_indicator_flags(bars: Series) -> Series:
    """Add `candle_up`, `histogram_positive` and `rsi_zone`, along with the underlying MACD and RSI columns."""
    rsi = col("rsi_14")
    flags = {
        "candle_up": col("close_price") >= col("open_price"),
        # Treat values that round to zero at nine decimals as zero, so floating-point noise cannot flip the flag.
        "histogram_positive": col("macd_hist") > -0.5e-9,
        "rsi_zone": when(rsi > OVERBOUGHT, "overbought")
        .when(rsi < OVERSOLD, "oversold")
        .otherwise("neutral"),
    }
    indicators = with_macd(with_rsi(bars).drop(*RSI_MEANS))
    return indicators.with_rows(indicators.rows.withColumns(flags))
