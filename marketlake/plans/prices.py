"""Price history jobs: silver and gold tables, candles and technical indicators.

A ticker's time series consists of all its snapshots ordered by time and then id, including duplicate bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import indicators, macd, prices, risk, volatility
from marketlake.operators.series import Series
from marketlake.schemas import PRICE_SNAPSHOTS
from marketlake.sources.lake import Lake
from marketlake.sources.price_history import newest_bars

SILVER_TABLE = "silver_price_metrics"
GOLD_TABLE = "gold_stock_analytics"
VALUE_AT_RISK_TABLE = "daily_value_at_risk"

_BAR_COLUMNS = ("id", "ticker", "snapshot_time")


def silver_price_metrics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver table with each snapshot and its spread, open-to-close change and 5-bar moving average."""
    lake = Lake(spark, data_dir, lake_dir)
    return lake.replace(
        SILVER_TABLE,
        prices.build_silver_metrics(
            lake.read(PRICE_SNAPSHOTS).select(*_BAR_COLUMNS, *prices.OHLCV)
        ),
    )


def gold_stock_analytics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table with each ticker's all-time mean close, price range, total volume and mean return."""
    lake = Lake(spark, data_dir, lake_dir)
    return lake.replace(
        GOLD_TABLE,
        prices.build_gold_summary(prices.with_features(lake.read(PRICE_SNAPSHOTS))),
    )


def moving_averages(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, period: int = 20
) -> DataFrame:
    """Compute the simple and exponential moving averages of the close over `period` bars for each snapshot."""
    closes = _read_close_series(Lake(spark, data_dir, lake_dir), period)
    return macd.with_ema(indicators.with_sma(closes, period), period).result()


def bollinger_bands(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    period: int = 20,
    width: float = 2.0,
) -> DataFrame:
    """Compute the Bollinger bands for each snapshot."""
    closes = _read_close_series(Lake(spark, data_dir, lake_dir), period)
    return indicators.with_bollinger_bands(closes, period, width).result()


def relative_strength_index(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, period: int = 14
) -> DataFrame:
    """Compute the relative strength index (RSI), average gain and average loss for each snapshot."""
    closes = _read_close_series(Lake(spark, data_dir, lake_dir), period)
    return indicators.with_rsi(closes, period).result().drop("close_price")


def ema_macd(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
) -> DataFrame:
    """Compute the fast and slow EMAs and the MACD line, signal line and histogram for each snapshot."""
    closes = _read_close_series(Lake(spark, data_dir, lake_dir))
    return (
        macd.with_macd(closes, macd.MacdSpans(fast, slow, signal))
        .result()
        .drop("close_price")
    )


def indicator_flags(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Label each snapshot with its candle direction, MACD histogram sign and RSI zone."""
    bars = (
        Lake(spark, data_dir, lake_dir)
        .read(PRICE_SNAPSHOTS)
        .select(*_BAR_COLUMNS, "open_price", "close_price")
    )
    flagged = indicators.with_indicator_flags(prices.build_price_series(bars))
    return flagged.result().select(
        *_BAR_COLUMNS, "candle_up", "histogram_positive", "rsi_zone"
    )


def equity_curve(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    capital: float = indicators.STARTING_CAPITAL,
) -> DataFrame:
    """Compute each ticker's equity curve by compounding `capital` at each snapshot's open-to-close return."""
    bars = Lake(spark, data_dir, lake_dir).read(PRICE_SNAPSHOTS)
    return prices.compute_equity_curve(bars, capital).select(
        *_BAR_COLUMNS, "bar_return", "equity"
    )


def daily_candles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate snapshots into one OHLCV candle per ticker and UTC date."""
    return prices.build_daily_candles(
        Lake(spark, data_dir, lake_dir).read(PRICE_SNAPSHOTS)
    )


def technical_indicators(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the price chart's Bollinger bands, RSI and MACD from each ticker's daily closes."""
    closes = prices.get_daily_closes(
        Lake(spark, data_dir, lake_dir).read(PRICE_SNAPSHOTS)
    )
    indicator_series = indicators.with_chart_indicators(
        Series.uncut(closes, ["ticker"], ["bar_date"])
    )
    return indicator_series.result().drop("ema_12", "ema_26")


def latest_quote(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the latest bar for each ticker, with its price change and volume in millions."""
    return prices.with_quote_change(newest_bars(Lake(spark, data_dir, lake_dir)))


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    min_returns: int = volatility.MIN_RETURNS,
    trading_days: int = volatility.TRADING_DAYS,
) -> DataFrame:
    """Compute each ticker's historical volatility and a next-day GARCH(1,1) forecast from its daily returns."""
    bars = Lake(spark, data_dir, lake_dir).read(PRICE_SNAPSHOTS)
    return volatility.forecast_volatility(bars, min_returns, trading_days)


def volatility_backtest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    tail: float = risk.TAIL_PROBABILITY,
    min_returns: int = volatility.MIN_RETURNS,
    refit_days: int = risk.REFIT_DAYS,
    window_days: int = risk.WINDOW_DAYS,
) -> DataFrame:
    """Run walk-forward volatility forecasts and backtest the resulting value at risk (VaR) for each ticker.

    Writes the daily forecasts to `daily_value_at_risk`. Tickers for which no model was ever fitted are omitted.
    """
    lake = Lake(spark, data_dir, lake_dir)
    returns = prices.compute_daily_returns(lake.read(PRICE_SNAPSHOTS))
    forecasts = risk.forecast_walk_forward(
        returns, min_returns, refit_days, window_days
    )
    return risk.backtest_value_at_risk(
        lake.replace(VALUE_AT_RISK_TABLE, risk.with_value_at_risk(forecasts, tail)),
        tail,
    )


def _read_close_series(lake: Lake, lookback: int = 1) -> Series:
    return prices.build_price_series(
        lake.read(PRICE_SNAPSHOTS).select(*_BAR_COLUMNS, "close_price"), reach=lookback
    )
