"""DuckDB reference queries for the price jobs."""

from marketlake.plans.common_sql import CHANGE_PCT, LATEST_QUOTES, to_utc

_NUMBERED_BARS = "SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_time, id) AS n FROM price_snapshots"


def _last(window_size: int) -> str:
    return f"(PARTITION BY ticker ORDER BY n ROWS {window_size - 1} PRECEDING)"


def build_gold_query(bars: str) -> str:
    return f"""
    SELECT ticker, avg(close_price) AS avg_close, max(high_price) AS max_high, min(low_price) AS min_low,
           sum(volume)::BIGINT AS total_volume, avg({CHANGE_PCT}) AS avg_daily_return_pct, count(*) AS snapshot_count
    FROM ({bars}) GROUP BY ticker
    """


def build_daily_closes_query(bars: str) -> str:
    return f"""
    SELECT ticker, {to_utc("snapshot_time")}::DATE AS bar_date,
           last(close_price ORDER BY snapshot_time, id) AS close_price,
           row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS n
    FROM ({bars}) GROUP BY ticker, bar_date
    """


def _with_bands(bars: str) -> str:
    return f"""
    SELECT *, ma_20 + 2 * std_20 AS upper_band, ma_20 - 2 * std_20 AS lower_band
    FROM (SELECT *, avg(close_price) OVER {_last(20)} AS ma_20,
                 coalesce(stddev_samp(close_price) OVER {_last(20)}, 0) AS std_20 FROM ({bars}))
    """


def _with_rsi(bars: str) -> str:
    return f"""
    SELECT *, 100 - 100 / (1 + avg_gain / (avg_loss + 0.000001)) AS rsi_14
    FROM (SELECT *, avg(greatest(move, 0)) OVER {_last(14)} AS avg_gain,
                 avg(greatest(-move, 0)) OVER {_last(14)} AS avg_loss
          FROM (SELECT *, coalesce(close_price - lag(close_price) OVER (PARTITION BY ticker ORDER BY n), 0) AS move
                FROM ({bars})))
    """


def _with_macd(bars: str) -> str:
    return f"""
    WITH RECURSIVE bars AS MATERIALIZED ({bars}), smoothed AS (
        SELECT ticker, n, close_price AS ema_12, close_price AS ema_26, 0::DOUBLE AS macd_signal FROM bars WHERE n = 1
        UNION ALL
        SELECT bars.ticker, bars.n, ema_12 + 2 / 13 * (close_price - ema_12) AS fast,
               ema_26 + 2 / 27 * (close_price - ema_26) AS slow, macd_signal + 2 / 10 * (fast - slow - macd_signal)
        FROM smoothed JOIN bars ON bars.ticker = smoothed.ticker AND bars.n = smoothed.n + 1
    )
    SELECT *, ema_12 - ema_26 AS macd, macd - macd_signal AS macd_hist FROM bars JOIN smoothed USING (ticker, n)
    """


SILVER_PRICE_METRICS = f"""
SELECT id, ticker, snapshot_time, open_price, high_price, low_price, close_price, volume,
       high_price - low_price AS daily_spread, {CHANGE_PCT} AS price_change_pct,
       avg(close_price) OVER {_last(5)} AS sma_5
FROM ({_NUMBERED_BARS})
"""

GOLD_STOCK_ANALYTICS = build_gold_query("FROM price_snapshots")

MOVING_AVERAGES = f"""
WITH RECURSIVE bars AS MATERIALIZED ({_NUMBERED_BARS}), smoothed AS (
    SELECT ticker, n, close_price AS ema_20 FROM bars WHERE n = 1
    UNION ALL
    SELECT bars.ticker, bars.n, ema_20 + 2 / 21 * (close_price - ema_20)
    FROM smoothed JOIN bars ON bars.ticker = smoothed.ticker AND bars.n = smoothed.n + 1
)
SELECT id, ticker, snapshot_time, close_price, avg(close_price) OVER {_last(20)} AS sma_20, ema_20
FROM bars JOIN smoothed USING (ticker, n)
"""

BOLLINGER_BANDS = f"""
SELECT id, ticker, snapshot_time, close_price, ma_20, std_20, upper_band, lower_band FROM ({_with_bands(_NUMBERED_BARS)})
"""

RELATIVE_STRENGTH_INDEX = f"SELECT id, ticker, snapshot_time, avg_gain, avg_loss, rsi_14 FROM ({_with_rsi(_NUMBERED_BARS)})"

EMA_MACD = f"""
SELECT id, ticker, snapshot_time, ema_12, ema_26, macd, macd_signal, macd_hist FROM ({_with_macd(_NUMBERED_BARS)})
"""

INDICATOR_FLAGS = f"""
SELECT id, ticker, snapshot_time, close_price >= open_price AS candle_up,
       round(macd_hist, 9) >= 0 AS histogram_positive,
       CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' ELSE 'neutral' END AS rsi_zone
FROM ({_with_rsi(_with_macd(_NUMBERED_BARS))})
"""

EQUITY_CURVE = f"""
SELECT id, ticker, snapshot_time, coalesce((close_price - open_price) / nullif(open_price, 0), 0) AS bar_return,
       10000 * product(1 + bar_return) OVER (PARTITION BY ticker ORDER BY n) AS equity
FROM ({_NUMBERED_BARS})
"""

DAILY_CANDLES = f"""
SELECT ticker, {to_utc("snapshot_time")}::DATE AS bar_date,
       first(open_price ORDER BY snapshot_time) FILTER (open_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY snapshot_time) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (FROM price_snapshots QUALIFY id = max(id) OVER (PARTITION BY ticker, snapshot_time))
GROUP BY ticker, bar_date
"""

TECHNICAL_INDICATORS = f"""
SELECT ticker, bar_date, close_price, ma_20, std_20, upper_band, lower_band, rsi_14, macd, macd_signal, macd_hist
FROM ({_with_bands(_with_rsi(_with_macd(build_daily_closes_query("FROM price_snapshots"))))})
"""

LATEST_QUOTE = f"""
SELECT *, close_price - open_price AS price_change, coalesce({CHANGE_PCT}, 0) AS change_pct,
       volume / 1000000 AS volume_millions
FROM (SELECT ticker, id, snapshot_time, coalesce(open_price, 0) AS open_price, coalesce(high_price, 0) AS high_price,
             coalesce(low_price, 0) AS low_price, close_price, coalesce(volume, 0) AS volume
      FROM ({LATEST_QUOTES}))
"""
