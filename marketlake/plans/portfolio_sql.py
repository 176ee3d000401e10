"""DuckDB reference queries for the watchlist reporting jobs."""

from marketlake.plans.common_sql import LATEST_QUOTES, percent_change, to_decimal
from marketlake.plans.prices_sql import build_daily_closes_query

_RETURNS = f"""
SELECT ticker, bar_date, close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS gain
FROM ({build_daily_closes_query("FROM price_snapshots WHERE close_price > 0")})
QUALIFY gain IS NOT NULL
"""

WATCHLIST_ENRICHED = """
SELECT entries.*, name AS company_name, coalesce(name, ticker) AS display_name,
       row_number() OVER (PARTITION BY watchlist_id ORDER BY added_at DESC, ticker)::INT AS entry_rank
FROM watchlist_tickers entries LEFT JOIN companies USING (ticker)
"""

WATCHLIST_DIGEST = f"""
SELECT watchlist_id, count(*) AS entry_count,
       'Your Portfolio Watchlist:' || string_agg(
           chr(10) || '- ' || ticker || ' (' || coalesce(name, 'N/A') || '): Target Buy: $'
           || coalesce(round({to_decimal("nullif(target_buy_price, 0)")}, 2)::VARCHAR, 'N/A') || ', Target Sell: $'
           || coalesce(round({to_decimal("nullif(target_sell_price, 0)")}, 2)::VARCHAR, 'N/A')
           || ' | Notes: ' || coalesce(nullif(notes, ''), 'None'), '' ORDER BY added_at DESC, ticker) AS digest
FROM watchlist_tickers LEFT JOIN companies USING (ticker)
GROUP BY watchlist_id
"""

WATCHLIST_MEMBERSHIP = """
SELECT ticker, count(*) FILTER (watchlist_id = 'default_watchlist') > 0 AS on_watchlist,
       count(watchlist_id) AS watchlist_count
FROM companies LEFT JOIN watchlist_tickers USING (ticker)
GROUP BY ticker
"""

TARGET_DEVIATION = f"""
SELECT *, coalesce({percent_change("close_price", "target_buy_price")}, 0) AS pct_vs_buy,
       coalesce({percent_change("close_price", "target_sell_price")}, 0) AS pct_vs_sell
FROM (SELECT watchlist_id, ticker, close_price, coalesce(target_buy_price, 0) AS target_buy_price,
             coalesce(target_sell_price, 0) AS target_sell_price
      FROM watchlist_tickers JOIN ({LATEST_QUOTES}) USING (ticker))
"""

WATCHLIST_BACKTEST = f"""
SELECT *, 10000 * product(1 + daily_return) OVER (PARTITION BY watchlist_id ORDER BY bar_date) AS equity
FROM (SELECT watchlist_id, bar_date, count(*) AS holdings, avg(gain) AS daily_return
      FROM watchlist_tickers JOIN ({_RETURNS}) USING (ticker) GROUP BY ALL)
"""

WATCHLIST_HEALTH = f"""
WITH betas AS (
    SELECT ticker, regr_slope(gain, market) AS beta
    FROM (SELECT *, avg(gain) OVER (PARTITION BY bar_date) AS market FROM ({_RETURNS}))
    GROUP BY ticker HAVING count(DISTINCT market) > 1
), coverage AS (
    SELECT ticker, count(*) AS articles, count(*) FILTER (lower(sentiment) LIKE '%bull%') AS bullish
    FROM news_articles GROUP BY ticker
)
SELECT watchlist_id, count(*) AS asset_count, avg(beta) AS beta, coalesce(sum(articles), 0)::BIGINT AS article_count,
       100 * sum(bullish) / sum(articles) AS bullish_pct
FROM watchlist_tickers LEFT JOIN betas USING (ticker) LEFT JOIN coverage USING (ticker)
GROUP BY watchlist_id
"""
