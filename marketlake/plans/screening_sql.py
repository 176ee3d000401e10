"""DuckDB reference queries for the screening jobs."""

from marketlake.plans.common_sql import (
    CHANGE_PCT,
    LATEST_QUOTES,
    percent_change,
    to_decimal,
)

STOCK_SCREENER = f"""
WITH joined AS (
    SELECT q.ticker, coalesce(nullif(name, ''), q.ticker) AS company_name, open_price, close_price,
           if(c.ticker IS NULL, 'Tech', sector) AS sector, if(c.ticker IS NULL, 25, coalesce(pe_ratio, 0)) AS pe_ratio,
           if(c.ticker IS NULL, 1e11, coalesce(market_cap, 0)) AS market_cap
    FROM ({LATEST_QUOTES}) q LEFT JOIN companies c ON c.ticker = q.ticker
)
SELECT ticker, company_name, sector, close_price,
       coalesce({percent_change("close_price", "open_price")}, 0) AS change_pct, pe_ratio,
       round({to_decimal("market_cap")} * 0.000000001, 1)::DOUBLE AS market_cap_billions,
       CASE WHEN {CHANGE_PCT} > 0 AND pe_ratio < 45 THEN 'BUY'
            WHEN ({to_decimal("close_price")} - 0.99 * {to_decimal("open_price")}) * sign(open_price) < 0 THEN 'SELL'
            ELSE 'HOLD' END AS rating
FROM joined
"""

TICKER_SNAPSHOT = f"""
SELECT q.ticker, coalesce(name, q.ticker) AS company_name, if(c.ticker IS NULL, 'N/A', sector) AS sector, pe_ratio,
       open_price, high_price, low_price, close_price, volume, snapshot_time
FROM ({LATEST_QUOTES}) q LEFT JOIN companies c ON c.ticker = q.ticker
"""

DEFAULT_TARGETS = f"""
SELECT ticker, close_price,
       coalesce(round({to_decimal("nullif(close_price, 0)")} * 0.95, 2), 100)::DOUBLE AS target_buy_price,
       coalesce(round({to_decimal("nullif(close_price, 0)")} * 1.15, 2), 150)::DOUBLE AS target_sell_price
FROM companies LEFT JOIN ({LATEST_QUOTES}) USING (ticker)
"""

COMPANY_PROFILE = f"""
SELECT ticker, name, coalesce(sector, '—') AS sector, coalesce(industry, '—') AS industry,
       CASE WHEN market_cap > 1e11 THEN '$' || round({to_decimal("market_cap")} * 0.000000000001, 2) || 'T'
            WHEN market_cap > 0 THEN '$' || round({to_decimal("market_cap")} * 0.000000001, 1) || 'B'
            ELSE 'N/A' END AS market_cap_label,
       CASE WHEN pe_ratio > 0 THEN round({to_decimal("pe_ratio")}, 1) || 'x' ELSE 'N/A' END AS pe_label,
       concat(left(description, 180), CASE WHEN length(description) > 180 THEN '...' END) AS short_description
FROM companies
"""

TICKER_UNIVERSE = """
WITH featured AS (
    SELECT unnest(['ZORQ', 'QVEX', 'XULM', 'VUXO', 'KZAV', 'JYNQ']) AS ticker, unnest(range(6)) AS place
)
SELECT ticker, row_number() OVER (ORDER BY place NULLS LAST, ticker) AS list_position,
       coalesce(nullif(name, ''), ticker || ' Corp') AS display_name, ticker || ' — ' || display_name AS label
FROM companies FULL JOIN featured USING (ticker)
"""
