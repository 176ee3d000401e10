"""DuckDB reference queries for the streaming output tables after all input has been processed."""

from marketlake.plans.assistant_sql import CHAT_COMMANDS
from marketlake.plans.changes_sql import WATCHLIST_HISTORY
from marketlake.plans.common_sql import LATEST_QUOTES
from marketlake.plans.ingest_sql import BRONZE_PRICES_INGEST
from marketlake.plans.maintenance_sql import NEWS_UPSERT, PRICE_SNAPSHOT_APPEND
from marketlake.plans.prices_sql import EMA_MACD, GOLD_STOCK_ANALYTICS
from marketlake.plans.screening_sql import STOCK_SCREENER
from marketlake.plans.watchlists_sql import FORM_COMMANDS, build_replay_sql

STREAM_BRONZE_PRICES = BRONZE_PRICES_INGEST

STREAM_NEWS_UPSERT = f"SELECT * EXCLUDE (outcome) FROM ({NEWS_UPSERT})"

STREAM_GOLD_ANALYTICS = GOLD_STOCK_ANALYTICS

STREAM_WATCHLIST_MIRROR = f"""
SELECT watchlist_id, ticker, target_buy_price, target_sell_price, notes, added_at, from_version AS commit_version
FROM ({WATCHLIST_HISTORY}) WHERE to_version IS NULL
"""

STREAM_CHANGE_COUNTS = """
SELECT change_type, ticker, count(*) AS change_count, max(commit_version) AS last_version
FROM watchlist_changes GROUP BY ALL
"""

STREAM_TOOL_METRICS = """
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start, tool_name, status, count(*) AS call_count,
       avg(execution_time_ms) AS avg_latency_ms, max(execution_time_ms) AS max_latency_ms
FROM agent_tool_calls GROUP BY ALL
"""

STREAM_MACD = f"""
SELECT ticker, count(*) OVER (PARTITION BY ticker) AS bar_count, * EXCLUDE (id, ticker) FROM ({EMA_MACD})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY snapshot_time DESC, id DESC) = 1
"""

STREAM_TARGET_ALERTS = f"""
WITH quoted AS (FROM watchlist_tickers JOIN ({LATEST_QUOTES}) USING (ticker) WHERE close_price <> 0)
SELECT watchlist_id, ticker, 'buy' AS side, target_buy_price AS target_price, close_price, snapshot_time
FROM quoted WHERE close_price <= nullif(target_buy_price, 0)
UNION ALL
SELECT watchlist_id, ticker, 'sell', target_sell_price, close_price, snapshot_time
FROM quoted WHERE close_price >= nullif(target_sell_price, 0)
"""

STREAM_WATCHLIST_COMMANDS = build_replay_sql(
    f"{FORM_COMMANDS} UNION ALL BY NAME SELECT * REPLACE ('Added from chat' AS notes) FROM ({CHAT_COMMANDS})"
)

STREAM_QUOTES_TO_SCREENER = f"""
WITH history AS MATERIALIZED (SELECT *, source_id AS id FROM ({PRICE_SNAPSHOT_APPEND}))
SELECT ticker, snapshot_count, origin, source_id, snapshot_time, newest.close_price,
       rated.* EXCLUDE (ticker, close_price)
FROM ({LATEST_QUOTES.replace("price_snapshots", "history")}) newest
JOIN (SELECT ticker, count(*) AS snapshot_count FROM history GROUP BY ticker) USING (ticker)
JOIN ({STOCK_SCREENER.replace("price_snapshots", "history")}) rated USING (ticker)
"""
