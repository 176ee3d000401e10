"""DuckDB reference queries for the end-to-end refresh pipelines."""

from marketlake.plans.audit_sql import TOOL_CALL_METRICS
from marketlake.plans.changes_sql import WATCHLIST_CHANGE_COUNTS
from marketlake.plans.common_sql import CHANGE_PCT
from marketlake.plans.indexing_sql import build_chunks_query
from marketlake.plans.ingest_sql import BRONZE_NEWS_INGEST, BRONZE_PRICES_INGEST
from marketlake.plans.maintenance_sql import (
    COMPANY_UPSERT,
    NEWS_UPSERT,
    PRICE_SNAPSHOT_APPEND,
)
from marketlake.plans.prices_sql import build_gold_query
from marketlake.plans.watchlists_sql import WATCHLIST_SEED

QUOTES_TO_GOLD_JOB = build_gold_query(BRONZE_PRICES_INGEST)

_OUTPUT_TABLE_QUERIES = {
    "bronze_prices": BRONZE_PRICES_INGEST,
    "bronze_news": BRONZE_NEWS_INGEST,
    "silver_price_metrics": BRONZE_PRICES_INGEST,
    "gold_stock_analytics": QUOTES_TO_GOLD_JOB,
    "companies": COMPANY_UPSERT,
    "price_snapshots": PRICE_SNAPSHOT_APPEND,
    "news_articles": NEWS_UPSERT,
    "watchlists": WATCHLIST_SEED,
    "analytics_watchlist_changes": WATCHLIST_CHANGE_COUNTS,
    "analytics_agent_metrics": TOOL_CALL_METRICS,
    "news_embeddings": f"""
        SELECT embedding_id FROM news_embeddings UNION SELECT embedding_id FROM ({build_chunks_query(NEWS_UPSERT)})
    """,
}

SCHEDULED_REFRESH_JOB = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM ({query})"
    for table, query in _OUTPUT_TABLE_QUERIES.items()
)

REFRESH_CHANGE_FEEDS = f"""
WITH bronze AS (
    SELECT *, (snapshot_time >= TIMESTAMPTZ '2025-07-07 00:00:00+00')::INT AS run FROM ({BRONZE_PRICES_INGEST})
), written AS (
    SELECT 'silver_price_metrics' AS table_name, run, response_id::VARCHAR AS row_key, ticker, snapshot_time,
           open_price, high_price, low_price, close_price, volume, high_price - low_price AS daily_spread,
           {CHANGE_PCT} AS price_change_pct, avg(close_price) OVER last_five AS sma_5
    FROM bronze WINDOW last_five AS (PARTITION BY run, ticker ORDER BY snapshot_time, response_id ROWS 4 PRECEDING)
    UNION ALL BY NAME
    SELECT 'gold_stock_analytics' AS table_name, ticker AS row_key, *
    FROM (SELECT 0 AS run, * FROM ({build_gold_query("FROM bronze WHERE run = 0")})
          UNION ALL SELECT 1, * FROM ({build_gold_query("FROM bronze WHERE run = 1")}))
    UNION ALL BY NAME
    SELECT 'watchlists' AS table_name, unnest([0, 1]) AS run, watchlist_id AS row_key, * EXCLUDE (watchlist_id, seeded)
    FROM ({WATCHLIST_SEED})
)
SELECT table_name, run::BIGINT AS commit_version, 'insert' AS change_type, * EXCLUDE (table_name, run) FROM written
UNION ALL
SELECT table_name, 1, 'delete', * EXCLUDE (table_name, run) FROM written WHERE run = 0
"""

ON_DEMAND_REFRESH_JOB = f"""
WITH snapshots AS ({PRICE_SNAPSHOT_APPEND}), articles AS ({NEWS_UPSERT}), chunks AS ({build_chunks_query("FROM articles")})
SELECT ticker,
       (SELECT count(*) FROM snapshots WHERE ticker = listed.ticker AND origin = 'feed') AS snapshots_added,
       (SELECT count(*) FROM snapshots WHERE ticker = listed.ticker) AS snapshot_count,
       (SELECT count(*) FROM articles WHERE ticker = listed.ticker AND outcome = 'inserted') AS articles_added,
       (SELECT count(*) FROM articles WHERE ticker = listed.ticker) AS article_count,
       (SELECT count(*) FROM chunks WHERE ticker = listed.ticker) AS chunk_count
FROM (SELECT DISTINCT ticker FROM watchlist_tickers) listed
"""
