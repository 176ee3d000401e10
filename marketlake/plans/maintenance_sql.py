"""DuckDB reference queries for the table maintenance jobs."""

from marketlake.plans.common_sql import RUN_TIME
from marketlake.plans.ingest_sql import (
    BRONZE_NEWS_INGEST,
    BRONZE_PRICES_INGEST,
    LISTINGS,
)
from marketlake.plans.watchlists_sql import TICKER_VALIDATE
from marketlake.schemas import AGENT_TOOL_CALLS, COMPANY_TABLES, LANDED_TABLES

_TICKER_CHILD_TABLES = (
    "price_snapshots",
    "news_articles",
    "watchlist_tickers",
    "research_notes",
    "analysis_reports",
)
_CHECKED_TABLES = (*COMPANY_TABLES, AGENT_TOOL_CALLS, *LANDED_TABLES)

COMPANY_UPSERT = f"""
WITH updates AS (
    SELECT ticker, name, sector, industry, description, market_cap, pe_ratio, dividend_yield, fetched_at AS updated_at
    FROM ({LISTINGS}) WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC, item_index DESC) = 1
)
SELECT *, if(ticker IN (SELECT ticker FROM companies), 'updated', 'inserted') AS outcome FROM updates
UNION ALL
SELECT *, 'kept' FROM companies ANTI JOIN updates USING (ticker)
"""

COMPANY_ENSURE = f"""
SELECT *, false AS inserted FROM companies
UNION ALL BY NAME
SELECT ticker, ticker || ' Corp' AS name, {RUN_TIME} AS updated_at, true AS inserted
FROM (SELECT ticker FROM watchlist_tickers UNION SELECT ticker FROM price_snapshots
      UNION SELECT ticker FROM news_articles UNION SELECT ticker FROM ({TICKER_VALIDATE}) WHERE is_valid)
ANTI JOIN companies USING (ticker)
"""

PRICE_SNAPSHOT_APPEND = f"""
SELECT 'stored' AS origin, id AS source_id, * EXCLUDE (id) FROM price_snapshots
UNION ALL
SELECT 'feed', response_id, ticker, open_price, high_price, low_price, close_price, volume, snapshot_time
FROM ({BRONZE_PRICES_INGEST}) ANTI JOIN price_snapshots USING (ticker, snapshot_time)
QUALIFY response_id = max(response_id) OVER (PARTITION BY ticker, snapshot_time)
"""

NEWS_UPSERT = f"""
WITH turns AS (
    SELECT *, 0 AS turn FROM news_articles
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(sentiment_reasoning, 'Extracted via NLP pipeline.') AS sentiment_reasoning),
           fetched_at AS synced_at, row_number() OVER (ORDER BY fetched_at, response_id, item_index) AS turn
    FROM ({BRONZE_NEWS_INGEST})
)
SELECT article_id, first(ticker ORDER BY turn) AS ticker, last(title ORDER BY turn) AS title,
       last(description ORDER BY turn) AS description, first(article_url ORDER BY turn) AS article_url,
       first(publisher ORDER BY turn) AS publisher, first(author ORDER BY turn) AS author,
       first(published_utc ORDER BY turn) AS published_utc, last(sentiment ORDER BY turn) AS sentiment,
       first(sentiment_reasoning ORDER BY turn) AS sentiment_reasoning, last(synced_at ORDER BY turn) AS synced_at,
       CASE WHEN min(turn) > 0 THEN 'inserted' WHEN max(turn) > 0 THEN 'updated' ELSE 'kept' END AS outcome
FROM turns GROUP BY article_id
"""

_RULES = [
    *(
        (
            table.name,
            "primary_key",
            f"count(*) OVER (PARTITION BY {', '.join(table.key)}) > 1",
        )
        for table in _CHECKED_TABLES
    ),
    *(
        (
            table.name,
            "not_null",
            " OR ".join(f"{name} IS NULL" for name in table.required),
        )
        for table in _CHECKED_TABLES
    ),
    *(
        (table, "foreign_key", "ticker NOT IN (SELECT ticker FROM companies)")
        for table in _TICKER_CHILD_TABLES
    ),
    (
        "news_embeddings",
        "foreign_key",
        "article_id NOT IN (SELECT article_id FROM news_articles)",
    ),
    ("news_embeddings", "vector_length", "len(embedding) <> 384"),
]

CONSTRAINT_CHECK = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS checked_rows,
               count(*) FILTER (is_bad) AS bad_rows FROM (SELECT {violation_condition} AS is_bad FROM {table})"""
    for table, rule, violation_condition in _RULES
)

_IS_DELISTED = "ticker IN (FROM delisted_companies)"
_DELETE_CONDITIONS = {
    **dict.fromkeys(("companies", *_TICKER_CHILD_TABLES), _IS_DELISTED),
    "news_embeddings": f"article_id IN (SELECT article_id FROM news_articles WHERE {_IS_DELISTED})",
}

COMPANY_CASCADE_DELETE = f"""
WITH delisted_companies AS (SELECT ticker FROM companies INTERSECT SELECT ticker FROM ({LISTINGS}) WHERE delisted)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (goes) AS rows_deleted,
               count(*) FILTER (NOT goes) AS rows_after FROM (SELECT {delete_condition} AS goes FROM {table})"""
    for table, delete_condition in _DELETE_CONDITIONS.items()
)

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("companies", *_TICKER_CHILD_TABLES, "news_embeddings")
)
