"""DuckDB reference queries for the news jobs."""

from marketlake.plans.common_sql import CHANGE_PCT, SENTIMENT_LABEL, to_utc

_NEWEST_FIRST = "ORDER BY published_utc DESC NULLS FIRST, article_id"
_HEADLINE_COLUMNS = "title, publisher, published_utc, sentiment, article_url"

NEWS_CARDS = f"""
SELECT article_id, ticker, title, coalesce(publisher, '—') AS publisher, coalesce(article_url, '#') AS article_url,
       {SENTIMENT_LABEL} AS sentiment_label,
       coalesce(strftime({to_utc("published_utc")}, '%Y-%m-%d'), '—') AS date_label,
       coalesce(strftime({to_utc("published_utc")}, '%b %d, %H:%M'), '—') AS time_label
FROM news_articles
"""

TICKER_NEWS_FEED = f"""
SELECT ticker, row_number() OVER (PARTITION BY ticker {_NEWEST_FIRST})::INT AS feed_rank, article_id, {_HEADLINE_COLUMNS}
FROM news_articles QUALIFY feed_rank <= 15
"""

MARKET_NEWS_FEED = f"""
SELECT row_number() OVER ({_NEWEST_FIRST})::INT AS feed_rank, article_id, ticker, {_HEADLINE_COLUMNS}
FROM news_articles QUALIFY feed_rank <= 25
"""

WATCHLIST_NEWS = f"""
SELECT watchlist_id, row_number() OVER (PARTITION BY watchlist_id {_NEWEST_FIRST})::INT AS feed_rank,
       article_id, ticker, {_HEADLINE_COLUMNS}
FROM watchlist_tickers JOIN news_articles USING (ticker) QUALIFY feed_rank <= 20
"""

SENTIMENT_PRICE_DAILY = f"""
WITH tallies AS (
    SELECT ticker, {to_utc("published_utc")}::DATE AS news_date,
           count(*) FILTER (label = 'BULLISH') AS bullish_count, count(*) FILTER (label = 'BEARISH') AS bearish_count,
           count(*) FILTER (label = 'NEUTRAL') AS neutral_count,
           (bullish_count - bearish_count) / count(*) AS net_sentiment
    FROM (SELECT *, {SENTIMENT_LABEL} AS label FROM news_articles WHERE published_utc IS NOT NULL)
    GROUP BY ticker, news_date
), moves AS (
    SELECT ticker, {to_utc("snapshot_time")}::DATE AS news_date, avg({CHANGE_PCT}) AS avg_change_pct
    FROM price_snapshots GROUP BY ALL
)
SELECT * FROM tallies LEFT JOIN moves USING (ticker, news_date)
"""
