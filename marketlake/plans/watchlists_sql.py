"""DuckDB reference queries for the jobs that modify watchlists."""

from marketlake.plans.common_sql import RUN_TIME, strip_whitespace

FORM_REQUESTS = rf"""
SELECT *, coalesce(regexp_full_match(ticker, '\pL+'), false) AS is_valid
FROM (SELECT DISTINCT * REPLACE (upper({strip_whitespace("ticker")}) AS ticker), user_requests.ticker AS raw_ticker
      FROM user_requests)
"""

_REQUEST_ORDER_WINDOW = (
    "PARTITION BY watchlist_id, ticker ORDER BY requested_at, request_id"
)


def build_replay_sql(commands_sql: str) -> str:
    """Build a query that applies add, edit and remove commands sequentially and returns the final entries."""
    return f"""
    WITH RECURSIVE steps AS MATERIALIZED (SELECT *, row_number() OVER ({_REQUEST_ORDER_WINDOW}) AS n FROM ({commands_sql})), states AS (
        SELECT watchlist_id, ticker, 0::BIGINT AS n, target_buy_price, target_sell_price, notes, added_at,
               NULL::BIGINT AS last_request_id
        FROM watchlist_tickers FULL JOIN (SELECT DISTINCT watchlist_id, ticker FROM steps) USING (watchlist_id, ticker)
        UNION ALL
        SELECT s.watchlist_id, s.ticker, s.n,
               if(request_type = 'edit', coalesce(s.target_buy_price, 0), s.target_buy_price),
               if(request_type = 'edit', coalesce(s.target_sell_price, 0), s.target_sell_price),
               if(request_type = 'edit', coalesce(s.notes, ''), s.notes),
               CASE request_type WHEN 'add' THEN coalesce(added_at, requested_at) WHEN 'edit' THEN added_at END,
               request_id
        FROM states
        JOIN steps s ON s.watchlist_id = states.watchlist_id AND s.ticker = states.ticker AND s.n = states.n + 1
    )
    SELECT * EXCLUDE (n) FROM states
    QUALIFY n = max(n) OVER (PARTITION BY watchlist_id, ticker) AND added_at IS NOT NULL
    """


WATCHLIST_SEED = f"""
SELECT *, false AS seeded FROM watchlist_tickers
UNION ALL
SELECT 'default_watchlist', ticker, buy, sell, 'Starter entry', {RUN_TIME}, true
FROM (VALUES ('ZORQ', 115, 145), ('XULM', 420, 480), ('QVEX', 210, 240)) seeds(ticker, buy, sell)
WHERE ticker NOT IN (SELECT ticker FROM watchlist_tickers WHERE watchlist_id = 'default_watchlist')
"""

TICKER_VALIDATE = f"SELECT request_id, raw_ticker, ticker, is_valid FROM ({FORM_REQUESTS}) WHERE request_type = 'add'"

WATCHLIST_UPSERT = f"""
SELECT applied.* EXCLUDE (last_request_id),
       CASE WHEN stored.ticker IS NULL THEN 'inserted' WHEN last_request_id IS NULL THEN 'kept' ELSE 'updated' END
           AS outcome
FROM ({build_replay_sql(f"FROM ({FORM_REQUESTS}) WHERE request_type = 'add' AND is_valid")}) applied
LEFT JOIN watchlist_tickers stored USING (watchlist_id, ticker)
"""

WATCHLIST_BULK_UPDATE = f"""
SELECT * EXCLUDE (last_request_id), last_request_id IS NOT NULL AS edited
FROM ({build_replay_sql(f"FROM ({FORM_REQUESTS}) WHERE request_type = 'edit'")})
"""

WATCHLIST_DELETE = f"""
SELECT request_id, watchlist_id, ticker,
       if(added_at IS NOT NULL AND row_number() OVER ({_REQUEST_ORDER_WINDOW}) = 1, 'SUCCESS', 'NOT_FOUND') AS status
FROM ({FORM_REQUESTS}) LEFT JOIN watchlist_tickers USING (watchlist_id, ticker)
WHERE request_type = 'remove'
"""

FORM_COMMANDS = f"FROM ({FORM_REQUESTS}) WHERE request_type IN ('edit', 'remove') OR (request_type = 'add' AND is_valid)"

WATCHLIST_REQUEST_REPLAY = build_replay_sql(FORM_COMMANDS)
