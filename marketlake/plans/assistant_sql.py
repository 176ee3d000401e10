"""DuckDB reference queries for the prompt jobs."""

from marketlake.plans.watchlists_sql import build_replay_sql

_PROMPTS_WITH_TICKERS = r"""
SELECT *, if(len(known) > 0, known, guessed) AS tickers, tickers[1] AS primary_ticker
FROM (SELECT *, [ticker FOR ticker IN ['QVEX', 'ZORQ', 'XULM', 'VUXO', 'KZAV', 'JYNQ', 'WOQL', 'QZB', 'ZEVQ', 'XUNO']
                 IF list_contains(capitalised, ticker)] AS known,
             [word FOR word IN words IF regexp_full_match(word, '[A-Z]{2,5}') AND NOT list_contains(
                 string_split('ADD AND BUY CAN FOR GET HOLD MY NEWS NOTE RAG SELL SHOW THE THIS WITH', ' '), word)]
                 AS guessed
      FROM (SELECT DISTINCT request_id, user_id, watchlist_id, requested_at, lower(coalesce(prompt, '')) AS text,
                   regexp_extract_all(coalesce(prompt, ''), '[\pL\pN_]+') AS words,
                   [upper(word) FOR word IN words] AS capitalised
            FROM user_requests WHERE request_type = 'chat'))
"""

_ROUTED_PROMPTS = rf"""
SELECT request_id, user_id, watchlist_id, requested_at,
       CASE WHEN 'add' IN text AND (regexp_matches(text, 'watchlist|portfolio') OR len(tickers) > 0) THEN 'add'
            WHEN 'remove' IN text AND ('watchlist' IN text OR len(tickers) > 0) THEN 'remove'
            WHEN 'show' IN text AND regexp_matches(text, 'watchlist|portfolio') THEN 'show'
            WHEN 'note' IN text OR ('save' IN text AND 'research' IN text) THEN 'note'
            WHEN regexp_matches(text, 'report|recommend|analyze') THEN 'report'
            WHEN regexp_matches(text, 'news|search|rag|why|explain|about') THEN 'search' ELSE 'overview' END AS route,
       coalesce(primary_ticker, CASE WHEN route = 'remove' THEN 'QVEX'
                                     WHEN route NOT IN ('show', 'search') THEN 'ZORQ' END) AS ticker,
       primary_ticker IS NULL AND ticker IS NOT NULL AS ticker_defaulted,
       CASE WHEN route = 'add' THEN try_cast(regexp_extract(text, '[0-9]+(\.[0-9]+)?') AS DOUBLE) END
           AS target_buy_price,
       CASE WHEN route <> 'report' THEN NULL WHEN 'buy' IN text THEN 'BUY' WHEN 'sell' IN text THEN 'SELL'
            ELSE 'HOLD' END AS recommendation
FROM ({_PROMPTS_WITH_TICKERS})
"""

PROMPT_TICKERS = (
    f"SELECT request_id, tickers, primary_ticker FROM ({_PROMPTS_WITH_TICKERS})"
)

PROMPT_ROUTES = (
    f"SELECT * EXCLUDE (user_id, watchlist_id, requested_at) FROM ({_ROUTED_PROMPTS})"
)

CHAT_COMMANDS = f"""
SELECT *, route AS request_type, NULL::DOUBLE AS target_sell_price, 'Added by the assistant' AS notes
FROM ({_ROUTED_PROMPTS}) WHERE route IN ('add', 'remove')
"""

PROMPT_COMMAND_JOB = f"""
SELECT * EXCLUDE (last_request_id), last_request_id IS NOT NULL AS touched FROM ({build_replay_sql(CHAT_COMMANDS)})
"""
