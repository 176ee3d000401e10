"""DuckDB reference queries for the change feed jobs."""

from marketlake.plans.common_sql import RUN_TIME

_ENTRY_COLUMNS = (
    "watchlist_id, ticker, target_buy_price, target_sell_price, notes, added_at"
)

_EFFECTIVE_CHANGES = """
SELECT * FROM watchlist_changes WHERE change_type IN ('update_postimage', 'insert', 'delete')
QUALIFY row_number() OVER (PARTITION BY watchlist_id, ticker, commit_version
                           ORDER BY list_position(['update_postimage', 'insert', 'delete'], change_type)) = 1
"""

_NEXT_VERSION = "(SELECT coalesce(max(commit_version) + 1, 0) FROM watchlist_changes)"

WATCHLIST_HISTORY = f"""
SELECT {_ENTRY_COLUMNS}, commit_version AS from_version, lead(commit_version) OVER by_version AS to_version,
       commit_timestamp AS valid_from, lead(commit_timestamp) OVER by_version AS valid_to
FROM ({_EFFECTIVE_CHANGES})
WINDOW by_version AS (PARTITION BY watchlist_id, ticker ORDER BY commit_version)
QUALIFY change_type <> 'delete'
"""

_CURRENT_REPLICA = (
    f"SELECT {_ENTRY_COLUMNS} FROM ({WATCHLIST_HISTORY}) WHERE to_version IS NULL"
)

WATCHLIST_AS_OF = f"""
SELECT {_ENTRY_COLUMNS} FROM ({WATCHLIST_HISTORY}) WHERE from_version <= 20 AND (to_version IS NULL OR to_version > 20)
"""

WATCHLIST_LAKE_SYNC = f"""
WITH old_copy AS ({_CURRENT_REPLICA}), differing AS (
    SELECT *, false AS is_new FROM (FROM old_copy EXCEPT FROM watchlist_tickers)
    UNION ALL
    SELECT *, true FROM (FROM watchlist_tickers EXCEPT FROM old_copy)
)
SELECT {_ENTRY_COLUMNS},
       CASE WHEN count(*) OVER (PARTITION BY watchlist_id, ticker) = 2
            THEN if(is_new, 'update_postimage', 'update_preimage') ELSE if(is_new, 'insert', 'delete') END
           AS change_type,
       {_NEXT_VERSION} AS commit_version
FROM differing
"""

WATCHLIST_LAKE_OVERWRITE = f"""
SELECT *, 'delete' AS change_type, {_NEXT_VERSION} AS commit_version FROM ({_CURRENT_REPLICA})
UNION ALL
SELECT *, 'insert', {_NEXT_VERSION} FROM watchlist_tickers
"""

CHANGE_FEED_READ = """
SELECT 0::BIGINT AS starting_version, * FROM watchlist_changes WHERE commit_version >= 0
UNION ALL
SELECT 20, * FROM watchlist_changes WHERE commit_version >= 20
"""

WATCHLIST_CHANGE_COUNTS = "SELECT change_type, ticker, count(*) AS change_count FROM watchlist_changes GROUP BY ALL"

CHANGE_ANALYTICS_JOB = f"""
SELECT count(*) AS watchlists_cdf_records, (SELECT count(*) FROM agent_tool_calls) AS agent_tools_cdf_records,
       count(*) FILTER (change_type = 'insert') AS insert_count,
       count(*) FILTER (change_type = 'update_postimage') AS update_count,
       count(*) FILTER (change_type = 'delete') AS delete_count,
       (SELECT count(*) FROM watchlist_tickers) + (SELECT count(*) FROM research_notes)
           + (SELECT count(*) FROM analysis_reports) AS tracked_rows,
       {RUN_TIME} AS processed_at, 'SUCCESS' AS status
FROM watchlist_changes WHERE commit_version >= 0
"""
