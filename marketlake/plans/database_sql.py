"""DuckDB reference query for the database sink job."""

DATABASE_SINK = """
SELECT ticker, count(*) AS row_count, count(*) - count(open_price) AS null_open_count,
       sum(volume)::BIGINT AS total_volume, max(close_price) AS max_close,
       min(snapshot_time) AS first_time, max(snapshot_time) AS last_time
FROM price_snapshots GROUP BY ticker
"""
