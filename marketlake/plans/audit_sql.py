"""DuckDB reference queries for the audit jobs."""

TOOL_CALL_METRICS = """
SELECT tool_name, status, count(*) AS call_count, avg(execution_time_ms) AS avg_latency_ms
FROM agent_tool_calls GROUP BY ALL
"""

RECENT_TOOL_CALLS = """
SELECT row_number() OVER (ORDER BY created_at DESC, call_id)::INT AS call_rank,
       call_id, tool_name, parameters, status, execution_time_ms, created_at
FROM agent_tool_calls QUALIFY call_rank <= 10
"""
