"""DuckDB reference queries for the research note and analysis report jobs."""

from marketlake.plans.common_sql import stable_id, strip_whitespace, to_utc

_KNOWN_COMPANY_REQUESTS = """
SELECT * FROM (SELECT DISTINCT * REPLACE (upper(ticker) AS ticker) FROM user_requests)
SEMI JOIN companies USING (ticker)
"""

NOTE_APPEND = f"""
SELECT request_id, {stable_id("note_", "request", "request_id")} AS note_id, user_id, ticker, title, content,
       [{strip_whitespace("tag")} FOR tag IN string_split(coalesce(tags, 'AI,Research'), ',') IF {strip_whitespace("tag")} <> '']
           AS tags,
       requested_at AS created_at
FROM ({_KNOWN_COMPANY_REQUESTS}) WHERE request_type = 'note' AND title IS NOT NULL AND content IS NOT NULL
"""

REPORT_APPEND = f"""
SELECT request_id, {stable_id("report_", "request", "request_id")} AS report_id, user_id, ticker,
       if(upper(recommendation) IN ('BUY', 'SELL'), upper(recommendation), 'HOLD') AS recommendation,
       summary, bull_case, bear_case, requested_at AS created_at
FROM ({_KNOWN_COMPANY_REQUESTS}) WHERE request_type = 'report' AND summary IS NOT NULL
"""

RECENT_NOTES = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, note_id)::INT AS note_rank,
       note_id, ticker, title, content, tags, created_at
FROM research_notes QUALIFY note_rank <= 6
"""

RECENT_REPORTS = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, report_id)::INT AS report_rank,
       report_id, ticker, recommendation, summary, bull_case, bear_case, created_at
FROM analysis_reports QUALIFY report_rank <= 6
"""

RESEARCH_EXPORT = f"""
SELECT 'note' AS doc_kind, note_id AS source_id, 'Research_Brief_' || ticker || '.md' AS file_name,
       '# Research Brief — ' || ticker || '\n**Title**: ' || title || '\n**Date**: '
       || strftime({to_utc("created_at")}, '%b %d, %H:%M') || '\n\n## Content\n' || content || '\n' AS body
FROM research_notes
UNION ALL
SELECT 'report', report_id, 'AI_Report_' || ticker || '.md',
       '# Investment Analysis Report — ' || ticker || '\n**Recommendation**: ' || recommendation || '\n**Date**: '
       || strftime({to_utc("created_at")}, '%Y-%m-%d') || '\n\n## Executive Summary\n' || summary
       || '\n\n## Bull Case\n' || coalesce(bull_case, '—') || '\n\n## Bear Case\n' || coalesce(bear_case, '—') || '\n'
FROM analysis_reports
"""
