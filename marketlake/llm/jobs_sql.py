"""Brute-force DuckDB reference queries for the corpus job results that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n:n + {{shingle_words}} - 1], ' ')
                                    FOR n IN range(1, greatest(len(words) - {{shingle_words}} + 2, 2))]) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL.format(text=_ASCII_LOWER_SQL)} AS words FROM documents) WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS via FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON via = one
)
SELECT doc_id, n_shingles, min(via) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAR_DUPLICATES = f"SELECT *, doc_id = component_id AS kept FROM ({_COMPONENTS_SQL.format(shingle_words=5)})"

JACCARD_COMPONENTS = _COMPONENTS_SQL.format(shingle_words=4)

TEXT_STATS = rf"""
WITH split AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format(text="text")} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
           unnest([array_to_string(words[n:n + 7], ' ') FOR n IN range(1, len(words) - 6)]) AS wording
    FROM split
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1), range(8) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
