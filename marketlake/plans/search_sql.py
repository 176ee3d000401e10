"""DuckDB reference queries for the search jobs, using brute-force search."""

from marketlake.plans.common_sql import (
    LATEST_QUOTES,
    RUN_TIME,
    to_decimal,
    stable_id,
    strip_whitespace,
)

_TICKER_FILTER = f"CASE WHEN {strip_whitespace('ticker')} <> '' THEN upper(ticker) END"
_CHUNKS_WITH_ARTICLES = (
    "FROM news_embeddings SEMI JOIN news_articles USING (article_id)"
)


def _build_candidates_sql(
    chunks_sql: str, ticker_filter: str, top_k: str = "coalesce(top_k, 5)"
) -> str:
    is_nonzero_vector = (
        "list_inner_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0"
    )
    return f"""
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(similarity_score, 9) DESC, embedding_id) AS place
    FROM (SELECT query_id, k, c.* EXCLUDE (embedding),
                 list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS similarity_score
          FROM (SELECT *, {ticker_filter} AS scope, {top_k} AS k FROM search_queries WHERE {is_nonzero_vector}) q
          JOIN (FROM ({chunks_sql}) WHERE {is_nonzero_vector}) c ON scope IS NULL OR scope = c.ticker)
    QUALIFY place <= greatest(15, 3 * k)
    """


def _hits(ticker_filter: str, top_k: str) -> str:
    return f"""
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY reranked_score DESC, place)::INT AS hit_rank,
           embedding_id, article_id, scored.ticker, chunk_index, chunk_text, similarity_score, reranked_score,
           title, article_url, publisher, published_utc, sentiment
    FROM (SELECT *, round(similarity_score * if(place = min(place) OVER (PARTITION BY query_id, article_id), 1, 0.925),
                          4) AS reranked_score
          FROM ({_build_candidates_sql(_CHUNKS_WITH_ARTICLES, ticker_filter, top_k)})) scored
    JOIN news_articles USING (article_id)
    QUALIFY hit_rank <= k
    """


_SELECT_HITS = "SELECT query_id, place::INT AS hit_rank, embedding_id, article_id, ticker, similarity_score"

COSINE_TOPK = f"{_SELECT_HITS} FROM ({_build_candidates_sql('FROM news_embeddings', 'NULL::VARCHAR')})"

COSINE_TOPK_FILTERED = f"{_SELECT_HITS} FROM ({_build_candidates_sql('FROM news_embeddings', _TICKER_FILTER)})"

SEMANTIC_SEARCH = _hits(_TICKER_FILTER, "coalesce(top_k, 5)")

KEYWORD_SEARCH = r"""
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY article_id)::INT AS hit_rank, article_id, a.ticker,
       title, description AS chunk_text, 0.88::DOUBLE AS similarity_score, 0.88::DOUBLE AS reranked_score,
       article_url, publisher, published_utc, sentiment
FROM (SELECT *, '%' || lower(query_text) || '%' AS pattern FROM search_queries)
JOIN news_articles a ON lower(title) LIKE pattern ESCAPE '\' OR lower(description) LIKE pattern ESCAPE '\'
QUALIFY hit_rank <= coalesce(top_k, 5)
"""

SEARCH_DIGEST = f"""
SELECT query_id, count(hit_rank)::INT AS hit_count, if(hit_count = 0, 'EMPTY', 'SUCCESS') AS status,
       CASE WHEN hit_count = 0 THEN 'No news articles found matching query ''' || query_text || '''.'
       ELSE 'Found ' || hit_count || ' relevant news articles:' || string_agg(
           '\n- [' || hits.ticker || '] ' || title || ' (MMR Score: ' || round({to_decimal("reranked_score")}, 2)
           || ', Sentiment: ' || coalesce(sentiment, 'None') || ')\n  Publisher: ' || coalesce(publisher, 'None')
           || ' | Citation URL: ' || coalesce(article_url, 'None') || '\n  Snippet: ' || left(chunk_text, 200) || '...',
           '' ORDER BY hit_rank) END AS digest
FROM search_queries LEFT JOIN ({_hits(_TICKER_FILTER, "4")}) hits USING (query_id)
GROUP BY query_id, query_text
"""

HITS_TO_NOTES = f"""
SELECT query_id, hit_rank, {stable_id("note_", "hit", "user_id", "query_id", "embedding_id")} AS note_id, user_id,
       ticker, 'RAG: ' || left(title, 50) AS title, left(chunk_text, 400) AS content, ['RAG', 'AI_Export'] AS tags,
       {RUN_TIME} AS created_at
FROM (SELECT *, 'default_user' AS user_id FROM ({SEMANTIC_SEARCH}))
"""

MARKET_OVERVIEW = f"""
WITH asked AS (SELECT query_id, coalesce({_TICKER_FILTER}, 'ZORQ') AS ticker FROM search_queries), lists AS (
    SELECT query_id, list(embedding_id ORDER BY hit_rank) AS ids, list(title ORDER BY hit_rank) AS titles,
           list(reranked_score ORDER BY hit_rank) AS scores
    FROM ({_hits(f"coalesce({_TICKER_FILTER}, 'ZORQ')", "4")}) GROUP BY query_id
)
SELECT query_id, ticker, coalesce(name, ticker) AS company_name, if(name IS NULL, 'N/A', sector) AS sector, pe_ratio,
       close_price, volume, snapshot_time,
       coalesce(ids, []) AS hit_ids, coalesce(titles, []) AS hit_titles, coalesce(scores, []) AS hit_scores
FROM asked LEFT JOIN companies USING (ticker) LEFT JOIN ({LATEST_QUOTES}) USING (ticker)
LEFT JOIN lists USING (query_id)
"""
