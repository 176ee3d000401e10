"""DuckDB reference queries for the indexing results that do not require an encoder."""

from marketlake.plans.common_sql import RUN_TIME
from marketlake.plans.maintenance_sql import NEWS_UPSERT


def build_chunks_query(articles_query: str) -> str:
    return f"""
    SELECT 'emb_' || article_id || '_' || place AS embedding_id, article_id, ticker, place::INT AS chunk_index,
           total::INT AS total_chunks, substring(text, place * 250 + 1, 300) AS chunk_text, publisher
    FROM (SELECT *, unnest(range(total)) AS place
          FROM (SELECT *, concat('Ticker: ', ticker, ' | Publisher: ', publisher, ' | Title: ', title,
                                 ' | Analysis: ', description, ' ', sentiment_reasoning) AS text,
                       if(length(text) <= 300, 1, (length(text) + 249) // 250) AS total
                FROM ({articles_query})))
    """


ARTICLE_CHUNKS = build_chunks_query("FROM news_articles")

MERGED_INDEX_WITHOUT_VECTORS = f"""
SELECT embedding_id, coalesce(stored.article_id, fresh.article_id) AS article_id,
       coalesce(stored.ticker, fresh.ticker) AS ticker, coalesce(stored.chunk_index, fresh.chunk_index) AS chunk_index,
       coalesce(fresh.chunk_text, stored.chunk_text) AS chunk_text,
       if(fresh.ticker IS NULL, created_at, {RUN_TIME}) AS created_at,
       CASE WHEN fresh.ticker IS NULL THEN 'kept' WHEN stored.ticker IS NULL THEN 'inserted' ELSE 'updated' END
           AS outcome
FROM news_embeddings stored FULL JOIN ({ARTICLE_CHUNKS}) fresh USING (embedding_id)
"""

NEWS_INDEX_REFRESH = f"""
SELECT embedding_id, article_id, chunk_index,
       CASE WHEN stored.ticker IS NULL THEN 'added' WHEN fresh.ticker IS NULL THEN 'dropped'
            WHEN stored.chunk_text <> fresh.chunk_text THEN 'changed' ELSE 'unchanged' END AS outcome,
       fresh.chunk_text
FROM ({ARTICLE_CHUNKS}) stored FULL JOIN ({build_chunks_query(NEWS_UPSERT)}) fresh USING (embedding_id, article_id, chunk_index)
"""

VECTOR_NORMALIZE = """
SELECT embedding_id, norm, [coalesce(value / nullif(norm, 0), value)::FLOAT FOR value IN embedding] AS embedding
FROM (SELECT *, sqrt(list_inner_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm FROM news_embeddings)
"""

CHUNK_CITATIONS = """
SELECT embedding_id, article_id, chunks.ticker, chunk_index, chunk_text,
       title, article_url, publisher, published_utc, sentiment
FROM news_embeddings chunks JOIN news_articles USING (article_id)
"""
