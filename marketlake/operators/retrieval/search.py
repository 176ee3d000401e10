"""Exact cosine similarity search over the chunk index, batched across a table of queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from marketlake.execution import collect_if_small
from marketlake.functions.numbers import format_fixed_point
from marketlake.functions.text import (
    concat_ordered,
    collect_list_ordered,
    fill_null,
    render_template,
    normalize_ticker_filter,
)
from marketlake.functions.vectors import is_nonzero_vector, to_matrix, l2_normalize_rows
from marketlake.operators import audit
from marketlake.operators.retrieval.matching import TIE_DECIMALS, find_best_matches

DEFAULT_TOP_K = 5
DIGEST_HITS = 4

# A top-k search retrieves 3 * k candidates for reranking, with a minimum of 15.
CANDIDATES_PER_HIT = 3
MIN_CANDIDATES = 15

# Score multiplier for every chunk of an article except its highest-ranked one.
REPEAT_PENALTY_FACTOR = 0.925

CHUNK_COLUMNS = ("article_id", "ticker", "chunk_index", "chunk_text")
CITATION_COLUMNS = ("title", "article_url", "publisher", "published_utc", "sentiment")

NO_HITS_TEMPLATE = "No news articles found matching query '{query_text}'."
HITS_FOUND_TEMPLATE = "Found {hit_count} relevant news articles:\n{citations}"
HIT_TEMPLATE = (
    "- [{ticker}] {title} (MMR Score: {score}, Sentiment: {sentiment})\n"
    "  Publisher: {publisher} | Citation URL: {article_url}\n"
    "  Snippet: {snippet}..."
)

_SNIPPET_LENGTH = 200
_MAX_BROADCAST_ORPHANS = 200_000


class CosineScorer:
    """Computes cosine similarities in double precision with a single matrix multiplication."""

    def __init__(self, searches: pa.Table) -> None:
        self.directions = self.prepare(searches)

    def prepare(self, items: pa.RecordBatch | pa.Table) -> np.ndarray:
        return l2_normalize_rows(to_matrix(items["embedding"]))

    def scores(
        self, search_indices: np.ndarray, prepared_items: np.ndarray
    ) -> np.ndarray:
        return self.directions[search_indices] @ prepared_items.T


def prepare_searches(queries: DataFrame, within_ticker: bool = True) -> DataFrame:
    """Return the queries that have a nonzero embedding, with their `scope` and candidate count (`wanted`)."""
    top_k = fill_null("top_k", DEFAULT_TOP_K)
    return queries.filter(is_nonzero_vector("embedding")).select(
        "query_id",
        top_k.alias("top_k"),
        greatest(top_k.cast("bigint") * CANDIDATES_PER_HIT, lit(MIN_CANDIDATES)).alias(
            "wanted"
        ),
        (
            normalize_ticker_filter("ticker")
            if within_ticker
            else lit(None).cast("string")
        ).alias("scope"),
        "embedding",
    )


def retrieve_candidates(
    index: DataFrame,
    queries: DataFrame,
    within_ticker: bool = True,
    carry: Sequence[str] = ("article_id", "ticker"),
    details: DataFrame | None = None,
) -> DataFrame:
    """Return each query's nearest chunks, ranked by `hit_rank`. Only nonzero embeddings are used on either side."""
    columns = dict.fromkeys(["embedding_id", "embedding", *carry])
    chunks = index.filter(is_nonzero_vector("embedding")).select(
        *columns, col("ticker").alias("scope")
    )
    matches = find_best_matches(
        chunks,
        prepare_searches(queries, within_ticker),
        CosineScorer,
        "embedding_id",
        carry,
        details,
    )
    return matches.withColumnRenamed("score", "similarity_score")


def find_nearest_chunks(
    index: DataFrame, queries: DataFrame, within_ticker: bool
) -> DataFrame:
    """Return the output of `retrieve_candidates`, projected to the report columns."""
    candidates = retrieve_candidates(index, queries, within_ticker)
    return candidates.select(
        "query_id",
        "hit_rank",
        "embedding_id",
        "article_id",
        "ticker",
        "similarity_score",
    )


def with_citations(chunks: DataFrame, articles: DataFrame) -> DataFrame:
    """Add the citation columns to each chunk, dropping chunks with no matching article."""
    return chunks.join(
        articles.select("article_id", *CITATION_COLUMNS), "article_id"
    ).select(*chunks.columns, *CITATION_COLUMNS)


def rerank(
    candidates: DataFrame, penalty_factor: float = REPEAT_PENALTY_FACTOR
) -> DataFrame:
    """Return each query's `top_k` candidates after penalising all but the best chunk of each article."""
    rank_in_article = row_number().over(
        Window.partitionBy("query_id", "article_id").orderBy("hit_rank")
    )
    score = F.round(
        col("similarity_score")
        * when(rank_in_article == 1, 1.0).otherwise(penalty_factor),
        4,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("reranked_score"), "hit_rank")
    )
    reranked = candidates.withColumn("reranked_score", score).withColumn(
        "hit_rank", rank
    )
    return reranked.filter(col("hit_rank") <= col("top_k"))


def find_semantic_hits(
    index: DataFrame, articles: DataFrame, queries: DataFrame, top_k: int | None = None
) -> DataFrame:
    """Return each query's reranked hits with their citations. If given, `top_k` overrides the per-query value."""
    if top_k is not None:
        queries = queries.withColumn("top_k", lit(top_k))
    citations = articles.select("article_id", *CITATION_COLUMNS)
    return select_reranked_hits(
        retrieve_candidates(
            drop_orphan_chunks(index, articles),
            queries,
            carry=CHUNK_COLUMNS,
            details=citations,
        )
    )


def select_reranked_hits(candidates: DataFrame) -> DataFrame:
    """Rerank the candidates and return the hits. The input must include `CHUNK_COLUMNS` and `CITATION_COLUMNS`."""
    return rerank(candidates.repartition("query_id")).select(
        "query_id",
        "hit_rank",
        "embedding_id",
        *CHUNK_COLUMNS,
        "similarity_score",
        "reranked_score",
        *CITATION_COLUMNS,
    )


def compare_hits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each article in a query's hits as 'entered', 'left' or 'stayed', with its best rank before and after."""
    best_before, best_after = (
        hits.groupBy("query_id", "article_id").agg(
            F.min(struct("hit_rank", "ticker", "title")).alias(name)
        )
        for hits, name in ((before, "old"), (after, "new"))
    )
    old, new = col("old"), col("new")
    return best_before.join(best_after, ["query_id", "article_id"], "full").select(
        "query_id",
        "article_id",
        *(coalesce(new, old)[name].alias(name) for name in ("ticker", "title")),
        when(old.isNull(), "entered")
        .when(new.isNull(), "left")
        .otherwise("stayed")
        .alias("change"),
        old["hit_rank"].alias("rank_before"),
        new["hit_rank"].alias("rank_after"),
    )


def get_searchable_tickers(index: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the distinct tickers that have a chunk with a nonzero embedding and a matching article."""
    chunks = index.filter(is_nonzero_vector("embedding")).select("article_id", "ticker")
    return chunks.join(articles, "article_id", "left_semi").select("ticker").distinct()


def drop_orphan_chunks(index: DataFrame, articles: DataFrame) -> DataFrame:
    """Drop chunks with no matching article. Orphans are usually few enough to broadcast, so only ids are shuffled."""
    orphan_ids = index.select("article_id").join(articles, "article_id", "left_anti")
    collected_ids = collect_if_small(orphan_ids, _MAX_BROADCAST_ORPHANS)
    if collected_ids is None:
        return index.join(articles, "article_id", "left_semi")
    return index.join(
        broadcast(index.sparkSession.createDataFrame(collected_ids, orphan_ids.schema)),
        "article_id",
        "left_anti",
    )


def build_digests(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """Add `hit_count`, `status` and `digest` (the hits formatted as a citation list) to each query."""
    citation_text = render_template(
        HIT_TEMPLATE,
        null_as="None",
        score=format_fixed_point(col("reranked_score"), 2),
        snippet=substring("chunk_text", 1, _SNIPPET_LENGTH),
    )
    hit_summaries = hits.groupBy("query_id").agg(
        count("*").cast("int").alias("hit_count"),
        concat_ordered(citation_text, "hit_rank").alias("citations"),
    )
    has_hits = col("citations").isNotNull()
    return queries.join(hit_summaries, "query_id", "left").select(
        *queries.columns,
        fill_null("hit_count", 0).alias("hit_count"),
        when(has_hits, audit.SUCCESS).otherwise(audit.EMPTY).alias("status"),
        when(has_hits, render_template(HITS_FOUND_TEMPLATE))
        .otherwise(render_template(NO_HITS_TEMPLATE))
        .alias("digest"),
    )


def with_hit_lists(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """Add each query's hit ids, titles and scores as arrays in rank order. Queries without hits get empty arrays."""
    source_columns = {
        "hit_ids": "embedding_id",
        "hit_titles": "title",
        "hit_scores": "reranked_score",
    }
    hit_lists = hits.groupBy("query_id").agg(
        *(
            collect_list_ordered(column, "hit_rank").alias(name)
            for name, column in source_columns.items()
        )
    )
    return queries.join(hit_lists, "query_id", "left").withColumns(
        {name: coalesce(name, array()) for name in source_columns}
    )


def build_audit_rows(digests: DataFrame, user_id: str, now: datetime) -> DataFrame:
    """Build one audit row for each row that `build_digests` returned in a run."""
    tool_calls = digests.withColumns(
        {
            "user_id": lit(user_id),
            "run": lit(f"{user_id} {now.timestamp()}"),
            "tool_name": lit(audit.SEARCH_NEWS),
            "created_at": lit(now),
        }
    )
    return audit.log_rows(
        tool_calls, [audit.SEARCH_NEWS], "search", "run", "query_id"
    ).drop("run")


def select_by_mmr(
    index: DataFrame, queries: DataFrame, relevance_weight: float = 0.7
) -> DataFrame:
    """Select each query's `top_k` chunks by maximal marginal relevance (Carbonell and Goldstein, 1998).

    Each step trades off a candidate's similarity to the query against its maximum similarity to the selected chunks.
    Each group contains only one query's candidates, so its size does not depend on the size of the index.
    """

    def select_for_query(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("hit_rank")
        vectors = l2_normalize_rows(to_matrix(candidates["embedding"]))
        relevance = relevance_weight * candidates["similarity_score"].to_numpy()
        selected_indices, scores = [], []
        for _ in range(min(candidates["top_k"][0].as_py(), candidates.num_rows)):
            redundancy = (
                (vectors @ vectors[selected_indices].T).max(axis=1)
                if selected_indices
                else 0.0
            )
            marginal_relevance = relevance - (1 - relevance_weight) * redundancy
            marginal_relevance[selected_indices] = -np.inf
            selected_indices.append(
                int(marginal_relevance.round(TIE_DECIMALS).argmax())
            )
            scores.append(marginal_relevance[selected_indices[-1]])
        projected = candidates.select(
            ["query_id", "embedding_id", "article_id", "similarity_score"]
        )
        return (
            projected.take(pa.array(selected_indices, pa.int64()))
            .add_column(
                1, "pick_no", pa.array(range(1, len(selected_indices) + 1), pa.int32())
            )
            .append_column("mmr_score", pa.array(scores, pa.float64()))
        )

    schema = (
        "query_id bigint, pick_no int, embedding_id string, article_id string, "
        "similarity_score double, mmr_score double"
    )
    return (
        retrieve_candidates(index, queries, carry=["article_id", "embedding"])
        .groupBy("query_id")
        .applyInArrow(select_for_query, schema)
    )
