"""Jobs that build and update the news search index, and cluster and project its embeddings.

The `encoder` parameter defaults to the sentence model configured on the session, falling back to the word encoder.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketlake import defaults
from marketlake.execution import repartition_small_input
from marketlake.functions.vectors import is_nonzero_vector, l2_normalize
from marketlake.operators.retrieval import chunks, learning, search
from marketlake.operators.retrieval.encoders import (
    Encoder,
    HashEncoder,
    get_configured_encoder,
    encode_text,
)
from marketlake.plans.maintenance import news_upsert
from marketlake.schemas import NEWS_ARTICLES, NEWS_EMBEDDINGS
from marketlake.sources import merges
from marketlake.sources.lake import Lake
from marketlake.sources.search_index import SearchSpace

MAP_PROJECTION_TABLE = "map_projection"

log = logging.getLogger(__name__)


def article_chunks(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    size: int = chunks.CHUNK_SIZE,
    overlap: int = chunks.CHUNK_OVERLAP,
) -> DataFrame:
    """Preview how articles would be chunked, to tune chunk sizes without the cost of computing embeddings."""
    return chunks.article_chunks(
        Lake(spark, data_dir, lake_dir).read(NEWS_ARTICLES), size, overlap
    )


def news_index_build(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Rebuild the index from all articles and overwrite `news_chunks` with the chunk metadata."""
    lake = Lake(spark, data_dir, lake_dir)
    new_index = chunks.build_index(
        lake.read(NEWS_ARTICLES), encoder or get_configured_encoder(spark), run_time
    )
    index = lake.replace(NEWS_EMBEDDINGS, new_index).drop("created_at")
    metadata = lake.replace("news_chunks", index.drop("embedding"))
    log.info("indexed %d chunks", metadata.count())
    return index


def embedding_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    encoder: Encoder | None = None,
    restamp: bool = True,
) -> DataFrame:
    """Upsert all article chunks into the index without deleting any rows, and return it with each row's outcome.

    With `restamp`, every matched chunk's timestamp is set to the run time, which rewrites the whole index. Otherwise,
    unchanged chunks are left as is, and only buckets with new or changed chunks are rewritten.
    """
    lake = Lake(spark, data_dir, lake_dir)
    current_chunks = chunks.article_chunks(lake.read(NEWS_ARTICLES))
    encoder = encoder or get_configured_encoder(spark)
    merged = chunks.merge_into_index(
        lake.read(NEWS_EMBEDDINGS), current_chunks, encoder, run_time, restamp
    )
    if restamp:
        return lake.replace(NEWS_EMBEDDINGS, merged).drop("model_name")
    return merges.store(lake, NEWS_EMBEDDINGS, merged, col("outcome") != "kept").drop(
        "model_name"
    )


def news_index_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Upsert the fetched news, refresh the index incrementally and return each chunk's outcome.

    Only new content is encoded. If the lake has no index yet, one is first built from the pre-upsert articles.
    """
    lake = Lake(spark, data_dir, lake_dir)
    encoder = encoder or get_configured_encoder(spark)
    if not lake.versions(NEWS_EMBEDDINGS):
        lake.replace(
            NEWS_EMBEDDINGS,
            chunks.build_index(lake.read(NEWS_ARTICLES), encoder, run_time),
        )
    old_index = lake.read(NEWS_EMBEDDINGS)
    current_chunks = chunks.article_chunks(news_upsert(spark, data_dir, lake.root))
    merges.write_changes(
        lake,
        NEWS_EMBEDDINGS,
        *chunks.index_changes(old_index, current_chunks, encoder, run_time),
    )
    return chunks.refresh_outcomes(old_index, lake.read(NEWS_EMBEDDINGS))


def hash_embeddings(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Encode every stored chunk with the hash encoder, which needs no model, and return each vector with its seed."""
    return repartition_small_input(
        Lake(spark, data_dir, lake_dir).read(NEWS_EMBEDDINGS)
    ).select(
        "embedding_id",
        HashEncoder.seed("chunk_text").alias("seed"),
        encode_text("chunk_text", HashEncoder()).alias("embedding"),
    )


def model_embeddings(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Encode every stored chunk with the sentence model. `model_name` records the encoder actually used."""
    encoder = encoder or get_configured_encoder(spark)
    return repartition_small_input(
        Lake(spark, data_dir, lake_dir).read(NEWS_EMBEDDINGS)
    ).select(
        "embedding_id",
        encode_text("chunk_text", encoder).alias("embedding"),
        lit(encoder.name).alias("model_name"),
    )


def vector_normalize(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the L2 norm and unit-normalised vector for each stored embedding."""
    index = Lake(spark, data_dir, lake_dir).read(NEWS_EMBEDDINGS)
    return index.withColumn("unit", l2_normalize("embedding")).select(
        "embedding_id", "unit.*"
    )


def chunk_citations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Enrich each indexed chunk with its article's title, URL, publisher, date and sentiment."""
    lake = Lake(spark, data_dir, lake_dir)
    indexed_chunks = lake.read(NEWS_EMBEDDINGS).drop(
        "embedding", "model_name", "created_at"
    )
    return search.with_citations(indexed_chunks, lake.read(NEWS_ARTICLES))


def chunk_clusters(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    clusters: int = 16,
) -> DataFrame:
    """Cluster the chunks by topic, write the centroids to `cluster_centres` and return the cluster assignments."""
    lake = Lake(spark, data_dir, lake_dir)
    vectors = (
        SearchSpace.of_saved_searches(lake)
        .chunks()
        .filter(is_nonzero_vector("embedding"))
    )
    clustering = learning.fit_clusters(vectors, clusters)
    lake.replace("cluster_centres", learning.centres_table(spark, clustering))
    assignments = vectors.withColumn(
        "cluster", learning.membership(spark, "embedding", clustering)
    )
    return assignments.select("embedding_id", "cluster.*")


def embedding_map(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Project chunks onto the first two principal components, saving these to `map_projection` for later searches."""
    lake = Lake(spark, data_dir, lake_dir)
    space = SearchSpace.of_saved_searches(lake)
    vectors = space.chunks().filter(is_nonzero_vector("embedding"))
    projection = learning.fit_projection(vectors)
    lake.replace(
        MAP_PROJECTION_TABLE,
        learning.projection_table(spark, projection).withColumn(
            "space", lit(space.name)
        ),
    )
    projected = vectors.withColumn(
        "point", learning.coordinates("embedding", projection)
    )
    return projected.select("embedding_id", "ticker", "point.*")


def search_map_points(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Project saved searches onto the embedding map, fitting it first if the lake has none for their encoder."""
    lake = Lake(spark, data_dir, lake_dir)
    space = SearchSpace.of_saved_searches(lake)
    if (
        not lake.holds(MAP_PROJECTION_TABLE)
        or lake.read(MAP_PROJECTION_TABLE).first()["space"] != space.name
    ):
        embedding_map(spark, data_dir, lake.root)
    point = learning.coordinates(
        "embedding", learning.stored_projection(lake.read(MAP_PROJECTION_TABLE))
    )
    searches = space.saved_searches().filter(is_nonzero_vector("embedding"))
    return searches.withColumn("point", point).select(
        "query_id", "query_text", "point.*"
    )
