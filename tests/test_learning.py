"""Tests for ML and approximate aggregation jobs, checked against exact computations or held-out data."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketlake.operators import sentiment
from marketlake.plans import audit, indexing, news
from marketlake.schemas import (
    AGENT_TOOL_CALLS,
    NEWS_ARTICLES,
    NEWS_EMBEDDINGS,
    SEARCH_QUERIES,
)
from marketlake.sources.lake import Lake
from tests.support import (
    at_hour,
    select_values_by_key,
    select_values,
    to_records,
    get_unit_vectors,
    make_vector,
)


@pytest.fixture
def lake(spark, data_dir, tmp_path):
    return Lake(spark, data_dir, str(tmp_path / "sample-lake"))


def run(job, lake):
    return to_records(job(lake.spark, lake.data_dir, lake.root))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_clusters_are_cohesive_and_consistent_with_centroids(spark, data_root, size):
    lake = Lake(spark, str(data_root / size))
    unit_vectors = get_unit_vectors(lake.read(NEWS_EMBEDDINGS), "embedding_id")
    rows = run(indexing.chunk_clusters, lake)
    assert sorted(select_values(rows, "embedding_id")) == sorted(unit_vectors)
    matrix = np.array([unit_vectors[row["embedding_id"]] for row in rows])
    labels = np.array(select_values(rows, "cluster_id"))
    stored_centroids = select_values_by_key(
        to_records(lake.read("cluster_centres")), "cluster_id", "centre"
    )
    assert set(labels) <= set(range(16))
    similarities = np.full((len(rows), 16), -1.0)
    for label in set(labels):
        centroid = matrix[labels == label].mean(axis=0)
        np.testing.assert_allclose(stored_centroids[label], centroid, atol=1e-12)
        similarities[:, label] = matrix @ centroid / np.linalg.norm(centroid)
    assigned_similarities = similarities[np.arange(len(rows)), labels]
    np.testing.assert_allclose(
        select_values(rows, "centre_similarity"), assigned_similarities, atol=1e-9
    )
    assert np.mean(assigned_similarities == similarities.max(axis=1)) >= 0.99
    assert assigned_similarities.mean() >= np.linalg.norm(matrix.mean(axis=0)) + 0.25


def test_clusters_are_independent_of_input_order(lake, workspace):
    chunks = pq.read_table(lake.export_path(NEWS_EMBEDDINGS))
    for indices in np.array_split(
        np.random.default_rng(0).permutation(chunks.num_rows), 3
    ):
        workspace.add(NEWS_EMBEDDINGS, chunks.take(indices))
    shuffled = workspace.run(indexing.chunk_clusters)
    baseline = run(indexing.chunk_clusters, lake)
    assert select_values(shuffled, "embedding_id", "cluster_id") == select_values(
        baseline, "embedding_id", "cluster_id"
    )


def test_embedding_map_projects_onto_first_two_principal_components(lake):
    unit_vectors = get_unit_vectors(lake.read(NEWS_EMBEDDINGS), "embedding_id")
    rows = run(indexing.embedding_map, lake)
    matrix = np.array([unit_vectors[row["embedding_id"]] for row in rows])
    components = (
        np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False).Vh[:2].T
    )
    points = np.array(select_values(rows, "x", "y"))
    components *= np.sign(points[0] * ((matrix[0] - matrix.mean(axis=0)) @ components))
    assert len(rows) == len(unit_vectors)
    np.testing.assert_allclose(
        points, (matrix - matrix.mean(axis=0)) @ components, atol=1e-9
    )

    query_vectors = get_unit_vectors(lake.read(SEARCH_QUERIES), "query_id")
    query_points = run(indexing.search_map_points, lake)
    expected = (
        np.array([query_vectors[row["query_id"]] for row in query_points])
        - matrix.mean(axis=0)
    ) @ components
    assert (
        len(query_points) == len(query_vectors)
        and lake.next_number(indexing.MAP_PROJECTION_TABLE) == 1
    )
    np.testing.assert_allclose(
        select_values(query_points, "x", "y"), expected, atol=1e-9
    )


@pytest.mark.parametrize("job", [indexing.chunk_clusters, indexing.embedding_map])
def test_training_handles_zero_and_duplicate_vectors(workspace, job):
    workspace.add(
        NEWS_EMBEDDINGS, [{"embedding_id": "zero", "embedding": make_vector()}]
    )
    assert workspace.run(job) == []
    workspace.add(NEWS_EMBEDDINGS, [{"embedding": make_vector(2, 1)}] * 3)
    rows = workspace.run(job)
    assert len(rows) == 3 and len({tuple(row.values())[1:] for row in rows}) == 1


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_sentiment_model_beats_majority_baseline_on_test_split(spark, data_root, size):
    lake = Lake(spark, str(data_root / size))
    rows = run(news.news_sentiment_model, lake)
    train, test = (
        [row for row in rows if row["data_split"] == split]
        for split in ("train", "test")
    )
    [(majority_label, _)] = Counter(select_values(train, "given_label")).most_common(1)
    accuracy = np.mean([row["predicted_label"] == row["given_label"] for row in test])
    assert (
        accuracy
        >= np.mean([row["given_label"] == majority_label for row in test]) + 0.2
    )
    assert select_values_by_key(
        to_records(lake.read("sentiment_accuracy")), "data_split", "accuracy"
    )["test"] == pytest.approx(accuracy)
    articles_df = sentiment.with_splits(lake.read(NEWS_ARTICLES), at_hour(0))
    reloaded_predictions = to_records(
        sentiment.predict(lake.read("sentiment_model"), articles_df)
    )
    assert select_values(reloaded_predictions, "predicted_label") == select_values(
        rows, "predicted_label"
    )


def test_sentiment_model_keeps_weakest_feature_in_large_vocabulary(workspace):
    strong_terms = " ".join(map("".join, product("abcdefghijklmnop", repeat=4)))
    bearish = [
        {
            "sentiment": "bearish",
            "description": strong_terms,
            "published_utc": at_hour(0),
        }
    ] * 14
    bullish = [
        {"sentiment": "bullish", "title": title, "published_utc": at_hour(0)}
        for title in ["soars"] * 9 + ["x"]
    ]
    unlabelled = [
        {"article_id": "new", "title": "Soars!"},
        {"article_id": "plain", "title": "Untold"},
    ]
    workspace.add(NEWS_ARTICLES, bearish + bullish + unlabelled)
    predictions = select_values_by_key(
        workspace.run(news.news_sentiment_model), "article_id", "predicted_label"
    )
    assert (predictions["new"], predictions["plain"]) == ("BULLISH", "BEARISH")
    assert workspace.lake.read("sentiment_model").count() > 65_536


def test_sentiment_model_fits_only_on_train_split(workspace):
    held_out = [
        {"sentiment": "bullish", "published_utc": time}
        for time in (None, at_hour(9_000), at_hour(9_001))
    ]
    workspace.add(
        NEWS_ARTICLES,
        [{"sentiment": "bearish", "published_utc": at_hour(0)}, *held_out, {}],
    )
    rows = workspace.run(news.news_sentiment_model)
    assert select_values(rows, "data_split") == [
        "train",
        "test",
        "test",
        "test",
        "unlabelled",
    ]
    assert set(select_values(rows, "predicted_label")) == {"BEARISH"}


def test_sentiment_model_predicts_neutral_without_training_data(workspace):
    workspace.add(NEWS_ARTICLES, [{"sentiment": "bullish"}])
    assert select_values(
        workspace.run(news.news_sentiment_model), "predicted_label"
    ) == ["NEUTRAL"]


def test_tool_usage_estimates_are_within_tolerance(workspace):
    latencies = np.random.default_rng(1).permutation(60_000)
    calls = [
        {
            "tool_name": "busy",
            "user_id": f"u{n % 40_000}",
            "execution_time_ms": float(n),
        }
        for n in latencies
    ]
    workspace.add(AGENT_TOOL_CALLS, [*calls, {"tool_name": "untimed"}])
    busy, untimed = workspace.run(audit.tool_usage_approx)
    assert busy["call_count"] == 60_000 and busy["distinct_users"] == pytest.approx(
        40_000, rel=0.03
    )
    assert select_values([busy], "p50_ms", "p95_ms", "p99_ms")[0] == pytest.approx(
        (30_000, 57_000, 59_400), abs=20
    )
    assert select_values([untimed], "distinct_users", "p50_ms") == [(1, None)]
