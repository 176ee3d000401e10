import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import jaccard_join, jobs, jobs_sql, overlaps
from marketlake.llm.arrays import lengths_to_offsets
from marketlake.llm.jaccard_join import (
    JaccardJoin,
    find_similar_pairs,
    find_similarity_components,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    select_values_by_key,
    select_values,
    to_records,
)


def generate_near_duplicates(seed, n_clusters=12, n_copies=14):
    """Generate clusters of synthetic near-duplicate texts.

    Each copy is a random edit of an earlier text in its cluster. Many clusters share a common passage.
    """
    rng, texts = random.Random(seed), []
    for cluster in range(n_clusters):
        variants = [
            generate_words((seed, cluster), rng.choice([2, 9, 40, 90]), 300)
            + generate_words("passage", cluster % 3 * 12)
        ]
        for _ in range(n_copies):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = generate_words(
                rng.random(), rng.randrange(3), 6
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.fixture
def shipped(monkeypatch):
    """Record the row count of every tile passed to `_links`."""
    tile_sizes = []
    original_links = jaccard_join._links

    def links_spy(members, *args, **kwargs):
        tile_sizes.extend(
            select_values(to_records(members.groupBy("tile").count()), "count")
        )
        return original_links(members, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    return tile_sizes


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(85, 4, block_sets=4),
        JaccardJoin(60, 2, fragments=7, block_shingles=150),
    ],
    ids=["85", "60"],
)
def test_components_and_pairs_match_brute_force(spark, configure, join):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 23})
    texts = generate_near_duplicates(join.percent) + EDGE_CASE_TEXTS * 2
    shingle_sets = [brute_force.shingles(text, join.shingle_words) for text in texts]
    edges = brute_force.find_jaccard_pairs(shingle_sets, join.percent)
    components = to_records(find_similarity_components(documents(spark, texts), join))
    assert select_values(components, "n_shingles") == list(map(len, shingle_sets))
    assert select_values(
        components, "component_id"
    ) == brute_force.find_connected_components(len(texts), edges)

    members, pairs = find_similar_pairs(documents(spark, texts), join)
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    degrees = [sum(doc_id in edge for edge in edges) for doc_id in range(len(texts))]
    assert select_values(to_records(members), "class_id", "n_links") == list(
        zip(class_ids, degrees)
    )
    expected = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in edges
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert (
        select_values(to_records(pairs), "class_id", "other_id", "n_shared") == expected
    )


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        jobs.jaccard_components(spark, data_dir),
        run_corpus_sql(data_dir, jobs_sql.JACCARD_COMPONENTS),
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"W{n}" for n in range(20)]
    long_words = generate_words("long", 60_000)
    word_lists = [
        words,
        words[:17],
        words[4:],
        long_words,
        long_words[900:],
        ["x"],
        ["x"],
        ["X"],
        ["alone"],
    ]
    corpus = documents(
        spark, map(" ".join, word_lists), doc_id=[1, 2, 3, 5, 4, 7, 7, None, None]
    )
    components = find_similarity_components(
        with_conflicting_columns(corpus, "size", "node", "row", "component_id"),
        JaccardJoin(85, 1),
    )
    expected = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 4),
        (7, 7),
        (7, 7),
        (None, 7),
        (None, None),
    ]
    assert select_values(to_records(components), "doc_id", "component_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert to_records(find_similarity_components(documents(spark, []))) == []


def test_large_cluster_takes_linear_work_and_templated_pages_are_pruned(spark, shipped):
    original = generate_words("original", 200)
    template = generate_words("template", 170)
    near_duplicates = [
        [*original[: n % 200], f"typo{n}", *original[n % 200 + 1 :]] for n in range(600)
    ]
    templated_pages = [template + generate_words(n, 20) for n in range(600)]
    corpus = documents(spark, map(" ".join, near_duplicates + templated_pages))
    component_ids = select_values_by_key(
        to_records(
            find_similarity_components(corpus, JaccardJoin(85, 4, block_sets=40))
        ),
        "doc_id",
        "component_id",
    )
    assert component_ids == {
        doc_id: 0 if doc_id < 600 else doc_id for doc_id in range(1200)
    }
    assert sum(shipped) < 700 and max(shipped) < 80


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 1000), st.integers(1, 60), st.integers(1, 60))
def test_overlap_matrix_matches_set_intersections(seed, n_left, n_right):
    rng = np.random.default_rng(seed)
    sets = [
        np.unique(rng.zipf(1.2, rng.integers(300))) for _ in range(n_left + n_right)
    ]
    left_sets = sets[:n_left]
    right_sets = sets[n_left:]
    ragged_arrays = (
        (
            np.concatenate(side),
            lengths_to_offsets(np.array([len(values) for values in side])),
        )
        for side in (left_sets, right_sets)
    )
    assert overlaps.compute_overlap_matrix(*ragged_arrays).tolist() == [
        [len({*a} & {*b}) for b in right_sets] for a in left_sets
    ]


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_spanning_forest_preserves_connected_components(edges):
    nodes, roots = overlaps.spanning_forest(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = {
        node: root
        for node, root in enumerate(brute_force.find_connected_components(30, edges))
        if node != root
    }
    assert dict(zip(nodes.tolist(), roots.tolist())) == expected
