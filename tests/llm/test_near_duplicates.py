import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketlake.execution import MAX_BROADCAST_BYTES_KEY
from marketlake.llm import jobs, jobs_sql, near_duplicates
from marketlake.llm.arrays import lengths_to_offsets
from marketlake.llm.components import connected_components
from marketlake.llm.minhash import InvertedIndex, MinHash
from marketlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    get_physical_plan,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    select_values_by_key,
    select_values,
    to_records,
)


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts, threshold_percent):
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_component_roots(
            range(len(shingle_sets)), edges
        ).items()
    }


def replace_random_words(words, rng, count):
    positions = rng.sample(range(len(words)), count)
    return [
        f"new{rng.random()}" if position in positions else word
        for position, word in enumerate(words)
    ]


def test_sample_corpus_matches_all_pairs_sql(spark, data_dir):
    assert_same_rows(
        jobs.near_duplicates(spark, data_dir),
        run_corpus_sql(data_dir, jobs_sql.NEAR_DUPLICATES),
    )


@pytest.mark.parametrize(
    ("percent", "cell_weight", "broadcast_bytes"),
    [(85, 1 << 20, 0), (80, 6000, 1 << 20)],
)
def test_chains_near_misses_and_borderline_pairs_match_brute_force(
    spark, configure, percent, cell_weight, broadcast_bytes
):
    configure({MAX_BROADCAST_BYTES_KEY: broadcast_bytes})
    rng = random.Random(percent)
    edit_chain = [generate_words("chain", 100)]
    for _ in range(60):
        edit_chain.append(replace_random_words(edit_chain[-1], rng, 1))
    # These variants are too dissimilar to match each other, but each gets a near-duplicate that can land in any cell.
    variants = [
        replace_random_words(generate_words("crowd", 150), rng, 3) for _ in range(70)
    ]
    variants += [replace_random_words(words, rng, 1) for words in variants]
    borderline = [
        generate_words(n_shared, length)
        for n_shared in (percent, percent - 1)
        for length in (104, n_shared + 4)
    ]
    texts = [" ".join(words) for words in edit_chain + variants + borderline]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "A  b\nC",
        "a b c",
        "a b c d",
        "É",
        "é",
        "x x x x x",
        "x " * 900,
    ]
    rng.shuffle(texts)
    groups = find_near_duplicate_groups(
        documents(spark, texts), MinHash(percent), cell_weight
    )
    assert select_values_by_key(
        to_records(groups), "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts, percent)


@pytest.fixture
def members(monkeypatch):
    """Record the number of shingle sets sent to `_link_tiles` in each pass."""
    original_link_tiles = near_duplicates._link_tiles
    row_counts = []

    def link_tiles_spy(df, minhash):
        row_counts.append(df.count())
        return original_link_tiles(df, minhash)

    monkeypatch.setattr(near_duplicates, "_link_tiles", link_tiles_spy)
    return row_counts


def make_templated_page(page_id, n_unique_words):
    return " ".join(
        [
            *generate_words("template", 124),
            *(f"page{page_id}word{n}" for n in range(n_unique_words)),
        ]
    )


@pytest.mark.parametrize("pages", [1000, 2000])
def test_non_duplicate_templated_pages_are_shuffled_about_once(spark, members, pages):
    groups = find_near_duplicate_groups(
        documents(spark, [make_templated_page(n, 21) for n in range(pages)]),
        cell_weight=60_000,
    )
    assert groups.filter("kept").count() == pages
    assert sum(members) < 1.3 * pages


def test_pruning_pages_by_unique_words_loses_no_matches(spark):
    # Two pages with 15 unique words each are exactly at the threshold. Pages with 16 to 20 match only the last page.
    texts = [
        make_templated_page(n, n_unique_words)
        for n, n_unique_words in enumerate([15, 16, 20, 21, 25] * 16 + [10])
    ]
    groups = find_near_duplicate_groups(documents(spark, texts), cell_weight=6000)
    assert select_values_by_key(
        to_records(groups), "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts, 80)


def test_large_near_duplicate_group_avoids_pairwise_cell_comparisons(spark, members):
    texts = [
        " ".join([*generate_words("template", 120), f"visitor{n}"]) for n in range(3000)
    ]
    groups = find_near_duplicate_groups(documents(spark, texts), cell_weight=60_000)
    assert set(select_values(to_records(groups), "component_id")) == {0}
    assert sum(members) < 1.3 * len(texts)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text, other_text = (" ".join(generate_words(seed, 30_000)) for seed in "ab")
    rows = [
        (None, long_text),
        (5, long_text + " more"),
        (5, long_text + " more"),
        (9, long_text),
        (9, other_text),
        (None, "x"),
        (None, "X"),
    ]
    corpus = documents(
        spark,
        [text for _, text in rows] + [None, ""],
        doc_id=[doc_id for doc_id, _ in rows] + [1, 2],
    )
    conflicting_df = with_conflicting_columns(corpus, "row_key", "node", "first")
    deduplicated_df = drop_near_duplicates(conflicting_df)
    assert deduplicated_df.columns == conflicting_df.columns
    assert [
        (row.doc_id, len(row.text or ""))
        for row in deduplicated_df.orderBy("doc_id").collect()
    ] == [
        (None, 1),
        (1, 0),
        (2, 0),
        (5, len(long_text) + 5),
        (9, len(other_text)),
    ]


def test_empty_input_returns_no_groups(spark):
    assert to_records(find_near_duplicate_groups(documents(spark, []))) == []


def test_signature_match_distribution_supports_min_matches_threshold():
    minhash = MinHash(percent=80)
    texts = pa.array(
        " ".join(generate_words(pair, length))
        for pair in range(4000)
        for length in (104, 84)
    )
    signatures = minhash.signatures(*minhash.shingle_sets(texts))
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(
        64 * 0.8, abs=0.2
    ) and matches.var() == pytest.approx(64 * 0.16, rel=0.1)
    assert matches.min() > minhash.min_matches > 24


def test_merged_and_skipped_posting_lists_sum_to_intersection_size():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.2, size)) for size in rng.integers(0, 60, 400)]
    index = InvertedIndex(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
    )
    candidates = np.arange(0, 390, 3)
    for row in range(390, 400):
        assert index.collisions(row, candidates).tolist() == [
            len(np.intersect1d(sets[row], sets[n])) for n in candidates
        ]


def test_connected_components_of_long_path_and_star_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (502, 501),
        (501, 502),
    ]
    roots = select_values_by_key(
        to_records(connected_components(table(spark, "node long, root long", edges))),
        "node",
        "root",
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_duplicate_rows_do_not_force_shuffle_of_other_documents(spark):
    texts = [" ".join(generate_words(n, 30)) for n in range(3)]
    corpus = documents(
        spark,
        [*texts, texts[0], texts[1], texts[1], None, None],
        doc_id=[0, 1, 2, 0, 7, 7, 9, 9],
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(corpus, "stays", "n", "row_key")
    )
    unique_rows_plan, duplicate_rows_plan = get_physical_plan(deduplicated_df).split(
        "Aggregate", 1
    )
    assert "LeftAnti" in unique_rows_plan and "hashpartitioning" not in unique_rows_plan
    assert "LeftSemi" in duplicate_rows_plan and "LeftAnti" not in duplicate_rows_plan
    assert select_values(to_records(deduplicated_df.select("doc_id")), "doc_id") == [
        0,
        1,
        2,
        9,
    ]
