import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.execution import MAX_BROADCAST_BYTES_KEY
from marketlake.llm import jobs
from marketlake.llm.apportionment import (
    compute_capped_targets,
    allocate_sainte_lague,
    with_capped_targets,
    with_quotas,
)
from marketlake.llm.mixing import plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import select_values, to_records

deterministic_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def totals(rows, key, value_column):
    sums = Counter()
    for row in rows:
        sums[row[key]] += row[value_column]
    return sums


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 25)), max_size=6),
    st.integers(0, 80),
)
@deterministic_settings
def test_sainte_lague_matches_sequential_allocation(parties, seats):
    expected = [0] * len(parties)
    for _ in range(seats):
        eligible_parties = [
            party
            for party, (votes, limit) in enumerate(parties)
            if votes and expected[party] < limit
        ]
        if eligible_parties:
            expected[
                max(
                    eligible_parties,
                    key=lambda party: Fraction(
                        parties[party][0], 2 * expected[party] + 1
                    ),
                )
            ] += 1
    assert (
        allocate_sainte_lague(
            [votes for votes, _ in parties], seats, [limit for _, limit in parties]
        )
        == expected
    )


def test_compute_capped_targets_redistributes_excess_iteratively():
    assert compute_capped_targets([10, 50, 500, 7], [3, 2, 1, 0], Fraction(120)) == [
        10,
        50,
        60,
        0,
    ]
    assert compute_capped_targets([10, 20], [1, 1], Fraction(99)) == [10, 20]


def test_sample_corpus_mix_meets_targets_and_is_deterministic(
    spark, data_dir, configure
):
    rows = to_records(jobs.source_mix(spark, data_dir))
    source_sizes = totals(rows, "source", "size")
    sampled_sizes = totals(rows, "source", "taken")
    targets = dict(select_values(rows, "source", "target"))
    assert dict(select_values(rows, "source", "source_size")) == source_sizes
    assert sum(targets.values()) == pytest.approx(1.5 * source_sizes.total())
    targets_per_weight = [
        targets[source] / (3, 1, 2)[n % 3]
        for n, source in enumerate(sorted(source_sizes))
    ]
    for source, target_per_weight in zip(sorted(source_sizes), targets_per_weight):
        assert targets[source] == 2 * source_sizes[
            source
        ] or target_per_weight == pytest.approx(max(targets_per_weight))
        assert sampled_sizes[source] == pytest.approx(targets[source], rel=0.01)
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in rows)
    configure({"spark.sql.shuffle.partitions": 7})
    assert to_records(jobs.source_mix(spark, data_dir)) == rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "hot", "hot", "b", "ｚ", "𝐚", None], k=600)
    return documents(
        spark, (f"{n} " * rng.randrange(40) for n in range(600)), source=sources
    )


def test_shard_sizes_match_quotas_exactly(skewed):
    mix = plan_mix(
        skewed,
        {"hot": 5, "b": 2, None: 1},
        total_share=0.9,
        max_block_words=8,
        shard_words=560,
    )
    quotas = {
        (row["source"], row["shard"]): row["n_blocks"]
        for row in to_records(mix.quotas())
    }
    word_counts = Counter()
    for row in to_records(mix.selection()):
        sampled_positions = [
            (piece["epoch"], piece["first_word"] + n)
            for piece in row["pieces"]
            for n in range(piece["n_words"])
        ]
        assert len(set(sampled_positions)) == len(sampled_positions) == row[
            "taken"
        ] and all(0 <= position < row["size"] for _, position in sampled_positions)
        for piece in row["pieces"]:
            word_counts[row["source"], piece["shard"]] += piece["n_words"]
    assert word_counts == {
        key: 8 * n_blocks for key, n_blocks in quotas.items() if n_blocks
    }
    hot_quotas = [quotas["hot", shard] for shard in range(mix.n_shards)]
    assert mix.n_shards > 10 and max(hot_quotas) - min(hot_quotas) <= 1


def test_seed_changes_sampled_blocks_but_not_total_size(skewed):
    first, second = (
        to_records(plan_mix(skewed, {"hot": 1}, total_share=0.2, seed=seed).selection())
        for seed in (1, 2)
    )
    assert select_values(first, "taken") != select_values(second, "taken") and sum(
        select_values(first, "taken")
    ) == sum(select_values(second, "taken"))


def test_resample_repeats_whole_documents_per_selection_using_broadcast_join(skewed):
    mix = jobs.plan_training_mix(skewed)
    assert select_values(to_records(mix.sources.select("number", "name")), "name") == [
        "b",
        "hot",
        "ｚ",
        "𝐚",
        None,
    ]
    conflicting_df = with_conflicting_columns(skewed, "row", "name", "last", "size")
    resampled_df = mix.resample(conflicting_df)
    copy_counts = Counter(
        select_values(to_records(resampled_df.select("doc_id")), "doc_id")
    )
    for row in to_records(mix.selection()):
        assert (
            abs(copy_counts[row["doc_id"]] * row["size"] - row["taken"])
            <= row["size"] / 2
        )
    assert (
        resampled_df.columns == conflicting_df.columns
        and "BroadcastHashJoin" in get_physical_plan(resampled_df)
    )


def test_computes_sizes_for_all_edge_case_rows(spark):
    texts = EDGE_CASE_TEXTS * 2
    edge_case_df = with_conflicting_columns(
        documents(spark, texts, doc_id=[None, 1] * len(EDGE_CASE_TEXTS)),
        "size",
        "taken",
        "draw",
    )
    rows = to_records(plan_mix(edge_case_df, {None: 1}, total_share=9).selection())
    sizes = [len(words_of(text)) for text in texts]
    assert sorted(select_values(rows, "size", "taken")) == sorted(
        (size, 2 * size) for size in sizes
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_sample(spark, texts):
    corpus = documents(spark, texts)
    mix = jobs.plan_training_mix(corpus)
    assert select_values(to_records(mix.selection()), "target", "taken") == [
        (0.0, 0)
    ] * len(texts)
    assert to_records(mix.resample(corpus)) == []


@pytest.mark.parametrize("seats", [0, 1, 6, 17, 99])
def test_with_quotas_matches_in_memory_allocation_with_ties_and_limits(spark, seats):
    votes = [3.0, 9.0, 0.0, 3.0, 1.0, 500.0, 3.0]
    limits = [9, 9, 9, 9, 9, 2, 0]
    parties_df = table(
        spark, "number long, target double, limit long", zip(range(7), votes, limits)
    ).cache()
    quotas = to_records(with_quotas(parties_df, seats).select("number", "quota"))
    assert select_values(quotas, "quota") == allocate_sainte_lague(votes, seats, limits)


def test_with_capped_targets_redistributes_excess(spark):
    parties_df = table(
        spark, "cap long, weight double", [(7, 0.0), (10, 3.0), (50, 2.0), (500, 1.0)]
    )
    assert sorted(
        select_values(
            to_records(with_capped_targets(parties_df, Fraction(120))), "target"
        )
    ) == [0, 10, 50, 60]
    assert sorted(
        select_values(
            to_records(with_capped_targets(parties_df, Fraction(999))), "target"
        )
    ) == [0, 10, 50, 500]


@pytest.mark.parametrize(
    "weights", [(3, 1, 2), {"hot": 0.7, "s7": 0.2, None: 0.1}, {"absent": 1}]
)
def test_distributed_mix_matches_in_memory_mix_without_broadcast(
    spark, configure, weights
):
    rng = random.Random(2)
    sources = [rng.choice(["hot", None, f"s{n % 90}", f"s{n % 9}"]) for n in range(400)]
    corpus = documents(
        spark, (f"{n} " * rng.randrange(30) for n in range(400)), source=sources
    )
    in_memory_mix = plan_mix(corpus, weights, total_share=0.9, shard_words=500)
    expected_selection = to_records(in_memory_mix.selection())
    expected_resampled = to_records(in_memory_mix.resample(corpus))

    configure({MAX_BROADCAST_BYTES_KEY: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    distributed_mix = plan_mix(
        corpus, weights, total_share=0.9, shard_words=500, sources_in_memory=4
    )
    resampled_df = distributed_mix.resample(corpus)
    assert "Broadcast" not in get_physical_plan(resampled_df)
    assert (
        to_records(distributed_mix.selection()) == expected_selection
        and to_records(resampled_df) == expected_resampled
    )


@pytest.mark.parametrize("weights", [(), {}, (1, -1), {"hot": float("nan")}])
def test_rejects_invalid_weights(skewed, weights):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(skewed, weights)
