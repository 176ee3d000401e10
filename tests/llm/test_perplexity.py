import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import jobs, jobs_sql, perplexity
from marketlake.llm.arrays import unpack_steps
from marketlake.llm.kneser_ney import CountOfCounts
from marketlake.llm.perplexity import apply_quality_rules, score_corpus
from marketlake.llm.tables import read_table
from marketlake.llm.text_stats import STAT_COLUMNS, compute_text_stats
from marketlake.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    get_physical_plan,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import select_values_by_key, select_values, to_records


def build_count_tables(ngrams):
    tables = [Counter(ngrams)]
    while len(next(iter(tables[0]))) > 1:
        tables.insert(0, Counter(ngram[1:] for ngram in tables[0]))
    return tables


def reference_perplexities(texts, order):
    """Compute leave-one-out perplexities with interpolated modified Kneser-Ney smoothing.

    The count tables are rebuilt for each n-gram, excluding the occurrence being scored.
    """
    padded = [[None] * (order - 1) + text.split() for text in texts]
    ngrams_by_text = [
        [tuple(words[n : n + order]) for n in range(len(words) - order + 1)]
        for words in padded
    ]
    corpus_counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    discounts = [
        CountOfCounts.of(np.array(list(table.values()))).discounts()
        for table in build_count_tables(corpus_counts)
    ]

    def compute_probability(ngram):
        tables = build_count_tables(corpus_counts - Counter([ngram]))
        probability = 1 / (len(tables[0]) + 1)
        for n, (table, discount) in enumerate(zip(tables, discounts), 1):
            if successor_counts := [
                count for other, count in table.items() if other[:-1] == ngram[-n:-1]
            ]:
                ngram_count = table[ngram[-n:]]
                discounted_mass = sum(
                    discount[min(count, 3)] for count in successor_counts
                )
                probability = (
                    ngram_count
                    - discount[min(ngram_count, 3)]
                    + discounted_mass * probability
                ) / sum(successor_counts)
        return probability

    log_probs = {ngram: math.log(compute_probability(ngram)) for ngram in corpus_counts}
    return [
        math.exp(-np.mean([log_probs[ngram] for ngram in ngrams])) if ngrams else None
        for ngrams in ngrams_by_text
    ]


def test_discounts_match_chen_and_goodman():
    assert CountOfCounts(100, 50, 20, 10).discounts() == pytest.approx([0, 0.5, 1.4, 2])
    assert CountOfCounts(100, 0, 0, 0).discounts() == pytest.approx([0, 0.5, 1, 1.5])


@pytest.mark.parametrize(("order", "block_words"), [(1, 10_000), (2, 100), (3, 150)])
def test_perplexities_match_reference_model(spark, configure, order, block_words):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    rng = np.random.default_rng(order)
    texts = [
        " ".join(f"w{word}" for word in rng.zipf(1.35, size))
        for size in rng.integers(0, 30, 50)
    ]
    scored = score_corpus(documents(spark, texts), order, block_words)
    assert select_values(to_records(scored.documents), "perplexity") == pytest.approx(
        reference_perplexities(texts, order)
    )
    shards = scored.model.filter(f"n = {order}").orderBy("shard").toArrow()
    keys, _ = unpack_steps(shards["keys"])
    assert (keys[1:] > keys[:-1]).all() and shards.num_rows == 1 + sum(
        map(len, map(str.split, texts))
    ) // block_words
    padded = [[None] * (order - 1) + text.split() for text in texts]
    ngrams = {
        tuple(words[n : n + order])
        for words in padded
        for n in range(len(words) - order + 1)
    }
    assert len(keys) == len(ngrams | {"the start mark"})


@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a a a a ", "é ", "#<", "\n", "\r", "a"])).map(
            "".join
        ),
        max_size=4,
    )
)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_text_stats_match_reference_definitions(texts):
    stats = compute_text_stats(split_words(pa.array(texts, pa.string())))
    for index, text in enumerate(texts):
        words, lines = words_of(text), [
            line for line in text.split("\n") if words_of(line)
        ]
        windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
        repeated_positions = {
            n + offset
            for n, window in enumerate(windows)
            if windows.count(window) > 1
            for offset in range(8)
        }
        expected = (
            len(words),
            len("".join(words)),
            2 * text.count("#"),
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        assert tuple(stats[name][index] for name in STAT_COLUMNS) == expected


def test_quality_rules_keep_high_quality_sample_documents(spark, data_dir):
    rows = to_records(jobs.quality_rules(spark, data_dir))
    columns = "doc_id", *STAT_COLUMNS, "base_failed"
    assert select_values(rows, *columns) == select_values(
        run_corpus_sql(data_dir, jobs_sql.TEXT_STATS), *columns
    )
    quality_labels = select_values_by_key(
        to_records(read_table(spark, data_dir, "labels")), "doc_id", "quality"
    )
    good_keep_rate, bad_keep_rate = (
        np.mean(
            [
                row["kept"]
                for row in rows
                if quality_labels.get(row["doc_id"]) == label and not row["base_failed"]
            ]
        )
        for label in (1, 0)
    )
    assert (
        good_keep_rate > 0.98
        and bad_keep_rate < 0.85
        and not any(row["kept"] and row["base_failed"] for row in rows)
    )


def test_perplexity_thresholds_are_computed_per_language(spark):
    rng = random.Random(0)
    small_vocab_texts = [" ".join(generate_words(n, 60, 12)) for n in range(100)]
    large_vocab_texts = [
        " ".join(f"r{word}" for word in generate_words(n, 60, 400)) for n in range(100)
    ]
    gibberish = " ".join(str(rng.random()) for _ in range(60))
    template = " ".join(f"t{n}" for n in range(60))
    cases = [
        ("simple", large_vocab_texts[0][::-1]),
        ("simple", large_vocab_texts[1].upper()),
        (None, gibberish),
        *[(None, template)] * 20,
    ]
    cases += [
        *(("simple", text) for text in small_vocab_texts),
        *((None, text) for text in large_vocab_texts[2:]),
    ]
    corpus = documents(
        spark, [text for _, text in cases], lang=[lang for lang, _ in cases]
    )
    rows = to_records(apply_quality_rules(corpus))
    assert select_values(rows, "kept") == [False] * 23 + [True] * 198 and not any(
        select_values(rows, "base_failed")
    )
    assert (
        rows[2]["perplexity"] > rows[2]["max_perplexity"]
        and rows[3]["perplexity"] < rows[3]["min_perplexity"]
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None, ""],
        ["alone"],
        [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 200_000))] * 2,
    ],
)
def test_quality_rules_evaluate_all_edge_case_rows(spark, texts):
    corpus = with_conflicting_columns(
        documents(spark, texts, doc_id=[None] * len(texts)),
        "block",
        "n_words",
        "kept",
        "language",
    )
    rows = to_records(apply_quality_rules(corpus))
    word_counts = sorted(len(words_of(text)) for text in texts)
    assert select_values(rows, "n_words", "kept") == [
        (n_words, n_words >= 20) for n_words in word_counts
    ]
    assert all(
        (
            row["perplexity"] is None
            if not row["n_words"]
            else 1 <= row["perplexity"] < math.inf
        )
        for row in rows
    )


def test_scoring_processes_shards_in_disjoint_passes_without_materializing_ngram_keys(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    original_materialize = perplexity.materialize
    materialized = []

    def materialize_spy(df, label, *args):
        materialized.append((label, original_materialize(df, label, *args)))
        return materialized[-1][1]

    monkeypatch.setattr(perplexity, "materialize", materialize_spy)
    # A block containing a single repeated word has no n-grams in some passes.
    texts = [
        *(" ".join(f"w{n * step % 17}" for n in range(20)) for step in range(1, 13)),
        "w1 " * 20,
        "",
    ]
    scored = score_corpus(documents(spark, texts), block_words=20)
    assert select_values(to_records(scored.documents), "perplexity") == pytest.approx(
        reference_perplexities(texts, 2)
    )
    shards_per_pass = [
        set(select_values(to_records(df.select("shard")), "shard"))
        for label, df in materialized
        if label == "2-grams"
    ]
    assert len(shards_per_pass) == 4 and sum(map(len, shards_per_pass)) == len(
        set().union(*shards_per_pass)
    )
    assert not any("keys" in df.columns for _, df in materialized)


def test_lookup_results_are_shuffled_by_block_only_once(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    original_materialize = perplexity.materialize
    shuffles = []

    def materialize_spy(df, label, *args):
        shuffles.append(
            (
                label,
                re.findall(
                    r"Exchange hashpartitioning\(block.*\), (\w+)",
                    get_physical_plan(df),
                ),
            )
        )
        return original_materialize(df, label, *args)

    monkeypatch.setattr(perplexity, "materialize", materialize_spy)
    score_corpus(
        documents(spark, [" ".join(generate_words(n, 20, 17)) for n in range(6)]),
        block_words=20,
    )
    assert shuffles[-3:] == [
        ("1-grams", []),
        ("1-grams", []),
        ("perplexities", ["REPARTITION_BY_NUM"]),
    ]


def test_scores_edge_case_rows_in_separate_blocks(spark, configure):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
            "spark.sql.shuffle.partitions": 7,
        }
    )
    texts = [None, "", "a", "a b", "a b", "b a c", "c a b a"]
    corpus = documents(spark, texts, doc_id=[None, None, 1, 1, 1, None, 2])
    rows = score_corpus(corpus, block_words=3).documents.orderBy("n_words").collect()
    assert [row.doc_id for row in rows] == [None, None, 1, 1, 1, None, 2]
    assert [row.perplexity for row in rows] == pytest.approx(
        reference_perplexities([text or "" for text in texts], 2)
    )
