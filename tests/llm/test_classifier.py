import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from marketlake.llm import jobs
from marketlake.llm.byte_cnn import (
    CHUNK_BYTES,
    ByteCnn,
    TrainingConfig,
    split_into_chunks,
)
from marketlake.llm.classifier import (
    drop_low_quality,
    fit_classifier,
    is_held_out,
    with_quality_scores,
)
from marketlake.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support import select_values_by_key, select_values, to_records

SHORT_TRAINING = TrainingConfig(steps=60)


def clean(seed, n_words=60):
    return " ".join(generate_words(seed, n_words))


def junk(seed, n_words=60):
    """Generate deliberately corrupted synthetic text."""
    return "$$$ ".join(generate_words(seed, n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    corpus = documents(spark, [(junk, clean)[n % 2](n) for n in range(120)])
    return corpus, table(spark, "labels", [(n, n % 2, None) for n in range(120)])


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 1000])
def test_every_convolution_window_is_contained_in_a_chunk(length):
    text = "".join(f"{n:04d}" for n in range(250))[:length]
    chunks, bounds = split_into_chunks(pa.array(["before", text, "after"]))
    text_chunks = [
        chunk.tobytes().rstrip(b"\xff").decode()
        for chunk in chunks[bounds[1] : bounds[2]]
    ]
    assert text_chunks and all(
        chunk in text and len(chunk) == min(length, CHUNK_BYTES)
        for chunk in text_chunks
    )
    assert all(
        any(text[n : n + 8] in chunk for chunk in text_chunks) for n in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = ByteCnn(
        *(rng.normal(0, 0.3, shape) for shape in [(3, 256, 4), (4, 5), 5, 5, 1])
    )
    texts = pa.array([clean(1)[:200], junk(2)[:200]])
    labels = np.array([1, 0])

    def compute_loss(weights):
        return -np.log(np.abs(1 - labels - weights.probabilities(texts))).mean()

    for index, gradient in enumerate(
        model.gradients(split_into_chunks(texts)[0], labels)
    ):
        step = rng.normal(0, 1e-3, gradient.shape)
        plus, minus = (
            ByteCnn(*model[:index], model[index] + s, *model[index + 1 :])
            for s in (step, -step)
        )
        assert compute_loss(plus) - compute_loss(minus) == pytest.approx(
            2 * (gradient * step).sum(), rel=0.02
        )


def test_scores_match_loop_based_reference_implementation():
    rng = np.random.default_rng(1)
    texts = ["", "été", junk(3)[:300]]
    shapes = [(3, 256, 4), (4, 5), 5, 5, 1]
    model = ByteCnn(*(rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes))

    def compute_logit(chunk):
        activations = [
            sum(model.filters[n, chunk[i + n]] for n in range(3))
            for i in range(len(chunk) - 2)
        ]
        return (
            np.maximum(
                np.max(activations, axis=0) @ model.hidden + model.hidden_bias, 0
            )
            @ model.output
        )

    for text, score in zip(texts, model.probabilities(pa.array(texts))):
        data = text.encode().ljust(128, b"\xff")
        logit = np.mean(
            [
                compute_logit(data[i : i + 128])
                for i in [*range(0, len(data) - 128, 120), len(data) - 128]
            ]
        )
        assert score == pytest.approx(
            1 / (1 + np.exp(-logit - model.output_bias[0])), abs=1e-6
        )


@pytest.mark.parametrize(
    ("max_sample_bytes", "n_examples"), [(30_000, 3), (1 << 20, 10)]
)
def test_training_sample_limits_rows_without_truncating_texts(
    spark, monkeypatch, max_sample_bytes, n_examples
):
    monkeypatch.setattr(
        TrainingConfig,
        "fit",
        lambda _, chunks, bounds, labels: np.diff(bounds).tolist(),
    )
    corpus = documents(spark, ["x" * 12_008] * 40)
    labels = table(spark, "labels", [(n, 1, 0) for n in range(40)])
    assert (
        fit_classifier(
            corpus, labels, max_examples=10, max_sample_bytes=max_sample_bytes
        )
        == [100] * n_examples
    )


def test_meets_recall_targets_on_held_out_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_by_id = select_values_by_key(
        to_records(read_table(spark, data_dir, "labels")), "doc_id", "quality"
    )
    rows = to_records(jobs.quality_scores(spark, data_dir))
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and labels_by_id.get(row["doc_id"]) == label
        ]
        assert (
            np.mean([row["predicted"] == label for row in held_out_rows]) >= min_recall
        )


def test_training_is_independent_of_held_out_labels_and_row_order(labelled):
    corpus, labels = labelled
    altered_labels = labels.withColumn(
        "quality", when(is_held_out(col("doc_id")), 1).otherwise(col("quality"))
    )
    expected = fit_classifier(corpus, labels, max_examples=50, training=SHORT_TRAINING)
    actual = fit_classifier(
        corpus.repartition(7), altered_labels, max_examples=50, training=SHORT_TRAINING
    )
    assert all(map(np.array_equal, expected, actual))


def test_scoring_uses_full_text_and_handles_edge_cases(spark, labelled):
    corpus, labels = labelled
    dirty_labels = labels.union(
        table(
            spark,
            "labels",
            [(None, 1, 0), (1, None, 0), (2, 1, 0), (3, 7, 0), (999, 1, 0)],
        )
    )
    model = fit_classifier(
        corpus.union(corpus.limit(9)), dirty_labels, training=SHORT_TRAINING
    )
    texts = [
        f"{clean(1, 2000)} {junk(1, 30_000)}",
        f"{junk(1, 2000)} {clean(1, 30_000)}",
        *EDGE_CASE_TEXTS,
    ]
    edge_case_docs = with_conflicting_columns(
        documents(spark, texts), "score", "predicted"
    )
    rows = to_records(
        with_quality_scores(edge_case_docs, model).select(
            "doc_id", "score", "predicted"
        )
    )
    assert (
        select_values(rows[:2], "predicted") == [0, 1]
        and rows[2]["score"] == rows[3]["score"]
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    filtered = drop_low_quality(edge_case_docs, model)
    assert (
        filtered.schema == edge_case_docs.schema
        and get_physical_plan(filtered).count("ArrowEvalPython") == 1
    )
    assert select_values(to_records(filtered.select("doc_id")), "doc_id") == [
        row["doc_id"] for row in rows if row["predicted"]
    ]


def test_empty_training_set_scores_every_document_one_half(spark):
    model = fit_classifier(documents(spark, []), table(spark, "labels", []))
    assert select_values(
        to_records(with_quality_scores(documents(spark, [None, "text"]), model)),
        "score",
    ) == [0.5, 0.5]
    assert to_records(with_quality_scores(documents(spark, []), model)) == []
