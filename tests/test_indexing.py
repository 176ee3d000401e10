import hashlib
import math
import random
import tracemalloc
import weakref
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, concat, count, lit
from marketlake.operators.retrieval.encoders import (
    MODEL_DIR_KEY,
    HashEncoder,
    OnnxEncoder,
    WordEncoder,
    encode_text,
)
from marketlake.plans import indexing, indexing_sql
from marketlake.schemas import (
    FEED_RESPONSES,
    NEWS_ARTICLES,
    NEWS_EMBEDDINGS,
    EMBEDDING_DIM,
)
from marketlake.sources.lake import Lake
from tests.support import (
    answer,
    assert_same_rows,
    select_values_by_key,
    select_values,
    to_records,
    run_sql,
)
from tests.tiny_model import write_tiny_model


@dataclass(frozen=True)
class RejectingEncoder(WordEncoder):
    """Encoder that fails if a batch contains a forbidden text."""

    forbidden: frozenset = frozenset()

    def load(self):
        encode = super().load()
        return lambda texts: None if self.forbidden & set(texts) else encode(texts)


@dataclass(frozen=True)
class BatchLimitEncoder(WordEncoder):
    """Encoder that fails if a batch contains too many texts or multiple long texts."""

    def load(self):
        encode = super().load()
        return lambda texts: (
            None
            if len(texts) > 256 or sum(map(len, texts[1:])) > 1 << 20
            else encode(texts)
        )


@dataclass(frozen=True)
class MemoryLimitEncoder(WordEncoder):
    """Encoder that fails if its task uses more than 8 MB for Python objects and NumPy arrays."""

    def load(self):
        encode = super().load()
        # Warm up before tracing so that lazy imports do not count toward task memory.
        encode(["first"])

        def encode_with_memory_check(texts):
            allocated_bytes, _ = tracemalloc.get_traced_memory()
            if allocated_bytes > 8 << 20:
                raise MemoryError(f"the task holds {allocated_bytes} bytes")
            return encode(texts)

        tracemalloc.start()
        weakref.finalize(encode_with_memory_check, tracemalloc.stop)
        return encode_with_memory_check


@dataclass(frozen=True)
class DuplicateRejectingEncoder(WordEncoder):
    """Encoder that fails if a task encodes the same text twice."""

    def load(self):
        encode, text_counts = super().load(), Counter()

        def encode_with_duplicate_check(texts):
            text_counts.update(texts)
            return encode(texts) if max(text_counts.values()) == 1 else None

        return encode_with_duplicate_check


class WrongDimensionEncoder:
    name = "short"

    def load(self):
        return lambda texts: np.ones((len(texts), 3))


def without(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def reference_hash_vector(text):
    """Return the expected hash encoder seed and vector, using MT19937 seeding and the Marsaglia polar method."""
    state = [int.from_bytes(hashlib.sha256(text.encode()).digest()[:4])]
    for i in range(1, 624):
        state.append((1812433253 * (state[-1] ^ state[-1] >> 30) + i) % 2**32)
    rng = random.Random()
    rng.setstate((3, (*state, 624), None))
    samples = []
    while len(samples) < EMBEDDING_DIM:
        x, y = 2 * rng.random() - 1, 2 * rng.random() - 1
        if 0 < (radius_sq := x * x + y * y) < 1:
            samples += [
                value * math.sqrt(-2 * math.log(radius_sq) / radius_sq)
                for value in (y, x)
            ]
    return state[0], np.array(samples) / np.linalg.norm(samples)


def test_hash_embeddings_match_reference_implementation(workspace):
    texts = ["", "a", "A", "a", " a", "新工場 🚀"]
    workspace.add(NEWS_EMBEDDINGS, [{"chunk_text": text} for text in texts])
    for row, text in zip(workspace.run(indexing.hash_embeddings), texts, strict=True):
        seed, expected = reference_hash_vector(text)
        assert row["seed"] == seed
        np.testing.assert_allclose(row["embedding"], expected, rtol=1e-6)


def test_index_build_embeds_every_chunk(spark, data_dir, tmp_path):
    rows = to_records(
        indexing.news_index_build(spark, data_dir, str(tmp_path), encoder=HashEncoder())
    )
    assert_same_rows(
        without(rows, "embedding", "model_name"),
        run_sql(data_dir, indexing_sql.ARTICLE_CHUNKS),
    )
    for row in rows[::50]:
        np.testing.assert_allclose(
            row["embedding"], reference_hash_vector(row["chunk_text"])[1], rtol=1e-6
        )
    assert_same_rows(
        Lake(spark, data_dir, str(tmp_path)).read("news_chunks"),
        without(rows, "embedding"),
    )


def test_embedding_upsert_keeps_stale_chunks_and_skips_encoding_on_rerun(
    spark, data_dir, tmp_path
):
    existing = select_values_by_key(
        to_records(spark.read.parquet(f"{data_dir}/news_embeddings.parquet")),
        "embedding_id",
        "embedding",
    )
    rows = to_records(indexing.embedding_upsert(spark, data_dir, str(tmp_path)))
    assert_same_rows(
        without(rows, "embedding"),
        run_sql(data_dir, indexing_sql.MERGED_INDEX_WITHOUT_VECTORS),
    )
    assert all(
        (row["embedding"] == existing.get(row["embedding_id"]))
        == (row["outcome"] == "kept")
        for row in rows
    )
    encoder = RejectingEncoder(forbidden=frozenset(select_values(rows, "chunk_text")))
    rerun_rows = to_records(
        indexing.embedding_upsert(spark, data_dir, str(tmp_path), encoder=encoder)
    )
    assert without(rerun_rows, "outcome") == without(rows, "outcome")


def test_embedding_upsert_rejects_wrong_dimension(workspace):
    workspace.add(NEWS_ARTICLES, [{}])
    with pytest.raises(PythonException, match="384 finite values"):
        workspace.run(indexing.embedding_upsert, encoder=WrongDimensionEncoder())
    assert not workspace.lake.versions(NEWS_EMBEDDINGS)


def test_refresh_encodes_only_changed_chunks_and_matches_full_rebuild(workspace):
    text = "".join(f"{n:04d} " for n in range(200))
    workspace.add(
        NEWS_ARTICLES,
        [
            {"article_id": f"ABC_news_{n}_{n}", "description": text[:700]}
            for n in range(2)
        ],
    )
    revised = [{"title": "x", "description": text[:length]} for length in (300, 1000)]
    workspace.add(FEED_RESPONSES, [answer("news", {"results": revised})])
    old_texts = frozenset(
        select_values(workspace.run(indexing.news_index_build), "chunk_text")
    )
    outcomes = workspace.run(
        indexing.news_index_refresh, encoder=RejectingEncoder(forbidden=old_texts)
    )
    shortened = ["unchanged", "changed", "dropped"]
    lengthened = ["unchanged", "unchanged", "changed", "added", "added"]
    assert select_values(outcomes, "outcome") == shortened + lengthened
    refreshed = workspace.read(NEWS_EMBEDDINGS)
    workspace.run(indexing.news_index_build)
    assert refreshed == workspace.read(NEWS_EMBEDDINGS)


def test_onnx_encoder_mean_pools_over_full_text(workspace, configure, tmp_path):
    word_vectors = write_tiny_model(tmp_path / "tiny-model", ["up", "down", "flat"])
    texts = [
        "up",
        "up down down",
        " ".join(["flat"] * OnnxEncoder.max_tokens + ["up"] * 500),
    ]
    workspace.add(NEWS_EMBEDDINGS, [{"chunk_text": text} for text in texts])
    configure({MODEL_DIR_KEY: tmp_path / "tiny-model"})
    for row, text in zip(workspace.run(indexing.model_embeddings), texts, strict=True):
        pooled = np.mean([word_vectors[word] for word in text.split()], axis=0)
        np.testing.assert_allclose(
            row["embedding"], pooled / np.linalg.norm(pooled), atol=1e-5
        )
        assert row["model_name"] == "tiny-model"


def test_fallback_encoder_similarity_reflects_word_overlap(workspace):
    texts = [
        "Turbine orders rose.",
        "rose TURBINE, orders",
        "turbine orders fell",
        "loan growth slowed",
        "",
        " ?! ",
    ]
    workspace.add(NEWS_EMBEDDINGS, [{"chunk_text": text} for text in texts])
    rows = workspace.run(indexing.model_embeddings)
    vectors = np.array(select_values(rows, "embedding"))
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-6)
    _, reordered, related, unrelated, *_ = vectors @ vectors[0]
    assert reordered == pytest.approx(1) and 0.5 < related < 1 and abs(unrelated) < 0.1
    assert set(select_values(rows, "model_name")) == {WordEncoder.name}


def test_model_embeddings_limit_batch_size_without_truncating_texts(workspace):
    texts = [f"story {n % 1500}" for n in range(3000)] + [
        f"{'long ' * 220_000}end{n}" for n in range(6)
    ]
    workspace.add(
        NEWS_EMBEDDINGS,
        [
            {"embedding_id": f"{n:04d}", "chunk_text": text}
            for n, text in enumerate(texts)
        ],
    )
    vectors = select_values(
        workspace.run(indexing.model_embeddings, encoder=BatchLimitEncoder()),
        "embedding",
    )
    expected = WordEncoder().load()(texts)
    np.testing.assert_allclose(
        vectors, expected / np.linalg.norm(expected, axis=1, keepdims=True), rtol=1e-6
    )


def test_refresh_limits_encoder_batch_size(workspace):
    text = "".join(f"{n:06d} " for n in range(12_000))
    workspace.add(NEWS_ARTICLES, [{"article_id": "ABC_news_0_0", "description": text}])
    revised = {"title": "x", "description": text.replace("0", "o")}
    workspace.add(FEED_RESPONSES, [answer("news", {"results": [revised]})])
    outcomes = select_values(
        workspace.run(indexing.news_index_refresh, encoder=BatchLimitEncoder()),
        "outcome",
    )
    assert outcomes.count("changed") > 300


def test_refresh_streams_embeddings_with_bounded_memory(workspace):
    workspace.add(NEWS_ARTICLES, [{"title": f"story {n}"} for n in range(30_000)])
    outcomes = select_values(
        workspace.run(indexing.news_index_refresh, encoder=MemoryLimitEncoder()),
        "outcome",
    )
    assert outcomes == ["unchanged"] * 30_000


def test_embedding_memory_is_bounded_regardless_of_arrow_batch_size(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 0})
    texts_df = spark.range(40_000, numPartitions=1).select(
        concat(lit("story "), col("id") % 20_000).alias("text")
    )
    assert (
        texts_df.select(count(encode_text("text", MemoryLimitEncoder()))).first()[0]
        == 40_000
    )


def test_encode_text_deduplicates_inputs_and_skips_nulls(spark):
    texts = [None] * 300 + [f"story {n % 700}" if n % 9 else None for n in range(3000)]
    df = spark.createDataFrame(enumerate(texts), "n int, text string").coalesce(1)
    vectors = select_values(
        to_records(
            df.select(
                "n", encode_text("text", DuplicateRejectingEncoder()).alias("embedding")
            )
        ),
        "embedding",
    )
    assert [vector is None for vector in vectors] == [text is None for text in texts]
    expected = WordEncoder().load()([text for text in texts if text])
    unit_vectors = expected / np.linalg.norm(expected, axis=1, keepdims=True)
    np.testing.assert_allclose(
        [vector for vector in vectors if vector], unit_vectors, rtol=1e-6
    )
