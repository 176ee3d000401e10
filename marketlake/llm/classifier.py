"""Score document quality with the byte-level CNN in `byte_cnn`."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    row_number,
    xxhash64,
)

from marketlake.execution import materialize, repartition_small_input
from marketlake.llm.byte_cnn import ByteCnn, TrainingConfig, split_into_chunks
from marketlake.llm.memory import limit_arrow_batch_size
from marketlake.llm.words import map_texts

ACCEPT_THRESHOLD = 0.3


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the deterministic 20% holdout set, which is reserved for evaluation."""
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(False))


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 5000,
    max_sample_bytes: int = 32 << 20,
    training: TrainingConfig = TrainingConfig(),
) -> ByteCnn:
    """Train on the `documents` (doc_id, text) labeled 0 or 1 in `labels` (doc_id, `label`), excluding the holdout set.

    The sample size is bounded: whole documents are selected in id-hash order until either `max_examples` or
    `max_sample_bytes` is reached. Training samples chunks from any position in these texts.

    Null labels and null ids are ignored, an id with conflicting labels is labeled 0, and null text is treated as empty.
    With no training examples, the model scores every text 0.5.
    """
    doc_id = col("doc_id")
    label_value = col(label).cast("int")
    hash_order = xxhash64(doc_id, lit(training.seed)), doc_id
    train_labels = (
        labels.filter(label_value.isin(0, 1) & ~is_held_out(doc_id))
        .groupBy(doc_id)
        .agg(F.min(label_value).alias("label"))
    )
    sampled_labels = (
        train_labels.join(documents.select(doc_id).distinct(), "doc_id")
        .orderBy(*hash_order)
        .limit(max_examples)
    )
    text = coalesce(make_valid_utf8("text"), lit("")).alias("text")
    examples = documents.select(doc_id, text).join(broadcast(sampled_labels), "doc_id")
    examples = materialize(
        examples.withColumn("row", monotonically_increasing_id()), "examples"
    )

    sort_keys = *hash_order, "digest", "row"
    sizes = examples.select(
        "row",
        doc_id,
        xxhash64("text").alias("digest"),
        octet_length("text").alias("size"),
    )
    window = Window.orderBy(*sort_keys)
    window_columns = {
        "place": row_number().over(window),
        "before": F.sum("size").over(window) - col("size"),
    }
    selected = (
        sizes.orderBy(*sort_keys)
        .limit(max_examples)
        .withColumns(window_columns)
        .filter(col("before") < max_sample_bytes)
    )
    sample = (
        examples.join(broadcast(selected.select("row", "place")), "row")
        .toArrow()
        .sort_by("place")
    )
    return training.fit(*split_into_chunks(sample["text"]), sample["label"].to_numpy())


def with_quality_scores(
    documents: DataFrame, model: ByteCnn, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of label 1 for the full text, and `predicted`, which is 1 if score >= `threshold`.

    Scores depend only on the text, and scoring needs no shuffle. Null text is scored as an empty string. Every row is
    scored, including duplicates, and empty input returns no rows. Existing `score` and `predicted` columns are
    overwritten. Scoring a very long text uses a few times its size in memory.
    """
    scored = repartition_small_input(documents).withColumn(
        "score", _predict_score(documents, model)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: ByteCnn, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Keep the rows for which `with_quality_scores` predicts 1, preserving all input columns."""
    return documents.filter(_predict_score(documents, model) >= threshold)


def _predict_score(documents: DataFrame, model: ByteCnn) -> Column:
    limit_arrow_batch_size(documents.sparkSession)
    return map_texts(
        col("text"), lambda texts: pa.array(model.probabilities(texts)), "double"
    )
