"""A sentiment classifier trained on the feed's labelled articles and used to label the rest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode_outer,
    greatest,
    lit,
    log,
    lower,
    try_divide,
    when,
)

from marketlake.execution import materialize, repartition_small_input
from marketlake.functions.text import sentiment_label
from marketlake.operators.keyed import join_lookup

LABELS = ("NEUTRAL", "BULLISH", "BEARISH")

# Critical value of the chi-squared distribution with two degrees of freedom at the 1% significance level.
_CHI_SQUARED_THRESHOLD = 9.21

# Sentinel token added to every text, so that its weights are the class priors.
_PRIOR_TOKEN = ""
# Weights are stored as fixed-point integers (millionths), so that sums do not depend on summation order.
_SCALE = 1e6


def with_splits(articles: DataFrame, train_before: datetime) -> DataFrame:
    """Return each article's `text`, `given_label` and `data_split`. Splitting by time avoids look-ahead leakage."""
    is_labelled = col("sentiment").isNotNull()
    split = (
        when(~is_labelled, "unlabelled")
        .when(col("published_utc") < train_before, "train")
        .otherwise("test")
    )
    return articles.select(
        "article_id",
        concat_ws("\n", "title", "description").alias("text"),
        when(is_labelled, sentiment_label("sentiment")).alias("given_label"),
        split.alias("data_split"),
    )


def train(examples: DataFrame) -> DataFrame:
    """Train a naive Bayes model on the 'train' split, returning each selected `word` with its log weight per label.

    The model is a DataFrame, so the vocabulary can be any size. Labels absent from the training data have null weights.
    """
    word_counts = materialize(
        _words(examples.filter(col("data_split") == "train"))
        .groupBy("word")
        .agg(*(count_if(col("given_label") == label).alias(label) for label in LABELS)),
        "word-counts",
    )
    is_prior = col("word") == _PRIOR_TOKEN
    label_counts = {
        label: n
        for label, n in zip(
            LABELS, word_counts.filter(is_prior).drop("word").first() or ()
        )
        if n
    }
    selected_words = word_counts.filter(
        ~is_prior & (_chi_squared(label_counts) > _CHI_SQUARED_THRESHOLD)
    )
    smoothed_totals = selected_words.agg(
        *(F.sum(col(label) + 1).alias(label) for label in LABELS)
    ).first()

    def compute_log_weight(label: str) -> Column:
        likelihood = when(is_prior, col(label)).otherwise(
            (col(label) + 1) / smoothed_totals[label]
        )
        return (
            when(lit(label in label_counts), log(likelihood) * _SCALE)
            .cast("long")
            .alias(label)
        )

    return selected_words.union(word_counts.filter(is_prior)).select(
        "word", *map(compute_log_weight, LABELS)
    )


def _chi_squared(label_counts: dict[str, int]) -> Column:
    """Compute the chi-squared statistic of word presence against the label, for feature selection.

    Words that are independent of the label, such as names and topics, would only add noise.
    """
    doc_freq = sum(map(col, label_counts), lit(0)) / max(sum(label_counts.values()), 1)
    terms = (
        try_divide((col(label) - n * doc_freq) ** 2, n * doc_freq * (1 - doc_freq))
        for label, n in label_counts.items()
    )
    return sum(terms, lit(0))


def _words(examples: DataFrame) -> DataFrame:
    words = array_distinct(
        array_append(F.split(lower("text"), r"\P{L}+"), _PRIOR_TOKEN)
    )
    return repartition_small_input(examples).select(
        "article_id", "given_label", "data_split", explode_outer(words).alias("word")
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each article's `predicted_label`, based only on its text. Ties are broken by the order of `LABELS`."""
    group_columns = ("article_id", "given_label", "data_split")
    weight_sums = (F.sum(label).alias(label) for label in LABELS)
    best_label = coalesce(
        *(when(col(label) == greatest(*LABELS), label) for label in LABELS),
        lit(LABELS[0]),
    )
    scores = (
        join_lookup(_words(examples), model, "word")
        .groupBy(*group_columns)
        .agg(*weight_sums)
    )
    return scores.select(*group_columns, best_label.alias("predicted_label"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the article count and prediction accuracy for the train and test splits."""
    is_correct = (col("predicted_label") == col("given_label")).cast("int")
    labelled = predictions.filter(col("given_label").isNotNull())
    return labelled.groupBy("data_split").agg(
        count("*").alias("article_count"), avg(is_correct).alias("accuracy")
    )
