"""News article jobs: display cards, feeds and sentiment analysis."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlake.operators import news, sentiment
from marketlake.schemas import NEWS_ARTICLES, PRICE_SNAPSHOTS, WATCHLIST_TICKERS
from marketlake.sources.lake import Lake

log = logging.getLogger(__name__)


def news_cards(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Format each article for display, with sentiment and date labels."""
    return news.cards(Lake(spark, data_dir, lake_dir).read(NEWS_ARTICLES))


def ticker_news_feed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, size: int = 15
) -> DataFrame:
    """Return the latest `size` articles for each ticker."""
    return news.ticker_feed(Lake(spark, data_dir, lake_dir).read(NEWS_ARTICLES), size)


def market_news_feed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, size: int = 25
) -> DataFrame:
    """Return the latest `size` articles across all tickers."""
    return news.market_feed(Lake(spark, data_dir, lake_dir).read(NEWS_ARTICLES), size)


def watchlist_news(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, size: int = 20
) -> DataFrame:
    """Return the latest `size` articles for each watchlist, across all of its tickers."""
    lake = Lake(spark, data_dir, lake_dir)
    return news.watchlist_feed(
        lake.read(NEWS_ARTICLES), lake.read(WATCHLIST_TICKERS), size
    )


def sentiment_price_daily(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join each ticker's daily net news sentiment with its average price change on the same day."""
    lake = Lake(spark, data_dir, lake_dir)
    return news.daily_sentiment(lake.read(NEWS_ARTICLES), lake.read(PRICE_SNAPSHOTS))


def news_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    train_before: datetime = datetime(2025, 6, 10, tzinfo=UTC),
) -> DataFrame:
    """Train a sentiment classifier on labelled articles before `train_before` and return predictions for all articles.

    Writes the word weights to `sentiment_model` and the train and test accuracy to `sentiment_accuracy`.
    """
    lake = Lake(spark, data_dir, lake_dir)
    examples = sentiment.with_splits(lake.read(NEWS_ARTICLES), train_before)
    model = lake.replace("sentiment_model", sentiment.train(examples))
    predictions = lake.replace(
        "sentiment_predictions", sentiment.predict(model, examples)
    )
    metrics = sentiment.accuracy(predictions)
    test_metrics = (
        lake.replace("sentiment_accuracy", metrics)
        .filter(col("data_split") == "test")
        .first()
    )
    log.info(
        "sentiment accuracy on the test split: %s",
        test_metrics and test_metrics.accuracy,
    )
    return predictions
