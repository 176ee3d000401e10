"""Parse raw responses landed from the market-data service.

Each body is parsed as a variant and then cast to its declared schema. The cast nulls out mistyped elements
individually, so a malformed article or field does not affect the others. Numeric fields are declared as strings
because the service sends them as either numbers or strings.

Side effect: every function that parses bodies enables `spark.sql.variant.allowDuplicateKeys` for the rest of the
session.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    isnull,
    lit,
    posexplode,
    try_parse_json,
    try_variant_get,
    upper,
    when,
    xxhash64,
)

from marketlake.execution import optimizer_barrier, repartition_small_input
from marketlake.functions.numbers import to_double, to_long
from marketlake.functions.text import null_if_empty, fill_null, render_template
from marketlake.functions.times import from_epoch_millis, from_iso
from marketlake.operators.cleaning import cast_prices

QUOTE_BODY_SCHEMA = "struct<results: array<struct<t: string, o: string, h: string, l: string, c: string, v: string>>>"

NEWS_BODY_SCHEMA = """struct<results: array<struct<
    id: string, title: string, description: string, article_url: string, author: string, published_utc: string,
    publisher: struct<name: string>,
    insights: array<struct<sentiment: string, sentiment_reasoning: string>>
>>>"""

LISTING_BODY_SCHEMA = """struct<next_cursor: string, items: array<struct<
    ticker: string, name: string, sector: string, industry: string, description: string,
    market_cap: string, pe_ratio: string, dividend_yield: string, active: string
>>>"""

LIVE_STATUS = "200_OK_LIVE"

# The source field for each bronze column, and the default used when that field is missing or unparseable.
QUOTE_FIELDS = {
    "open_price": "o",
    "high_price": "h",
    "low_price": "l",
    "close_price": "c",
    "volume": "v",
}
QUOTE_DEFAULTS = {
    "open_price": 148.5,
    "high_price": 152.0,
    "low_price": 147.8,
    "close_price": 150.0,
    "volume": 10_500_000,
}

# Article ID formats. With the positional format, a story that changes position in the response is stored again.
POSITIONAL_ID_FORMAT = "{ticker}_news_{item_index}_{story_id}"
STORY_ID_FORMAT = "{ticker}_news_{story_id}"

# Defaults for missing or null article fields.
ARTICLE_DEFAULTS = {
    "title": "Market Update",
    "description": "Financial analysis and earnings announcement.",
    "article_url": "https://example.com/finance",
    "publisher": "MarketWatch",
    "sentiment": "bullish",
}


def quotes(
    responses_df: DataFrame, defaults: Mapping[str, float] = QUOTE_DEFAULTS
) -> DataFrame:
    """Return bronze prices: the first bar of each valid quote response.

    `defaulted` flags rows with missing values. These are filled from `defaults`, or left null if there is no default.
    """
    bars_df = (
        _parse_endpoint_responses(
            responses_df.filter(col("ticker") != ""), "quote", QUOTE_BODY_SCHEMA
        )
        .withColumn("bar", get("payload.results", 0))
        .filter(col("bar").isNotNull())
    )
    raw_df = bars_df.withColumns(
        {column: col("bar")[field] for column, field in QUOTE_FIELDS.items()}
    )
    typed_df = cast_prices(raw_df).withColumn("bar_millis", to_long(col("bar.t")))
    # Deduplicate last, when the rows are much smaller than the raw response bodies.
    return typed_df.select(
        "response_id",
        upper("ticker").alias("ticker"),
        *(
            fill_null(column, defaults.get(column)).alias(column)
            for column in QUOTE_FIELDS
        ),
        reduce(or_, map(isnull, QUOTE_FIELDS)).alias("defaulted"),
        col("fetched_at").alias("snapshot_time"),
        from_epoch_millis(col("bar_millis")).alias("bar_time"),
        lit(LIVE_STATUS).alias("api_status"),
    ).distinct()


def articles(
    responses_df: DataFrame, id_format: str = POSITIONAL_ID_FORMAT
) -> DataFrame:
    """Return bronze news: one row per article in each valid news response."""
    return parse_articles_with_duplicates(responses_df, id_format).distinct()


def parse_articles_with_duplicates(
    responses_df: DataFrame, id_format: str = POSITIONAL_ID_FORMAT
) -> DataFrame:
    """Like `articles`, but keep redelivered rows, which avoids a shuffle for callers that tolerate duplicates."""
    insight = get("item.insights", 0)
    story_id = coalesce("item.id", col("item_index").cast("string"))
    parsed_df = _parse_endpoint_responses(
        responses_df.filter(col("ticker") != ""), "news", NEWS_BODY_SCHEMA
    )
    return (
        _items(parsed_df, "results", upper("ticker").alias("ticker"))
        .select(
            "response_id",
            "item_index",
            render_template(id_format, story_id=story_id).alias("article_id"),
            "ticker",
            "item.title",
            "item.description",
            "item.article_url",
            col("item.publisher.name").alias("publisher"),
            "item.author",
            coalesce(from_iso(col("item.published_utc")), "fetched_at").alias(
                "published_utc"
            ),
            insight["sentiment"].alias("sentiment"),
            insight["sentiment_reasoning"].alias("sentiment_reasoning"),
            "fetched_at",
        )
        .fillna(ARTICLE_DEFAULTS)
    )


def parse_listing_pages(responses_df: DataFrame) -> DataFrame:
    """Return valid company listing pages with their parsed `payload`, including redelivered duplicates."""
    return _parse_endpoint_responses(responses_df, "companies", LISTING_BODY_SCHEMA)


def parse_listings(responses_df: DataFrame) -> DataFrame:
    """Return all company records that have a ticker from valid listing pages, including redelivered duplicates."""
    return (
        _items(parse_listing_pages(responses_df), "items")
        .filter(col("item.ticker") != "")
        .select(
            "response_id",
            "item_index",
            "fetched_at",
            upper("item.ticker").alias("ticker"),
            *(
                f"item.{field}"
                for field in ("name", "sector", "industry", "description")
            ),
            *(
                to_double(col("item")[field]).alias(field)
                for field in ("market_cap", "pe_ratio", "dividend_yield")
            ),
            col("item.active").eqNullSafe("false").alias("delisted"),
        )
    )


def validate(responses_df: DataFrame) -> DataFrame:
    """Deduplicate responses, adding a `deliveries` count and the first validation failure `reason` (null if valid)."""
    status = col("http_status")
    is_per_ticker = col("endpoint").isin("quote", "news")
    reason = (
        when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(is_per_ticker & null_if_empty("ticker").isNull(), "no_ticker")
        .when(col("payload").isNull(), "bad_json")
        .when(
            is_per_ticker & (fill_null(array_size("payload.results"), 0) == 0),
            "no_results",
        )
    )
    validated_df = _with_payload(
        repartition_small_input(responses_df), "struct<results: array<variant>>"
    ).withColumn("reason", reason)
    return validated_df.groupBy(*responses_df.columns, "reason").agg(
        count("*").alias("deliveries")
    )


def _parse_endpoint_responses(
    responses_df: DataFrame, endpoint: str, body_schema: str
) -> DataFrame:
    successful_df = responses_df.filter(
        (col("endpoint") == endpoint) & (col("http_status") == 200)
    )
    return _with_payload(repartition_small_input(successful_df), body_schema).filter(
        col("payload").isNotNull()
    )


def _with_payload(responses_df: DataFrame, body_schema: str) -> DataFrame:
    """Add the parsed `payload` column, which is null unless the body is exactly one well-formed JSON object."""
    # JSON allows duplicate keys, but Spark's parser can only be configured to accept them at the session level.
    responses_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after the first value. To detect it, wrap the body in an array and require
    # the next element to be a sentinel. The sentinel is the body's own hash, so the body cannot spoof it.
    sentinel = xxhash64("body").cast("string")
    wrapped_body = concat(lit("["), "body", lit(',"'), sentinel, lit('"]'))
    parsed_df = responses_df.withColumn(
        "_parsed", optimizer_barrier(try_parse_json(wrapped_body))
    )
    is_single_value = try_variant_get("_parsed", "$[1]", "string") == sentinel
    payload = when(is_single_value, try_variant_get("_parsed", "$[0]", body_schema))
    return parsed_df.withColumn("payload", optimizer_barrier(payload)).drop("_parsed")


def _items(parsed_df: DataFrame, array_field: str, *extra_columns: Column) -> DataFrame:
    """Explode a payload array into one row per object. Other elements are dropped, leaving gaps in `item_index`."""
    exploded_items = posexplode(col("payload")[array_field]).alias("item_index", "item")
    return parsed_df.select(
        "response_id", "fetched_at", *extra_columns, exploded_items
    ).filter(col("item").isNotNull())
