"""Maintain a price history and each ticker's latest quote and rating from the live quote feed.

Each batch appends its quotes to `FED_QUOTES`. The ratings table records its offset in that table and processes only
the rows after it. A replayed batch therefore appends nothing, and a failure between the two writes neither loses nor
duplicates data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct

from marketlake.execution import materialize, union_all
from marketlake.operators import keyed, screening
from marketlake.operators.prices import OHLCV
from marketlake.schemas import COMPANIES, FEED_RESPONSES, PRICE_SNAPSHOTS
from marketlake.sources import feed
from marketlake.sources.lake import Lake, TableOffset
from marketlake.streaming.live_table import LiveTable
from marketlake.streaming.sinks import KeyedSink

FED_QUOTES = "live_fed_quotes"
RATINGS = "live_screener"

_BAR = ["ticker", "snapshot_time"]
_QUOTE = ("origin", "source_id", "snapshot_time", *OHLCV)
_UNSHOWN = tuple(column for column in OHLCV if column != "close_price")


def build_rated_quotes(lake: Lake) -> LiveTable:
    """Build the live table of each ticker's `snapshot_count` and latest quote in `history`, with its rating."""
    ratings_sink = KeyedSink(lake, RATINGS, ["ticker"])

    def write_batch(responses: DataFrame) -> None:
        _rate_updated_tickers(lake, ratings_sink)
        _append_quotes(lake, feed.quotes(responses), ratings_sink)
        _rate_updated_tickers(lake, ratings_sink)

    return LiveTable(
        lake,
        RATINGS,
        FEED_RESPONSES,
        write_batch,
        lambda: ratings_sink.read().drop(*_UNSHOWN),
    )


def history(lake: Lake) -> DataFrame:
    """Return all stored bars plus the feed quotes with no matching bar, each with its `origin` and `source_id`.

    Feed quotes are deduplicated by ticker and snapshot time, keeping the one from the latest response.
    """
    stored_bars = lake.read(PRICE_SNAPSHOTS).withColumns(
        {"origin": lit("stored"), "source_id": col("id")}
    )
    dfs = [stored_bars]
    if lake.holds(FED_QUOTES):
        feed_quotes = keyed.get_latest_per_key(
            lake.read(FED_QUOTES), _BAR, ["source_id"]
        )
        dfs.append(
            feed_quotes.join(stored_bars.select(*_BAR).distinct(), _BAR, "left_anti")
        )
    return union_all(df.select("ticker", *_QUOTE) for df in dfs)


def _append_quotes(lake: Lake, quotes: DataFrame, ratings_sink: KeyedSink) -> None:
    """Append the quotes that change the history. One that supersedes an earlier response has `snapshot_count` 0."""
    quotes = quotes.withColumns(
        {"origin": lit("feed"), "source_id": col("response_id")}
    ).select("ticker", *_QUOTE)
    quotes = materialize(
        keyed.get_latest_per_key(quotes, _BAR, ["source_id"]), "quotes"
    )
    latest = ratings_sink.read(quotes.select("ticker")).select(
        "ticker", col("snapshot_time").alias("quoted_at")
    )
    # A quote can only conflict with an existing history row if it is no newer than its ticker's latest quote.
    late_quotes = keyed.join_lookup(quotes, latest, "ticker", "inner").filter(
        "snapshot_time <= quoted_at"
    )
    day_filter = keyed.build_batch_day_filter(late_quotes, "snapshot_time")

    existing_dfs = [
        lake.read(PRICE_SNAPSHOTS).select(*_BAR, lit(2**63 - 1).alias("source_id"))
    ]
    if lake.holds(FED_QUOTES):
        existing_dfs.append(lake.read(FED_QUOTES).select(*_BAR, "source_id"))
    max_source_ids = (
        union_all(existing_dfs)
        .filter(day_filter)
        .groupBy(*_BAR)
        .agg(F.max("source_id").alias("rival"))
    )
    new_quotes = quotes.join(max_source_ids, _BAR, "left").filter(
        "rival IS NULL OR source_id > rival"
    )
    extra_cols = {
        "snapshot_count": isnull("rival").cast("bigint"),
        "batch": lit(lake.next_number(FED_QUOTES)),
    }
    lake.append(
        FED_QUOTES,
        new_quotes.withColumns(extra_cols)
        .drop("rival")
        .sortWithinPartitions("snapshot_time"),
    )


def _rate_updated_tickers(lake: Lake, ratings_sink: KeyedSink) -> None:
    """Rate tickers with new quotes, or all tickers on the first run and after a batch job changes the stored bars."""
    offsets = {"stored": lake.mark(PRICE_SNAPSHOTS), "fed": lake.mark(FED_QUOTES)}
    last_offsets = {
        name: TableOffset(*offset) for name, offset in lake.note(RATINGS).items()
    }
    if last_offsets.get("stored") != offsets["stored"]:
        ratings_sink.replace(
            _rate_quotes(lake, history(lake).withColumn("snapshot_count", lit(1))),
            offsets,
        )
    elif last_offsets["fed"] != offsets["fed"]:
        new = lake.read_since(FED_QUOTES, last_offsets["fed"]).filter(
            col("batch") >= last_offsets["fed"].next_number
        )
        ratings_sink.upsert(
            _rate_quotes(
                lake, union_all([new, ratings_sink.read(new.select("ticker"))])
            ),
            offsets,
        )


def _rate_quotes(lake: Lake, quotes: DataFrame) -> DataFrame:
    latest_quote = max_by(struct(*_QUOTE), struct("snapshot_time", "source_id"))
    latest = quotes.groupBy("ticker").agg(
        F.sum("snapshot_count").alias("snapshot_count"), latest_quote.alias("quote")
    )
    latest = latest.select("ticker", "snapshot_count", "quote.*")
    return screening.rate_quotes(latest, lake.read(COMPANIES), leading=latest.columns)
