"""Watchlist analytics: listings, target price deviation, backtests and health metrics.

Popular tickers appear on most watchlists, which skews joins on ticker. Prices and news are therefore aggregated to
one row per ticker before they are joined to the entries, and every such join lets Spark split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    nullifzero,
    regr_slope,
    struct,
    try_divide,
    unix_micros,
    when,
)

from marketlake.execution import get_shuffle_parallelism
from marketlake.functions.numbers import format_fixed_point, rounded_percent_change
from marketlake.functions.text import (
    concat_ordered,
    null_if_empty,
    fill_null,
    render_template,
    sentiment_label,
)
from marketlake.operators import indicators
from marketlake.operators.keyed import join_fan_out, join_lookup
from marketlake.operators.series import SEGMENT_COLUMN, Series
from marketlake.schemas import WATCHLIST_TICKERS

DIGEST_HEADING = "Your Portfolio Watchlist:"
DIGEST_LINE = (
    "- {ticker} ({name}): Target Buy: ${buy}, Target Sell: ${sell} | Notes: {notes}"
)


def enrich_entries(entries: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each entry's company name and its `entry_rank` within the watchlist, newest first."""
    ranked = _build_entry_series(entries, companies).numbered("entry_rank").result()
    return ranked.select(
        *WATCHLIST_TICKERS.columns,
        col("name").alias("company_name"),
        coalesce("name", "ticker").alias("display_name"),
        col("entry_rank").cast("int"),
    )


def build_digests(entries: DataFrame, companies: DataFrame) -> DataFrame:
    """Render each watchlist as a text digest, newest first. Large lists are rendered per segment, then concatenated."""
    series = _build_entry_series(entries, companies)
    rendered = series.rows.groupBy(*series.segment_key).agg(
        count("*").alias("entry_count"),
        concat_ordered(format_digest_line(), struct(*series.order)).alias("lines"),
    )
    if series.has_cuts:
        rendered = rendered.groupBy("watchlist_id").agg(
            F.sum("entry_count").alias("entry_count"),
            concat_ordered("lines", SEGMENT_COLUMN).alias("lines"),
        )
    return rendered.select(
        "watchlist_id",
        "entry_count",
        render_template(DIGEST_HEADING + "\n{lines}").alias("digest"),
    )


def format_digest_line() -> Column:
    """Format an entry as a digest line. Requires the company `name` column; a target of 0 is treated as unset."""
    buy, sell = (
        format_fixed_point(nullifzero(target), 2)
        for target in ("target_buy_price", "target_sell_price")
    )
    return render_template(
        DIGEST_LINE,
        null_as="N/A",
        buy=buy,
        sell=sell,
        notes=fill_null(null_if_empty("notes"), "None"),
    )


def entry_sort_key() -> Column:
    """Return an ascending sort key that orders entries from newest to oldest."""
    return -unix_micros("added_at")


def _build_entry_series(entries: DataFrame, companies: DataFrame) -> Series:
    series = Series.of(
        entries.withColumn("_age", entry_sort_key()),
        ["watchlist_id"],
        ["_age", "ticker"],
    )
    return series.with_rows(
        series.rows.join(companies.select("ticker", "name"), "ticker", "left")
    )


def membership(
    companies: DataFrame, entries: DataFrame, watchlist_id: str
) -> DataFrame:
    """Return, for each company, whether it is on the given watchlist and how many watchlists contain it."""
    ticker_stats = entries.groupBy("ticker").agg(
        bool_or(col("watchlist_id") == watchlist_id).alias("on_watchlist"),
        count("*").alias("watchlist_count"),
    )
    flagged = companies.select("ticker").join(ticker_stats, "ticker", "left")
    return flagged.fillna({"on_watchlist": False, "watchlist_count": 0})


def compute_target_deviation(entries: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the percent deviation of each quoted entry's close from its targets, or 0 where a target is unset."""
    close = col("close_price")
    buy = col("target_buy_price")
    sell = col("target_sell_price")
    return join_lookup(
        entries, quotes.select("ticker", "close_price"), "ticker", "inner"
    ).select(
        "watchlist_id",
        "ticker",
        "close_price",
        fill_null(buy, 0.0).alias("target_buy_price"),
        fill_null(sell, 0.0).alias("target_sell_price"),
        fill_null(rounded_percent_change(close, buy), 0.0).alias("pct_vs_buy"),
        fill_null(rounded_percent_change(close, sell), 0.0).alias("pct_vs_sell"),
    )


def check_targets(entries: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one row per non-zero target of a quoted entry, with a `reached` flag that is false for a close of 0."""
    targets = entries.withColumnsRenamed(
        {"target_buy_price": "buy", "target_sell_price": "sell"}
    ).unpivot(list(WATCHLIST_TICKERS.key), ["buy", "sell"], "side", "target_price")
    close = col("close_price")
    target = col("target_price")
    is_reached = (close != 0) & when(col("side") == "buy", close <= target).otherwise(
        close >= target
    )
    closes = quotes.select("ticker", "close_price", "snapshot_time")
    return join_lookup(targets.filter(target != 0), closes, "ticker", "inner").select(
        *targets.columns, "close_price", "snapshot_time", is_reached.alias("reached")
    )


def backtest_watchlists(
    entries: DataFrame, returns: DataFrame, capital: float = indicators.STARTING_CAPITAL
) -> DataFrame:
    """Compute the daily equity of `capital` invested in each watchlist, equally weighted and rebalanced daily.

    Entries are partitioned by watchlist before their returns are exploded, so a task holds only its own watchlists'
    days rather than those of every watchlist with a popular ticker. Watchlists with more entries than the per-task
    average are partially aggregated in their tickers' partitions instead. There are fewer such watchlists than tasks,
    so their ids can be broadcast.
    """
    entries = entries.select("watchlist_id", "ticker")
    entries_per_task = entries.count() / get_shuffle_parallelism(entries.sparkSession)
    large_ids = broadcast(
        entries.groupBy("watchlist_id").count().filter(col("count") > entries_per_task)
    )
    small_watchlists = join_fan_out(
        entries.join(large_ids, "watchlist_id", "anti"),
        returns,
        "ticker",
        partition_by=["watchlist_id"],
    )
    large_watchlists = join_fan_out(
        entries.join(large_ids, "watchlist_id", "semi"), returns, "ticker"
    )
    return _compute_daily_equity(small_watchlists, capital).unionByName(
        _compute_daily_equity(large_watchlists, capital)
    )


def _compute_daily_equity(holding_returns: DataFrame, capital: float) -> DataFrame:
    daily_returns = holding_returns.groupBy("watchlist_id", "bar_date").agg(
        count("*").alias("holdings"), avg("daily_return").alias("daily_return")
    )
    series = Series.uncut(daily_returns, ["watchlist_id"], ["bar_date"])
    return indicators.with_equity(series, col("daily_return"), capital).result()


def compute_betas(returns: DataFrame) -> DataFrame:
    """Compute each ticker's least-squares beta against the mean return of all tickers; null if that mean is constant."""
    market_returns = returns.groupBy("bar_date").agg(
        avg("daily_return").alias("market_return")
    )
    has_variance = F.min("market_return") < F.max("market_return")
    slope = when(has_variance, regr_slope("daily_return", "market_return"))
    return (
        join_lookup(returns, market_returns, "bar_date")
        .groupBy("ticker")
        .agg(slope.alias("beta"))
    )


def compute_health_metrics(
    entries: DataFrame, returns: DataFrame, articles: DataFrame
) -> DataFrame:
    """Compute each watchlist's size, mean beta and percentage of bullish articles about its tickers."""
    article_counts = articles.groupBy("ticker").agg(
        count("*").alias("articles"),
        count_if(sentiment_label("sentiment") == "BULLISH").alias("bullish"),
    )
    ticker_metrics = compute_betas(returns).join(article_counts, "ticker", "full")
    return (
        join_lookup(entries, ticker_metrics, "ticker")
        .groupBy("watchlist_id")
        .agg(
            count("*").alias("asset_count"),
            avg("beta").alias("beta"),
            fill_null(F.sum("articles"), 0).alias("article_count"),
            try_divide(F.sum("bullish") * 100.0, F.sum("articles")).alias(
                "bullish_pct"
            ),
        )
    )
