"""Price bar transformations: features, summaries, daily roll-ups, latest quotes and incremental history loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from marketlake.functions.numbers import percent_change
from marketlake.functions.text import fill_null
from marketlake.functions.times import utc_date
from marketlake.operators import indicators, keyed
from marketlake.operators.series import IS_SEGMENTED_COLUMN, Series
from marketlake.schemas import PRICE_SNAPSHOTS

OHLCV = ("open_price", "high_price", "low_price", "close_price", "volume")

_DAY_KEY = ("ticker", "bar_date")


def build_price_series(
    bars: DataFrame, id_column: str = "id", reach: int = 1
) -> Series:
    """Build a per-ticker series ordered by event time, including late-arriving bars. The id only breaks ties."""
    return Series.of(bars, ["ticker"], ["snapshot_time", id_column], reach)


def open_to_close_pct() -> Column:
    """Return a bar's open-to-close percent change, or null if it has no valid open price."""
    return percent_change(col("close_price"), col("open_price"))


def with_features(bars: DataFrame) -> DataFrame:
    """Add each bar's `daily_spread` and `price_change_pct`."""
    spread = col("high_price") - col("low_price")
    return bars.withColumns(
        {"daily_spread": spread, "price_change_pct": open_to_close_pct()}
    )


def build_silver_metrics(bars: DataFrame, id_column: str = "id") -> DataFrame:
    """Build the silver layer: every bar with its spread, percent change and five-bar moving average of the close."""
    bars_with_sma = indicators.with_sma(build_price_series(bars, id_column), 5).result()
    return with_features(bars_with_sma).select(
        *bars.columns, "daily_spread", "price_change_pct", "sma_5"
    )


def build_gold_summary(silver: DataFrame) -> DataFrame:
    """Build the gold layer: one row per ticker, from batch or streaming bars that have `price_change_pct`."""
    return silver.groupBy("ticker").agg(
        avg("close_price").alias("avg_close"),
        F.max("high_price").alias("max_high"),
        F.min("low_price").alias("min_low"),
        F.sum("volume").alias("total_volume"),
        avg("price_change_pct").alias("avg_daily_return_pct"),
        count("*").alias("snapshot_count"),
    )


def compute_equity_curve(
    bars: DataFrame, capital: float = indicators.STARTING_CAPITAL
) -> DataFrame:
    """Add each bar's open-to-close `bar_return` (0 without a valid open price) and the compounded `equity`."""
    bar_return = try_divide(col("close_price") - col("open_price"), col("open_price"))
    series = build_price_series(
        bars.withColumn("bar_return", fill_null(bar_return, 0.0))
    )
    return indicators.with_equity(series, col("bar_return"), capital).result()


def build_daily_candles(bars: DataFrame) -> DataFrame:
    """Build one candle per ticker and UTC date, keeping the last bar to arrive for each timestamp.

    A single shuffle by ticker and date serves both the deduplication and the aggregation. Only skewed days, with too
    many bars for one task, are deduplicated across tasks first.
    """
    day_series = Series.of(
        bars.withColumn("bar_date", utc_date("snapshot_time")),
        _DAY_KEY,
        ["snapshot_time", "id"],
    )
    regular_bars = _deduplicate_bars(day_series.rows.filter(~col(IS_SEGMENTED_COLUMN)))
    skewed_bars = day_series.cut_rows.groupBy(*_DAY_KEY, "snapshot_time").agg(
        *(max_by(name, "id").alias(name) for name in OHLCV)
    )
    return _aggregate_candles(regular_bars).unionByName(_aggregate_candles(skewed_bars))


def _deduplicate_bars(dated_bars: DataFrame) -> DataFrame:
    """Keep the bar with the highest id per timestamp. As with `max_by`, a null id yields a row with null values."""
    day_window = Window.partitionBy(*_DAY_KEY).orderBy("snapshot_time", "id")
    has_next = lead(lit(True), default=False).over(day_window)
    is_replaced = has_next & lead("snapshot_time").over(day_window).eqNullSafe(
        col("snapshot_time")
    )
    deduplicated = dated_bars.withColumn("_is_replaced", is_replaced).filter(
        "NOT _is_replaced"
    )
    return deduplicated.withColumns(
        {name: when(col("id").isNotNull(), col(name)) for name in OHLCV}
    )


def _aggregate_candles(deduplicated_bars: DataFrame) -> DataFrame:
    time_if_has_open = when(col("open_price").isNotNull(), col("snapshot_time"))
    return deduplicated_bars.groupBy(*_DAY_KEY).agg(
        # The struct forces a sort-based aggregation, which handles one day at a time instead of holding all in hash tables.
        min_by(struct("open_price"), time_if_has_open)["open_price"].alias(
            "open_price"
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "snapshot_time").alias("close_price"),
        F.sum("volume").alias("volume"),
        count("*").alias("bar_count"),
    )


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last close for each ticker and UTC date."""
    dated_bars = bars.withColumn("bar_date", utc_date("snapshot_time"))
    return keyed.collapse_by_key(
        dated_bars,
        ["ticker", "bar_date"],
        ["snapshot_time", "id"],
        last=["close_price"],
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute close-to-close returns per ticker and date. Non-positive closes are invalid and are skipped."""
    closes = get_daily_closes(bars.filter(col("close_price") > 0))
    previous_close = lag("close_price").over(
        Window.partitionBy("ticker").orderBy("bar_date")
    )
    returns = closes.select(
        "ticker",
        "bar_date",
        (col("close_price") / previous_close - 1).alias("daily_return"),
    )
    return returns.filter(col("daily_return").isNotNull())


def latest_quotes(bars: DataFrame, id_column: str = "id") -> DataFrame:
    """Return each ticker's latest bar by event time, regardless of arrival order."""
    order_by = ["snapshot_time", id_column]
    return keyed.collapse_by_key(
        bars, ["ticker"], order_by, last=[id_column, "snapshot_time", *OHLCV]
    )


def with_quote_change(quotes: DataFrame) -> DataFrame:
    """Fill null OHLCV values with 0 and add `price_change`, `change_pct` and `volume_millions` for display."""
    return quotes.fillna(0, list(OHLCV)).withColumns(
        {
            "price_change": col("close_price") - col("open_price"),
            "change_pct": fill_null(open_to_close_pct(), 0.0),
            "volume_millions": col("volume") / 1e6,
        }
    )


def build_new_snapshots(
    history: DataFrame, quotes: DataFrame, next_id: int
) -> DataFrame:
    """Convert bronze quotes missing from the history into snapshots, with ids from `next_id` and their `response_id`.

    Quotes are deduplicated by ticker and time, so reloading a batch cannot distort the indicators. Rows are sorted
    by time so that data skipping prunes most of them when the next batch is loaded.
    """
    bar_key = ["ticker", "snapshot_time"]
    existing_keys = (
        keyed.filter_to_batch_range(history, quotes, "snapshot_time")
        .select(*bar_key)
        .distinct()
    )
    new_quotes = keyed.get_latest_per_key(quotes, bar_key, ["response_id"]).join(
        existing_keys, bar_key, "left_anti"
    )
    snapshots = keyed.with_serial_ids(new_quotes, "id", "response_id", next_id)
    return snapshots.select(
        *PRICE_SNAPSHOTS.columns, "response_id"
    ).sortWithinPartitions("snapshot_time", "ticker")


def compute_control_totals(bars: DataFrame) -> DataFrame:
    """Compute per-ticker control totals for reconciling two copies of the history."""
    return bars.groupBy("ticker").agg(
        count("*").alias("row_count"),
        count_if(col("open_price").isNull()).alias("null_open_count"),
        F.sum("volume").alias("total_volume"),
        F.max("close_price").alias("max_close"),
        F.min("snapshot_time").alias("first_time"),
        F.max("snapshot_time").alias("last_time"),
    )
