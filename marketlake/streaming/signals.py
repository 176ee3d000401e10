"""Trading signals from the stream of price snapshots. Each micro-batch recomputes only the tickers it contains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketlake.execution import materialize
from marketlake.functions.times import utc_date
from marketlake.operators import keyed, macd, portfolio, prices
from marketlake.schemas import PRICE_SNAPSHOTS, WATCHLIST_TICKERS
from marketlake.sources.lake import Lake
from marketlake.streaming.live_table import LiveTable
from marketlake.streaming.sinks import DailyLog, KeyedSink


def build_current_macd(
    lake: Lake, spans: macd.MacdSpans = macd.MacdSpans()
) -> LiveTable:
    """Build the live table of each ticker's MACD at its latest bar, which stays exact when bars arrive late.

    Both the raw bars and a summary per ticker and day are stored. A late bar recomputes only its own day's summary;
    the summaries of the other days are just reweighted.
    """
    day_key = ["ticker", "bar_date"]
    schema = StructType.fromDDL(
        "id bigint, ticker string, bar_date date, snapshot_time timestamp, close_price double"
    )
    bar_log = DailyLog(lake, "live_macd_bars", schema, ["id"], "snapshot_time")
    daily_sink = KeyedSink(lake, "live_macd_days", day_key)
    macd_sink = KeyedSink(lake, "live_macd", ["ticker"])

    def write_batch(batch: DataFrame) -> None:
        bars = batch.withColumn("bar_date", utc_date("snapshot_time")).select(
            *schema.names
        )
        day_bars = keyed.join_lookup(
            bar_log.append_new(bars),
            bars.select(*day_key).distinct(),
            day_key,
            "left_semi",
        )
        updated_days = daily_sink.upsert(
            macd.summarize_blocks(materialize(day_bars, "bars"), day_key, spans)
        )
        summaries = keyed.join_lookup(
            daily_sink.read(),
            updated_days.select("ticker").distinct(),
            "ticker",
            "left_semi",
        )
        macd_sink.upsert(macd.get_latest_from_summaries(summaries, spans))

    return LiveTable(lake, macd_sink.name, PRICE_SNAPSHOTS, write_batch, macd_sink.read)


def build_target_alerts(lake: Lake) -> LiveTable:
    """Build the live table of watchlist targets reached by the latest close. A newer quote can retract an alert.

    Each batch writes only active and newly retracted alerts, skipping the many targets that remain unreached.
    """
    quote_sink = KeyedSink(lake, "live_quotes", ["ticker"], prices.latest_quotes)
    alert_sink = KeyedSink(lake, "live_target_checks", [*WATCHLIST_TICKERS.key, "side"])

    def write_batch(batch: DataFrame) -> None:
        updated_tickers = quote_sink.upsert(prices.latest_quotes(batch)).select(
            "ticker"
        )
        latest_quotes = quote_sink.read().join(updated_tickers, "ticker", "left_semi")
        checks = portfolio.check_targets(lake.read(WATCHLIST_TICKERS), latest_quotes)
        alerts = checks.filter("reached")
        if lake.holds(alert_sink.name):
            alerts = alerts.unionByName(
                checks.filter("NOT reached").join(
                    read_active(), alert_sink.key, "left_semi"
                )
            )
        alert_sink.upsert(alerts)

    def read_active() -> DataFrame:
        return alert_sink.read().filter("reached").drop("reached")

    return LiveTable(lake, alert_sink.name, PRICE_SNAPSHOTS, write_batch, read_active)
