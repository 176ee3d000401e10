"""Test that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketlake.operators.series import MIN_SEGMENT_ROWS_KEY
from marketlake.plans import maintenance, streams, watchlists
from marketlake.schemas import (
    AGENT_TOOL_CALLS,
    COMPANIES,
    FEED_RESPONSES,
    NEWS_ARTICLES,
    PRICE_SNAPSHOTS,
    USER_REQUESTS,
    WATCHLIST_CHANGES,
    WATCHLIST_TICKERS,
)
from marketlake.sources import files
from marketlake.sources.lake import Lake
from marketlake.streaming import screener, summaries
from marketlake.streaming.live_table import MAX_FILES_PER_BATCH_KEY
from marketlake.streaming.sinks import DailyLog, KeyedSink
from tests.support import (
    SAMPLE_BAR,
    assert_same_rows,
    at_hour,
    make_df,
    select_values,
    quote,
    to_records,
    run_sql,
    get_reference_sql,
)

SOURCE_TABLE_BY_JOB = {
    streams.stream_bronze_prices: FEED_RESPONSES,
    streams.stream_news_upsert: FEED_RESPONSES,
    streams.stream_watchlist_mirror: WATCHLIST_CHANGES,
    streams.stream_gold_analytics: PRICE_SNAPSHOTS,
    streams.stream_change_counts: WATCHLIST_CHANGES,
    streams.stream_tool_metrics: AGENT_TOOL_CALLS,
    streams.stream_macd: PRICE_SNAPSHOTS,
    streams.stream_target_alerts: PRICE_SNAPSHOTS,
    streams.stream_watchlist_commands: USER_REQUESTS,
    streams.stream_quotes_to_screener: FEED_RESPONSES,
}


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    workspace, data_root, configure, monkeypatch, job
):
    sample_dir = data_root / "sf0.001"
    source = SOURCE_TABLE_BY_JOB[job]
    for table in {NEWS_ARTICLES, WATCHLIST_TICKERS, COMPANIES, PRICE_SNAPSHOTS} - {
        source
    }:
        workspace.add(table, pq.read_table(sample_dir / f"{table.name}.parquet"))
    rows = pq.read_table(sample_dir / f"{source.name}.parquet")
    first_batch, second_batch, third_batch = map(
        rows.take,
        np.array_split(np.random.default_rng(4).permutation(rows.num_rows), 3),
    )
    configure({MAX_FILES_PER_BATCH_KEY: 1})

    def crash_after(write):
        def write_then_crash(*args):
            write(*args)
            raise OSError("power cut")

        return write_then_crash

    workspace.add(source, first_batch)
    workspace.run(job)
    workspace.add(source, second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Lake, "append", crash_after(Lake.append))
        patch.setattr(DailyLog, "append_new", crash_after(DailyLog.append_new))
        workspace.run(job)
    # The feed may redeliver all rows.
    workspace.add(source, rows if source.is_landed else third_batch)
    assert_same_rows(
        workspace.run(job), run_sql(str(sample_dir), get_reference_sql(job))
    )


def test_late_arriving_bar_updates_macd_for_day_with_many_bars(workspace, configure):
    configure({MIN_SEGMENT_ROWS_KEY: 1})
    workspace.add(
        PRICE_SNAPSHOTS,
        [
            {"close_price": n % 17, "snapshot_time": at_hour(n // 40)}
            for n in range(200)
        ],
    )
    before = workspace.run(streams.stream_macd)
    workspace.add(
        PRICE_SNAPSHOTS,
        [{"id": 999, "close_price": 1e6, "snapshot_time": at_hour(-900)}],
    )
    after = workspace.run(streams.stream_macd)
    assert after[0]["ema_26"] > before[0]["ema_26"] + 0.1
    assert_same_rows(
        after, run_sql(workspace.data_dir, get_reference_sql(streams.stream_macd))
    )


def test_alert_is_cleared_by_newer_quote_but_not_by_late_quote(workspace):
    workspace.add(
        WATCHLIST_TICKERS, [{"target_buy_price": 10.0, "target_sell_price": 20.0}]
    )
    sides = []
    for snapshot_id, (hour, close) in enumerate(
        [(5, 10.0), (1, 15.0), (6, 20.0), (7, 0.0), (8, 15.0)]
    ):
        workspace.add(
            PRICE_SNAPSHOTS,
            [{"id": snapshot_id, "snapshot_time": at_hour(hour), "close_price": close}],
        )
        sides.append(select_values(workspace.run(streams.stream_target_alerts), "side"))
    assert sides == [["buy"], ["buy"], ["sell"], [], []]
    version_dfs = map(
        workspace.lake.read_version, workspace.lake.versions("live_target_checks")
    )
    assert [df.count() for df in version_dfs] == [1, 1, 2, 1, 0]


def test_late_chat_add_replays_edit_already_processed_by_batch_job(workspace):
    edit = {
        "request_id": 2,
        "request_type": "edit",
        "ticker": "new",
        "target_buy_price": 99.0,
        "requested_at": at_hour(5),
    }
    workspace.add(USER_REQUESTS, [edit])
    assert workspace.run(watchlists.watchlist_bulk_update) == []
    # The prompt is synthetic test data.
    workspace.add(
        USER_REQUESTS,
        [
            {
                "request_type": "chat",
                "prompt": "add NEW at 10",
                "requested_at": at_hour(1),
            }
        ],
    )
    entries = workspace.run(streams.stream_watchlist_commands)
    assert select_values(
        entries, "ticker", "target_buy_price", "added_at", "last_request_id"
    ) == [("NEW", 99.0, at_hour(1), 2)]
    assert (
        select_values(workspace.read(WATCHLIST_TICKERS), "ticker")
        == select_values(workspace.read(COMPANIES), "ticker")
        == ["NEW"]
    )


def test_live_history_merges_late_corrected_and_existing_quotes(workspace):
    workspace.add(PRICE_SNAPSHOTS, [{"ticker": "ABC", "snapshot_time": at_hour(1)}])
    results = []
    for response_id, hour in [(7, 90), (3, 40), (5, 90), (9, 90), (8, 1)]:
        workspace.add(
            FEED_RESPONSES,
            [
                quote(
                    SAMPLE_BAR | {"c": response_id},
                    response_id=response_id,
                    fetched_at=at_hour(hour),
                )
            ],
        )
        results += select_values(
            workspace.run(streams.stream_quotes_to_screener),
            "snapshot_count",
            "close_price",
        )
    assert results == [(2, 7), (3, 7), (3, 7), (3, 9), (3, 9)]
    expected = run_sql(
        workspace.data_dir, get_reference_sql(maintenance.price_snapshot_append)
    )
    assert_same_rows(screener.history(workspace.lake).select(*expected[0]), expected)


def test_micro_batches_clean_up_scratch_files_and_read_history_once(
    workspace, spark, configure, monkeypatch
):
    configure(
        {
            MAX_FILES_PER_BATCH_KEY: 1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 1,
        }
    )
    for hour in range(20):
        workspace.add(
            FEED_RESPONSES,
            [quote(SAMPLE_BAR, response_id=hour, fetched_at=at_hour(hour))],
        )
    read_history, history_calls = screener.history, []
    monkeypatch.setattr(
        screener,
        "history",
        lambda lake: history_calls.append(lake) or read_history(lake),
    )
    scratch_dir = Path(urlparse(files.new_scratch_path(spark, "unused")).path).parent
    before = set(scratch_dir.iterdir())
    assert select_values(
        workspace.run(streams.stream_quotes_to_screener), "snapshot_count", "source_id"
    ) == [(20, 19)]
    assert set(scratch_dir.iterdir()) == before and len(history_calls) == 1
    assert all(
        len(workspace.lake.versions(table)) < 10
        for table in (screener.FED_QUOTES, screener.RATINGS)
    )


def test_stream_runs_with_processing_time_trigger(workspace):
    table = summaries.gold_summary(workspace.lake)
    query = table.start(processingTime="100 milliseconds")
    try:
        workspace.add(PRICE_SNAPSHOTS, [{}, {}])
        query.processAllAvailable()
        assert select_values(to_records(table.read()), "snapshot_count") == [2]
    finally:
        query.stop()


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "agent_tool_calls.parquet").mkdir()
    assert to_records(streams.stream_tool_metrics(spark, str(tmp_path))) == []


def test_compaction_keeps_latest_rows_and_limits_version_count(workspace, spark):
    sink = KeyedSink(workspace.lake, "t", ["id"], compact_after=3)
    for batch in range(6):
        sink.upsert(spark.range(batch, batch + 2).selectExpr("id", f"{batch} as batch"))
        assert len(workspace.lake.versions("t")) <= 3
    assert select_values(to_records(sink.read()), "batch") == [0, 1, 2, 3, 4, 5, 5]


def test_directory_listings_per_batch_do_not_grow(workspace, spark, monkeypatch):
    original_finished_folders = files.finished_folders
    listing_counts = []

    def count_listings(*args):
        listing_counts[-1] += 1
        return original_finished_folders(*args)

    monkeypatch.setattr(files, "finished_folders", count_listings)
    sink = KeyedSink(workspace.lake, "t", ["id"], compact_after=3)
    for _ in range(12):
        listing_counts.append(0)
        sink.upsert(spark.range(1))
    assert max(listing_counts[-4:]) <= max(listing_counts[:4])


def test_daily_log_append_reads_only_affected_partitions(workspace, spark):
    def make_bars_df(*hours):
        return make_df(
            spark,
            PRICE_SNAPSHOTS,
            [{"id": hour, "snapshot_time": at_hour(hour)} for hour in hours],
        )

    log = DailyLog(
        workspace.lake, "log", make_bars_df().schema, ["id"], "snapshot_time"
    )
    log.append_new(make_bars_df(0, 24, 48, 72))
    affected_df = log.append_new(make_bars_df(0, 1, 72))
    assert (
        select_values(to_records(affected_df), "id") == [0, 1, 72]
        and len(affected_df.inputFiles()) == 3
    )
    assert select_values(to_records(log.read()), "id") == [0, 1, 24, 48, 72]
