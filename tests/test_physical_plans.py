"""Tests for the physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marketlake.operators import keyed
from marketlake.operators.prices import build_price_series
from marketlake.operators.series import MIN_SEGMENT_ROWS_KEY, SEGMENT_COLUMN
from marketlake.plans import changes, news, portfolio, prices
from marketlake.schemas import FEED_RESPONSES, PRICE_SNAPSHOTS, WATCHLIST_TICKERS
from marketlake.sources import feed
from marketlake.sources.lake import Lake
from tests.support import at_hour

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", [news.watchlist_news, portfolio.watchlist_backtest])
def test_plan_avoids_cross_joins_and_row_at_a_time_udfs(spark, data_dir, plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(job(spark, data_dir))
    )


def test_extra_scans_of_segmented_series_push_down_key_filter(
    workspace, configure, plan_of
):
    configure({MIN_SEGMENT_ROWS_KEY: 1})
    workspace.add(PRICE_SNAPSHOTS, [{"ticker": "HOT"}] * 500 + [{"ticker": "COLD"}])
    assert "EqualTo(ticker,HOT)" in plan_of(
        build_price_series(workspace.lake.read(PRICE_SNAPSHOTS)).cut_rows
    )


def test_indicators_share_one_shuffle_and_one_sort(spark, data_dir, plan_of):
    plan = plan_of(prices.indicator_flags(spark, data_dir))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
    assert "volume" not in plan


def test_daily_candles_use_one_shuffle_one_sort_and_no_hash_aggregate(
    spark, data_dir, plan_of
):
    plan = plan_of(prices.daily_candles(spark, data_dir))
    assert (
        plan.count("Exchange"),
        plan.count("Sort "),
        plan.count("HashAggregate"),
    ) == (1, 1, 0)


def test_corrections_for_skewed_day_are_distributed_across_tasks(
    spark, workspace, configure, plan_of
):
    configure({MIN_SEGMENT_ROWS_KEY: 1})
    workspace.add(
        PRICE_SNAPSHOTS,
        [{"ticker": "HOT", "snapshot_time": at_hour(n / 60)} for n in range(500)],
    )
    plan = plan_of(prices.daily_candles(spark, workspace.data_dir))
    assert re.search(
        r"Exchange hashpartitioning\(ticker#\d+, bar_date#\d+, snapshot_time", plan
    )


def test_news_feed_applies_window_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(news.ticker_news_feed(spark, data_dir)),
    )


def test_response_body_is_parsed_once_after_filter_pushdown(spark, data_dir, plan_of):
    plan = plan_of(feed.quotes(Lake(spark, data_dir).read(FEED_RESPONSES)))
    assert plan.count("parseJson") == 1
    assert "EqualTo(endpoint,quote)" in plan and "EqualTo(http_status,200)" in plan


def test_resumed_change_feed_read_prunes_older_partitions(spark, data_dir, plan_of):
    plan = plan_of(changes.change_feed_read(spark, data_dir, starting_versions=[20]))
    assert re.search(r"PartitionFilters: \[[^]]*commit_version#\d+L >= 20", plan)


def test_batch_time_range_is_pushed_down_to_history_scan(spark, data_dir, plan_of):
    history_df = Lake(spark, data_dir).read(PRICE_SNAPSHOTS)
    overlapping_df = keyed.filter_to_batch_range(
        history_df, history_df.limit(3), "snapshot_time"
    )
    assert "GreaterThanOrEqual(snapshot_time" in plan_of(overlapping_df)


def test_segment_lookup_expression_is_not_duplicated_downstream(
    spark, data_dir, configure, plan_of
):
    configure({MIN_SEGMENT_ROWS_KEY: 1})
    df = build_price_series(
        Lake(spark, data_dir).read(PRICE_SNAPSHOTS).withColumn("ticker", lit("HOT"))
    ).rows
    assert (
        plan_of(df.filter(col(SEGMENT_COLUMN) == 3)).count("_cuts#")
        == plan_of(df).count("_cuts#")
        > 0
    )


def test_backtest_does_not_use_watchlist_entries_as_join_build_side(
    spark, data_dir, plan_of
):
    assert "BuildLeft" not in plan_of(portfolio.watchlist_backtest(spark, data_dir))


@pytest.mark.parametrize(("longest", "shuffles_days"), [(1, False), (20, True)])
def test_backtest_shuffles_exploded_days_only_for_large_watchlists(
    spark, workspace, plan_of, longest, shuffles_days
):
    tickers = [f"T{n}" for n in range(longest)]
    workspace.add(
        PRICE_SNAPSHOTS,
        [
            {"ticker": ticker, "snapshot_time": at_hour(n)}
            for ticker in tickers
            for n in (0, 24)
        ],
    )
    workspace.add(
        WATCHLIST_TICKERS,
        [{"watchlist_id": "longest", "ticker": ticker} for ticker in tickers],
    )
    workspace.add(
        WATCHLIST_TICKERS,
        [{"watchlist_id": f"w{n}", "ticker": "T0"} for n in range(10)],
    )
    df = portfolio.watchlist_backtest(spark, workspace.data_dir)
    assert len(df.collect()) == 11
    final_plan = plan_of(df).partition("== Initial Plan ==")[0]
    assert (
        bool(re.search(r"hashpartitioning\(watchlist_id#\d+, bar_date", final_plan))
        == shuffles_days
    )
    assert len(re.findall("FileScan.*price_snapshots", final_plan)) == 1


def test_lookup_join_splits_skewed_partition(spark, configure, plan_of):
    configure(NO_BROADCASTS)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000})
    facts_df = spark.range(20_000).withColumn(
        "key", when(col("id") % 10 == 0, col("id")).otherwise(0)
    )
    totals_df = (
        keyed.join_lookup(facts_df, facts_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.sum("count"), F.max("id"))
    )
    assert (0, 18_001**2, 19_999) in totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


def test_watchlist_news_is_ranked_after_shuffle_without_titles(
    spark, data_dir, plan_of
):
    plan = plan_of(news.watchlist_news(spark, data_dir))
    sort_inputs = re.findall(r"Sort \[watchlist_id.*\n(.*)", plan)
    assert sort_inputs and all(
        "Exchange hashpartitioning(watchlist_id" in node for node in sort_inputs
    )
    assert not re.search("collect_list.*title", plan)
