"""Tests on small datasets with hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.errors import ArithmeticException

from marketlake.plans import (
    audit,
    changes,
    indexing,
    maintenance,
    news,
    portfolio,
    prices,
    research,
    screening,
)
from marketlake.plans.watchlists import ticker_validate, watchlist_bulk_update
from marketlake.schemas import (
    AGENT_TOOL_CALLS,
    ANALYSIS_REPORTS,
    COMPANIES,
    NEWS_ARTICLES,
    NEWS_EMBEDDINGS,
    PRICE_SNAPSHOTS,
    RESEARCH_NOTES,
    USER_REQUESTS,
    WATCHLIST_CHANGES,
    WATCHLIST_TICKERS,
)
from tests.support import (
    Workspace,
    at_hour,
    select_values_by_key,
    select_values,
    make_vector,
)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def to_tuples(records):
    return [tuple(row.values()) for row in records]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Build a workspace where A gains 50% then loses 50%, B has quotes but no company row, and company C has no quotes."""
    market = Workspace(spark, tmp_path_factory.mktemp("market"))
    market.add(
        COMPANIES,
        rows(
            "ticker name sector pe_ratio",
            ("A", "Ay", None, 12.0),
            ("C", "Cee", "Power", None),
        ),
    )
    bars = rows(
        "ticker snapshot_time open_price high_price low_price close_price volume",
        ("A", at_hour(48), 0.0, None, 70.0, 75.0, None),
        ("A", at_hour(0), 80.0, 110.0, 79.0, 100.0, 10),
        ("A", at_hour(24), 100.0, 160.0, None, 150.0, 5),
        ("B", at_hour(0), None, None, None, 5.05, None),
        ("B", at_hour(24), None, None, None, 10.10, None),
    )
    market.add(PRICE_SNAPSHOTS, bars)
    entries = [
        ("one", "A", 60.0, None),
        ("one", "B", 0.0, 30.0),
        ("two", "A", None, 75.0),
        ("two", "D", 1.0, 2.0),
    ]
    market.add(
        WATCHLIST_TICKERS,
        rows("watchlist_id ticker target_buy_price target_sell_price", *entries),
    )
    articles = rows(
        "article_id ticker title published_utc sentiment publisher",
        ("a1", "A", "Up", at_hour(16.1), "Very BULLISH", "Wire"),
        ("a2", "A", "Up again", at_hour(16.1), "bull or bear", ""),
        ("a3", "A", "Down", at_hour(3), "bearish", None),
        ("b1", "B", "Undated", None, "positive", None),
        ("c1", "C", "Quiet", at_hour(30), None, None),
    )
    market.add(NEWS_ARTICLES, articles)
    chunks = [
        ("e1", "a1", "A", make_vector(3, 4)),
        ("e2", "a3", "A", make_vector(0, -2)),
        ("e3", "deleted", "A", make_vector()),
    ]
    market.add(
        NEWS_EMBEDDINGS, rows("embedding_id article_id ticker embedding", *chunks)
    )
    return market


def test_gold_summary(market):
    assert to_tuples(market.run(prices.gold_stock_analytics)) == [
        ("A", pytest.approx(325 / 3), 160.0, 70.0, 15, 37.5, 3),
        ("B", pytest.approx(7.575), None, None, None, None, 2),
    ]


def test_volume_overflow_raises(workspace):
    workspace.add(PRICE_SNAPSHOTS, [{"volume": 2**62}] * 2)
    with pytest.raises(ArithmeticException):
        workspace.run(prices.gold_stock_analytics)


def test_ticker_snapshots_and_default_targets(market):
    snapshots = select_values(
        market.run(screening.ticker_snapshot),
        "company_name",
        "sector",
        "pe_ratio",
        "close_price",
    )
    assert snapshots == [("Ay", None, 12.0, 75.0), ("B", "N/A", None, 10.10)]
    assert to_tuples(market.run(screening.default_targets)) == [
        ("A", 75.0, 71.25, 86.25),
        ("C", None, 100.0, 150.0),
    ]


def test_target_deviation(market):
    assert to_tuples(market.run(portfolio.target_deviation)) == [
        ("one", "A", 75.0, 60.0, 0.0, 25.0, 0.0),
        ("one", "B", 10.10, 0.0, 30.0, 0.0, -66.33),
        ("two", "A", 75.0, 0.0, 75.0, 0.0, 0.0),
    ]


def test_watchlist_membership(market):
    assert to_tuples(
        market.run(portfolio.watchlist_membership, watchlist_id="two")
    ) == [("A", True, 2), ("C", False, 0)]


def test_watchlist_backtest(market):
    assert to_tuples(market.run(portfolio.watchlist_backtest)) == [
        ("one", date(2025, 4, 8), 2, 0.75, 17_500),
        ("one", date(2025, 4, 9), 1, -0.5, 8_750),
        ("two", date(2025, 4, 8), 1, 0.5, 15_000),
        ("two", date(2025, 4, 9), 1, -0.5, 7_500),
    ]


def test_news_cards(market):
    assert select_values(
        market.run(news.news_cards),
        "publisher",
        "article_url",
        "sentiment_label",
        "time_label",
    ) == [
        ("Wire", "#", "BULLISH", "Apr 07, 16:06"),
        ("", "#", "BULLISH", "Apr 07, 16:06"),
        ("—", "#", "BEARISH", "Apr 07, 03:00"),
        ("—", "#", "NEUTRAL", "—"),
        ("—", "#", "NEUTRAL", "Apr 08, 06:00"),
    ]


def test_news_feeds_sort_null_dates_first_and_break_ties_by_id(market):
    assert select_values(market.run(news.market_news_feed, size=4), "article_id") == [
        "b1",
        "c1",
        "a1",
        "a2",
    ]
    per_ticker = select_values(
        market.run(news.ticker_news_feed, size=2), "feed_rank", "article_id"
    )
    assert per_ticker == [(1, "a1"), (2, "a2"), (1, "b1"), (1, "c1")]
    per_watchlist = select_values(
        market.run(news.watchlist_news, size=2), "watchlist_id", "article_id"
    )
    assert per_watchlist == [("one", "b1"), ("one", "a1"), ("two", "a1"), ("two", "a2")]


def test_daily_sentiment(market):
    assert to_tuples(market.run(news.sentiment_price_daily)) == [
        ("A", date(2025, 4, 7), 2, 1, 0, pytest.approx(1 / 3), 25.0),
        ("C", date(2025, 4, 8), 0, 0, 1, 0.0, None),
    ]


def test_row_counts(market):
    non_empty_counts = {
        "companies": 2,
        "watchlist_tickers": 4,
        "price_snapshots": 5,
        "news_articles": 5,
        "news_embeddings": 3,
    }
    counts = dict(to_tuples(market.run(maintenance.table_row_counts)))
    assert counts == non_empty_counts | {"research_notes": 0, "analysis_reports": 0}


def test_chunking_citations_and_vector_normalization(market):
    chunks = [
        row
        for row in market.run(indexing.article_chunks, size=30, overlap=5)
        if row["article_id"] == "a1"
    ]
    assert select_values(chunks, "embedding_id", "total_chunks", "chunk_text") == [
        ("emb_a1_0", 3, "Ticker: A | Publisher: Wire | "),
        ("emb_a1_1", 3, "re | Title: Up | Analysis:  "),
        ("emb_a1_2", 3, ":  "),
    ]
    assert select_values(
        market.run(indexing.chunk_citations), "embedding_id", "title"
    ) == [("e1", "Up"), ("e2", "Down")]
    normalized = [
        (row["norm"], *row["embedding"][:3])
        for row in market.run(indexing.vector_normalize)
    ]
    assert normalized == [pytest.approx((5, 0.6, 0.8, 0)), (2, 0, -1, 0), (0, 0, 0, 0)]


def test_tickers_are_normalized_and_validated(workspace):
    raw_tickers = [" abc\t", "é", "BRK.B", "A B", "", None]
    workspace.add(
        USER_REQUESTS,
        [{"request_type": "add", "ticker": ticker} for ticker in raw_tickers],
    )
    expected = [
        ("ABC", True),
        ("É", True),
        ("BRK.B", False),
        ("A B", False),
        ("", False),
        (None, False),
    ]
    assert (
        select_values(workspace.run(ticker_validate), "ticker", "is_valid") == expected
    )


def test_bulk_update_applies_latest_edit_and_does_not_insert(workspace):
    workspace.add(WATCHLIST_TICKERS, rows("ticker notes", ("A", "old"), ("B", None)))
    edits = [
        ("edit", " a", at_hour(2), 7.0),
        ("edit", "A", at_hour(1), 9.0),
        ("edit", "C", at_hour(1), 1.0),
    ]
    workspace.add(
        USER_REQUESTS, rows("request_type ticker requested_at target_buy_price", *edits)
    )
    assert to_tuples(workspace.run(watchlist_bulk_update)) == [
        ("x", "A", 7.0, 0.0, "", at_hour(0), True),
        ("x", "B", None, None, None, at_hour(0), False),
    ]


def test_change_counts(workspace):
    change_feed = [
        ("A", "insert", 0),
        ("A", "delete", 1),
        ("A", "insert", 1),
        ("B", "insert", 1),
    ]
    workspace.add(
        WATCHLIST_CHANGES, rows("ticker change_type commit_version", *change_feed)
    )
    counts = to_tuples(workspace.run(changes.watchlist_change_counts))
    assert counts == [("delete", "A", 1), ("insert", "A", 2), ("insert", "B", 1)]


def test_recent_notes_reports_and_tool_calls(workspace):
    for table in (RESEARCH_NOTES, ANALYSIS_REPORTS, AGENT_TOOL_CALLS):
        workspace.add(
            table,
            rows(
                "user_id created_at",
                ("u", at_hour(1)),
                ("u", at_hour(3)),
                ("u", at_hour(1)),
                ("v", at_hour(2)),
            ),
        )
    assert select_values_by_key(
        workspace.run(research.recent_notes, count=2), "note_id", "note_rank"
    ) == {"k2": 1, "k1": 2, "k4": 1}
    assert select_values_by_key(
        workspace.run(research.recent_reports, count=1), "report_id", "report_rank"
    ) == {"k2": 1, "k4": 1}
    assert select_values(
        workspace.run(audit.recent_tool_calls, count=3), "call_id"
    ) == ["k2", "k4", "k1"]


def test_null_latency_calls_are_counted_but_excluded_from_mean(workspace):
    calls = [("SUCCESS", 0.0), ("SUCCESS", 30.0), ("SUCCESS", None), ("EMPTY", None)]
    workspace.add(AGENT_TOOL_CALLS, rows("status execution_time_ms", *calls))
    assert to_tuples(workspace.run(audit.tool_call_metrics)) == [
        ("x", "EMPTY", 1, None),
        ("x", "SUCCESS", 3, 15.0),
    ]
