import pytest

from marketlake.operators.macd import MacdSpans
from marketlake.operators.series import MIN_SEGMENT_ROWS_KEY
from marketlake.plans import portfolio, prices, screening
from marketlake.schemas import COMPANIES, PRICE_SNAPSHOTS, WATCHLIST_TICKERS
from tests.support import at_hour, select_values_by_key, select_values


def make_daily_snapshots(ticker, closes, first_id=0):
    return [
        {
            "id": first_id + day,
            "ticker": ticker,
            "close_price": close,
            "snapshot_time": at_hour(24 * day),
        }
        for day, close in enumerate(closes)
    ]


def test_technical_indicators_match_known_values(workspace):
    workspace.add(PRICE_SNAPSHOTS, make_daily_snapshots("A", [10, 12, 11, 11, 15, 14]))
    rows = workspace.run(prices.technical_indicators)
    expected = {
        "ma_20": [10, 11, 11, 11, 11.8, 12.166667],
        "std_20": [0, 1.414214, 1, 0.816497, 1.923538, 1.940790],
        "rsi_14": [0, 99.9999, 66.6666, 66.666578, 85.714224, 74.999944],
        "macd": [0, 0.159544, 0.202953, 0.234650, 0.575898, 0.756922],
        "macd_signal": [0, 0.031909, 0.066118, 0.099824, 0.195039, 0.307415],
    }
    for column, values in expected.items():
        assert select_values(rows, column) == pytest.approx(values, abs=1e-6), column


def test_flat_series_is_flagged_histogram_positive_and_oversold(workspace):
    workspace.add(PRICE_SNAPSHOTS, make_daily_snapshots("A", [612_345_678.91] * 300))
    flags = select_values(
        workspace.run(prices.indicator_flags),
        "candle_up",
        "histogram_positive",
        "rsi_zone",
    )
    assert set(flags) == {(None, True, "oversold")}


def test_macd_spans_require_fast_below_slow():
    with pytest.raises(ValueError, match="fast below slow"):
        MacdSpans(fast=26, slow=12)


def test_daily_candles_use_corrected_bars_and_first_non_null_open(workspace):
    bars = [(1, 9, 5.0, 6.0), (2, 9, None, 7.0), (3, 15, 8.0, 9.0), (4, 12, 0.0, 1.0)]
    workspace.add(
        PRICE_SNAPSHOTS,
        [
            {"id": n, "snapshot_time": at_hour(hour), "open_price": o, "close_price": c}
            for n, hour, o, c in bars
        ],
    )
    candles = select_values(
        workspace.run(prices.daily_candles),
        "open_price",
        "close_price",
        "volume",
        "bar_count",
    )
    assert candles == [(0.0, 9.0, None, 3)]


@pytest.mark.parametrize("segment_rows", [1, 50_000])
def test_daily_candles_handle_skew_duplicates_and_null_keys(
    workspace, configure, segment_rows
):
    configure({MIN_SEGMENT_ROWS_KEY: segment_rows})
    assert workspace.run(prices.daily_candles) == []
    bars = [
        (n, ticker, at_hour(n % 100 / 60), n)
        for ticker in ("HOT", None)
        for n in range(200)
    ]
    bars += [(n, "HOT", None, n) for n in range(200)]
    bars += [
        (1, "HOT", at_hour(24), 3),
        (1, "HOT", at_hour(24), 3),
        (None, "HOT", at_hour(24), 9),
        (None, "NO_ID", at_hour(0), 9),
    ]
    ohlcv_cols = "open_price", "high_price", "low_price", "close_price", "volume"
    workspace.add(
        PRICE_SNAPSHOTS,
        [
            {"id": n, "ticker": ticker, "snapshot_time": time}
            | dict.fromkeys(ohlcv_cols, v)
            for n, ticker, time, v in bars
        ],
    )
    assert select_values(
        workspace.run(prices.daily_candles),
        "ticker",
        "bar_date",
        *ohlcv_cols,
        "bar_count",
    ) == [
        ("HOT", at_hour(0).date(), 100, 199, 100, 199, 14_950, 100),
        ("HOT", at_hour(24).date(), 3, 3, 3, 3, 3, 1),
        ("HOT", None, None, 199, 199, None, 199, 1),
        ("NO_ID", at_hour(0).date(), None, None, None, None, None, 1),
        (None, at_hour(0).date(), 100, 199, 100, 199, 14_950, 100),
    ]


def test_latest_quote_ignores_late_arriving_bar(workspace):
    workspace.add(
        PRICE_SNAPSHOTS,
        [{"snapshot_time": at_hour(hour), "close_price": 4.0} for hour in (5, 5, 1)],
    )
    quote = select_values(
        workspace.run(prices.latest_quote),
        "id",
        "open_price",
        "price_change",
        "change_pct",
    )
    assert quote == [(2, 0.0, 4.0, 0.0)]


def test_stock_screener_ratings(workspace):
    open_close = dict.fromkeys(["DEAR", "NOPE", "NEW"], (124.5, 128.9)) | {
        "EDGE": (7, 6.93),
        "FALL": (7, 6.9299),
    }
    workspace.add(
        PRICE_SNAPSHOTS,
        [
            {"ticker": t, "open_price": o, "close_price": c}
            for t, (o, c) in open_close.items()
        ],
    )
    workspace.add(
        COMPANIES,
        [{"ticker": "DEAR", "pe_ratio": 48.2}, {"ticker": "NOPE", "name": ""}],
    )
    assert select_values_by_key(
        workspace.run(screening.stock_screener),
        "ticker",
        "rating",
        "change_pct",
        "pe_ratio",
        "sector",
    ) == {
        "DEAR": ("HOLD", 3.53, 48.2, None),
        "NOPE": ("BUY", 3.53, 0.0, None),
        "NEW": ("BUY", 3.53, 25.0, "Tech"),
        "EDGE": ("HOLD", -1.0, 25.0, "Tech"),
        "FALL": ("SELL", -1.0, 25.0, "Tech"),
    }


def test_company_profile_labels(workspace):
    fundamentals = [(1e11, 31.95), (1.05e11, 0.0), (4e7, -3.0), (0.0, None)]
    workspace.add(
        COMPANIES,
        [
            {"market_cap": cap, "pe_ratio": pe, "description": "🚀" * 181}
            for cap, pe in fundamentals
        ],
    )
    rows = workspace.run(screening.company_profile)
    assert select_values(rows, "market_cap_label") == [
        "$100.0B",
        "$0.11T",
        "$0.0B",
        "N/A",
    ]
    assert select_values(rows, "pe_label") == ["32.0x", "N/A", "N/A", "N/A"]
    assert rows[0]["short_description"] == "🚀" * 180 + "..."


def test_ticker_universe_lists_featured_tickers_first(workspace):
    workspace.add(
        COMPANIES,
        [{"ticker": "B", "name": ""}, {"ticker": "A", "name": "Ay"}, {"ticker": "C"}],
    )
    rows = workspace.run(
        screening.ticker_universe,
        featured=["Z", "C", "Z"],
        names={"Z": "Zed", "A": "Unused"},
    )
    assert select_values_by_key(rows, "list_position", "label") == {
        1: "Z — Zed",
        2: "C — x",
        3: "A — Ay",
        4: "B — B Corp",
    }
    assert select_values(
        workspace.run(screening.ticker_universe, featured=[]), "list_position"
    ) == [1, 2, 3]


def test_beta_is_null_without_market_variance(workspace):
    workspace.add(
        PRICE_SNAPSHOTS,
        make_daily_snapshots("A", [100, 110, 0, 99])
        + make_daily_snapshots("ONCE", [50, 55], first_id=10),
    )
    workspace.add(
        WATCHLIST_TICKERS,
        [
            {"watchlist_id": ticker, "ticker": ticker}
            for ticker in ("A", "ONCE", "NONE")
        ],
    )
    betas = select_values_by_key(
        workspace.run(portfolio.watchlist_health), "watchlist_id", "beta"
    )
    assert betas == {"A": pytest.approx(1), "ONCE": None, "NONE": None}


def test_backtest_handles_large_watchlists_duplicates_and_null_keys(workspace):
    assert workspace.run(portfolio.watchlist_backtest) == []
    closes = {f"T{n:03d}": [1, 2, 1] if n < 50 else [1, 1] for n in range(200)} | {
        None: [1, 3]
    }
    bars = (
        make_daily_snapshots(ticker, values, 3 * n)
        for n, (ticker, values) in enumerate(closes.items())
    )
    workspace.add(PRICE_SNAPSHOTS, [bar for series in bars for bar in series])
    entries = [
        *(("long", ticker) for ticker in closes),
        (None, "T000"),
        ("unquoted", "Z"),
        *[("twice", "T199")] * 2,
    ]
    workspace.add(
        WATCHLIST_TICKERS,
        [
            {"watchlist_id": watchlist_id, "ticker": ticker}
            for watchlist_id, ticker in entries
        ],
    )
    assert select_values(
        workspace.run(portfolio.watchlist_backtest),
        "watchlist_id",
        "holdings",
        "daily_return",
        "equity",
    ) == [
        ("long", 200, 0.25, 12_500),
        ("long", 50, -0.5, 6_250),
        ("twice", 2, 0, 10_000),
        (None, 1, 1, 20_000),
        (None, 1, -0.5, 10_000),
    ]
