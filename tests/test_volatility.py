import numpy as np
import pytest

from marketlake.plans.common_sql import to_utc
from marketlake.plans.prices import volatility_forecast
from marketlake.schemas import PRICE_SNAPSHOTS
from tests.support import at_hour, select_values_by_key, to_records, run_sql

RETURNS_SQL = f"""
WITH closes AS (
    SELECT ticker, {to_utc("snapshot_time")}::DATE AS day, last(close_price ORDER BY snapshot_time, id) AS price
    FROM price_snapshots WHERE close_price > 0 GROUP BY ALL
), returns AS (
    SELECT *, price / lag(price) OVER (PARTITION BY ticker ORDER BY day) - 1 AS change FROM closes
    QUALIFY change IS NOT NULL
)
SELECT ticker, list(change ORDER BY day) AS returns FROM returns GROUP BY ticker
"""


def compute_likelihood_and_forecast(returns, alpha, beta):
    """Compute the GARCH(1,1) log-likelihood and annualized volatility forecast for scalar or array parameters."""
    variance, log_likelihood = np.var(returns), 0
    h = variance
    for residual in returns - np.mean(returns):
        log_likelihood = log_likelihood - (np.log(2 * np.pi * h) + residual**2 / h) / 2
        h = variance * (1 - alpha - beta) + alpha * residual**2 + beta * h
    return log_likelihood, np.sqrt(252 * h)


def test_garch_fits_are_consistent_and_match_grid_search_likelihood(spark, data_dir):
    returns_by_ticker = select_values_by_key(
        run_sql(data_dir, RETURNS_SQL), "ticker", "returns"
    )
    persistence, alpha_share = np.meshgrid(
        np.linspace(0, 0.999, 200), np.linspace(0, 1, 150) ** 2
    )
    likelihood_gaps = []
    for row in to_records(volatility_forecast(spark, data_dir)):
        returns = np.array(returns_by_ticker.get(row["ticker"], []))
        assert row["return_count"] == len(returns)
        assert row["realized_volatility"] == (
            pytest.approx(np.sqrt(252 * returns.var())) if len(returns) else None
        )
        if len(returns) < 30 or returns.var() < 1e-12:
            assert list(row.values())[3:] == [None] * 5
            continue
        alpha, beta = row["alpha"], row["beta"]
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert row["omega"] == pytest.approx(returns.var() * (1 - alpha - beta))
        actual = row["log_likelihood"], row["forecast_volatility"]
        assert actual == pytest.approx(
            compute_likelihood_and_forecast(returns, alpha, beta), abs=1e-9
        )
        assert actual[0] >= compute_likelihood_and_forecast(returns, 0, 0)[0] - 1e-9
        grid_log_likelihoods, _ = compute_likelihood_and_forecast(
            returns, persistence * alpha_share, persistence * (1 - alpha_share)
        )
        likelihood_gaps.append(grid_log_likelihoods.max() - actual[0])
    assert len(likelihood_gaps) > 100 and max(likelihood_gaps) < 0.01


def test_garch_fit_recovers_true_parameters_and_skips_short_or_flat_series(workspace):
    rng = np.random.default_rng(7)
    true_params = {"CALM": (0.08, 0.9), "JUMPY": (0.35, 0.4)}
    closes = {"FLAT": [5.0] * 50, "SHORT": [1.0, 2.0, 0.0, 1.0], "FAULTY": [0.0]}
    for ticker, (alpha, beta) in true_params.items():
        closes[ticker], h = [100.0], 1e-4
        for shock in rng.normal(size=5000):
            closes[ticker].append(closes[ticker][-1] * (1 + shock * h**0.5))
            h = 1e-4 * (1 - alpha - beta) + (alpha * shock**2 + beta) * h
    bars = [
        (ticker, day, close)
        for ticker, series in closes.items()
        for day, close in enumerate(series)
    ]
    workspace.add(
        PRICE_SNAPSHOTS,
        [
            {"ticker": t, "snapshot_time": at_hour(24 * d), "close_price": c}
            for t, d, c in bars
        ],
    )
    rows = workspace.run(volatility_forecast)
    fitted_params = select_values_by_key(rows, "ticker", "alpha", "beta")
    assert all(
        fitted_params[ticker]
        == pytest.approx(true_params.get(ticker, (None, None)), abs=0.05)
        for ticker in closes
    )
    realized_stats = select_values_by_key(
        rows, "ticker", "return_count", "realized_volatility"
    )
    assert [realized_stats[ticker] for ticker in ("FLAT", "FAULTY")] == [
        (49, 0.0),
        (0, None),
    ]
    assert realized_stats["SHORT"] == pytest.approx((2, 0.75 * 252**0.5))
