import math
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from marketlake.operators import risk, volatility
from marketlake.plans.prices import VALUE_AT_RISK_TABLE, volatility_backtest
from marketlake.sources.lake import Lake
from tests.support import (
    assert_same_rows,
    select_values_by_key,
    select_values,
    to_records,
    run_sql,
)
from tests.test_volatility import RETURNS_SQL


def make_daily_df(spark, returns_by_ticker):
    rows = [
        {
            "ticker": ticker,
            "bar_date": date(2000, 1, 1) + timedelta(day),
            "daily_return": float(value),
        }
        for ticker, returns in returns_by_ticker.items()
        for day, value in enumerate(returns)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows[::-1]))


def reference_forecasts(returns_by_ticker, min_returns, refit_days, window_days):
    """Sequentially compute daily (return, mean, forecast variance, constant variance) tuples for each ticker."""
    folds = [
        (
            ticker,
            returns[max(0, start - window_days) : start],
            returns[start : start + refit_days],
        )
        for ticker, returns in returns_by_ticker.items()
        for start in range(min_returns, len(returns), refit_days)
    ]
    fits = volatility._fit_series(
        pa.array([list(train) for _, train, _ in folds]), min_returns, 1
    )
    forecasts = {}
    for (ticker, train, test), alpha, beta in zip(folds, fits[2], fits[3]):
        mean, variance = np.mean(train), np.var(train)
        h = variance
        for i, value in enumerate(
            [*train, *test] if variance >= volatility.MIN_VARIANCE else []
        ):
            if i >= len(train):
                forecasts.setdefault(ticker, []).append((value, mean, h, variance))
            h = variance * (1 - alpha - beta) + alpha * (value - mean) ** 2 + beta * h
    return forecasts


def test_backtest_matches_sequential_reference(spark, data_dir, tmp_path):
    expected = []
    for ticker, forecasts in reference_forecasts(
        select_values_by_key(run_sql(data_dir, RETURNS_SQL), "ticker", "returns"),
        30,
        20,
        500,
    ).items():
        returns, mean, h, variance = np.array(forecasts).T
        count, breaches = len(forecasts), int(
            (returns < mean - 1.6448536269514722 * h**0.5).sum()
        )
        observed_likelihood, null_likelihood = (
            rate**breaches * (1 - rate) ** (count - breaches)
            for rate in (breaches / count, 0.05)
        )
        expected.append(
            {
                "ticker": ticker,
                "forecast_days": count,
                "breaches": breaches,
                "breach_rate": breaches / count,
                "coverage_ratio": 2 * math.log(observed_likelihood / null_likelihood),
                "is_rejected": 2 * math.log(observed_likelihood / null_likelihood)
                > 3.841459,
                "model_loss": float(np.mean(np.log(h) + (returns - mean) ** 2 / h)),
                "constant_loss": float(
                    np.mean(np.log(variance) + (returns - mean) ** 2 / variance)
                ),
            }
        )
    assert len(expected) > 100
    assert_same_rows(volatility_backtest(spark, data_dir, str(tmp_path)), expected)
    assert Lake(spark, data_dir, str(tmp_path)).read(
        VALUE_AT_RISK_TABLE
    ).count() == sum(select_values(expected, "forecast_days"))


def test_forecast_uses_only_its_window_without_lookahead(spark):
    base_returns = np.random.default_rng(0).normal(0, 0.01, 40)
    returns_by_ticker = {
        "CALM": base_returns,
        "CRASH": [*base_returns[:33], -0.5, *base_returns[34:]],
        "FLAT": np.zeros(40),
        "SHORT": base_returns[:10],
    }
    rows = to_records(
        risk.forecast_walk_forward(
            make_daily_df(spark, returns_by_ticker),
            min_returns=10,
            refit_days=7,
            window_days=15,
        )
    )
    assert select_values(rows, "ticker") == ["CALM"] * 30 + ["CRASH"] * 30
    actual = np.array(
        select_values(
            rows,
            "daily_return",
            "expected_return",
            "forecast_variance",
            "constant_variance",
        )
    )
    assert actual == pytest.approx(
        np.concatenate(list(reference_forecasts(returns_by_ticker, 10, 7, 15).values()))
    )
    assert actual[:24, 1:] == pytest.approx(actual[30:54, 1:])


def test_garch_outperforms_constant_variance_under_volatility_clustering(spark):
    returns, h = [], 1e-4
    for shock in np.random.default_rng(1).normal(size=2000):
        returns.append(shock * h**0.5)
        h = 1e-5 + (0.2 * shock**2 + 0.7) * h
    forecasts_df = risk.forecast_walk_forward(
        make_daily_df(spark, {"ABC": returns}), min_returns=500, refit_days=250
    )
    [row] = to_records(
        risk.backtest_value_at_risk(risk.with_value_at_risk(forecasts_df))
    )
    assert row["forecast_days"] == 1500 and row["breach_rate"] == pytest.approx(
        0.05, abs=0.015
    )
    assert row["model_loss"] < row["constant_loss"]


def test_backtest_handles_empty_history_and_rejects_short_window(workspace):
    assert workspace.run(volatility_backtest) == []
    with pytest.raises(ValueError, match="window_days"):
        workspace.run(volatility_backtest, window_days=5)
