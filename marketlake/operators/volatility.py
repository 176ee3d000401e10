"""Realised volatility and next-day volatility forecasts from a GARCH(1,1) model (Bollerslev, 1986).

Spark aggregates the bars to one return per ticker and day, so series length is bounded by the number of days rather
than the number of bars. Each task fits series in batches: every time step of the recurrence is vectorised across all
series and candidate parameters.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, size

from marketlake.execution import get_shuffle_parallelism
from marketlake.functions.text import collect_list_ordered
from marketlake.operators.prices import compute_daily_returns

TRADING_DAYS = 252
MIN_RETURNS = 30
MIN_VARIANCE = 1e-12

_FIT_FIELDS = (
    "realized_volatility",
    "omega",
    "alpha",
    "beta",
    "log_likelihood",
    "forecast_volatility",
)

# Axes of the initial grid search: persistence (alpha + beta, kept below 0.999) and alpha's share of it.
_PERSISTENCE_GRID = (
    0,
    0.03,
    0.1,
    0.2,
    0.33,
    0.47,
    0.6,
    0.71,
    0.8,
    0.87,
    0.92,
    0.955,
    0.98,
    0.993,
    0.999 - 1e-12,
)
_ALPHA_SHARE_GRID = (
    0,
    0.005,
    0.02,
    0.05,
    0.1,
    0.17,
    0.27,
    0.4,
    0.55,
    0.7,
    0.85,
    0.95,
    1,
)
_NUM_STARTS = 3
_NUM_REFINEMENTS = 20
_SEARCH_DIRECTIONS = np.array(sorted(product((0, -1, 1), repeat=2), key=any))
_SERIES_PER_BATCH = 96


def forecast_volatility(
    bars: DataFrame, min_returns: int = MIN_RETURNS, trading_days: int = TRADING_DAYS
) -> DataFrame:
    """Return each ticker's `return_count`, fitted model and annualised `realized_volatility` and `forecast_volatility`.

    Let e be the demeaned daily return and v the mean of e^2. The conditional variance h starts at v and is updated as
    `omega + alpha * e^2 + beta * h`, where omega is `v * (1 - alpha - beta)`. alpha and beta maximise the Gaussian
    `log_likelihood`. No model is fitted for tickers with fewer than `min_returns` returns or a constant price.
    """
    series = (
        compute_daily_returns(bars)
        .groupBy("ticker")
        .agg(collect_list_ordered("daily_return", "bar_date").alias("returns"))
    )
    tickers = bars.select("ticker").distinct().join(series, "ticker", "left")
    returns = coalesce("returns", array())
    # Rows are small but expensive to fit, so repartition explicitly to stop Spark coalescing them into a few tasks.
    tickers = tickers.repartition(get_shuffle_parallelism(bars.sparkSession), "ticker")
    fitted = tickers.withColumn("fit", fit_garch(returns, min_returns, trading_days))
    return fitted.select(
        "ticker", size(returns).cast("bigint").alias("return_count"), "fit.*"
    )


def fit_garch(
    returns: Column | str,
    min_returns: int = MIN_RETURNS,
    trading_days: int = TRADING_DAYS,
) -> Column:
    """Fit a time-ordered array of returns and return a struct of the fields described in `forecast_volatility`."""

    @arrow_udf(", ".join(f"{name} double" for name in _FIT_FIELDS))
    def fit(series: pa.Array) -> pa.Array:
        results = np.empty((len(_FIT_FIELDS), len(series)))
        length_order = np.argsort(series.value_lengths().to_numpy())
        for start in range(0, len(series), _SERIES_PER_BATCH):
            batch_indices = length_order[start : start + _SERIES_PER_BATCH]
            results[:, batch_indices] = _fit_series(
                series.take(batch_indices), min_returns, trading_days
            )
        return pa.StructArray.from_arrays(
            [pa.array(values, from_pandas=True) for values in results], _FIT_FIELDS
        )

    return fit(returns)


def _fit_series(
    series: pa.ListArray, min_returns: int, trading_days: int
) -> np.ndarray:
    """Compute the `_FIT_FIELDS` for each series, with NaN for values that cannot be estimated."""
    counts = series.value_lengths().to_numpy()
    is_observed = np.arange(counts.max()) < counts[:, None]
    returns = np.zeros(is_observed.shape)
    returns[is_observed] = series.flatten().to_numpy()
    squared_residuals = (
        is_observed
        * (returns - (returns.sum(axis=1) / np.maximum(counts, 1))[:, None]) ** 2
    )
    variance = squared_residuals.sum(axis=1) / np.maximum(counts, 1)

    results = np.full((len(_FIT_FIELDS), len(counts)), np.nan)
    results[0, counts > 0] = np.sqrt(trading_days * variance[counts > 0])
    can_fit = (counts >= min_returns) & (variance >= MIN_VARIANCE)
    if can_fit.any():
        counts = counts[can_fit]
        variance = variance[can_fit]
        model = _GarchLikelihood(
            squared_residuals[can_fit] / variance[:, None], is_observed[can_fit]
        )
        alpha, beta = model.best_parameters()
        deviance, next_variance = (
            values[:, 0] for values in model.run(alpha[:, None], beta[:, None])
        )
        log_likelihood = -(counts * np.log(2 * np.pi * variance) + deviance) / 2
        forecast = np.sqrt(trading_days * variance * next_variance)
        results[1:, can_fit] = (
            variance * (1 - alpha - beta),
            alpha,
            beta,
            log_likelihood,
            forecast,
        )
    return results


class _GarchLikelihood:
    """GARCH likelihood for a batch of series, given `squared_residuals[series, day]` normalised to a mean of 1."""

    def __init__(self, squared_residuals: np.ndarray, is_observed: np.ndarray) -> None:
        self._squares = squared_residuals
        self._is_day = is_observed

    def run(self, alpha: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the deviance (sum of ln h + e^2/h) and next-day h for parameters of shape `[series, candidate]`."""
        omega = 1 - alpha - beta
        variance = np.ones_like(alpha)
        deviance = np.zeros_like(alpha)
        for squared_residual, is_observed in zip(
            self._squares.T[:, :, None], self._is_day.T[:, :, None]
        ):
            deviance += is_observed * (np.log(variance) + squared_residual / variance)
            variance = np.where(
                is_observed,
                omega + alpha * squared_residual + beta * variance,
                variance,
            )
        return deviance, variance

    def best_parameters(self) -> tuple[np.ndarray, np.ndarray]:
        """Estimate alpha and beta by pattern search from several grid points, as the likelihood can be multimodal."""
        max_indices = np.array([len(_PERSISTENCE_GRID), len(_ALPHA_SHARE_GRID)]) - 1
        points = self._grid_peaks(max_indices)
        step_sizes = np.full((*points.shape[:2], 1), 0.5)
        for _ in range(_NUM_REFINEMENTS):
            candidates = np.clip(
                points[:, :, None] + step_sizes[..., None] * _SEARCH_DIRECTIONS,
                0,
                max_indices,
            )
            best_index = self._deviance(candidates).argmin(axis=2, keepdims=True)
            points = np.take_along_axis(candidates, best_index[..., None], axis=2)[
                :, :, 0
            ]
            step_sizes = np.where(best_index == 0, step_sizes / 2, step_sizes)
        # Put the constant-variance model first so that it wins ties after rounding.
        points = np.concatenate([np.zeros_like(points[:, :1]), points], axis=1)
        return _grid_to_parameters(
            points[
                np.arange(len(points)), self._deviance(points).round(9).argmin(axis=1)
            ]
        )

    def _grid_peaks(self, max_indices: np.ndarray) -> np.ndarray:
        """Return the best starting points on the grid, preferring local maxima of the likelihood.

        The first row and column are skipped: alpha is 0 there, so they all reduce to the constant-variance model.
        """
        grid = np.stack(np.indices(max_indices), axis=-1) + 1.0
        deviance = self._deviance(
            np.broadcast_to(grid, (len(self._squares), *grid.shape))
        )
        padded = np.pad(deviance, ((0, 0), (1, 1), (1, 1)), constant_values=np.inf)
        is_peak = deviance <= np.lib.stride_tricks.sliding_window_view(
            padded, (3, 3), (1, 2)
        ).min(axis=(3, 4))
        ranking = np.lexsort(
            [values.reshape(len(deviance), -1) for values in (deviance, ~is_peak)]
        )
        return grid.reshape(-1, 2)[ranking[:, :_NUM_STARTS]]

    def _deviance(self, points: np.ndarray) -> np.ndarray:
        return self.run(*_grid_to_parameters(points.reshape(len(points), -1, 2)))[
            0
        ].reshape(points.shape[:-1])


def _grid_to_parameters(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert (row, column) grid coordinates to alpha and beta, interpolating fractional coordinates."""
    persistence = np.interp(
        points[..., 0], range(len(_PERSISTENCE_GRID)), _PERSISTENCE_GRID
    )
    alpha = persistence * np.interp(
        points[..., 1], range(len(_ALPHA_SHARE_GRID)), _ALPHA_SHARE_GRID
    )
    return alpha, persistence - alpha
