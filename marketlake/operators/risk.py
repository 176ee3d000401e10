"""Value at risk (VaR) from GARCH(1,1) forecasts, with a walk-forward backtest.

Each ticker's history is split into folds, and each fold is forecast by a model fitted to the preceding window. Each
fold is a separate row, so a long history is fitted across many tasks and the cost is linear in the number of days.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    get,
    least,
    lit,
    log,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from marketlake.execution import optimizer_barrier, get_shuffle_parallelism
from marketlake.operators.volatility import MIN_RETURNS, fit_garch

TAIL_PROBABILITY = 0.05
REFIT_DAYS = 20
WINDOW_DAYS = 500

# The 95% quantile of the chi-squared distribution with one degree of freedom.
_LR_CRITICAL_VALUE = NormalDist().inv_cdf(0.975) ** 2


def forecast_walk_forward(
    returns: DataFrame,
    min_returns: int = MIN_RETURNS,
    refit_days: int = REFIT_DAYS,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Add out-of-sample forecasts to `returns` (ticker, bar_date, daily_return), using only earlier days.

    A model is first fitted once a ticker has `min_returns` returns, then refitted every `refit_days` returns, on the
    last `window_days` returns. `expected_return` and `constant_variance` are that window's mean and variance;
    `forecast_variance` is the model's one-step-ahead forecast, updated through the previous day. Days without a fitted
    model, such as those after a zero-variance window, are dropped.
    """
    if not (0 < min_returns <= window_days and refit_days > 0):
        raise ValueError(
            "min_returns and refit_days must be positive, and window_days at least min_returns"
        )
    days, start = col("days"), col("start")
    series = returns.groupBy("ticker").agg(
        sort_array(collect_list(struct("bar_date", "daily_return"))).alias("days")
    )
    fold_starts = when(
        size(days) > min_returns,
        sequence(lit(min_returns), size(days) - 1, lit(refit_days)),
    )
    window_length = least(start, lit(window_days))
    folds = series.withColumn("start", explode(fold_starts)).select(
        "ticker",
        "start",
        F.slice(days, start - window_length + 1, window_length)["daily_return"].alias(
            "past"
        ),
        F.slice(days, start + 1, refit_days).alias("days"),
    )
    # Folds are small but expensive to fit, so set the partition count to stop them being coalesced into a few tasks.
    fitted = folds.repartition(
        get_shuffle_parallelism(returns.sparkSession), "ticker", "start"
    ).select(
        "ticker",
        "days",
        (aggregate("past", lit(0.0), lambda acc, x: acc + x) / size("past")).alias(
            "expected_return"
        ),
        optimizer_barrier(fit_garch("past", min_returns, trading_days=1)).alias("fit"),
    )
    fold_forecasts = fitted.filter("fit.alpha IS NOT NULL").withColumn(
        "variances", _forecast_variances()
    )
    return fold_forecasts.select("*", posexplode(days).alias("place", "day")).select(
        "ticker",
        "day.*",
        "expected_return",
        get("variances", col("place")).alias("forecast_variance"),
        (col("fit.realized_volatility") ** 2).alias("constant_variance"),
    )


def with_value_at_risk(
    forecasts: DataFrame, tail_probability: float = TAIL_PROBABILITY
) -> DataFrame:
    """Add `value_at_risk` and `is_breach`, which flags days whose loss exceeded it.

    VaR is the loss that is exceeded with probability `tail_probability`, assuming normally distributed returns.
    """
    value_at_risk = -(
        col("expected_return")
        + NormalDist().inv_cdf(tail_probability) * sqrt("forecast_variance")
    )
    return forecasts.withColumns(
        {
            "value_at_risk": value_at_risk,
            "is_breach": -col("daily_return") > value_at_risk,
        }
    )


def backtest_value_at_risk(
    forecasts: DataFrame, tail_probability: float = TAIL_PROBABILITY
) -> DataFrame:
    """Compute backtest statistics per ticker from the output of `with_value_at_risk`.

    `coverage_ratio` is the likelihood ratio statistic of `breach_rate` against `tail_probability` (Kupiec, 1995), and
    `is_rejected` flags too many or too few breaches at the 5% significance level. Both losses are the mean QLIKE loss,
    ln h + e^2/h; the model outperforms the constant-variance baseline where `model_loss` is below `constant_loss`.
    """
    squared_residual = (col("daily_return") - col("expected_return")) ** 2
    variance_by_loss = {
        "model_loss": col("forecast_variance"),
        "constant_loss": col("constant_variance"),
    }
    totals = forecasts.groupBy("ticker").agg(
        count("*").alias("forecast_days"),
        count_if("is_breach").alias("breaches"),
        *(
            avg(log(variance) + squared_residual / variance).alias(name)
            for name, variance in variance_by_loss.items()
        ),
    )
    num_days = col("forecast_days")
    breaches = col("breaches")
    lr_statistic = 2 * (
        _log_likelihood_term(breaches, num_days * tail_probability)
        + _log_likelihood_term(num_days - breaches, num_days * (1 - tail_probability))
    )
    return totals.select(
        "ticker",
        num_days,
        breaches,
        (breaches / num_days).alias("breach_rate"),
        lr_statistic.alias("coverage_ratio"),
        (lr_statistic > _LR_CRITICAL_VALUE).alias("is_rejected"),
        *variance_by_loss,
    )


def _forecast_variances() -> Column:
    """Forecast the variance of each of a fold's `days` by the GARCH recurrence, starting from the forecast in `fit`."""
    fit = col("fit")

    def append_next_variance(variances: Column, day: Column) -> Column:
        squared_residual = (day["daily_return"] - col("expected_return")) ** 2
        next_variance = (
            fit["omega"]
            + fit["alpha"] * squared_residual
            + fit["beta"] * element_at(variances, -1)
        )
        return array_append(variances, next_variance)

    return aggregate(
        "days", array(fit["forecast_volatility"] ** 2), append_next_variance
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
