"""Join companies with their current quotes to produce ratings, snapshots and suggested price targets.

Both inputs have one row per ticker, so none of these joins has a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from marketlake.functions import numbers
from marketlake.functions.text import null_if_empty, fill_null
from marketlake.operators.prices import OHLCV, open_to_close_pct

# A rising stock is rated BUY below this P/E; any other is rated SELL if its percent change is below this minimum.
MAX_BUY_PE = 45
MIN_HOLD_CHANGE_PCT = -1

# Screener defaults for a ticker with no matching company row.
UNLISTED_DEFAULTS = {"sector": "Tech", "pe_ratio": 25.0, "market_cap": 1e11}

# Target column -> (close price multiplier, fallback when the close is null or zero).
TARGET_RULES = {
    "target_buy_price": ("0.95", 100.0),
    "target_sell_price": ("1.15", 150.0),
}


def rate_quotes(
    quotes: DataFrame, companies: DataFrame, leading: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Rate each quote BUY, HOLD or SELL. A listed company's null P/E is treated as 0 and so passes the P/E check.

    The `leading` columns of `quotes` come first in the result.
    """
    close_price = col("close_price")
    open_price = col("open_price")
    pe_ratio = _if_listed(fill_null("pe_ratio", 0.0), UNLISTED_DEFAULTS["pe_ratio"])
    market_cap = _if_listed(
        fill_null("market_cap", 0.0), UNLISTED_DEFAULTS["market_cap"]
    )
    rating = (
        when((open_to_close_pct() > 0) & (pe_ratio < MAX_BUY_PE), "BUY")
        .when(
            ~numbers.percent_change_at_least(
                close_price, open_price, MIN_HOLD_CHANGE_PCT
            ),
            "SELL",
        )
        .otherwise("HOLD")
    )
    return quotes.join(companies, "ticker", "left").select(
        *leading,
        coalesce(null_if_empty("name"), "ticker").alias("company_name"),
        _if_listed(col("sector"), UNLISTED_DEFAULTS["sector"]).alias("sector"),
        *({"close_price"} - set(leading)),
        fill_null(numbers.rounded_percent_change(close_price, open_price), 0.0).alias(
            "change_pct"
        ),
        pe_ratio.alias("pe_ratio"),
        numbers.rounded_product(market_cap, "1e-9", 1).alias("market_cap_billions"),
        rating.alias("rating"),
    )


def with_company_attributes(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `company_name`, `sector` and `pe_ratio`, which default to the ticker, 'N/A' and null for unmatched rows."""
    return df.join(
        companies.select("ticker", "name", "sector", "pe_ratio"), "ticker", "left"
    ).select(
        *df.columns,
        coalesce("name", "ticker").alias("company_name"),
        _if_listed(col("sector"), "N/A").alias("sector"),
        "pe_ratio",
    )


def snapshots(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each quote enriched with its company's name, sector and P/E."""
    enriched = with_company_attributes(quotes, companies)
    return enriched.select(
        "ticker", "company_name", "sector", "pe_ratio", *OHLCV, "snapshot_time"
    )


def suggest_targets(companies: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute buy and sell price targets for every company, rounded to the nearest cent."""
    close_price = col("close_price")
    targets = (
        when(close_price != 0, numbers.rounded_product(close_price, multiplier, 2))
        .otherwise(fallback)
        .alias(name)
        for name, (multiplier, fallback) in TARGET_RULES.items()
    )
    return companies.join(quotes, "ticker", "left").select(
        "ticker", "close_price", *targets
    )


def _if_listed(value: Column, default: object) -> Column:
    # Company names are never null, so a null name after a left join means that no company matched.
    return when(col("name").isNotNull(), value).otherwise(default)
