"""Numeric column expressions.

User-facing figures use decimal half-up rounding: inputs are treated as their printed decimal values, and ties round
away from zero. In binary floating point, 10.10 * 0.95 is slightly below 9.595 and would round to 9.59.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    try_divide,
    when,
)

# Reserves seven of Spark's 38 digits for multiplication. Values of 1e15 or more overflow and fall back to doubles.
_DECIMAL_TYPE = "decimal(31,16)"


def to_double(value: Column) -> Column:
    """Cast a number or numeric string to double, returning null if it is invalid or not finite."""
    number = value.try_cast("double")
    return when(_is_numeric(value) & (F.abs(number) < float("inf")), number)


def to_long(value: Column) -> Column:
    """Truncate a number or numeric string to bigint, returning null if it is invalid or out of range."""
    number = to_double(value)
    # Doubles represent integers exactly only up to 2**53.
    return when(F.abs(number) < 1e12, number.try_cast("bigint")).when(
        F.abs(number) < 1e19, value.try_cast("decimal(38,18)").try_cast("bigint")
    )


def _is_numeric(value: Column) -> Column:
    # A cast alone would also accept Java literals such as '5f' and '0x1p3'.
    return value.cast("string").rlike(r"\A\s*+[-+.0-9eE]++\s*+\z")


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from `base` to `value`, or null if `base` is null or 0."""
    return try_divide(value - base, base) * 100


def rounded_percent_change(value: Column, base: Column) -> Column:
    """Return `percent_change` rounded to two decimal places."""
    approximate = percent_change(value, base)
    # Truncating to thousandths of a percent keeps enough precision to round exactly and avoids double rounding.
    thousandths = call_function(
        "div", (_to_decimal(value) - _to_decimal(base)) * 100_000, _to_decimal(base)
    )
    is_in_range = (F.abs(approximate) < 1e12) & (_to_decimal(base) != 0)
    return F.round(coalesce(when(is_in_range, thousandths / 1000), approximate), 2)


def percent_change_at_least(value: Column, base: Column, threshold: int) -> Column:
    """Check whether the unrounded `percent_change` is at least `threshold`. Return null if `base` is null or 0."""
    margin = _to_decimal(value) * 100 - _to_decimal(base) * (100 + threshold)
    exact = when(base > 0, margin >= 0).when(base < 0, margin <= 0)
    return coalesce(exact, percent_change(value, base) >= threshold)


def rounded_product(value: Column, factor: str, scale: int) -> Column:
    """Multiply `value` by the decimal string `factor` and round to `scale` decimal places."""
    exact = F.round(_to_decimal(value) * lit(Decimal(factor)), scale).cast("double")
    return coalesce(exact, F.round(value * float(factor), scale))


def format_fixed_point(value: Column, scale: int) -> Column:
    """Format `value` to `scale` decimal places, without thousands separators or negative zero. Nulls are preserved."""
    return when(value.isNotNull(), format_string(f"%.{scale}f", F.round(value, scale)))


def _to_decimal(value: Column) -> Column:
    return value.try_cast(_DECIMAL_TYPE)
