"""Cast loosely typed columns and fill nulls with the defaults that downstream steps expect."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.functions.numbers import to_double, to_long
from marketlake.functions.text import fill_null
from marketlake.operators.prices import OHLCV


def cast_prices(bars_df: DataFrame) -> DataFrame:
    """Cast the OHLC prices to double and the volume to bigint. Unparseable values become null."""
    return bars_df.withColumns(
        {
            name: (to_long if name == "volume" else to_double)(col(name))
            for name in OHLCV
        }
    )


def clean_columns(
    df: DataFrame, placeholders: Mapping[str, str], numeric_columns: Sequence[str] = ()
) -> DataFrame:
    """Fill null text with display placeholders and cast `numeric_columns` to double, using 0 if null or unparseable."""
    return df.fillna(dict(placeholders)).withColumns(
        {name: fill_null(to_double(col(name)), 0.0) for name in numeric_columns}
    )
