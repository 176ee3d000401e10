"""String column expressions. Lengths are in code points, and whitespace follows the Unicode definition."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    lower,
    map_from_arrays,
    named_struct,
    nullif,
    regexp_replace,
    rlike,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    try_element_at,
    upper,
    when,
)

DASH = "—"

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including the tabs and non-breaking spaces that `trim` leaves."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with the literal `default`."""
    return coalesce(value, lit(default))


def case_when(column: str, cases: Mapping[str, Column]) -> Column:
    """Return the expression in `cases` whose key equals the column's value, or null if none matches."""
    return coalesce(
        *(when(col(column) == name, value) for name, value in cases.items())
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def render_template(template: str, /, null_as: str = "", **values: Column) -> Column:
    """Substitute each `{field}` in the template from `values`, falling back to the column of that name.

    Values are inserted verbatim: braces, percent signs and backslashes in them are not interpreted.
    """
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field:
            value = values[field] if field in values else col(field)
            parts.append(fill_null(value.cast("string"), null_as))
    return concat(*parts)


def concat_ordered(
    line: Column | str, sort_key: Column | str, separator: str = "\n"
) -> Column:
    """Aggregate a group's lines into one string, in ascending `sort_key` order."""
    return array_join(collect_list_ordered(line, sort_key), separator)


def collect_list_ordered(value: Column | str, sort_key: Column | str) -> Column:
    """Aggregate a group's values into an array, in ascending `sort_key` order."""
    pair = named_struct(lit("order"), sort_key, lit("value"), value)
    return sort_array(collect_list(pair))["value"]


def deterministic_id(prefix: str, namespace: str, *key: Column | str) -> Column:
    """Hash `namespace` and `key` into an id that is stable across reruns and task retries.

    `namespace` identifies the kind of source record, so equal keys from different sources do not collide.
    """
    digest = sha2(to_json(struct(lit(namespace).alias("origin"), *key)), 256)
    return concat(lit(prefix), substring(digest, 1, 32))


def normalize_ticker(ticker: Column | str) -> Column:
    """Strip and uppercase a user-entered ticker to match the stored format."""
    return upper(strip(ticker))


def is_valid_ticker(ticker: Column | str) -> Column:
    """Check whether a normalized ticker consists of one or more letters. Return false for null."""
    return fill_null(rlike(ticker, lit(r"\A\p{L}+\z")), False)


def normalize_ticker_filter(ticker: Column | str) -> Column:
    """Uppercase a search's ticker filter. A blank filter becomes null, which means all tickers."""
    return when(strip(ticker) != "", upper(ticker))


def fallback_company_name(
    ticker: Column | str, names: Mapping[str, str] | None = None
) -> Column:
    """Return a name for a company with none stored: its entry in the small `names` mapping, else '<ticker> Corp'."""
    default_name = concat(ticker, lit(" Corp"))
    if not names:
        return default_name
    return coalesce(
        try_element_at(map_from_arrays(lit([*names]), lit([*names.values()])), ticker),
        default_name,
    )


def sentiment_label(sentiment: Column | str) -> Column:
    """Map the feed's free-form sentiment to BULLISH, BEARISH or NEUTRAL. Null and unknown values map to NEUTRAL."""
    lowered = lower(sentiment)
    return (
        when(lowered.contains("bull"), "BULLISH")
        .when(lowered.contains("bear"), "BEARISH")
        .otherwise("NEUTRAL")
    )
