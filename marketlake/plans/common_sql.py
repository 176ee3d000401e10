"""Shared SQL fragments for the DuckDB reference queries. All queries assume the jobs' default parameters."""

RUN_TIME = "TIMESTAMPTZ '2025-07-12 00:00:00+00'"

CHANGE_PCT = "(close_price - open_price) / nullif(open_price, 0) * 100"

SENTIMENT_LABEL = """
CASE WHEN lower(sentiment) LIKE '%bull%' THEN 'BULLISH'
     WHEN lower(sentiment) LIKE '%bear%' THEN 'BEARISH' ELSE 'NEUTRAL' END
"""

LATEST_QUOTES = """
SELECT * FROM price_snapshots
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY snapshot_time DESC, id DESC) = 1
"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def to_decimal(number: str) -> str:
    """Return SQL that casts a double to a decimal via its string representation."""
    return f"({number})::VARCHAR::DECIMAL(25, 10)"


def percent_change(value: str, base: str) -> str:
    """Return SQL for the percent change, rounded half away from zero to two decimals using integer arithmetic."""
    new, old = (
        f"({to_decimal(number)} * 10000000000)::HUGEINT" for number in (value, base)
    )
    basis_points = (
        f"(abs({new} - {old}) * 20000 + abs({old})) // nullif(2 * abs({old}), 0)"
    )
    return f"(sign({new} - {old}) * sign({old}) * ({basis_points})) / 100"


def stable_id(prefix: str, origin: str, *key: str) -> str:
    fields = "".join(f", '{column}': {column}" for column in key)
    return f"'{prefix}' || left(sha256(to_json({{'origin': '{origin}'{fields}}})::VARCHAR), 32)"
