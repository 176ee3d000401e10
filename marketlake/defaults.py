"""Default values for deployment-specific job parameters."""

from datetime import UTC, datetime

# The run time is a parameter so that reruns are reproducible. The CLI passes the current
# time; this as-of time is the default for library calls.
RUN_TIME = datetime(2025, 7, 12, tzinfo=UTC)

USER_ID = "default_user"
WATCHLIST_ID = "default_watchlist"

# Tickers shown first in the selection list, in display order.
FEATURED_TICKERS = ("ZORQ", "QVEX", "XULM", "VUXO", "KZAV", "JYNQ")

# Tickers the assistant matches case-insensitively, in priority order for prompts that mention several.
KNOWN_TICKERS = (
    "QVEX",
    "ZORQ",
    "XULM",
    "VUXO",
    "KZAV",
    "JYNQ",
    "WOQL",
    "QZB",
    "ZEVQ",
    "XUNO",
)

# Fallback tickers for general requests and for removal requests that do not specify one.
TICKER = "ZORQ"
REMOVE_TICKER = "QVEX"

# Seed entries for the default watchlist: ticker, buy target, sell target.
DEFAULT_WATCHLIST_ENTRIES = (
    ("ZORQ", 115.0, 145.0),
    ("XULM", 420.0, 480.0),
    ("QVEX", 210.0, 240.0),
)

# Placeholder articles for companies without news: id number, sentiment, title, description.
PLACEHOLDER_ARTICLES = (
    (
        101,
        "bullish",
        "{ticker}: earnings placeholder",
        "No earnings coverage of {ticker} has arrived yet.",
    ),
    (
        102,
        "neutral",
        "{ticker}: outlook placeholder",
        "No outlook coverage of {ticker} has arrived yet.",
    ),
    (
        103,
        "bullish",
        "{ticker}: deals placeholder",
        "No deal coverage of {ticker} has arrived yet.",
    ),
)
