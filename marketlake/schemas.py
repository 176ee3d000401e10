"""Table definitions: columns, primary keys and foreign keys.

Readers, database DDL, constraint checks and cascading deletes are all driven by these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

EMBEDDING_DIM = 384


@dataclass(frozen=True)
class Table:
    """A table definition. Foreign keys to `parents` use the same column names as each parent's primary key."""

    name: str
    key: tuple[str, ...]
    fields: tuple[str, ...]
    parents: tuple[Table, ...] = ()
    unique: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    # Populated by external systems, with at-least-once delivery and no ordering guarantee.
    is_landed: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(self.fields)

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split()[:2] for field in self.fields)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column not in self.key]

    @property
    def required(self) -> list[str]:
        return [field.split()[0] for field in self.fields if field.endswith("not null")]


USERS = Table(
    "users",
    key=("user_id",),
    unique=("username",),
    fields=(
        "user_id string not null",
        "username string not null",
        "email string",
        "created_at timestamp not null",
    ),
)

COMPANIES = Table(
    "companies",
    key=("ticker",),
    fields=(
        "ticker string not null",
        "name string not null",
        "sector string",
        "industry string",
        "description string",
        "market_cap double",
        "pe_ratio double",
        "dividend_yield double",
        "updated_at timestamp not null",
    ),
)

WATCHLIST_HEADERS = Table(
    "watchlist_headers",
    key=("watchlist_id",),
    parents=(USERS,),
    fields=(
        "watchlist_id string not null",
        "user_id string not null",
        "name string not null",
        "description string",
        "created_at timestamp not null",
    ),
)

WATCHLIST_TICKERS = Table(
    "watchlist_tickers",
    key=("watchlist_id", "ticker"),
    parents=(WATCHLIST_HEADERS, COMPANIES),
    fields=(
        "watchlist_id string not null",
        "ticker string not null",
        "target_buy_price double",
        "target_sell_price double",
        "notes string",
        "added_at timestamp not null",
    ),
)

WATCHLIST_CHANGES = Table(
    "watchlist_changes",
    key=("watchlist_id", "ticker", "commit_version", "change_type"),
    partition_by=("commit_version",),
    fields=(
        *WATCHLIST_TICKERS.fields,
        "change_type string not null",
        "commit_version bigint not null",
        "commit_timestamp timestamp not null",
    ),
)

PRICE_SNAPSHOTS = Table(
    "price_snapshots",
    key=("id",),
    parents=(COMPANIES,),
    fields=(
        "id bigint not null",
        "ticker string not null",
        "open_price double",
        "high_price double",
        "low_price double",
        "close_price double not null",
        "volume bigint",
        "snapshot_time timestamp not null",
    ),
)

NEWS_ARTICLES = Table(
    "news_articles",
    key=("article_id",),
    parents=(COMPANIES,),
    fields=(
        "article_id string not null",
        "ticker string not null",
        "title string not null",
        "description string",
        "article_url string",
        "publisher string",
        "author string",
        "published_utc timestamp",
        "sentiment string",
        "sentiment_reasoning string",
        "synced_at timestamp not null",
    ),
)

NEWS_EMBEDDINGS = Table(
    "news_embeddings",
    key=("embedding_id",),
    parents=(NEWS_ARTICLES,),
    fields=(
        "embedding_id string not null",
        "article_id string not null",
        "ticker string not null",
        "chunk_index int not null",
        "chunk_text string not null",
        "embedding array<float> not null",
        "model_name string not null",
        "created_at timestamp not null",
    ),
)

RESEARCH_NOTES = Table(
    "research_notes",
    key=("note_id",),
    parents=(USERS, COMPANIES),
    fields=(
        "note_id string not null",
        "user_id string not null",
        "ticker string not null",
        "title string not null",
        "content string not null",
        "tags array<string>",
        "created_at timestamp not null",
    ),
)

ANALYSIS_REPORTS = Table(
    "analysis_reports",
    key=("report_id",),
    parents=(USERS, COMPANIES),
    fields=(
        "report_id string not null",
        "user_id string not null",
        "ticker string not null",
        "recommendation string not null",
        "summary string not null",
        "bull_case string",
        "bear_case string",
        "generated_by string not null",
        "created_at timestamp not null",
    ),
)

AGENT_TOOL_CALLS = Table(
    "agent_tool_calls",
    key=("call_id",),
    fields=(
        "call_id string not null",
        "user_id string not null",
        "tool_name string not null",
        "parameters string",
        "result_summary string",
        "status string not null",
        "execution_time_ms double",
        "created_at timestamp not null",
    ),
)

FEED_RESPONSES = Table(
    "feed_responses",
    key=("response_id",),
    is_landed=True,
    fields=(
        "response_id bigint not null",
        "fetch_id bigint not null",
        "attempt int not null",
        "endpoint string not null",
        "ticker string",
        "page_cursor string",
        "http_status int",
        "body string",
        "fetched_at timestamp not null",
    ),
)

FETCHED_CALLS = Table(
    "fetched_calls",
    key=("fetch_id",),
    fields=(
        "fetch_id bigint not null",
        "attempts int not null",
        "response_id bigint not null",
        "endpoint string not null",
        "ticker string",
        "http_status int",
        "body string",
        "fetched_at timestamp not null",
        "outcome string not null",
    ),
)

USER_REQUESTS = Table(
    "user_requests",
    key=("request_id",),
    is_landed=True,
    fields=(
        "request_id bigint not null",
        "user_id string not null",
        "watchlist_id string not null",
        "request_type string not null",
        "requested_at timestamp not null",
        "prompt string",
        "ticker string",
        "target_buy_price double",
        "target_sell_price double",
        "notes string",
        "title string",
        "content string",
        "tags string",
        "recommendation string",
        "summary string",
        "bull_case string",
        "bear_case string",
    ),
)

# Command log for watchlist entries; see `operators.watchlists`. `batch` identifies the write that logged a command.
WATCHLIST_COMMANDS = Table(
    "watchlist_commands",
    key=("watchlist_id", "ticker", "request_id", "revision"),
    fields=(
        *WATCHLIST_TICKERS.fields[:-1],
        "added_at timestamp",
        "request_type string not null",
        "requested_at timestamp",
        "request_id bigint",
        "revision bigint not null",
        "batch bigint not null",
    ),
)

SEARCH_QUERIES = Table(
    "search_queries",
    key=("query_id",),
    fields=(
        "query_id bigint not null",
        "query_text string not null",
        "ticker string",
        "top_k int",
        "embedding array<float>",
    ),
)

# Text encoder lookup table: one vector per lowercase word, in the same space as the exported `news_embeddings`.
WORD_VECTORS = Table(
    "word_vectors",
    key=("word",),
    fields=("word string not null", "embedding array<float> not null"),
)

# The companies table and all tables that reference it, directly or indirectly.
COMPANY_TABLES = (
    COMPANIES,
    WATCHLIST_TICKERS,
    PRICE_SNAPSHOTS,
    NEWS_ARTICLES,
    NEWS_EMBEDDINGS,
    RESEARCH_NOTES,
    ANALYSIS_REPORTS,
)

# Tables maintained by the jobs.
STORED_TABLES = (*COMPANY_TABLES, AGENT_TOOL_CALLS, WATCHLIST_CHANGES)

LANDED_TABLES = (FEED_RESPONSES, USER_REQUESTS)

# All tables in an input directory.
INPUT_TABLES = (*STORED_TABLES, *LANDED_TABLES, SEARCH_QUERIES, WORD_VECTORS)
