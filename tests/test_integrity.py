import json

import pytest

from marketlake.operators import integrity
from marketlake.plans import maintenance
from marketlake.schemas import (
    COMPANIES,
    FEED_RESPONSES,
    NEWS_ARTICLES,
    NEWS_EMBEDDINGS,
    RESEARCH_NOTES,
    USERS,
    WATCHLIST_HEADERS,
    WATCHLIST_TICKERS,
)
from marketlake.sources.lake import Lake
from tests.support import make_df, select_values_by_key, select_values, to_records


def test_constraint_check_counts_and_writes_every_violation_type(workspace):
    workspace.add(
        USERS,
        [{"user_id": "x", "username": "same"}, {"user_id": "y", "username": "same"}],
    )
    workspace.add(
        COMPANIES, [{"ticker": "x"}, {"ticker": "x"}, {"ticker": "y", "name": None}]
    )
    workspace.add(
        RESEARCH_NOTES,
        [{}, {"user_id": "?"}, {"ticker": "?"}, {"user_id": "?", "ticker": "?"}],
    )
    workspace.add(NEWS_EMBEDDINGS, [{"embedding": [1.0]}])
    rows = workspace.run(maintenance.constraint_check)
    assert {
        (row["table_name"], row["rule_name"]): row["bad_rows"]
        for row in rows
        if row["bad_rows"]
    } == {
        ("users", "unique"): 2,
        ("companies", "primary_key"): 2,
        ("companies", "not_null"): 1,
        ("research_notes", "foreign_key"): 3,
        ("news_embeddings", "foreign_key"): 1,
        ("news_embeddings", "vector_length"): 1,
    }
    violations = select_values(
        workspace.read("constraint_violations"), "table_name", "rule_name", "row_key"
    )
    assert ("companies", "not_null", '{"ticker":"y"}') in violations


def test_interrupted_cascade_delete_completes_on_rerun(workspace, monkeypatch):
    items = [
        {"ticker": "gone", "active": False},
        {"ticker": "ORPHAN", "active": False},
        {"ticker": "KEPT"},
    ]
    workspace.add(
        FEED_RESPONSES,
        [
            {
                "endpoint": "companies",
                "http_status": 200,
                "body": json.dumps({"items": items}),
            }
        ],
    )
    workspace.add(COMPANIES, [{"ticker": "GONE"}, {"ticker": "KEPT"}])
    workspace.add(
        NEWS_ARTICLES,
        [
            {"article_id": ticker, "ticker": ticker}
            for ticker in ("GONE", "KEPT", "ORPHAN")
        ],
    )
    workspace.add(
        NEWS_EMBEDDINGS,
        [
            {"article_id": "GONE", "ticker": "KEPT"},
            {"article_id": "KEPT", "ticker": "GONE"},
        ],
    )
    original_replace = Lake.replace

    def fail_on_articles(lake, table, df):
        if table is NEWS_ARTICLES:
            raise OSError("storage is away")
        return original_replace(lake, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(Lake, "replace", fail_on_articles)
        workspace.run(maintenance.company_cascade_delete)
    assert len(workspace.read(COMPANIES)) == 2

    report = select_values_by_key(
        workspace.run(maintenance.company_cascade_delete),
        "table_name",
        "rows_deleted",
        "rows_after",
    )
    assert report["companies"] == (1, 1)
    assert select_values(workspace.read(NEWS_ARTICLES), "article_id") == [
        "KEPT",
        "ORPHAN",
    ]
    assert select_values(workspace.read(NEWS_EMBEDDINGS), "article_id") == ["KEPT"]


def test_user_delete_cascades_to_watchlist_entries(spark):
    rows_by_table = {
        USERS: [{"user_id": "u1"}, {"user_id": "u2"}],
        WATCHLIST_HEADERS: [
            {"watchlist_id": "w1", "user_id": "u1"},
            {"watchlist_id": "w2", "user_id": "u2"},
        ],
        WATCHLIST_TICKERS: [{"watchlist_id": "w1"}, {"watchlist_id": "w2"}],
    }
    dfs = {table: make_df(spark, table, rows) for table, rows in rows_by_table.items()}
    cascade_levels = integrity.cascade_delete(
        dfs, USERS, dfs[USERS].filter("user_id = 'u1'")
    )
    remaining_keys = [
        select_values(to_records(df), table.key[0])
        for level in cascade_levels
        for table, df in level.items()
    ]
    assert remaining_keys == [["w2"], ["w2"], ["u2"]]


def test_company_ensure_inserts_stubs_to_satisfy_foreign_keys(workspace):
    workspace.add(
        WATCHLIST_TICKERS, [{"watchlist_id": name, "ticker": "NEW"} for name in "ab"]
    )
    assert select_values(
        workspace.run(maintenance.company_ensure), "name", "inserted"
    ) == [("NEW Corp", True)]
    assert select_values(
        workspace.run(maintenance.company_ensure), "name", "inserted"
    ) == [("NEW Corp", False)]
