import shutil

import pytest

from marketlake.plans import refresh
from marketlake.schemas import (
    FEED_RESPONSES,
    NEWS_ARTICLES,
    NEWS_EMBEDDINGS,
    PRICE_SNAPSHOTS,
)
from marketlake.sources.lake import Lake
from tests.support import (
    SAMPLE_BAR,
    answer,
    assert_same_rows,
    at_hour,
    select_values_by_key,
    select_values,
    quote,
    to_records,
    run_sql,
    get_reference_sql,
)


def test_failed_refresh_recovers_on_next_run(spark, data_root, tmp_path, monkeypatch):
    sample_dir = str(data_root / "sf0.001")
    job = refresh.scheduled_refresh_job
    original_replace = Lake.replace

    def fail_on_embeddings_write(lake, table, df):
        if table is NEWS_EMBEDDINGS:
            raise OSError("storage is away")
        return original_replace(lake, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(Lake, "replace", fail_on_embeddings_write)
        job(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        job(spark, sample_dir, str(tmp_path)),
        run_sql(sample_dir, get_reference_sql(job)),
    )


def test_initial_refresh_requires_only_feed_responses(spark, data_root, tmp_path):
    shutil.copy(data_root / "sf0.001" / "feed_responses.parquet", tmp_path)
    counts = select_values_by_key(
        to_records(refresh.scheduled_refresh_job(spark, str(tmp_path))),
        "table_name",
        "row_count",
    )
    assert counts["watchlists"] == 3 and counts["analytics_agent_metrics"] == 0
    assert counts["news_embeddings"] >= counts["news_articles"] > 0


def test_on_demand_refresh_loads_only_requested_tickers_and_is_idempotent(workspace):
    workspace.add(PRICE_SNAPSHOTS, [{"ticker": "OTHER", "snapshot_time": at_hour(-1)}])
    workspace.add(NEWS_ARTICLES, [{"ticker": "OTHER"}])
    responses = [
        quote(SAMPLE_BAR),
        answer("news", {"results": [{"description": "word " * 70}]}),
    ]
    workspace.add(
        FEED_RESPONSES,
        [response | {"ticker": t} for response in responses for t in ("abc", "OTHER")],
    )
    runs = [
        workspace.run(refresh.on_demand_refresh_job, tickers=["Abc", "NONE"])
        for _ in range(2)
    ]
    assert [[tuple(row.values()) for row in run] for run in runs] == [
        [("ABC", 1, 1, 1, 1, 2), ("NONE", 0, 0, 0, 0, 0)],
        [("ABC", 0, 1, 0, 1, 2), ("NONE", 0, 0, 0, 0, 0)],
    ]
    assert sorted(select_values(workspace.read(PRICE_SNAPSHOTS), "ticker")) == [
        "ABC",
        "OTHER",
    ]
    assert sorted(select_values(workspace.read(NEWS_ARTICLES), "ticker")) == [
        "ABC",
        "OTHER",
    ]


def test_on_demand_refresh_preserves_scheduled_output_for_other_tickers(workspace):
    responses = [quote(SAMPLE_BAR), answer("news", {"results": [{"title": "old"}]})]
    workspace.add(
        FEED_RESPONSES,
        [response | {"ticker": t} for response in responses for t in ("ABC", "OTHER")],
    )
    workspace.run(refresh.scheduled_refresh_job)
    tables = (
        "bronze_prices",
        "bronze_news",
        "silver_price_metrics",
        "gold_stock_analytics",
        NEWS_EMBEDDINGS,
    )

    def read_ticker_rows(ticker):
        return [
            [row for row in workspace.read(table) if row["ticker"] == ticker]
            for table in tables
        ]

    before = read_ticker_rows("OTHER")
    updated_responses = [
        quote(SAMPLE_BAR, response_id=8),
        answer("news", {"results": [{"title": "new"}]}, response_id=9),
    ]
    workspace.add(
        FEED_RESPONSES,
        [response | {"fetched_at": at_hour(1)} for response in updated_responses],
    )
    workspace.run(refresh.on_demand_refresh_job, tickers=["ABC"])
    *_, [gold], [chunk] = read_ticker_rows("ABC")
    assert all(before) and read_ticker_rows("OTHER") == before
    assert gold["snapshot_count"] == 2 and "Title: new" in chunk["chunk_text"]

    workspace.run(refresh.scheduled_refresh_job)
    change_feed = [
        row
        for row in workspace.read("gold_stock_analytics_overwrites")
        if row["ticker"] == "ABC"
    ]
    changes = sorted(
        select_values(change_feed, "commit_version", "change_type", "snapshot_count")
    )
    assert changes == [(0, "insert", 1), (1, "delete", 1), (1, "insert", 2)]


def test_single_ticker_refresh_rewrites_only_its_bucket(spark, data_dir, tmp_path):
    lake = Lake(spark, data_dir, str(tmp_path))
    [first_summary] = to_records(
        refresh.on_demand_refresh_job(spark, data_dir, lake.root, tickers=["QVEX"])
    )
    embeddings_df = lake.read(NEWS_EMBEDDINGS).filter("model_name = 'hashed-words-384'")
    assert select_values(
        to_records(embeddings_df.groupBy("ticker").count()), "ticker", "count"
    ) == [("QVEX", first_summary["chunk_count"])]

    existing_files = set(tmp_path.rglob("part-*"))
    refresh.on_demand_refresh_job(spark, data_dir, lake.root, tickers=["XULM"])
    new_files = [
        path.relative_to(tmp_path)
        for path in set(tmp_path.rglob("part-*")) - existing_files
    ]
    rewritten_files = [
        path for path in new_files if path.parts[0] != PRICE_SNAPSHOTS.name
    ]
    assert (
        len({path.parts[0] for path in rewritten_files}) == 6
        and len({path.parent.name for path in rewritten_files}) == 1
    )
    for table in (NEWS_ARTICLES, NEWS_EMBEDDINGS):
        is_other_ticker = "ticker NOT IN ('QVEX', 'XULM')"
        assert_same_rows(
            lake.read(table).filter(is_other_ticker),
            lake.read_export(table).filter(is_other_ticker),
        )


def test_refresh_does_not_duplicate_keys_stored_under_another_ticker(workspace):
    workspace.add(NEWS_ARTICLES, [{"article_id": "ABC_news_0_0", "ticker": "OTHER"}])
    workspace.add(
        NEWS_EMBEDDINGS, [{"embedding_id": "emb_ABC_news_1_1_0", "ticker": "THIRD"}]
    )
    workspace.add(
        FEED_RESPONSES,
        [answer("news", {"results": [{"title": "revised"}, {"title": "new"}]})],
    )
    workspace.run(refresh.on_demand_refresh_job, tickers=["ABC"])
    assert select_values(workspace.read(NEWS_ARTICLES), "ticker", "title") == [
        ("OTHER", "revised"),
        ("ABC", "new"),
    ]
    assert select_values(workspace.read(NEWS_EMBEDDINGS), "embedding_id", "ticker") == [
        ("emb_ABC_news_1_1_0", "ABC")
    ]


def test_refresh_without_quotes_still_increments_commit_version(workspace):
    workspace.add(FEED_RESPONSES, [quote(SAMPLE_BAR)])
    changes = [
        row
        for row in workspace.run(
            refresh.refresh_change_feeds, second_run_from=at_hour(0)
        )
        if row["sma_5"]
    ]
    assert select_values(changes, "commit_version", "change_type", "row_key") == [
        (1, "insert", "1")
    ]


def test_changes_to_silver_and_gold_are_recorded(workspace):
    for i in (1, 2):
        workspace.add(
            FEED_RESPONSES, [quote(SAMPLE_BAR, response_id=i, fetched_at=at_hour(i))]
        )
        workspace.run(refresh.quotes_to_gold_job)
    silver = select_values(
        workspace.read("silver_price_metrics_changes"),
        "response_id",
        "change_type",
        "commit_version",
    )
    gold = select_values(
        workspace.read("gold_stock_analytics_changes"),
        "snapshot_count",
        "change_type",
        "commit_version",
    )
    assert silver == [(1, "insert", 0), (2, "insert", 1)]
    assert gold == [
        (1, "insert", 0),
        (1, "update_preimage", 1),
        (2, "update_postimage", 1),
    ]
