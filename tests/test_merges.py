from pathlib import Path

from marketlake.plans.indexing import embedding_upsert
from marketlake.plans.maintenance import company_ensure
from marketlake.schemas import COMPANIES, NEWS_ARTICLES, NEWS_EMBEDDINGS
from marketlake.sources import merges
from tests.support import at_hour, make_df, select_values_by_key, to_records

COMPANY_NAMES = {f"T{n}": f"Company {n}" for n in range(100)}


def upsert(workspace, names):
    source_df = make_df(
        workspace.spark,
        COMPANIES,
        [{"ticker": ticker, "name": name} for ticker, name in names.items()],
    )
    return to_records(
        merges.upsert(workspace.lake, COMPANIES, source_df, COMPANIES.values)
    )


def list_data_folders(workspace):
    return {path.parent for path in Path(workspace.lake.root).rglob("part-*")}


def test_upsert_rewrites_only_changed_bucket(workspace):
    upsert(workspace, COMPANY_NAMES | {"IDLE": "Idle"})
    folders_before = list_data_folders(workspace)
    updated_names = COMPANY_NAMES | {"T7": "Renamed"}
    for _ in range(2):
        outcomes = select_values_by_key(
            upsert(workspace, updated_names), "ticker", "outcome"
        )
        assert outcomes == dict.fromkeys(COMPANY_NAMES, "updated") | {"IDLE": "kept"}
        [new_folder] = list_data_folders(workspace) - folders_before
        assert new_folder.name.startswith("key_bucket=")
    assert select_values_by_key(
        workspace.read(COMPANIES), "ticker", "name"
    ) == updated_names | {"IDLE": "Idle"}


def test_delete_rewrites_one_bucket_and_is_idempotent(spark, workspace):
    upsert(workspace, COMPANY_NAMES)
    folders_before = list_data_folders(workspace)
    for _ in range(2):
        merges.delete(
            workspace.lake,
            COMPANIES,
            make_df(spark, COMPANIES, [{"ticker": "T7"}] * 2).select("ticker"),
        )
        assert (
            len(list_data_folders(workspace) - folders_before) == 1
            and workspace.lake.next_number(COMPANIES) == 2
        )
    assert select_values_by_key(
        workspace.read(COMPANIES), "ticker", "name"
    ).keys() == COMPANY_NAMES.keys() - {"T7"}


def test_bucket_key_change_removes_row_from_old_bucket(spark, workspace):
    def make_articles(**tickers):
        return make_df(
            spark,
            NEWS_ARTICLES,
            [{"article_id": key, "ticker": ticker} for key, ticker in tickers.items()],
        )

    workspace.lake.replace(
        NEWS_ARTICLES, make_articles(moved="T1", gone="T2", idle="T3")
    )
    merges.write_changes(
        workspace.lake,
        NEWS_ARTICLES,
        make_articles(moved="T4", new="T5"),
        make_articles(gone="T2"),
    )
    assert select_values_by_key(
        workspace.read(NEWS_ARTICLES), "article_id", "ticker"
    ) == {"moved": "T4", "new": "T5", "idle": "T3"}


def test_company_ensure_writes_only_stub_bucket_and_is_idempotent(workspace):
    upsert(workspace, COMPANY_NAMES)
    workspace.add(
        NEWS_ARTICLES, [{"ticker": "T7"}, {"ticker": "NEW"}, {"ticker": "NEW"}]
    )
    folders_before = list_data_folders(workspace)
    for is_first_run in (True, False):
        inserted = select_values_by_key(
            workspace.run(company_ensure), "ticker", "inserted"
        )
        assert inserted == dict.fromkeys(COMPANY_NAMES, False) | {"NEW": is_first_run}
        assert (
            len(list_data_folders(workspace) - folders_before) == 1
            and workspace.lake.next_number(COMPANIES) == 2
        )


def test_embedding_upsert_without_restamp_rewrites_only_changed_bucket(
    spark, workspace
):
    def run_upsert(hour, **titles):
        articles = [
            {"article_id": ticker, "ticker": ticker, "title": title}
            for ticker, title in titles.items()
        ]
        workspace.lake.replace(NEWS_ARTICLES, make_df(spark, NEWS_ARTICLES, articles))
        return select_values_by_key(
            workspace.run(embedding_upsert, run_time=at_hour(hour), restamp=False),
            "ticker",
            "outcome",
        )

    run_upsert(0, T1="old", T2="old", T3="old")
    checkpoint = workspace.lake.mark(NEWS_EMBEDDINGS)
    assert run_upsert(1, T1="revised", T2="old") == {
        "T1": "updated",
        "T2": "kept",
        "T3": "kept",
    }
    assert set(run_upsert(2, T1="revised", T2="old").values()) == {"kept"}
    [written_row] = to_records(
        workspace.lake.read_written_since(NEWS_EMBEDDINGS, checkpoint)
    )
    assert (
        "Title: revised" in written_row["chunk_text"]
        and workspace.lake.next_number(NEWS_EMBEDDINGS) == 2
    )
    assert select_values_by_key(
        workspace.read(NEWS_EMBEDDINGS), "ticker", "created_at"
    ) == {"T1": at_hour(1), "T2": at_hour(0), "T3": at_hour(0)}
