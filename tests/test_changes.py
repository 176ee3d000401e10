from marketlake.plans import changes
from marketlake.schemas import WATCHLIST_CHANGES, WATCHLIST_TICKERS
from tests.support import select_values


def change(ticker, change_type, version, **values):
    return {
        "ticker": ticker,
        "change_type": change_type,
        "commit_version": version,
        **values,
    }


def test_sync_records_each_change_once(workspace):
    feed = [change(ticker, "insert", 0) for ticker in ("SAME", "EDIT", "GONE", "BACK")]
    workspace.add(
        WATCHLIST_CHANGES,
        [*feed, change("BACK", "delete", 3), change("SAME", "delete", 0)],
    )
    workspace.add(
        WATCHLIST_TICKERS,
        [{"ticker": "SAME"}, {"ticker": "EDIT", "notes": ""}, {"ticker": "BACK"}],
    )
    commit = workspace.run(changes.watchlist_lake_sync)
    assert set(
        select_values(commit, "ticker", "notes", "change_type", "commit_version")
    ) == {
        ("BACK", None, "insert", 4),
        ("EDIT", None, "update_preimage", 4),
        ("EDIT", "", "update_postimage", 4),
        ("GONE", None, "delete", 4),
    }
    assert workspace.run(changes.watchlist_lake_sync) == []
    assert workspace.run(changes.watchlist_as_of, version=4) == workspace.read(
        WATCHLIST_TICKERS
    )
    assert workspace.read(changes.WATCHLIST_REPLICA_TABLE) == workspace.read(
        WATCHLIST_TICKERS
    )
    assert select_values(
        workspace.run(changes.watchlist_as_of, version=3), "ticker"
    ) == ["EDIT", "GONE", "SAME"]
    resumed_feed = workspace.run(changes.change_feed_read, starting_versions=[4, 5])
    assert select_values(resumed_feed, "starting_version") == [4] * 4


def test_each_overwrite_deletes_and_inserts_all_rows(workspace):
    workspace.add(WATCHLIST_TICKERS, [{"ticker": "A"}])
    commits = [
        workspace.run(changes.watchlist_lake_overwrite, file_format=file_format)
        for file_format in ("orc", "parquet")
    ]
    assert [
        select_values(commit, "change_type", "commit_version") for commit in commits
    ] == [
        [("insert", 0)],
        [("delete", 1), ("insert", 1)],
    ]
    assert workspace.read(changes.WATCHLIST_REPLICA_TABLE) == workspace.read(
        WATCHLIST_TICKERS
    )
    assert select_values(
        workspace.run(changes.watchlist_history), "from_version", "to_version"
    ) == [(0, 1), (1, None)]


def test_analytics_respect_starting_version_and_count_each_update_once(workspace):
    events = [
        ("insert", 0),
        ("update_preimage", 1),
        ("update_postimage", 1),
        ("delete", 2),
    ]
    workspace.add(
        WATCHLIST_CHANGES,
        [change("A", change_type, version) for change_type, version in events],
    )
    summary = workspace.run(changes.change_analytics_job, starting_version=1)
    assert select_values(
        summary,
        "watchlists_cdf_records",
        "insert_count",
        "update_count",
        "delete_count",
    ) == [(3, 0, 1, 1)]
    assert len(workspace.read(changes.CHANGE_COUNTS_TABLE)) == 3
