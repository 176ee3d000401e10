from pathlib import Path

import pytest

from marketlake import cli
from marketlake.catalog import get_jobs
from marketlake.schemas import WATCHLIST_TICKERS
from tests.support import at_hour, select_values, to_records


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_runs_with_cli_parameters(workspace, spark, tmp_path):
    path_args = [
        "--data",
        workspace.data_dir,
        "--lake",
        workspace.lake.root,
        "--output",
        str(tmp_path / "result"),
    ]
    cli.main(
        [
            "watchlist_seed",
            *path_args,
            "--run-time",
            "2025-04-07T03:00",
            "--starters",
            '[["A", 1, 2]]',
        ]
    )
    assert select_values(
        workspace.read(WATCHLIST_TICKERS), "ticker", "target_sell_price", "added_at"
    ) == [("A", 2.0, at_hour(3))]
    assert select_values(
        to_records(spark.read.parquet(str(tmp_path / "result"))), "seeded"
    ) == [True]


def test_job_without_lake_prints_result_without_persisting(workspace, capsys):
    cli.main(["watchlist_seed", "--data", workspace.data_dir])
    assert "Starter entry" in capsys.readouterr().out
    assert workspace.read(WATCHLIST_TICKERS) == []


def test_every_job_is_listed_in_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [
        name
        for name in get_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
