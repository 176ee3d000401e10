"""Tests for incremental reads of rows written since a checkpoint, used to keep the search indexes in sync."""

from pathlib import Path

import pytest
from marketlake.schemas import COMPANIES
from marketlake.sources.lake import Lake
from tests.support import make_df, select_values_by_key, to_records, make_vector


def overwrite_buckets(lake: Lake, table, tickers, rows):
    """Overwrite the buckets for the given tickers with `rows`."""
    keys_df = make_df(
        lake.spark, table, [{"ticker": ticker} for ticker in tickers]
    ).select("ticker")
    lake.part(table, keys_df).replace(make_df(lake.spark, table, rows))


def make_chunk(key, ticker, *leading_values, **fields):
    return {
        "embedding_id": key,
        "ticker": ticker,
        "embedding": make_vector(*leading_values),
        **fields,
    }


def test_reads_only_buckets_or_directories_written_since_checkpoint(spark, workspace):
    lake = workspace.lake

    def read_names_since(checkpoint):
        df = lake.read_written_since(COMPANIES, checkpoint)
        return df and select_values_by_key(to_records(df), "ticker", "name")

    workspace.add(
        COMPANIES,
        [{"ticker": ticker, "name": "exported"} for ticker in ("T1", "T2", "T3")],
    )
    after_export = lake.mark(COMPANIES)
    overwrite_buckets(lake, COMPANIES, ["T1"], [{"ticker": "T1", "name": "first"}])
    after_t1 = lake.mark(COMPANIES)
    overwrite_buckets(lake, COMPANIES, ["T2"], [{"ticker": "T2", "name": "second"}])
    after_t2 = lake.mark(COMPANIES)
    assert read_names_since(after_export) == {
        "T1": "first",
        "T2": "second",
    } and read_names_since(after_t1) == {"T2": "second"}

    overwrite_buckets(lake, COMPANIES, ["T1"], [])
    for stale_file in Path(lake.superseded(COMPANIES)[0]).rglob("part-*"):
        stale_file.unlink()
    assert (
        read_names_since(after_t2) == {}
        and read_names_since(after_t1) == {"T2": "second"}
        and read_names_since(None) is None
    )

    after_delete = lake.mark(COMPANIES)
    lake.append(
        COMPANIES, make_df(spark, COMPANIES, [{"ticker": "T4", "name": "appended"}])
    )
    assert (
        read_names_since(after_delete) == {"T4": "appended"}
        and read_names_since(after_t2) is None
    )


@pytest.mark.parametrize("change", ["export", "replace"])
def test_incremental_read_returns_none_after_base_data_changes(
    spark, workspace, change
):
    lake = workspace.lake
    checkpoint = workspace.lake.mark(COMPANIES)
    if change == "export":
        workspace.add(COMPANIES, [{"ticker": "T2"}])
    else:
        lake.replace(COMPANIES, make_df(spark, COMPANIES, [{"ticker": "T2"}]))
    overwrite_buckets(lake, COMPANIES, ["T1"], [{"ticker": "T1"}])
    assert lake.read_written_since(COMPANIES, checkpoint) is None
