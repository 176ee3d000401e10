import random
import shutil
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, udf, when

from marketlake.execution import (
    broadcast_object,
    run_concurrently,
    collect_if_small,
    materialize,
)
from marketlake.operators import keyed
from marketlake.plans import screening
from marketlake.schemas import (
    COMPANIES,
    FEED_RESPONSES,
    PRICE_SNAPSHOTS,
    USERS,
    WATCHLIST_CHANGES,
)
from marketlake.sources import buckets, files, price_history
from marketlake.sources.change_feed import get_overwrite_feed_name, replace_and_record
from marketlake.sources.files import new_scratch_path
from marketlake.sources.lake import Lake
from tests.support import at_hour, make_df, select_values, to_records


def test_read_falls_back_to_export_until_table_is_written(workspace):
    workspace.add(COMPANIES, [{"ticker": "A"}, {"ticker": "B"}])
    lake = workspace.lake
    lake.replace(
        COMPANIES,
        lake.read(COMPANIES).filter("ticker = 'A'").withColumn("outcome", lit("kept")),
    )
    assert select_values(workspace.read(COMPANIES), "ticker") == ["A"]
    assert lake.read(COMPANIES).columns == COMPANIES.columns
    assert Lake(workspace.spark, workspace.data_dir).read(COMPANIES).count() == 2


def test_append_new_preserves_export_and_writes_only_new_rows(workspace, spark):
    workspace.add(COMPANIES, [{"ticker": "A"}])
    for tickers in ("AB", "BC"):
        workspace.lake.append_new(
            COMPANIES,
            make_df(spark, COMPANIES, [{"ticker": ticker} for ticker in tickers]),
        )
    assert select_values(workspace.read(COMPANIES), "ticker") == ["A", "B", "C"]
    assert [
        spark.read.parquet(version.path).count()
        for version in workspace.lake.versions(COMPANIES)
    ] == [1, 1]


def test_landed_table_includes_files_delivered_after_append(workspace, spark):
    workspace.add(FEED_RESPONSES, [{"response_id": 1}])
    workspace.lake.append(
        FEED_RESPONSES, make_df(spark, FEED_RESPONSES, [{"response_id": 2}])
    )
    workspace.add(FEED_RESPONSES, [{"response_id": 3}])
    assert select_values(workspace.read(FEED_RESPONSES), "response_id") == [1, 2, 3]


def test_replace_can_change_schema_and_format(workspace, spark):
    workspace.lake.replace("t", spark.range(3))
    Lake(spark, workspace.data_dir, workspace.lake.root, "orc").replace(
        "t", spark.range(1).toDF("other")
    )
    workspace.lake.append("t", spark.range(1, 2).toDF("other"))
    assert workspace.read("t") == [{"other": 0}, {"other": 1}]


def test_failed_write_leaves_table_unchanged(workspace, spark):
    workspace.lake.replace("t", spark.range(2))
    failing_df = spark.range(100).select(
        when(col("id") == 99, raise_error("broken")).otherwise(0).alias("id")
    )
    for write in (workspace.lake.replace, workspace.lake.append):
        with pytest.raises(Exception, match="broken"):
            write("t", failing_df)
    workspace.lake.append("t", spark.range(2, 3))
    assert select_values(workspace.read("t"), "id") == [0, 1, 2]


def test_latest_version_is_found_after_old_versions_are_pruned(
    workspace, spark, tmp_path
):
    for version in range(10):
        assert workspace.lake.next_number("t") == version
        (workspace.lake.replace if version == 6 else workspace.lake.append)(
            "t", spark.range(version, version + 1)
        )
    assert select_values(workspace.read("t"), "id") == [6, 7, 8, 9]

    pruned_lake = Lake(spark, workspace.data_dir, str(tmp_path / "pruned"))
    shutil.copytree(
        workspace.lake.root,
        pruned_lake.root,
        ignore=shutil.ignore_patterns("write=0000000[0-4]"),
    )
    assert pruned_lake.read("t").count() == 4 and pruned_lake.next_number("t") == 10


def test_directory_listings_stay_bounded_after_many_appends(
    workspace, spark, monkeypatch
):
    for version in range(200):
        workspace.lake.append(
            "t", spark.range(version, version + 1, 1, 1), {"last": version}
        )
    list_folders = files.finished_folders
    list_calls = []
    monkeypatch.setattr(
        files,
        "finished_folders",
        lambda *args: list_calls.append(args) or list_folders(*args),
    )
    df = workspace.lake.read("t")
    assert len(list_calls) <= 16 and len(df.inputFiles()) <= 16
    assert select_values(to_records(df), "id") == list(
        range(200)
    ) and workspace.lake.note("t") == {"last": 199}


def test_compaction_preserves_change_feed_versions(workspace, spark):
    for version in range(10):
        workspace.lake.append(
            WATCHLIST_CHANGES,
            make_df(spark, WATCHLIST_CHANGES, [{"commit_version": version}]),
        )
        replace_and_record(
            workspace.lake, "t", spark.range(version, version + 1, 1, 1), at_hour(0)
        )
    assert select_values(workspace.read(WATCHLIST_CHANGES), "commit_version") == list(
        range(10)
    )
    deletes = [
        row
        for row in workspace.read(get_overwrite_feed_name("t"))
        if row["change_type"] == "delete"
    ]
    assert select_values(deletes, "id", "commit_version") == [
        (version, version + 1) for version in range(9)
    ]


def test_partial_overwrite_matches_full_overwrite(
    workspace, spark, tmp_path, monkeypatch
):
    rng, lake, expected = (
        random.Random(3),
        workspace.lake,
        {f"T{n}": "exported" for n in range(60)},
    )
    workspace.add(
        COMPANIES,
        [{"ticker": ticker, "name": name} for ticker, name in expected.items()],
    )
    for step, key_count in enumerate([2, 0, 9, 3, 3, 60, 2, 2, 2]):
        tickers = [f"T{n}" for n in rng.sample(range(80), key_count)]
        upserts = dict.fromkeys(tickers[::2], f"step {step}")
        keys_df = make_df(
            spark,
            COMPANIES,
            [{"ticker": ticker, "name": f"step {step}"} for ticker in tickers],
        )
        upserts_df = keys_df.filter(col("ticker").isin(list(upserts)))
        if step == 4:
            lake.append(COMPANIES, make_df(spark, COMPANIES, [{"ticker": "APPENDED"}]))
            expected["APPENDED"] = "x"
        monkeypatch.setattr(buckets, "BUCKET_BYTES", 400 if step == 7 else 1 << 20)
        part = lake.part(COMPANIES, keys_df.select("ticker"))
        assert part.is_whole == (step in (4, 7)) or key_count == 60
        part.replace(
            part.read().join(keys_df, "ticker", "left_anti").unionByName(upserts_df)
        )
        expected = {
            ticker: name for ticker, name in expected.items() if ticker not in tickers
        } | upserts
        assert sorted(
            select_values(workspace.read(COMPANIES), "ticker", "name")
        ) == sorted(expected.items())

    superseded_files = {
        str(path)
        for folder in lake.superseded(COMPANIES)
        for path in Path(folder).rglob("part-*")
    }
    assert superseded_files and not superseded_files & {
        urlparse(uri).path for uri in lake.read(COMPANIES).inputFiles()
    }


def test_partial_overwrite_rejects_rows_from_other_buckets_and_leaves_table_unchanged(
    workspace, spark
):
    workspace.lake.replace("t", spark.range(50))
    with pytest.raises(Exception, match="outside the buckets"):
        workspace.lake.part("t", spark.range(1)).replace(spark.range(50))
    assert select_values(workspace.read("t"), "id") == list(range(50))


def test_screener_scans_only_new_bars_after_append(workspace, spark, monkeypatch):
    def make_bars(*quotes):
        return [
            {"id": n, "ticker": t, "snapshot_time": at_hour(hour), "close_price": n}
            for t, hour, n in quotes
        ]

    def get_close_prices():
        return select_values(
            workspace.run(screening.stock_screener), "ticker", "close_price"
        )

    latest_quotes = price_history.latest_quotes
    scanned_row_counts = []
    monkeypatch.setattr(
        price_history,
        "latest_quotes",
        lambda df: scanned_row_counts.append(df.count()) or latest_quotes(df),
    )
    workspace.add(
        PRICE_SNAPSHOTS, make_bars(*(("AB"[n % 2], n, n) for n in range(100)))
    )
    assert get_close_prices() == get_close_prices() == [("A", 98), ("B", 99)]
    workspace.lake.append(
        PRICE_SNAPSHOTS,
        make_df(spark, PRICE_SNAPSHOTS, make_bars(("A", 5, 101), ("B", 500, 102))),
    )
    assert get_close_prices() == [("A", 98), ("B", 102)]
    workspace.lake.replace(
        PRICE_SNAPSHOTS, workspace.lake.read(PRICE_SNAPSHOTS).filter("id < 9")
    )
    assert get_close_prices() == [("A", 8), ("B", 7)] and scanned_row_counts == [
        100,
        4,
        9,
    ]


def test_batch_day_filter_excludes_gaps_between_batch_days(spark):
    history_df = make_df(
        spark,
        PRICE_SNAPSHOTS,
        [{"id": hour, "snapshot_time": at_hour(hour)} for hour in range(0, 240, 12)],
    )
    for predicate, expected in {
        "id IN (12, 24, 216)": [0, 12, 24, 36, 216, 228],
        "false": [],
    }.items():
        assert (
            select_values(
                to_records(
                    history_df.filter(
                        keyed.build_batch_day_filter(
                            history_df.filter(predicate), "snapshot_time"
                        )
                    )
                ),
                "id",
            )
            == expected
        )


def test_reading_missing_table_raises_until_created(workspace):
    with pytest.raises(AnalysisException):
        workspace.lake.read(USERS)
    with pytest.raises(FileNotFoundError):
        workspace.lake.read("never_written")
    workspace.lake.create_missing([USERS])
    assert workspace.read(USERS) == []


def test_materialize_writes_to_session_checkpoint_dir(spark):
    written_files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert written_files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path)
        for file in written_files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "numbers")


def test_broadcast_object_deserializes_without_importing_package(spark):
    broadcast = broadcast_object(spark, COMPANIES)
    probe_udf = udf(
        lambda: f"{broadcast.value.columns[0]} {'marketlake' in sys.modules}"
    )
    assert spark.range(1).select(probe_udf()).first()[0] == "ticker False"


def test_collect_if_small_returns_all_rows_or_none(spark):
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(6), 5) is None


def test_run_concurrently_raises_after_other_steps_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(4).count())
        )
    assert completed == [4]
