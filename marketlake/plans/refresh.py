"""End-to-end refresh pipelines.

Each stage reads the stored output of the previous one and is idempotent, so a failed run can simply be rerun.
Independent stages run concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper

from marketlake import defaults
from marketlake.execution import run_concurrently, materialize_lookup, union_all
from marketlake.operators import integrity, keyed, news, prices
from marketlake.operators.retrieval import chunks
from marketlake.operators.retrieval.encoders import Encoder, get_configured_encoder
from marketlake.plans.audit import TOOL_METRICS_TABLE, tool_call_metrics
from marketlake.plans.changes import (
    CHANGE_COUNTS_TABLE,
    WATCHLIST_REPLICA_TABLE,
    watchlist_change_counts,
)
from marketlake.plans.indexing import embedding_upsert
from marketlake.plans.ingest import BRONZE_NEWS_TABLE, BRONZE_PRICES_TABLE
from marketlake.plans.maintenance import company_upsert
from marketlake.plans.prices import GOLD_TABLE, SILVER_TABLE
from marketlake.plans.watchlists import watchlist_seed
from marketlake.schemas import (
    COMPANIES,
    FEED_RESPONSES,
    NEWS_ARTICLES,
    NEWS_EMBEDDINGS,
    PRICE_SNAPSHOTS,
    STORED_TABLES,
    WATCHLIST_TICKERS,
    Table,
)
from marketlake.sources import feed, merges
from marketlake.sources.change_feed import (
    get_overwrite_feed_name,
    record_changes,
    replace_and_record,
)
from marketlake.sources.lake import Lake, TablePart
from marketlake.sources.price_history import append_quotes

# Writes a DataFrame to a table and returns the rows read back from storage.
TableWriter = Callable[[Table | str, DataFrame], DataFrame]

# Tables whose overwrites the scheduled refresh records, mapped to the column that identifies a row together with ticker.
CHANGE_TRACKED_KEYS = {
    SILVER_TABLE: "response_id",
    GOLD_TABLE: "ticker",
    WATCHLIST_REPLICA_TABLE: "watchlist_id",
}


def quotes_to_gold_job(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Process the landed quotes through the bronze, silver and gold layers, and return the gold table.

    Changes to silver and gold are committed to change feeds named `<table>_changes`.
    """
    lake = Lake(spark, data_dir, lake_dir)
    _, silver, gold = _write_price_layers(lake.replace, lake.read(FEED_RESPONSES))
    run_concurrently(
        spark,
        lambda: record_changes(
            lake, f"{SILVER_TABLE}_changes", silver, ["response_id"], run_time
        ),
        lambda: record_changes(
            lake, f"{GOLD_TABLE}_changes", gold, ["ticker"], run_time
        ),
    )
    return gold


def scheduled_refresh_job(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    encoder: Encoder | None = None,
    restamp: bool = True,
) -> DataFrame:
    """Run a full refresh from the landed responses, and return the row count of each table it maintains.

    Only `feed_responses` must exist; other missing tables start empty. Every run commits a new version to the change
    feeds of silver, gold and the watchlist replica, named `<table>_overwrites`. If `restamp` is false, unchanged
    chunks keep their timestamp, so only buckets containing new or changed chunks are rewritten.
    """
    lake = Lake(spark, data_dir, lake_dir)
    job_args = (spark, data_dir, lake.root)
    responses = lake.read(FEED_RESPONSES)
    lake.create_missing(STORED_TABLES)

    def refresh_news() -> None:
        bronze = lake.replace(BRONZE_NEWS_TABLE, feed.articles(responses))
        merges.upsert(
            lake, NEWS_ARTICLES, news.fetched_articles(bronze), news.REVISABLE
        )
        embedding_upsert(*job_args, run_time=run_time, encoder=encoder, restamp=restamp)

    run_concurrently(
        spark,
        refresh_news,
        lambda: append_quotes(lake, _overwrite_tracked(lake, responses, run_time)),
        lambda: company_upsert(*job_args),
        lambda: watchlist_change_counts(*job_args),
        lambda: tool_call_metrics(*job_args),
    )
    derived_tables = (
        BRONZE_PRICES_TABLE,
        BRONZE_NEWS_TABLE,
        SILVER_TABLE,
        GOLD_TABLE,
        WATCHLIST_REPLICA_TABLE,
        CHANGE_COUNTS_TABLE,
        TOOL_METRICS_TABLE,
    )
    base_tables = (COMPANIES, PRICE_SNAPSHOTS, NEWS_ARTICLES, NEWS_EMBEDDINGS)
    return integrity.count_table_rows(
        {name: lake.read(name) for name in derived_tables}
        | {table.name: lake.read(table) for table in base_tables}
    )


def refresh_change_feeds(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    second_run_from: datetime = datetime(2025, 7, 7, tzinfo=UTC),
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Replay the landed quotes as two scheduled refreshes, and return the silver, gold and watchlist change feeds.

    The first run processes the responses fetched before `second_run_from`. The feeds are unioned, so each change
    record has nulls in the columns that its own table does not have.
    """
    lake = Lake(spark, data_dir, lake_dir)
    is_first_run = col("fetched_at") < second_run_from
    for run_filter in (is_first_run, ~is_first_run):
        _overwrite_tracked(lake, lake.read(FEED_RESPONSES).filter(run_filter), run_time)
    changes = union_all(
        lake.read(get_overwrite_feed_name(table)).withColumns(
            {"table_name": lit(table), "row_key": col(key).cast("string")}
        )
        for table, key in CHANGE_TRACKED_KEYS.items()
    )
    leading_cols = (
        "table_name",
        "commit_version",
        "change_type",
        "row_key",
        "ticker",
        "snapshot_time",
    )
    metadata_cols = (
        *CHANGE_TRACKED_KEYS.values(),
        "commit_timestamp",
        "defaulted",
        "bar_time",
        "api_status",
    )
    return changes.select(
        *leading_cols, *changes.drop(*leading_cols, *metadata_cols).columns
    )


def on_demand_refresh_job(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
    run_time: datetime = defaults.RUN_TIME,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Load quotes and news for `tickers` (default: all watchlist tickers) and update the embedding index.

    Returns, per ticker, the number of snapshots and articles added and the total snapshot, article and chunk counts.
    Rows for other tickers are unchanged in every table: only the selected tickers' buckets are rewritten, and only
    their new or changed chunks are encoded.
    """
    lake = Lake(spark, data_dir, lake_dir)
    if tickers is None:
        tickers_df = lake.read(WATCHLIST_TICKERS).select("ticker").distinct()
    else:
        tickers_df = spark.createDataFrame(
            pa.table({"ticker": sorted(set(map(str.upper, tickers)))}), "ticker string"
        )
    tickers_df = materialize_lookup(tickers_df, "tickers")
    responses = _filter_by_tickers(
        lake.read(FEED_RESPONSES).withColumn("ticker", upper("ticker")), tickers_df
    )
    write_table = partial(_replace_tickers, lake, tickers_df)
    encoder = encoder or get_configured_encoder(spark)

    def refresh_news() -> tuple[DataFrame, DataFrame]:
        bronze = write_table(BRONZE_NEWS_TABLE, feed.articles(responses))
        part, _ = _get_part_and_moved_rows(lake, NEWS_ARTICLES, tickers_df, bronze)
        articles = _filter_by_tickers(
            part.replace(news.merge_articles(part.read(), bronze)), tickers_df
        )

        incoming_chunks = chunks.article_chunks(articles)
        part, moved_rows = _get_part_and_moved_rows(
            lake, NEWS_EMBEDDINGS, tickers_df, incoming_chunks
        )
        refreshed = chunks.refresh_index(
            _filter_by_tickers(part.read(), tickers_df),
            incoming_chunks,
            encoder,
            run_time,
        )
        unaffected_rows = (
            part.read()
            .join(tickers_df, "ticker", "left_anti")
            .join(moved_rows, "embedding_id", "left_anti")
        )
        return articles, part.replace(unaffected_rows.unionByName(refreshed))

    def refresh_prices() -> DataFrame:
        return append_quotes(lake, _write_price_layers(write_table, responses)[0])

    (articles, embeddings), added_snapshots = run_concurrently(
        spark, refresh_news, refresh_prices
    )
    dfs_to_count = {
        "snapshots_added": added_snapshots,
        "snapshot_count": lake.read(PRICE_SNAPSHOTS),
        "articles_added": articles.filter(col("outcome") == "inserted"),
        "article_count": articles,
        "chunk_count": embeddings,
    }
    return (
        keyed.count_by_key(dfs_to_count | {"listed": tickers_df}, "ticker")
        .filter("listed > 0")
        .drop("listed")
    )


def _write_price_layers(
    write_table: TableWriter, responses: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    bronze = write_table(BRONZE_PRICES_TABLE, feed.quotes(responses))
    silver = write_table(
        SILVER_TABLE, prices.build_silver_metrics(bronze, "response_id")
    )
    return bronze, silver, write_table(GOLD_TABLE, prices.build_gold_summary(silver))


def _overwrite_tracked(
    lake: Lake, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Run the price and watchlist stages of the scheduled refresh, and return the bronze prices."""

    def write_table(table: str, rows: DataFrame) -> DataFrame:
        return (
            replace_and_record(lake, table, rows, run_time)
            if table in CHANGE_TRACKED_KEYS
            else lake.replace(table, rows)
        )

    def replicate_watchlists() -> None:
        write_table(
            WATCHLIST_REPLICA_TABLE,
            watchlist_seed(
                lake.spark, lake.data_dir, lake.root, run_time=run_time
            ).drop("seeded"),
        )

    (bronze, _, _), _ = run_concurrently(
        lake.spark,
        lambda: _write_price_layers(write_table, responses),
        replicate_watchlists,
    )
    return bronze


def _replace_tickers(
    lake: Lake, tickers: DataFrame, table: Table | str, rows: DataFrame
) -> DataFrame:
    if not lake.holds(table):
        return lake.replace(table, rows)
    part = lake.part(table, tickers)
    unaffected_rows = part.read().join(tickers, "ticker", "left_anti")
    return _filter_by_tickers(
        part.replace(union_all([rows, unaffected_rows])), tickers
    ).select(*rows.columns)


def _get_part_and_moved_rows(
    lake: Lake, table: Table, tickers: DataFrame, incoming: DataFrame
) -> tuple[TablePart, DataFrame]:
    """Return the table part that `incoming` can affect, and the rows with a matching key but a ticker not in `tickers`."""
    other_ticker_keys = (
        lake.read_or_empty(table)
        .select(*table.key, "ticker")
        .join(tickers, "ticker", "left_anti")
    )
    moved_rows = materialize_lookup(
        other_ticker_keys.join(
            incoming.select(*table.key), list(table.key), "left_semi"
        ),
        "strays",
    )
    return lake.part(table, tickers.union(moved_rows.select("ticker"))), moved_rows


def _filter_by_tickers(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    return rows.join(tickers, "ticker", "left_semi")
