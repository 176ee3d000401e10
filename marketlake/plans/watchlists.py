"""Jobs that apply each user form request to the watchlist entries exactly once; see `sources.ledger`."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake import defaults
from marketlake.execution import run_concurrently, create_literal_df
from marketlake.operators import companies, watchlists
from marketlake.schemas import (
    COMPANIES,
    USER_REQUESTS,
    USERS,
    WATCHLIST_HEADERS,
    WATCHLIST_TICKERS,
)
from marketlake.sources import ledger
from marketlake.sources.lake import Lake

REMOVAL_OUTCOMES = "remove_request_outcomes"

log = logging.getLogger(__name__)


def watchlist_seed(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    user_id: str = defaults.USER_ID,
    watchlist_id: str = defaults.WATCHLIST_ID,
    starters: Sequence[tuple[str, float, float]] = defaults.DEFAULT_WATCHLIST_ENTRIES,
) -> DataFrame:
    """Seed a watchlist with any missing starter entries, and return all entries.

    If the deployment has user and watchlist header tables, the owner and header rows are inserted first.
    """
    lake = Lake(spark, data_dir, lake_dir)
    parent_rows = {
        USERS: (user_id, user_id, None, run_time),
        WATCHLIST_HEADERS: (watchlist_id, user_id, "Starter watchlist", None, run_time),
    }
    for table in filter(lake.holds, parent_rows):
        lake.append_new(table, create_literal_df(spark, table, [parent_rows[table]]))
    seed_entries = watchlists.build_starter_entries(
        spark, watchlist_id, starters, run_time
    )
    return lake.replace(
        WATCHLIST_TICKERS, watchlists.seed(lake.read(WATCHLIST_TICKERS), seed_entries)
    )


def ticker_validate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Normalize the ticker of each add request and flag it as valid if it contains only letters."""
    return watchlists.validate_tickers(
        Lake(spark, data_dir, lake_dir).read(USER_REQUESTS)
    )


def watchlist_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Apply the add requests and return all entries with their upsert outcomes.

    Requests with an invalid ticker are written to `rejected_add_requests`. A stub company is inserted for each unknown
    ticker before any entry references it.
    """
    lake = Lake(spark, data_dir, lake_dir)
    add_requests, rejected = watchlists.validate_add_requests(lake.read(USER_REQUESTS))
    previous_entries = ledger.read_entries(lake)
    run_concurrently(
        spark,
        lambda: lake.replace("rejected_add_requests", rejected.distinct()),
        lambda: lake.append_new(
            COMPANIES,
            companies.stubs(
                ledger.filter_pending_commands(lake, add_requests), run_time
            ),
        ),
    )
    ledger.apply(lake, add_requests)
    return watchlists.with_upsert_outcomes(
        previous_entries, ledger.read_attributed_entries(lake), add_requests
    )


def watchlist_bulk_update(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the edit requests to existing entries, and return all entries."""
    lake = Lake(spark, data_dir, lake_dir)
    edit_requests = watchlists.get_edit_requests(lake.read(USER_REQUESTS)).filter(
        "ticker IS NOT NULL"
    )
    ledger.apply(lake, edit_requests)
    entries = watchlists.flag_written_by(
        ledger.read_attributed_entries(lake), edit_requests, "edited"
    )
    log.info("updated %d watchlist entries", entries.filter("edited").count())
    return entries


def watchlist_delete(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the remove requests and return the status of each, SUCCESS or NOT_FOUND.

    Statuses are persisted before the entries are modified, so reruns return the original statuses.
    """
    lake = Lake(spark, data_dir, lake_dir)
    entries = ledger.read_entries(lake)
    remove_requests = ledger.filter_pending_commands(
        lake, watchlists.get_remove_requests(lake.read(USER_REQUESTS))
    )
    outcomes = watchlists.get_removal_outcomes(
        entries, remove_requests, ledger.filter_not_superseded(lake, remove_requests)
    )
    lake.append_new(REMOVAL_OUTCOMES, outcomes, ["request_id"])
    ledger.apply(lake, remove_requests.filter("ticker IS NOT NULL"))
    return lake.read(REMOVAL_OUTCOMES)


def watchlist_request_replay(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply add, edit and remove requests in chronological order, and return the final entries."""
    lake = Lake(spark, data_dir, lake_dir)
    ledger.apply(lake, watchlists.build_form_commands(lake.read(USER_REQUESTS)))
    return ledger.read_attributed_entries(lake)
