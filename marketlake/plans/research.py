"""Jobs that append, list and export research notes and analysis reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marketlake.execution import run_concurrently
from marketlake.operators import research
from marketlake.schemas import (
    ANALYSIS_REPORTS,
    COMPANIES,
    RESEARCH_NOTES,
    USER_REQUESTS,
)
from marketlake.sources.archives import write_archives
from marketlake.sources.lake import Lake

log = logging.getLogger(__name__)


def note_append(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append a note for each unprocessed valid note request, and return the notes for all valid requests.

    Invalid requests are written to `rejected_note_requests` with the rejection reason.
    """
    lake = Lake(spark, data_dir, lake_dir)
    accepted, rejected = research.validate_note_requests(
        lake.read(USER_REQUESTS), lake.read(COMPANIES)
    )
    notes = research.build_notes(accepted)
    run_concurrently(
        spark,
        lambda: lake.append_new(RESEARCH_NOTES, notes),
        lambda: lake.replace("rejected_note_requests", rejected),
    )
    return notes


def report_append(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append a report for each unprocessed valid report request, and return the reports for all valid requests.

    Invalid requests are written to `rejected_report_requests` with the rejection reason.
    """
    lake = Lake(spark, data_dir, lake_dir)
    accepted, rejected = research.validate_report_requests(
        lake.read(USER_REQUESTS), lake.read(COMPANIES)
    )
    reports = research.reports_from(accepted)
    run_concurrently(
        spark,
        lambda: lake.append_new(ANALYSIS_REPORTS, reports),
        lambda: lake.replace("rejected_report_requests", rejected),
    )
    return reports.drop("generated_by")


def recent_notes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, count: int = 6
) -> DataFrame:
    """Return the `count` most recent research notes for each user."""
    return research.get_recent_notes(
        Lake(spark, data_dir, lake_dir).read(RESEARCH_NOTES), count
    )


def recent_reports(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, count: int = 6
) -> DataFrame:
    """Return the `count` most recent analysis reports for each user."""
    return research.get_recent_reports(
        Lake(spark, data_dir, lake_dir).read(ANALYSIS_REPORTS), count
    )


def research_export(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export all notes and reports as Markdown to a new directory under `research_exports`, and return the documents."""
    lake = Lake(spark, data_dir, lake_dir)
    documents = research.documents(
        lake.read(RESEARCH_NOTES), lake.read(ANALYSIS_REPORTS)
    )
    export_dir = lake.new_folder("research_exports")
    exported_count = write_archives(documents, export_dir)
    log.info("exported %d documents to %s", exported_count, export_dir)
    return documents
