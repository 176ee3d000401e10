"""Create research notes and analysis reports from user requests, list them and render them as Markdown."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    desc,
    lit,
    split,
    substring,
    transform,
    upper,
    when,
)

from marketlake.functions.text import DASH, render_template, deterministic_id, strip
from marketlake.functions.times import date_label, time_label
from marketlake.operators.keyed import top_n_per_key
from marketlake.operators.user_requests import (
    filter_by_type,
    deduplicate_requests,
    split_rejected,
)

RECOMMENDATIONS = ("BUY", "HOLD", "SELL")
REPORT_AUTHOR = "AI_Copilot"

# Tags for notes submitted without any, and for notes created from search hits.
DEFAULT_TAGS = ["AI", "Research"]
HIT_TAGS = ["RAG", "AI_Export"]

# File name and body templates for exported documents.
NOTE_FILENAME_TEMPLATE = "Research_Brief_{ticker}.md"
NOTE_TEMPLATE = "# Research Brief — {ticker}\n**Title**: {title}\n**Date**: {date}\n\n## Content\n{content}\n"
REPORT_FILENAME_TEMPLATE = "AI_Report_{ticker}.md"
REPORT_TEMPLATE = (
    "# Investment Analysis Report — {ticker}\n**Recommendation**: {recommendation}\n**Date**: {date}\n\n"
    "## Executive Summary\n{summary}\n\n## Bull Case\n{bull_case}\n\n## Bear Case\n{bear_case}\n"
)

_HIT_TITLE_LENGTH = 50
_HIT_CONTENT_LENGTH = 400


def validate_note_requests(
    requests: DataFrame, companies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split note requests into accepted (title, content and known ticker) and rejected, with a `reason`."""
    note_requests = deduplicate_requests(
        filter_by_type(requests, "note"),
        "user_id",
        "requested_at",
        "ticker",
        "title",
        "content",
        "tags",
    )
    return _validate_requests(note_requests, companies, "title", "content")


def validate_report_requests(
    requests: DataFrame, companies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split report requests into accepted (summary and known ticker) and rejected, with a `reason`."""
    fields = (
        "user_id",
        "requested_at",
        "ticker",
        "recommendation",
        "summary",
        "bull_case",
        "bear_case",
    )
    return _validate_requests(
        deduplicate_requests(filter_by_type(requests, "report"), *fields),
        companies,
        "summary",
    )


def _validate_requests(
    requests: DataFrame, companies: DataFrame, *required_fields: str
) -> tuple[DataFrame, DataFrame]:
    known_tickers = companies.select("ticker", lit(True).alias("_is_listed"))
    reason = coalesce(
        *(
            when(col(field).isNull(), f"missing_{field}")
            for field in (*required_fields, "ticker")
        ),
        when(col("_is_listed").isNull(), "unknown_ticker"),
    )
    joined = requests.withColumn("ticker", upper("ticker")).join(
        known_tickers, "ticker", "left"
    )
    return split_rejected(joined.select(*requests.columns, reason.alias("reason")))


def note_id() -> Column:
    """Return a deterministic note id derived from `request_id`."""
    return deterministic_id("note_", "request", "request_id")


def report_id() -> Column:
    """Return a deterministic report id derived from `request_id`."""
    return deterministic_id("report_", "request", "request_id")


def build_notes(accepted: DataFrame) -> DataFrame:
    """Build one note per accepted request, parsing the comma-separated tags into an array."""
    tags = array_remove(transform(split("tags", ","), strip), "")
    return accepted.select(
        "request_id",
        note_id().alias("note_id"),
        "user_id",
        "ticker",
        "title",
        "content",
        coalesce(tags, lit(DEFAULT_TAGS)).alias("tags"),
        col("requested_at").alias("created_at"),
    )


def reports_from(accepted: DataFrame) -> DataFrame:
    """Build one report per accepted request. Unknown recommendations default to HOLD."""
    recommendation = upper("recommendation")
    return accepted.select(
        "request_id",
        report_id().alias("report_id"),
        "user_id",
        "ticker",
        when(recommendation.isin(*RECOMMENDATIONS), recommendation)
        .otherwise("HOLD")
        .alias("recommendation"),
        "summary",
        "bull_case",
        "bear_case",
        lit(REPORT_AUTHOR).alias("generated_by"),
        col("requested_at").alias("created_at"),
    )


def build_notes_from_hits(hits: DataFrame, user_id: str, now: datetime) -> DataFrame:
    """Build one note per search hit. Its id derives from the user, query and chunk, so saving is idempotent."""
    return hits.withColumn("user_id", lit(user_id)).select(
        "query_id",
        "hit_rank",
        deterministic_id("note_", "hit", "user_id", "query_id", "embedding_id").alias(
            "note_id"
        ),
        "user_id",
        "ticker",
        render_template(
            "RAG: {title}", title=substring("title", 1, _HIT_TITLE_LENGTH)
        ).alias("title"),
        substring("chunk_text", 1, _HIT_CONTENT_LENGTH).alias("content"),
        lit(HIT_TAGS).alias("tags"),
        lit(now).alias("created_at"),
    )


def get_recent_notes(notes: DataFrame, count: int = 6) -> DataFrame:
    """Return each user's `count` most recent notes."""
    recent_notes = top_n_per_key(
        notes, ["user_id"], [desc("created_at"), "note_id"], count, "note_rank"
    )
    return recent_notes.select(
        "user_id",
        "note_rank",
        "note_id",
        "ticker",
        "title",
        "content",
        "tags",
        "created_at",
    )


def get_recent_reports(reports: DataFrame, count: int = 6) -> DataFrame:
    """Return each user's `count` most recent reports."""
    recent_reports = top_n_per_key(
        reports, ["user_id"], [desc("created_at"), "report_id"], count, "report_rank"
    )
    content_columns = ("ticker", "recommendation", "summary", "bull_case", "bear_case")
    return recent_reports.select(
        "user_id", "report_rank", "report_id", *content_columns, "created_at"
    )


def documents(notes: DataFrame, reports: DataFrame) -> DataFrame:
    """Render every note and report as Markdown. File names are not unique; the key is (`doc_kind`, `source_id`)."""

    def render_documents(
        df: DataFrame,
        kind: str,
        filename_template: str,
        body_template: str,
        date: Column,
    ) -> DataFrame:
        return df.select(
            lit(kind).alias("doc_kind"),
            col(f"{kind}_id").alias("source_id"),
            render_template(filename_template, null_as=DASH).alias("file_name"),
            render_template(body_template, null_as=DASH, date=date).alias("body"),
        )

    note_docs = render_documents(
        notes, "note", NOTE_FILENAME_TEMPLATE, NOTE_TEMPLATE, time_label("created_at")
    )
    return note_docs.unionByName(
        render_documents(
            reports,
            "report",
            REPORT_FILENAME_TEMPLATE,
            REPORT_TEMPLATE,
            date_label("created_at"),
        )
    )
