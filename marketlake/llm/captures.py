"""Assemble WARC records into captures: a response or revisit with its concurrent request and metadata records.

Crawlers write a capture's records consecutively, so adjacent linked records are first grouped into runs and
materialized. An id-only join then identifies the runs that are already complete captures. Only the records of the
remaining runs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from marketlake.execution import materialize_lookup, materialize
from marketlake.llm.components import connected_components
from marketlake.llm.memory import limit_arrow_batch_size
from marketlake.operators.keyed import join_lookup

RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")

_PAYLOAD_COLUMNS = ("payload_bytes", "payload_digest", "payload")
_RECORD_COLUMNS = (
    "record_type",
    "refers_to",
    "target_uri",
    "date",
    "http_head",
    *_PAYLOAD_COLUMNS,
)


def assemble_captures(records: DataFrame, row_records: int = 10_000) -> DataFrame:
    """Group the records from `warc_files.read_records` into one row per capture, regardless of archive location.

    Each row has capture_id, target_uri, date, the `response`, and the `requests` and `metadata` arrays sorted by record
    id. WARC-Concurrent-To links are undirected and transitive through request, metadata and missing records.
    A revisit takes the payload, length and digest of the record it refers to, or nulls if that record is missing.
    Only captures with more than `row_records` records span multiple rows, numbered by `part`, with the response in
    part 0.

    A record is assigned to the directly linked response with the smallest id, falling back to the smallest reachable
    one. Linked records without a response form one capture with a null response and their smallest record id as its id.
    Missing record ids are derived from a content hash, and records are deduplicated by id. Other record types, such as
    warcinfo or null, are dropped. Large payloads are not truncated. Empty input returns no rows, and extra columns are
    ignored.
    """
    fallback_id = concat(lit("unnamed:"), md5(to_json(struct(*_RECORD_COLUMNS))))
    records = records.filter(
        col("record_type").isin(*RESPONSE_RECORD_TYPES, *AUXILIARY_RECORD_TYPES)
    )
    records = records.select(
        coalesce("record_id", fallback_id).alias("record_id"),
        "concurrent_to",
        *_RECORD_COLUMNS,
    )
    runs = materialize(
        _group_adjacent_records(records, row_records), "warc-records", "zstd"
    )

    overlapping_runs = materialize_lookup(
        _find_runs_with_shared_ids(runs), "entangled-runs"
    )
    captures = _build_capture_rows(
        runs.join(overlapping_runs, "run", "left_anti"), lit(None), lit(0)
    )
    if not overlapping_runs.isEmpty():
        deduplicated = _deduplicate_records(
            runs.join(overlapping_runs, "run", "left_semi").select(inline("members"))
        )
        assigned = deduplicated.join(
            _assign_capture_ids(deduplicated, row_records), "record_id", "left"
        )
        group_keys = coalesce("capture_id", "record_id").alias("owner"), coalesce(
            "part", lit(0)
        ).alias("part")
        grouped = assigned.groupBy(*group_keys).agg(
            collect_list(struct(*records.columns)).alias("members")
        )
        captures = captures.union(
            materialize(
                _build_capture_rows(grouped, col("owner"), col("part")),
                "captures",
                "zstd",
            )
        )
    return _resolve_revisit_payloads(captures)


def build_payload_report(captures: DataFrame, name: Column) -> DataFrame:
    """Return each capture's `name`, payload length, payload SHA-256 and record counts.

    For a revisit, `refers_to` is the name of the original capture.
    """
    summaries = captures.select(
        "capture_id",
        name.alias("name"),
        length("response.payload").cast("long").alias("payload_bytes"),
        sha2("response.payload", 256).alias("payload_digest"),
        "response.record_type",
        col("response.refers_to").alias("original_id"),
        size("requests").alias("n_requests"),
        size("metadata").alias("n_metadata"),
    )
    summaries = materialize(summaries, "capture-payloads")
    originals = summaries.select(
        col("capture_id").alias("original_id"), col("name").alias("refers_to")
    )
    revisits = join_lookup(
        summaries.filter("original_id IS NOT NULL"), originals, "original_id"
    )
    report = revisits.unionByName(
        summaries.filter("original_id IS NULL"), allowMissingColumns=True
    )
    return report.select(
        *summaries.columns[1:5], "refers_to", "n_requests", "n_metadata"
    )


def _group_adjacent_records(records: DataFrame, max_run_size: int) -> DataFrame:
    """Group adjacent linked records into one row per `run`, whose `members` have unique ids and at most one response."""

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            starts = []
            member_ids = set()
            seen_ids = set()
            has_response = False
            headers = zip(
                *batch.select(["record_id", "concurrent_to", "record_type"])
                .to_pydict()
                .values()
            )
            for index, (record_id, links, record_type) in enumerate(headers):
                ids = {record_id, *(links or ())} - {None}
                is_response = record_type in RESPONSE_RECORD_TYPES
                if (
                    seen_ids.isdisjoint(ids)
                    or record_id in member_ids
                    or len(member_ids) >= max_run_size
                    or (is_response and has_response)
                ):
                    starts.append(index)
                    member_ids = set()
                    seen_ids = set()
                    has_response = False
                member_ids.add(record_id)
                seen_ids |= ids
                has_response |= is_response
            yield _build_run_batch(batch, starts)
            pending = [batch[starts[-1] :]]
        yield from (
            _build_run_batch(last_run, [0, len(last_run)]) for last_run in pending
        )

    limit_arrow_batch_size(records.sparkSession)
    runs = records.mapInArrow(
        split_into_runs,
        StructType().add("members", ArrayType(records.schema.toNullable())),
    )
    return runs.withColumn("run", monotonically_increasing_id())


def _build_run_batch(records: pa.RecordBatch, offsets: list[int]) -> pa.RecordBatch:
    members = pa.StructArray.from_arrays(records.columns, records.column_names)
    return pa.record_batch({"members": pa.ListArray.from_arrays(offsets, members)})


def _find_runs_with_shared_ids(runs: DataFrame) -> DataFrame:
    """Return the runs that contain or reference an id that another run also contains or references."""
    ids = array_union(
        "members.record_id", flatten(array_compact("members.concurrent_to"))
    )
    ids_by_run = runs.select("run", explode(ids).alias("id")).withColumn(
        "id", xxhash64("id")
    )
    shared_ids = materialize_lookup(
        ids_by_run.groupBy("id").count().filter("count > 1").select("id"), "shared-ids"
    )
    return ids_by_run.join(shared_ids, "id", "left_semi").select("run").distinct()


def _build_capture_rows(
    groups: DataFrame, capture_id: Column, part: Column
) -> DataFrame:
    def filter_members(*record_types: str) -> Column:
        matching = F.filter(
            "members", lambda member: member["record_type"].isin(*record_types)
        )
        return sort_array(
            transform(matching, lambda member: member.dropFields("concurrent_to"))
        )

    auxiliary_columns = {
        "requests": filter_members("request"),
        "metadata": filter_members("metadata"),
    }
    nested = groups.withColumns(
        {
            "response": get(filter_members(*RESPONSE_RECORD_TYPES), 0),
            **auxiliary_columns,
        }
    )
    primary_record = coalesce("response", get("requests", 0), get("metadata", 0))
    return nested.select(
        coalesce(
            capture_id, "response.record_id", array_min("members.record_id")
        ).alias("capture_id"),
        part.cast("long").alias("part"),
        *(primary_record[name].alias(name) for name in ("target_uri", "date")),
        "response",
        *auxiliary_columns,
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Materialize the records and deduplicate them by id, aggregating only the ids to avoid shuffling payloads."""
    materialized = materialize(
        records.withColumn("row", monotonically_increasing_id()),
        "scattered-records",
        "zstd",
    )
    duplicates = (
        materialized.groupBy("record_id")
        .agg(F.min("row").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    flagged = materialized.join(
        materialize_lookup(duplicates, "repeated-records"), "record_id", "left"
    )
    return flagged.filter("first IS NULL OR first = row").select(*records.columns)


def _assign_capture_ids(records: DataFrame, row_records: int) -> DataFrame:
    """Return the capture_id and part for each request and metadata record."""
    is_response = col("record_type").isin(*RESPONSE_RECORD_TYPES)
    response_ids = records.filter(is_response).select("record_id")
    references = records.select(
        col("record_id").alias("near"), explode("concurrent_to").alias("record_id")
    )
    edges = join_lookup(
        references.union(references.select("record_id", "near")),
        response_ids,
        "record_id",
        "left_anti",
    )
    direct_matches = join_lookup(
        edges, response_ids.toDF("near"), "near", "left_semi"
    ).groupBy("record_id")
    direct_matches = direct_matches.agg(F.min("near").alias("direct"))
    auxiliary_edges = join_lookup(
        edges, response_ids.toDF("near"), "near", "left_anti"
    ).select("record_id", "near")
    components = connected_components(auxiliary_edges.toDF("node", "root")).toDF(
        "record_id", "chain"
    )

    auxiliary_ids = records.filter(~is_response).select(
        "record_id", col("record_id").alias("own_id")
    )
    nodes = auxiliary_ids.join(direct_matches, "record_id", "full").join(
        components, "record_id", "left"
    )
    nodes = nodes.withColumn("chain", coalesce("chain", "record_id"))
    component_captures = nodes.groupBy("chain").agg(
        coalesce(F.min("direct"), F.min("own_id")).alias("reached")
    )
    assignments = join_lookup(
        nodes.filter("own_id IS NOT NULL"), component_captures, "chain"
    )
    assignments = materialize(
        assignments.select(
            "record_id", coalesce("direct", "reached").alias("capture_id")
        ),
        "owners",
    )
    oversized = (
        assignments.groupBy("capture_id")
        .agg(ceil(count("*") / row_records).alias("parts"))
        .filter("parts > 1")
    )
    part = pmod(xxhash64("record_id"), col("parts")).alias("part")
    return assignments.join(
        materialize_lookup(oversized, "crowded"), "capture_id", "left"
    ).select("record_id", "capture_id", part)


def _resolve_revisit_payloads(captures: DataFrame) -> DataFrame:
    response = col("response")
    is_revisit = response["record_type"].eqNullSafe("revisit")
    non_revisits = captures.filter(~is_revisit)
    revisits = captures.filter(is_revisit).withColumn("id", response["refers_to"])
    payloads = non_revisits.select(
        response["record_id"].alias("id"),
        *(response[name].alias(name) for name in _PAYLOAD_COLUMNS),
    )
    referenced = payloads.join(
        materialize_lookup(revisits.select("id").distinct(), "revisited"),
        "id",
        "left_semi",
    )
    for name in _PAYLOAD_COLUMNS:
        response = response.withField(name, col(name))
    return non_revisits.union(
        join_lookup(revisits, referenced, "id")
        .withColumn("response", response)
        .select(*non_revisits.columns)
    )
