"""Read and write WARC 1.1 archives on any file system that Spark supports.

Both use Spark's text data source, which preserves raw bytes, commits a task's files only when the task succeeds,
and streams an archive instead of loading it into memory.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    explode,
    isnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    timestamp_add,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.execution import materialize_lookup, repartition_small_input
from marketlake.llm.arrays import from_binary
from marketlake.llm.words import slice_texts_by_bytes
from marketlake.sources import files

RECORD_SCHEMA = """record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string,
    date string, http_head string, payload_bytes long, payload_digest string, payload binary, archive string"""

_BLANK_LINE = b"\r\n\r\n"
_RECORD_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)++)\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*(\d{1,18})", re.IGNORECASE | re.MULTILINE
)
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_GZIP_MEMBER_BYTES = (1 << 24) - 1


def write_archives(fetches: DataFrame, path: str, min_revisit_bytes: int = 100) -> None:
    """Write each fetch as a request, a response or revisit, and a metadata record, each gzipped separately.

    `fetches` has fetch_id, url, fetched_at, request_head and response_head (without the trailing blank line),
    payload (binary) and fields (the metadata text). Payloads of at least `min_revisit_bytes` are deduplicated: the
    one with the smallest fetch_id is stored and the others become revisit records. Each task writes one `.warc.gz`
    file to `path`, which must not exist yet.

    A null payload, head, url or fields is treated as empty, a null fetched_at defaults to the epoch and a null
    fetch_id sorts last. Whitespace in a url is encoded as `%20`. Duplicate rows produce the same record ids and count
    as one capture. An empty input produces an empty archive, and extra columns are ignored.
    """
    rows = _normalize_fetches(repartition_small_input(fetches))
    sort_key = struct(isnull("fetch_id"), "fetch_id", "key", "url", "date")
    by_digest = rows.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min(sort_key).alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    rows = rows.join(
        materialize_lookup(originals, "repeated-payloads"), "digest", "left"
    )

    key, original = col("key"), col("original")
    type_prefix = "application/http; msgtype="
    response_fields = {
        "WARC-Concurrent-To": _record_id("request", key),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
    }
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("response", original["key"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    is_revisit = original["key"] != key
    response_id = when(is_revisit, _record_id("revisit", key)).otherwise(
        _record_id("response", key)
    )
    records = (
        _serialize_record("request", f"{type_prefix}request", col("request_head"), {}),
        when(
            is_revisit,
            _serialize_record(
                "revisit",
                f"{type_prefix}response",
                col("response_head"),
                response_fields | revisit_fields,
            ),
        ).otherwise(
            _serialize_record(
                "response",
                f"{type_prefix}response",
                concat("response_head", "payload"),
                response_fields,
            )
        ),
        _serialize_record(
            "metadata",
            "application/warc-fields",
            col("fields"),
            {"WARC-Concurrent-To": response_id},
        ),
    )
    gzip_members = rows.select(explode(array(*records)).alias("record")).mapInArrow(
        _compress_records, "member binary"
    )
    gzip_members.select(col("member").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    files.change_suffix(fetches.sparkSession, path, ".txt", ".warc.gz")


def read_records(spark: SparkSession, path: str, with_bodies: bool = True) -> DataFrame:
    """Read all `.warc.gz` and `.warc` files in `path` as `RECORD_SCHEMA` rows. Each file is streamed by one task.

    `payload` is the record block after the HTTP headers; its length and hex SHA-256 are computed from the bytes read.
    If `with_bodies` is false, responses and resources keep only the length and digest. Bytes that do not form a
    complete record produce a row of type `damaged`, and parsing resumes at the next record. Uncompressed files are
    read eagerly and staged in shared storage.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, chunks in groupby(_iter_archive_chunks(batches), itemgetter(0)):
            for records in split_records(data for _, data in chunks):
                rows = [
                    _parse_record(*record, with_bodies) | {"archive": archive}
                    for record in records
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def read_segments(session: SparkSession, pattern: str) -> DataFrame:
        lines = session.read.text(
            path, pathGlobFilter=pattern, lineSep=_BLANK_LINE.decode()
        )
        segment = concat(col("value").cast("binary"), lit(_BLANK_LINE))
        return lines.select("_metadata.file_path", segment.alias("piece"))

    # Neither file type is split across tasks, so a file's segments arrive contiguously and in order.
    records = read_segments(spark, "*.warc.gz").mapInArrow(parse_batches, schema)
    if not read_segments(spark, "*.warc").inputFiles():
        return records
    staging_path = files.new_scratch_path(spark, "plain-records")
    read_segments(_create_no_split_session(spark), "*.warc").mapInArrow(
        parse_batches, schema
    ).write.parquet(staging_path)
    return records.union(spark.read.schema(schema).parquet(staging_path))


def split_records(
    chunks: Iterable[bytes],
) -> Iterator[list[tuple[bytes | None, bytes]]]:
    """Yield lists of (header, block) records as archive chunks complete them. Corrupt data has a header of None."""
    buffered: list[bytes] = []
    bytes_needed = 0
    for chunk in chain(chunks, [None]):
        is_last = chunk is None
        buffered.append(chunk or b"")
        bytes_needed -= len(buffered[-1])
        if bytes_needed > 0 and not is_last:
            continue
        data = b"".join(buffered)
        records = []
        consumed = 0
        search_pos = 0
        bytes_needed = 0
        while header := _RECORD_HEADER_PATTERN.search(data, search_pos):
            length_match = _CONTENT_LENGTH_PATTERN.search(header[1])
            end = header.end() + int(length_match[1] if length_match else 0)
            if end + len(_BLANK_LINE) > len(data) and not is_last:
                bytes_needed = end + len(_BLANK_LINE) - len(data)
                break
            if not length_match or not data.startswith(_BLANK_LINE, end):
                search_pos = header.start() + 1
                continue
            if skipped := data[consumed : header.start()].strip():
                records.append((None, skipped))
            records.append((header[1], data[header.end() : end]))
            consumed = search_pos = end + len(_BLANK_LINE)
        buffered = [data[consumed:]]
        yield (
            records + [(None, data[consumed:])]
            if is_last and data[consumed:].strip()
            else records
        )


def _create_no_split_session(spark: SparkSession) -> SparkSession:
    """Clone `spark` with file splitting disabled, since record boundaries can only be found from a file's start."""
    session = spark.newSession()
    no_split_conf = dict.fromkeys(
        ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], "1t"
    )
    for name, value in (
        spark.conf.getAll | no_split_conf
    ).items() - session.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def _iter_archive_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        start = 0
        for archive, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            segments, start = batch["piece"][start:stop], stop
            yield from (
                (archive, from_binary(segments[part])[0].tobytes())
                for part in slice_texts_by_bytes(segments, 4 << 20)
            )


def _parse_record(
    header: bytes | None, block: bytes, with_bodies: bool
) -> dict[str, object]:
    lines = _HEADER_FOLD_PATTERN.sub(
        " ", (header or b"").decode(errors="replace")
    ).split("\r\n")
    fields = [
        (name.lower(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    get_field = dict(fields).get
    record_type = get_field("warc-type", "damaged").lower()
    http_head = None
    if get_field("content-type", "").startswith("application/http"):
        http_head, _, block = block.partition(_BLANK_LINE)
    return {
        "record_id": get_field("warc-record-id"),
        "record_type": record_type,
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": get_field("warc-refers-to"),
        "target_uri": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "http_head": None if http_head is None else http_head.decode(errors="replace"),
        "payload_bytes": len(block),
        "payload_digest": hashlib.sha256(block).hexdigest(),
        "payload": (
            block if with_bodies or record_type in ("request", "metadata") else None
        ),
    }


def _normalize_fetches(fetches: DataFrame) -> DataFrame:
    def as_bytes(name: str, suffix: bytes = b"") -> Column:
        return concat(coalesce(col(name).cast("binary"), lit(b"")), lit(suffix)).alias(
            name
        )

    epoch_seconds = coalesce(unix_seconds(col("fetched_at").cast("timestamp")), lit(0))
    fetched_at_utc = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    rows = fetches.select(
        "fetch_id",
        regexp_replace(coalesce("url", lit("")), r"\s", "%20").alias("url"),
        date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        *(as_bytes(name, _BLANK_LINE) for name in ("request_head", "response_head")),
        *(as_bytes(name) for name in ("payload", "fields")),
    ).withColumn("digest", sha2("payload", 256))
    key_columns = (
        col(name).cast("string") for name in rows.columns if name != "payload"
    )
    return rows.withColumn("key", md5(concat_ws("\n", *key_columns)))


def _record_id(record_type: str, key: Column) -> Column:
    """Build a deterministic name-based UUID, so that a retried task writes the same ids."""
    hex_digest = md5(concat(lit(record_type), key))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(
    record_type: str, content_type: str, block: Column, extra_fields: dict[str, Column]
) -> Column:
    fields = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": _record_id(record_type, col("key")),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        **extra_fields,
        "Content-Type": lit(content_type),
        "Content-Length": length(block).cast("string"),
    }
    header = concat(
        lit("WARC/1.1"),
        *(concat(lit(f"\r\n{name}: "), value) for name, value in fields.items()),
    )
    return concat(header.cast("binary"), lit(_BLANK_LINE), block, lit(_BLANK_LINE))


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A gzip member of under 16 MiB ends in a zero byte. Strip it here; the writer restores it as the line separator.
    def gzip_record(record: bytes) -> bytes:
        parts = (
            record[start : start + _MAX_GZIP_MEMBER_BYTES]
            for start in range(0, len(record), _MAX_GZIP_MEMBER_BYTES)
        )
        return b"".join(
            zlib.compress(part, zlib.Z_BEST_SPEED, wbits=31) for part in parts
        )[:-1]

    for batch in batches:
        records = batch["record"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {"member": pa.array(map(gzip_record, records), pa.binary())}
        )
