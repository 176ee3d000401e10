"""All pages and archives here are synthetic test data, some of them deliberately corrupted."""

import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.execution import MAX_BROADCAST_BYTES_KEY
from marketlake.llm.captures import assemble_captures
from marketlake.llm.warc_files import read_records, split_records, write_archives
from marketlake.session import build_session
from tests.llm import brute_force
from tests.llm.support import table, with_conflicting_columns
from tests.support import select_values_by_key, select_values, to_records

FETCH_SCHEMA = """fetch_id long, url string, fetched_at timestamp, request_head string, response_head string, payload binary,
    fields string"""
FETCH_TIME = datetime(2025, 11, 2, 4, 15, tzinfo=UTC)


def make_fetch_row(fetch_id, payload):
    http_heads = "GET / HTTP/1.1", "HTTP/1.1 200 OK"
    return (
        fetch_id,
        f"http://a.example/{fetch_id}",
        FETCH_TIME,
        *http_heads,
        payload,
        f"n: {fetch_id}",
    )


def record(record_id, record_type, *concurrent_to, block=b"", more=""):
    id_header = f"WARC-Record-ID: {record_id}\r\n" if record_id else ""
    link_headers = "".join(
        f"WARC-Concurrent-To: {linked_id}\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{id_header}{link_headers}{more}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_fetches_round_trip_as_captures_with_deduplicated_payloads(
    spark, tmp_path, configure, broadcast_bytes
):
    configure({MAX_BROADCAST_BYTES_KEY: broadcast_bytes})
    nested_archive = record("<x>", "response") * 3 + bytes(range(256))
    payloads = {
        7: nested_archive,
        3: nested_archive,
        None: nested_archive,
        4: b"a" * 99,
        5: b"a" * 99,
    }
    payloads |= {9: b"a" * 100, 8: b"a" * 100, 10: b"", 11: None, 12: b"\r\n" * 9}
    fetches = [make_fetch_row(*pair) for pair in payloads.items()]
    write_archives(
        with_conflicting_columns(
            table(spark, FETCH_SCHEMA, fetches + fetches[:2]), "key", "digest"
        ),
        f"{tmp_path}/warc",
    )

    captures = to_records(assemble_captures(read_records(spark, f"{tmp_path}/warc")))
    by_url = select_values_by_key(
        captures, "target_uri", "response", "requests", "metadata", "date"
    )
    assert len(by_url) == len(payloads)
    for fetch_id, payload in payloads.items():
        response, [request], [metadata], date = by_url[f"http://a.example/{fetch_id}"]
        assert response["payload"] == (payload or b"")
        assert response["payload_digest"] == hashlib.sha256(payload or b"").hexdigest()
        assert (request["http_head"], metadata["payload"]) == (
            "GET / HTTP/1.1",
            f"n: {fetch_id}".encode(),
        )
        assert date == "2025-11-02T04:15:00Z"
        original_id = {7: 3, None: 3, 9: 8}.get(fetch_id)
        assert response["record_type"] == ("revisit" if original_id else "response")
        assert response["refers_to"] == (
            original_id and by_url[f"http://a.example/{original_id}"][0]["record_id"]
        )
    stored_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("warc/*.warc.gz")
    )
    assert stored_bytes.count(b"a" * 100) == 1


def test_each_record_starts_a_gzip_member_even_with_a_large_payload(spark, tmp_path):
    large_payload = random.Random(0).randbytes(1000) * 17_000
    write_archives(
        table(
            spark, FETCH_SCHEMA, [make_fetch_row(1, large_payload), [None] * 7]
        ).coalesce(1),
        f"{tmp_path}/warc",
    )
    [archive] = tmp_path.glob("warc/*.warc.gz")
    data = archive.read_bytes()
    starts_with_header = []
    while data:
        decompressor = zlib.decompressobj(31)
        starts_with_header.append(
            decompressor.decompress(data).startswith(b"WARC/1.1\r\n")
        )
        data = decompressor.unused_data
    assert starts_with_header == [True, True, False, True, True, True, True]
    responses = to_records(
        assemble_captures(
            read_records(spark, f"{tmp_path}/warc", with_bodies=False)
        ).select("response.*")
    )
    assert set(select_values(responses, "date", "payload_bytes", "payload")) == {
        ("2025-11-02T04:15:00Z", len(large_payload), None),
        ("1970-01-01T00:00:00Z", 0, None),
    }


def test_records_are_joined_across_archives_regardless_of_link_direction(
    spark, tmp_path
):
    plain_records = [
        record("<info>", "warcinfo"),
        record("<q1>", "request", "<r1>"),
        record("<m1>", "metadata", "<q1>"),
        record(
            "<r2>",
            "response",
            "<q2>",
            more="WARC-Target-URI: http://a.example/\r\n\tfolded\r\n",
        ),
        record("<alone>", "request", "<lost>"),
        record("<v>", "revisit", more="WARC-Refers-To: <lost>\r\n"),
    ]
    gzip_records = [
        record("<r1>", "response"),
        record("<q2>", "request"),
        record("<m2>", "metadata", "<r2>", "<r1>"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join([*gzip_records * 2, record(None, "resource")]))
    )
    captures = to_records(
        assemble_captures(
            with_conflicting_columns(
                read_records(spark, str(tmp_path)), "capture_id", "near"
            )
        )
    )
    members = {
        row["capture_id"][:7]: (
            row["response"] is not None,
            *select_values(row["requests"] + row["metadata"], "record_id"),
        )
        for row in captures
    }
    assert members == {
        "<r1>": (True, "<q1>", "<m1>", "<m2>"),
        "<r2>": (True, "<q2>"),
        "<alone>": (False, "<alone>"),
        "<v>": (True,),
        "unnamed": (True,),
    }
    assert (
        select_values_by_key(captures, "capture_id", "target_uri")["<r2>"]
        == "http://a.example/ folded"
    )
    assert (
        select_values_by_key(captures, "capture_id", "response")["<v>"]["payload_bytes"]
        is None
    )


def test_assembly_matches_brute_force_on_random_link_graph(spark, tmp_path):
    rng = random.Random(1)
    record_types = rng.choices(
        ["response", "request", "metadata", "lost"], [2, 3, 5, 1], k=400
    )
    edges = [
        (n, rng.choice([n - 1, n - 1, n + 1, rng.randrange(400)]) % 400)
        for n in range(400)
    ]
    edges = [edge for edge in rng.sample(edges, 300) if record_types[edge[0]] != "lost"]
    present_ids = [
        n for n, record_type in enumerate(record_types) if record_type != "lost"
    ]
    records = [
        record(
            f"<{n:03d}>", record_types[n], *(f"<{b:03d}>" for a, b in edges if a == n)
        )
        for n in present_ids
    ]
    for name, archive_records in {"a": records[:200], "b": records[190:]}.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            gzip.compress(b"".join(archive_records))
        )

    def get_adjacent_responses(nodes):
        return [
            b
            for edge in edges
            for a, b in (edge, edge[::-1])
            if a in nodes and record_types[b] == "response"
        ]

    component_ids = brute_force.find_connected_components(
        400,
        [
            edge
            for edge in edges
            if "response" not in map(record_types.__getitem__, edge)
        ],
    )
    expected = {}
    for n in present_ids:
        component = {
            node for node in range(400) if component_ids[node] == component_ids[n]
        }
        candidate_ids = (
            [n]
            if record_types[n] == "response"
            else get_adjacent_responses({n})
            or get_adjacent_responses(component)
            or component & {*present_ids}
        )
        expected[f"<{n:03d}>"] = f"<{min(candidate_ids):03d}>"
    record_ids_expr = "explode(array_compact(concat(array(response.record_id), requests.record_id, metadata.record_id)))"
    actual_df = assemble_captures(read_records(spark, str(tmp_path))).selectExpr(
        "capture_id", f"{record_ids_expr} AS record_id"
    )
    assert (
        select_values_by_key(to_records(actual_df), "record_id", "capture_id")
        == expected
    )


def test_reads_archives_when_session_is_reused_with_different_static_config(
    spark, tmp_path
):
    (tmp_path / "a.warc").write_bytes(record("<r>", "response"))
    assert (
        read_records(
            build_session(settings={"spark.task.maxFailures": "3"}), str(tmp_path)
        ).count()
        == 1
    )


def test_uncompressed_archive_larger_than_input_split_is_read_in_one_pass(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    blocks = {
        f"<r{n}>": record("<inner>", "response") * n + bytes(range(256))
        for n in range(60)
    }
    archive = b"".join(
        record(record_id, "resource", block=block)
        for record_id, block in blocks.items()
    )
    (tmp_path / "a.warc").write_bytes(
        archive + record("<cut>", "resource", block=b"x" * 50)[:-20]
    )
    rows = to_records(read_records(spark, str(tmp_path)))
    assert (
        select_values_by_key(
            [row for row in rows if row["record_id"]], "record_id", "payload"
        )
        == blocks
    )
    assert select_values(rows, "record_type").count("damaged") == 1
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "2000"


def test_large_capture_is_split_across_rows_without_losing_records(spark, tmp_path):
    metadata_records = [record(f"<m{n}>", "metadata", "<r>") for n in range(900)]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [record("<r>", "response"), *metadata_records, *metadata_records[:1] * 500]
        )
    )
    rows = to_records(
        assemble_captures(read_records(spark, str(tmp_path)), row_records=100)
    )
    assert [(row["part"], row["response"] is not None) for row in rows] == [
        (n, n == 0) for n in range(9)
    ]
    sizes = [len(row["metadata"]) for row in rows]
    assert sum(sizes) == 900 and max(sizes) < 150


@given(st.integers(1, 90))
@settings(deadline=None, database=None, derandomize=True)
def test_corrupt_records_are_isolated_for_any_chunk_size(chunk_size):
    first = record("<1>", "resource", block=b"one")
    second = record("<2>", "resource", block=b"two\r\n\r\n")
    wrong_length = first.replace(b"Length: 3", b"Length: 2")
    data = first + b"noise" + second + wrong_length + first + second[:-7]
    chunks = (
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    )
    blocks = [
        block if header else None
        for batch in split_records(chunks)
        for header, block in batch
    ]
    assert blocks == [b"one", None, b"two\r\n\r\n", None, b"one", None]


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_archives(table(spark, FETCH_SCHEMA, []), f"{tmp_path}/warc")
    assert to_records(assemble_captures(read_records(spark, f"{tmp_path}/warc"))) == []
