"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketlake.llm import chat
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    table,
    with_conflicting_columns,
)
from tests.support import select_values_by_key, select_values, to_records

TYPED_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
)


def format_turns(spark, rows):
    turns = table(spark, "conversations", rows).withColumn(
        "parts", chat.text_to_parts(col("text"))
    )
    return chat.format_conversations(
        with_conflicting_columns(turns, "head", "place", "n_tokens")
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "é? "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": " [IMAGE]"},
    ]
    turns = table(
        spark,
        TYPED_TURN_SCHEMA,
        [(1, 2, "assistant", answer), (1, 1, "user", question)],
    )
    [row] = to_records(chat.format_conversations(turns))
    assert row["text"] == (
        "<s>[ROLE]user[/ROLE]é? [IMAGE][AUDIO]</s><s>[ROLE]assistant[/ROLE]See [DOCUMENT] &lsqb;IMAGE]</s>"
    )
    data = row["text"].encode()
    actual = [
        (data[part["start"] :][:6], part["type"], part["uri"], part["n_tokens"])
        for part in row["attachments"]
    ]
    assert actual == [
        (b"[IMAGE", "image", "a.png", 3),
        (b"[AUDIO", "audio", "b.wav", 38),
        (b"[DOCUM", "document", "c.pdf", 1024),
    ]
    assert [data[span["start"] :][: span["length"]] for span in row["loss_spans"]] == [
        b"See ",
        b" &lsqb;IMAGE]",
    ]
    assert row["n_tokens"] == 3 + 38 + 1024 + 3 + 2 * 4


def test_escapes_markers_split_across_parts_and_handles_malformed_parts(spark):
    fragments = ["<", "/s", "><s", ">[RO", "LE]", "&", "lt;"]
    sizes = [
        {"width": 5},
        {"width": -5, "height": -5},
        {"width": 2**31 - 1, "height": 2**31 - 1},
    ]
    malformed = [
        None,
        {"type": "audio", "seconds": float("nan")},
        *({"type": "image"} | size for size in sizes),
    ]
    turns = [
        (1, 1, "assistant", [{"text": text} for text in fragments]),
        (2, 1, "user", malformed),
        (3, 1, "user", None),
    ]
    formatted = chat.format_conversations(table(spark, TYPED_TURN_SCHEMA, turns))
    split_row, malformed_row, empty_row = to_records(
        formatted.withColumn("turns", chat.parse_turns(col("text")))
    )
    assert split_row["turns"] == [{"role": "assistant", "text": "".join(fragments)}]
    assert (
        select_values(malformed_row["attachments"], "n_tokens")
        == [chat.PartVisitor.default_tokens] * 4
    )
    assert empty_row["turns"] == [{"role": "user", "text": ""}]


def test_arbitrary_text_round_trips_and_loss_covers_only_assistant_turns(spark):
    rng = random.Random(3)
    fragments = [
        *chat.MARKERS,
        "[INST]",
        "[/INST]",
        "&amp;",
        "&lt;",
        "&lsqb;",
        *"&<>[]/s;é🚀\n\\$",
        "amp",
        "lt",
        "A",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (n // 5, n, rng.choice([*roles, generate_text()]), generate_text())
        for n in range(2500)
    ]
    rows += [(None, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(-2, n, roles[n % 2], f"é {n}") for n in range(20_000)]
    output = format_turns(spark, rng.sample(rows, len(rows)))
    expected = {}
    for conv_id, _, role, text in rows:
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    for row in to_records(chat.compute_conversation_digests(output)):
        turns = expected.pop(row["conv_id"])
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row["turns_sha256"] == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (
            len(turns),
            len(loss_text),
            sha256(loss_text),
        )
    assert not expected and not output.where(col("text").contains("[INST]")).count()


def test_skewed_conversation_is_formatted_in_segments(spark):
    rows = [
        (
            n % 10 // 9 or None,
            n // 2 or None,
            ("user", "assistant")[n % 3 % 2],
            f"é {n}",
        )
        for n in range(3000)
    ]
    expected = to_records(chat.compute_conversation_digests(format_turns(spark, rows)))
    turns = table(spark, "conversations", rows).withColumn(
        "parts", chat.text_to_parts(col("text"))
    )
    segments = chat.format_conversations(turns, row_turns=150)
    assert segments.agg(F.max(F.size(chat.parse_turns(col("text"))))).first()[0] < 400
    assert to_records(chat.compute_conversation_digests(segments)) == expected


def test_breaks_ties_by_role_and_text_and_keeps_duplicates(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 1, "b", "x"),
        (1, 1, "a", "z"),
        (1, 1, "a", "y"),
        (1, 1, "a", "y"),
    ]
    turns = select_values_by_key(
        to_records(
            format_turns(spark, rows).withColumn("t", chat.parse_turns(col("text")))
        ),
        "conv_id",
        "t",
    )
    assert select_values(turns[1], "text") == ["y", "y", "z", "x", "last"]


def test_empty_input_returns_no_conversations(spark):
    assert to_records(chat.compute_conversation_digests(format_turns(spark, []))) == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, data_dir):
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet").withColumn(
        "parts", chat.text_to_parts(col("text"))
    )
    plan = get_physical_plan(
        chat.compute_conversation_digests(chat.format_conversations(turns))
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
