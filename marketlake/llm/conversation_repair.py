"""Repair conversation structure with minimum-cost edits, using the online Viterbi decoder in `survivors`.

Spark detects faults and sorts the rows, which are then streamed through the decoder; a task buffers only the rows whose
edits are still undecided. Long conversations are split into segments by turn number. Each segment is first decoded
from every possible entry state, the same decoder finds the best path through these summaries, and each segment is then
repaired between its chosen entry and exit states. The result is identical to decoding the whole conversation at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.execution import materialize_lookup
from marketlake.llm.memory import limit_arrow_batch_size
from marketlake.llm.survivors import Transition, SurvivorPaths, decode
from marketlake.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    VALID_ROLE_PAIRS,
    START,
    STATES,
    TRUNCATED,
    EditCosts,
)

SEGMENT_TURNS = 1024

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_NULL_TURN_SENTINEL = -(2**63)

# `conversation` wraps conv_id in a struct to get a null-safe join key.
_SEGMENT_KEYS = ["conversation", "segment"]
_TURN_SCHEMA = "struct<turn: long, role: string>"
_BOUNDARY_SCHEMA = f"struct<entry: int, exit: int, previous: {_TURN_SCHEMA}>"
_SUMMARY_SCHEMA = f"conv_id long, segment long, last {_TURN_SCHEMA}, exits array<array<struct<state: int, cost: long>>>"
_REPAIR_SCHEMA = """conv_id long, segment long, part int, is_whole boolean, edits array<struct<edit: string, cost: long,
    role: string, text: string, turn: long, fault: string, gaps: long, is_illegal: boolean>>"""
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Find the minimum-cost `edits` giving each conversation in `turns` (conv_id, turn, role, text) a valid role order.

    The output has one row per `segment` of `segment_turns` turn numbers; `is_whole` flags single-row conversations.
    A segment spans multiple rows, numbered by `part`, only if it has many duplicate turn numbers. Each element of
    `edits` has a one-letter `edit` code (Keep, Rerole, Delete or Insert), its `cost`, and the resulting `role` and
    `text`. Except for inserts, it also has the original `turn`, the `gaps` in the numbering before it, `is_illegal`
    (whether its original role is invalid after the previous one), and the first matching `fault`: blank, duplicate
    (same role and text as an earlier turn) or truncated (no trailing `.`, `!` or `?`). Blank and duplicate rows are
    deleted. Ties between equal-cost repairs are broken lexicographically by edit code.

    Roles are compared by their first letter. A null role or text is treated as empty, rows with a null conv_id form one
    conversation, and null turns sort first. Rows with the same turn are sorted by role and text, and extra copies of a
    row count as duplicates. Long texts are not truncated. Empty input returns no rows, and extra columns are ignored.
    """
    turn = col("turn").cast("long")
    rows = turns.select(
        col("conv_id").cast("long"),
        turn,
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
        coalesce(floor(turn / segment_turns), lit(_NULL_TURN_SENTINEL)).alias(
            "segment"
        ),
    ).withColumn("conversation", struct("conv_id"))

    split_conversations = materialize_lookup(
        _find_multi_segment_keys(rows, "conversation").select("conversation"),
        "cut-conversations",
    )
    if split_conversations.isEmpty():
        rows = rows.withColumns(
            {
                "first_segment": col("segment"),
                "border": lit(None).cast(_BOUNDARY_SCHEMA),
            }
        )
    else:
        rows = rows.withColumn(
            "said", sha2(concat_ws(":", length("role"), "role", "text"), 256)
        )
        duplicates = _find_multi_segment_keys(
            rows.join(split_conversations, "conversation", "left_semi"),
            "conversation",
            "said",
        )
        rows = rows.join(
            materialize_lookup(duplicates, "repeated-turns"),
            ["conversation", "said"],
            "left",
        ).drop("said")
        boundaries = _compute_segment_boundaries(
            rows.join(split_conversations, "conversation", "left_semi"), costs
        )
        rows = rows.join(
            materialize_lookup(boundaries, "segment-borders"), _SEGMENT_KEYS, "left"
        )
    repair_fn = partial(_repair_segment, costs, 2 * segment_turns + 3)
    return _stream_groups(
        _with_faults(rows), ["conv_id", "segment"], repair_fn, _REPAIR_SCHEMA
    )


def extract_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode the output of `repair_conversations` into turns (conv_id, turn, role, text), renumbered from 0."""
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("segment", "part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_key = struct("conv_id", "segment", "part").alias("key")
    offsets = repairs.select(
        part_key,
        F.sum(size(_non_delete_edits())).over(preceding_window).alias("offset"),
    ).where("offset > 0")
    exploded = repairs.select(part_key, posexplode(_non_delete_edits())).join(
        materialize_lookup(offsets, "turn-offsets"), "key", "left"
    )
    return exploded.selectExpr(
        "key.conv_id", "coalesce(offset, 0) + pos AS turn", "col.role", "col.text"
    )


def build_repair_report(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of `repair_conversations` by conv_id: gaps, blank, duplicate, truncated, illegal and cost.

    `audit` holds the edit codes in order, and `repaired_sha256` is the digest of the repaired turns, one `role:text`
    per line. A conv_id in `expected` with no turns gets zero counts, an empty `audit` and the empty string's digest.
    Partial digests cannot be combined, so the text of a multi-row conversation is streamed through a single task.
    """

    def sum_edits(get_value: Callable[[Column], Column]) -> Column:
        values = array_compact(
            transform("edits", lambda edit: get_value(edit).cast("long"))
        )
        return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)

    def count_faults(fault: str) -> Column:
        return sum_edits(lambda edit: edit["fault"] == fault).alias(fault)

    lines = transform(
        _non_delete_edits(), lambda edit: concat(edit["role"], lit(":"), edit["text"])
    )
    parts = repairs.select(
        "conv_id",
        "segment",
        "part",
        sum_edits(lambda edit: edit["gaps"]).alias("gaps"),
        *map(count_faults, FAULTS),
        sum_edits(lambda edit: edit["is_illegal"]).alias("illegal"),
        sum_edits(lambda edit: edit["cost"]).alias("cost"),
        array_join("edits.edit", "").alias("audit"),
        when(col("is_whole"), sha2(array_join(lines, "\n"), 256)).alias("digest"),
        when(~col("is_whole"), array_join(lines, "\n")).alias("text"),
    )
    if expected is not None:
        parts = parts.unionByName(
            expected.select(col("conv_id").cast("long")).distinct(),
            allowMissingColumns=True,
        )
    parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "part"
    )
    counts_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return _stream_groups(
        parts,
        ["conv_id"],
        _summarize_repairs,
        f"conv_id long, {counts_ddl}, audit string, repaired_sha256 string",
    )


def _non_delete_edits() -> Column:
    return F.filter("edits", lambda edit: edit["edit"] != DELETE)


def _find_multi_segment_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Return the keys that occur in more than one segment, each with its `first_segment`."""
    segment_ranges = rows.groupBy(*key).agg(
        F.min("segment").alias("first_segment"), F.max("segment").alias("last_segment")
    )
    return segment_ranges.where("first_segment < last_segment").drop("last_segment")


def _with_faults(rows: DataFrame) -> DataFrame:
    """Add the `fault` column, repartitioning by segment and sorting the rows within each partition."""
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "segment", "role", "text").orderBy("turn")
    )
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(col("ending") == "", BLANK)
        .when((col("copy") > 1) | (col("first_segment") < col("segment")), DUPLICATE)
        .when(~col("ending").isin(*_SENTENCE_TERMINATORS), TRUNCATED)
    )
    numbered = (
        rows.drop("conversation")
        .repartition("conv_id", "segment")
        .withColumns({"copy": occurrence, "ending": last_char})
    )
    ordered = numbered.sortWithinPartitions(
        "conv_id", "segment", "turn", "role", "text", "copy"
    )
    return ordered.withColumn("fault", fault).drop("copy", "ending", "first_segment")


def _compute_segment_boundaries(rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each segment's `border`: the preceding row and the entry and exit states on the best path.

    The last segment of a conversation has a null exit state.
    """

    def summarize_segment(segment_rows: Iterator[dict]) -> Iterator[dict]:
        decoders = [SurvivorPaths(state, costs.margin) for state in STATES]
        for row in segment_rows:
            step = costs.row_step(row["role"], row["fault"])
            for decoder in decoders:
                decoder.advance(step)
        yield row | {"last": row, "exits": [decoder.totals() for decoder in decoders]}

    def build_transitions(summary: dict) -> dict[int, list[Transition]]:
        return {
            entry_state: [
                Transition(rank, path["cost"], path["state"])
                for rank, path in enumerate(exits)
            ]
            for entry_state, exits in zip(STATES, summary["exits"])
        }

    def decode_boundaries(summaries: Iterator[dict]) -> Iterator[dict]:
        steps = chain(
            ((summary, build_transitions(summary)) for summary in summaries),
            [(None, costs.closing_step())],
        )
        entry_state, previous_row = START, None
        for (summary, transition), (next_summary, _) in pairwise(
            decode(steps, START, costs.margin)
        ):
            boundary = {
                "entry": entry_state,
                "exit": transition.state if next_summary else None,
                "previous": previous_row,
            }
            yield summary | {"border": boundary}
            entry_state = transition.state
            previous_row = summary["last"]

    summaries = _stream_groups(
        _with_faults(rows).drop("text"),
        ["conv_id", "segment"],
        summarize_segment,
        _SUMMARY_SCHEMA,
    )
    summaries = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    boundaries = _stream_groups(
        summaries,
        ["conv_id"],
        decode_boundaries,
        f"conv_id long, segment long, border {_BOUNDARY_SCHEMA}",
    )
    return boundaries.select(
        struct("conv_id").alias("conversation"), "segment", "border"
    )


def _repair_segment(
    costs: EditCosts, part_edits: int, rows: Iterator[dict]
) -> Iterator[dict]:
    first_row = next(rows)
    boundary = first_row["border"] or {"entry": START, "exit": None, "previous": None}
    for part, edits in enumerate(
        batched(_decode_edits(costs, boundary, chain([first_row], rows)), part_edits)
    ):
        is_whole = not first_row["border"] and not part and len(edits) < part_edits
        yield first_row | {"part": part, "is_whole": is_whole, "edits": edits}


def _decode_edits(
    costs: EditCosts, boundary: dict, rows: Iterable[dict]
) -> Iterator[dict]:
    steps = ((row, costs.row_step(row["role"], row["fault"])) for row in rows)
    previous_row = boundary["previous"]
    for row, transition in decode(
        chain(steps, [(None, costs.closing_step(boundary["exit"]))]),
        boundary["entry"],
        costs.margin,
    ):
        for edit in transition.label:
            if edit.letter == INSERT:
                yield {"edit": INSERT, "cost": edit.cost, "role": edit.role, "text": ""}
                continue
            has_previous_turn = (
                previous_row is not None and previous_row["turn"] is not None
            )
            yield row | {
                "edit": edit.letter,
                "cost": edit.cost,
                "role": edit.role or row["role"],
                "gaps": (
                    max(row["turn"] - previous_row["turn"] - 1, 0)
                    if has_previous_turn
                    else 0
                ),
                "is_illegal": previous_row is not None
                and previous_row["role"][:1] + row["role"][:1] not in VALID_ROLE_PAIRS,
            }
            previous_row = row


def _summarize_repairs(parts: Iterator[dict]) -> Iterator[dict]:
    counts, edit_codes = dict.fromkeys(_COUNT_COLUMNS, 0), []
    digest = None
    hasher = hashlib.sha256()
    separator = b""
    for part in parts:
        counts = {name: count + (part[name] or 0) for name, count in counts.items()}
        edit_codes.append(part["audit"] or "")
        digest = digest or part["digest"]
        if part["text"]:
            hasher.update(separator + part["text"].encode())
            separator = b"\n"
    yield part | counts | {
        "audit": "".join(edit_codes),
        "repaired_sha256": digest or hasher.hexdigest(),
    }


def _stream_groups(
    rows: DataFrame,
    key: Sequence[str],
    group_fn: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply `group_fn` to each group of consecutive rows with the same `key`, flushing results per input batch."""
    limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches_read = 0

        def iter_rows() -> Iterator[dict]:
            nonlocal batches_read
            for batch in batches:
                batches_read += 1
                yield from batch.to_pylist()

        results = (
            row
            for _, group in groupby(iter_rows(), itemgetter(*key))
            for row in group_fn(group)
        )
        for _, output_rows in groupby(results, lambda _: batches_read):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return rows.mapInArrow(process_partition, schema)
