"""Format conversations of typed content parts for training, using only Spark built-in functions.

A turn is rendered as `<s>[ROLE]user[/ROLE]What is this? [IMAGE]</s>`. In roles and texts, the first character of
anything resembling a control string is escaped as an entity, so that text cannot inject a turn or a placeholder.
Offsets are zero-based UTF-8 byte offsets, so a span can be sliced without scanning the preceding text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from marketlake.execution import materialize_lookup
from marketlake.functions.text import concat_ordered
from marketlake.llm.words import word_count

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

TURN_START, ROLE_END, TURN_END = MARKERS = "<s>[ROLE]", "[/ROLE]", "</s>"

# Each rule is (character, entity, lookahead that triggers escaping). A partial control string at the end of
# a text is also escaped, since the next part could complete it.
_ESCAPE_RULES = (
    ("&", "&amp;", r"[a-z]*+(;|\z)"),
    ("<", "&lt;", r"/?s?(>|\z)"),
    ("[", "&lsqb;", r"/?[A-Z_]*+(\]|\z)"),
)


def escape(text: Column) -> Column:
    text = coalesce(text, lit(""))
    for character, entity, lookahead in _ESCAPE_RULES:
        text = regexp_replace(text, rf"\{character}(?={lookahead})", entity)
    return text


def unescape(text: Column) -> Column:
    for character, entity, _ in reversed(_ESCAPE_RULES):
        text = replace(text, lit(entity), lit(character))
    return text


def text_to_parts(text: Column) -> Column:
    """Build the parts array for a text-only turn."""
    null_fields = [lit(None)] * 5
    return array(
        struct(lit("text"), coalesce(text, lit("")), *null_fields).cast(PART_SCHEMA)
    )


@dataclass(frozen=True)
class PartVisitor:
    """Maps a part to its rendered `piece` and expanded token count. Subclass to adapt it to a specific model.

    Images count one token per patch, audio a fixed number per second, documents a fixed number per page, and text one
    per word. Attachments without a valid size use `default_tokens`. Parts of null or unknown type are treated as text.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 512
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        part_type = part["type"]
        return (
            when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        text = part["text"]
        return _named_struct(
            piece=escape(text),
            type=lit("text"),
            uri=lit(None),
            n_tokens=word_count(text),
        )

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            when(part[dim] > 0, ceil(part[dim] / self.patch_pixels))
            for dim in ("width", "height")
        )
        return self.attachment(part, "[IMAGE]", patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            part, "[AUDIO]", ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            part, "[DOCUMENT]", part["pages"].cast("long") * self.tokens_per_page
        )

    def attachment(self, part: Column, placeholder: str, n_tokens: Column) -> Column:
        n_tokens = when(n_tokens.try_cast("int") > 0, n_tokens).otherwise(
            self.default_tokens
        )
        return _named_struct(
            piece=lit(placeholder),
            type=part["type"],
            uri=part["uri"],
            n_tokens=n_tokens,
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    row_turns: int = 4096,
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, parts: array of `PART_SCHEMA`) into one row per conversation.

    Each row has the `text`, the `loss_spans` (start, length) covering the text parts of `trained_role`, the
    `attachments` (start, type, uri, n_tokens) in placeholder order, and `n_tokens` with all placeholders expanded.
    A conversation with more than `row_turns` turns is flagged `is_split` and has one row per `segment` of `row_turns`
    turn numbers.

    Turns are sorted by `turn` (nulls last), with ties broken by role and content; duplicate rows are kept. A null role,
    text, part or parts array is treated as empty, and rows with a null conv_id form one conversation. Empty input
    returns no rows, long texts are not truncated, and extra columns are ignored.
    """
    normalized = turns.select(
        # Wrap the id in a struct to get a null-safe join key.
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("is_unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        "parts",
        concat(lit(TURN_START), escape(col("role")), lit(ROLE_END)).alias("head"),
    )
    split_flags = normalized.groupBy("conversation").agg(
        (count("*") > row_turns).alias("is_split")
    )
    long_conversations = materialize_lookup(
        split_flags.filter("is_split"), "long-conversations"
    )
    if long_conversations.isEmpty():
        flagged = normalized.withColumn("is_split", lit(False))
    else:
        flagged = normalized.join(long_conversations, "conversation", "left").fillna(
            {"is_split": False}
        )
    segment = when(
        col("is_split"), coalesce(floor(col("turn") / row_turns), lit(2**63 - 1))
    ).otherwise(0)
    segment_window = Window.partitionBy("conversation", "segment")
    position = row_number().over(
        segment_window.orderBy("is_unnumbered", "turn", "role", "parts")
    )
    numbered = flagged.withColumn("segment", segment).withColumn("place", position)
    # Apply the visitor after the shuffle so that each text is shuffled only once.
    rendered = numbered.withColumn(
        "parts", transform(coalesce("parts", array()), visitor.visit)
    )

    header_bytes = octet_length("head")
    turn_bytes = header_bytes + _total_byte_length(col("parts")) + len(TURN_END)
    cumulative_window = segment_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_offsets = rendered.withColumn(
        "body_start",
        F.sum(turn_bytes).over(cumulative_window) - turn_bytes + header_bytes,
    )

    spans = transform("parts", _build_span)
    is_trained_role = col("role") == trained_role
    loss_spans = F.filter(
        spans,
        lambda span: is_trained_role & (span["type"] == "text") & (span["length"] > 0),
    )
    attachment_spans = F.filter(spans, lambda span: span["type"] != "text")
    turn = _named_struct(
        place=col("place"),
        text=concat("head", array_join("parts.piece", ""), lit(TURN_END)),
        loss_spans=transform(
            loss_spans, lambda span: span.dropFields("type", "uri", "n_tokens")
        ),
        attachments=transform(attachment_spans, lambda span: span.dropFields("length")),
    )
    turn_tokens = _total(col("parts.n_tokens")) + word_count(col("role")) + len(MARKERS)
    grouped = with_offsets.groupBy("conversation", "segment", "is_split").agg(
        sort_array(collect_list(turn)).alias("turns"),
        F.sum(turn_tokens).alias("n_tokens"),
    )
    return grouped.select(
        "conversation.conv_id",
        "segment",
        "is_split",
        array_join("turns.text", "").alias("text"),
        flatten("turns.loss_spans").alias("loss_spans"),
        flatten("turns.attachments").alias("attachments"),
        "n_tokens",
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into unescaped (role, text) structs. Placeholders remain in the text."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, ROLE_END, 1), lit(len(TURN_START) + 1))
        return _named_struct(
            role=unescape(role), text=unescape(substring_index(turn, ROLE_END, -1))
        )

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_span_text(text: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text that `spans` cover in a formatted conversation."""

    def slice_spans(text_bytes: Column) -> Column:
        return transform(
            spans,
            lambda span: unescape(
                substr(text_bytes, span["start"] + 1, span["length"]).cast("string")
            ),
        )

    # Bind the bytes to a lambda variable so that the cast is evaluated once rather than once per span.
    return array_join(transform(array(text.cast("binary")), slice_spans)[0], "")


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return the sizes and SHA-256 digests of their turns and loss-span text."""
    text, newline = col("text"), lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    text_columns = {
        "said": array_join(lines, ""),
        "trained": extract_span_text(text, col("loss_spans")),
    }
    size_columns = {
        "n_turns": F.size("turns"),
        "formatted_chars": length(text),
        "n_attachments": F.size("attachments"),
    }
    size_columns = {name: size.cast("long") for name, size in size_columns.items()} | {
        "n_tokens": col("n_tokens")
    }
    parsed = formatted.withColumn("turns", parse_turns(text)).withColumns(
        text_columns | size_columns
    )
    # Partial digests cannot be combined, so the segments of a split conversation must be concatenated before hashing.
    concat_exprs = (
        concat_ordered(name, "segment", separator="").alias(name)
        for name in text_columns
    )
    merged = (
        parsed.filter("is_split")
        .groupBy("conv_id")
        .agg(*concat_exprs, *(F.sum(name).alias(name) for name in size_columns))
    )
    conversations = parsed.filter("NOT is_split").select(*merged.columns).union(merged)
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "n_tokens",
    )


def _build_span(part: Column, index: Column) -> Column:
    start = col("body_start") + _total_byte_length(F.slice("parts", 1, index))
    part_fields = {name: part[name] for name in ("type", "uri", "n_tokens")}
    return _named_struct(
        start=start.cast("int"), length=octet_length(part["piece"]), **part_fields
    )


def _total_byte_length(parts: Column) -> Column:
    return _total(transform(parts, lambda part: octet_length(part["piece"])))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
