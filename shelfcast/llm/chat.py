r"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one block::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Roles and texts are escaped by inserting a backslash after every ``<`` that precedes ``|`` or a
backslash. As a result ``<|`` always starts a real marker, input text cannot inject a turn, and
removing the backslash from each ``<\`` restores the text exactly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import let, evaluate_once
from shelfcast.llm.text import null_to_empty

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# Placeholder for a newline in a role, where a literal newline would terminate the block header.
_TURN_SEPARATOR = "<|nl|>"


def escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge each run of consecutive turns with the same role into one ``role, texts`` struct."""
    role_changes = F.transform(
        turns,
        lambda turn, i: F.when(~F.equal_null(turn.role, F.get(turns, i - 1).role), i),
    )

    def build_blocks(starts: Column) -> Column:
        def build_block(start: Column, i: Column) -> Column:
            stop = F.coalesce(F.get(starts, i + 1), F.size(turns))
            texts = F.slice(turns, start + 1, stop - start).text
            return F.struct(turns[start].role.alias("role"), texts.alias("texts"))

        return F.transform(starts, build_block)

    return let(F.array_compact(role_changes), build_blocks)


def _build_segments(blocks: Column, loss_roles: Sequence[str]) -> Column:
    """Build the formatted text as an ordered array of ``text, learned`` segments for markers and turn texts."""

    def make_segment(text: Column, in_loss_mask: Column) -> Column:
        return F.struct(text.alias("text"), in_loss_mask.alias("learned"))

    def format_block(block: Column) -> Column:
        role = F.replace(escape(block.role), F.lit("\n"), F.lit(_TURN_SEPARATOR))
        header = F.concat(F.lit(START), role, F.lit("\n"))

        def format_turn(text: Column, i: Column) -> Column:
            prefix = make_segment(
                F.when(i == 0, header).otherwise(SEPARATOR), F.lit(False)
            )
            return F.array(
                prefix, make_segment(escape(text), block.role.isin(*loss_roles))
            )

        return F.concat(
            F.flatten(F.transform(block.texts, format_turn)),
            F.array(make_segment(F.lit(END), F.lit(False))),
        )

    return F.flatten(F.transform(blocks, format_block))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an accumulator would copy it for every value."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            sums, lambda value, i: value + F.zeroifnull(F.get(sums, i - stride))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
    )


def _loss_spans(segments: Column) -> Column:
    def build_spans(ends: Column) -> Column:
        def build_span(segment: Column, i: Column) -> Column:
            return F.struct(
                (ends.chars[i] - F.length(segment.text)).alias("start"),
                ends.chars[i].alias("end"),
                (ends.octets[i] - F.octet_length(segment.text)).alias("start_byte"),
                ends.octets[i].alias("end_byte"),
            )

        return F.array_compact(
            F.transform(
                segments,
                lambda segment, i: F.when(segment.learned, build_span(segment, i)),
            )
        )

    char_ends = _prefix_sums(
        F.transform(segments, lambda segment: F.length(segment.text))
    )
    byte_ends = _prefix_sums(
        F.transform(segments, lambda segment: F.octet_length(segment.text))
    )
    return let(
        F.struct(char_ends.alias("chars"), byte_ends.alias("octets")), build_spans
    )


def format_chats(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_record: int | None = None,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, text, loss_spans`` records.

    Each turn whose role is in ``loss_roles`` gets one span covering its text, excluding markers. Offsets
    are zero-based and end-exclusive: ``start, end`` in code points and ``start_byte, end_byte`` in UTF-8 bytes.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty. Rows with a null ``conv_id`` form one
    conversation. Texts are never truncated, empty input gives empty output, and other columns are ignored.

    Each conversation is aggregated into a single value in one shuffle. If a conversation may be too large
    for one task, set ``turns_per_record`` to put each range of that many turn numbers in its own ``part``.
    """
    part = (
        F.floor(F.col("turn") / turns_per_record)
        if turns_per_record
        else F.lit(0).cast("bigint")
    )
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    chats = turns.select("conv_id", part.alias("part"), turn.alias("turn")).groupBy(
        "conv_id", "part"
    )
    chats = chats.agg(
        let(F.sort_array(F.collect_list("turn")), _merge_consecutive_turns).alias(
            "blocks"
        )
    )
    chats = chats.select(
        "conv_id",
        "part",
        evaluate_once(_build_segments(F.col("blocks"), loss_roles)).alias("pieces"),
    )
    text = F.array_join("pieces.text", "")
    spans = _loss_spans(F.col("pieces"))
    return chats.select(
        "conv_id", "part", text.alias("text"), spans.alias("loss_spans")
    )


def parse_chat(text: Column | str) -> Column:
    """Parse a formatted text into an array of ``role, text`` turns. This is the inverse of ``format_chats``."""

    def parse_block(parts: Column) -> Column:
        role = F.replace(
            F.substr(parts[0], F.lit(len(START) + 1)),
            F.lit(_TURN_SEPARATOR),
            F.lit("\n"),
        )
        texts = F.split(parts[1], re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(
                unescape(role).alias("role"), unescape(text).alias("text")
            ),
        )

    blocks = F.array_remove(F.split(text, re.escape(END)), "")
    return F.flatten(
        F.transform(blocks, lambda block: let(F.split(block, "\n", 2), parse_block))
    )


def extract_span_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span. Uses byte offsets, which unlike character offsets seek in constant time."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            F.substr(data, span.start_byte + 1, span.end_byte - span.start_byte).cast(
                "string"
            )
        )

    return let(
        text.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )


def audit_chats(chats: DataFrame) -> DataFrame:
    """Compute counts and checksums for the output of ``format_chats``, using only its text and spans.

    ``n_turns`` and ``turns_sha256`` cover the parsed turns, each serialised as its role and its text on
    separate lines. ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss
    mask. ``formatted_chars`` is the length of the formatted text.
    """
    loss_text = F.array_join(extract_span_texts(F.col("text"), F.col("loss_spans")), "")
    chats = chats.withColumn("learned", evaluate_once(loss_text)).withColumn(
        "turns", evaluate_once(parse_chat("text"))
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return chats.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
