"""Chat formatting: render conversations of typed content parts as training text with a loss mask.

A formatted conversation looks like this, without the line break::

    <s><|role|>user<|content|>What is this? <|image_1|></s>
    <|role|>assistant<|content|>A cat.</s>

Only built-in Spark functions are used. Turns are shuffled once, except in conversations too large for a single task.
"""

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    format_string,
    inline_outer,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from askmill.llm.steps import evaluate_once
from askmill.operators.ordered import add_blockwise_prefix_sums
from askmill.operators.skew import find_hot_keys

PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
BEGIN = "<s>"
ROLE = "<|role|>"
CONTENT = "<|content|>"
END = "</s>"
# Strings that must always be escaped in text: template markers and special tokens reserved by common tokenizers.
CONTROL_STRINGS = ("<|", BEGIN, END, "[INST]", "[/INST]")

_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class PartVisitor:
    """Maps each content part to its ``kind``, ``text`` (text parts only) and expanded token count, ``tokens``.

    Null or negative sizes default to one patch, second or page. Subclass to customize token counting.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Unknown types are treated as documents if they have a ``uri``, else as text."""
        return (
            when(part["type"] == "text", self.text(part))
            .when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(
                (part["type"] == "document") | part["uri"].isNotNull(),
                self.document(part),
            )
            .otherwise(self.text(part))
        )

    def text(self, part: Column) -> Column:
        """Estimate one token per alphanumeric run and one for every other non-whitespace character."""
        text = coalesce(part["text"], lit(""))
        return _make_part_struct(
            "text", regexp_count(text, lit(r"[\p{L}\p{N}]+|\S")), text
        )

    def image(self, part: Column) -> Column:
        """Count one token per square image patch, including partial patches."""
        patch_cols, patch_rows = (
            _ceil_or_default(part[dim] / self.patch_pixels, default=1)
            for dim in ("width", "height")
        )
        return _make_part_struct("image", patch_cols * patch_rows)

    def audio(self, part: Column) -> Column:
        """Count a fixed number of tokens per second."""
        return _make_part_struct(
            "audio",
            _ceil_or_default(
                part["seconds"] * self.tokens_per_second, default=self.tokens_per_second
            ),
        )

    def document(self, part: Column) -> Column:
        """Count a fixed number of tokens per page."""
        return _make_part_struct(
            "document",
            _ceil_or_default(part["pages"], default=1) * self.tokens_per_page,
        )


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    null_fields = (
        lit(None).alias(name) for name in ("uri", "width", "height", "seconds", "pages")
    )
    return array(struct(lit("text"), text, *null_fields).cast(PART_TYPE))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, parts``, where ``parts`` is an array of ``PART_TYPE``.

    Returns ``conv_id, text, n_turns, n_tokens, loss_spans, attachments``. Placeholders are numbered sequentially in
    the text, and ``attachments`` lists each one's ``start, kind, uri, tokens`` in that order. ``loss_spans`` holds the
    zero-based ``start`` and ``length``, in code points, of each text part from ``loss_role``. Markers and placeholders
    are excluded from the loss. ``n_tokens`` counts markers and roles as one token each.

    Each output row is built by a single task. If conversations may be too long for that, ``turns_per_segment`` splits
    them into segments of that many turns, formatted independently and numbered from 0 in an extra ``segment`` column.
    An oversized conversation is then distributed across all tasks, even if its turn numbers have gaps, ties or nulls.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and parts. Duplicate rows are separate turns.
    A null role, text, part or parts array is treated as empty. Rows with a null ``conv_id`` form one conversation.
    Texts are never truncated. Empty input produces empty output.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        when(size("parts") > 0, col("parts"))
        .otherwise(text_parts(lit("")))
        .alias("parts"),
    )
    sort_keys = [asc_nulls_last("turn"), "role", "parts"]
    turn_index = row_number().over(Window.partitionBy("conv_id").orderBy(sort_keys)) - 1
    format_turns = partial(
        _format_turns,
        visitor=visitor,
        loss_role=loss_role,
        turns_per_segment=turns_per_segment,
    )
    hot_keys = find_hot_keys(normalized, "conv_id") if turns_per_segment else None
    if not hot_keys:
        return format_turns(normalized.withColumn("earlier", turn_index))
    regular_turns = normalized.filter(~hot_keys.is_hot).withColumn(
        "earlier", turn_index
    )
    skewed_turns = add_blockwise_prefix_sums(
        normalized.filter(hot_keys.is_hot), hot_keys.key, sort_keys, {"earlier": lit(1)}
    )
    return format_turns(regular_turns).union(format_turns(skewed_turns))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns``, the parsed ``role`` and ``text`` of each turn, and ``loss_text``, the text in the loss spans.

    Both are unescaped, so they match the input exactly if formatting was lossless.
    """

    def parse_turn(turn: Column) -> Column:
        content = substring_index(substring_index(turn, CONTENT, -1), END, 1)
        return struct(
            unescape(substring_index(turn, CONTENT, 1)).alias("role"),
            unescape(content).alias("text"),
        )

    def extract_span(span: Column) -> Column:
        first_chunk = floor(span["start"] / _CHUNK_SIZE)
        offset = span["start"] % _CHUNK_SIZE
        span_chunks = F.slice(
            "chunks",
            (first_chunk + 1).cast("int"),
            ceil((offset + span["length"]) / _CHUNK_SIZE).cast("int"),
        )
        return unescape(
            substring(
                array_join(span_chunks, ""), (offset + 1).cast("int"), span["length"]
            )
        )

    # Indexing by code point scans from the start of the string, so look up spans in fixed-size chunks instead.
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    turns = F.filter(split("text", re.escape(ROLE)), lambda _, index: index > 0)
    new_columns = {
        "turns": transform(turns, parse_turn),
        "loss_text": array_join(transform("loss_spans", extract_span), ""),
    }
    return (
        formatted.withColumn("chunks", evaluate_once(chunks))
        .withColumns(new_columns)
        .drop("chunks")
    )


def escape(text: Column) -> Column:
    """Escape each control string by inserting a backslash after its first character.

    A control string prefix at the end of the text is also escaped, since the next part could complete it. An existing
    backslash in the escape position is doubled. All other text is unchanged.
    """
    suffixes_by_char: dict[str, list[str]] = {}
    for control in CONTROL_STRINGS:
        partial_suffixes = (
            re.escape(control[1:end]) + r"\z" for end in range(1, len(control))
        )
        suffixes_by_char.setdefault(control[0], [r"\\"]).extend(
            (re.escape(control[1:]), *partial_suffixes)
        )
    pattern = "|".join(
        f"{re.escape(first_char)}(?={'|'.join(suffixes)})"
        for first_char, suffixes in suffixes_by_char.items()
    )
    return regexp_replace(text, pattern, r"$0\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    for first_char in sorted({control[0] for control in CONTROL_STRINGS}):
        text = replace(text, lit(first_char + "\\"), lit(first_char))
    return text


def _format_turns(
    turns: DataFrame,
    visitor: PartVisitor,
    loss_role: str,
    turns_per_segment: int | None,
) -> DataFrame:
    """Format turns whose ``earlier`` column holds their zero-based index within the conversation."""
    group_keys = ["conv_id"]
    turn_index = col("earlier")
    if turns_per_segment:
        turns = turns.withColumn("segment", floor(turn_index / turns_per_segment))
        group_keys = [*group_keys, "segment"]
        turn_index = turn_index % turns_per_segment
    parts = (
        turns.withColumns({"turn": turn_index + 1, "last": size("parts") - 1})
        .select(
            *group_keys,
            "turn",
            "role",
            "last",
            posexplode_outer("parts").alias("place", "part"),
        )
        .select("*", "part.uri", inline_outer(array(visitor.visit(col("part")))))
        .drop("part")
    )

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    is_text = col("kind") == "text"
    n_turns = F.max("turn").cast("long")
    is_loss_span = is_text & (col("role") == loss_role) & (col("body") != "")
    fragments = collect_sorted(
        lit(True), "place", concat("head", "body", "tail").alias("piece")
    )["piece"]
    conversations = _render_parts(parts, group_keys).groupBy(group_keys)
    return conversations.agg(
        array_join(fragments, "").alias("text"),
        n_turns.alias("n_turns"),
        (1 + 4 * n_turns + F.sum("tokens")).alias("n_tokens"),
        collect_sorted(is_loss_span, length("body").alias("length")).alias(
            "loss_spans"
        ),
        collect_sorted(~is_text, "kind", "uri", "tokens").alias("attachments"),
    )


def _render_parts(parts: DataFrame, group_keys: list[str]) -> DataFrame:
    """Render each part as ``head``, ``body`` and ``tail``, and compute the body's ``start`` offset in the full text."""
    running_window = (
        Window.partitionBy(group_keys)
        .orderBy("turn", "place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_text = col("kind") == "text"
    placeholder = format_string(
        "<|%s_%d|>", "kind", count_if(~is_text).over(running_window)
    )
    turn_prefix = when(col("turn") == 1, BEGIN + ROLE).otherwise(ROLE)
    rendered = parts.withColumns(
        {
            "head": when(
                col("place") == 0,
                concat(turn_prefix, escape(col("role")), lit(CONTENT)),
            ).otherwise(""),
            "body": when(is_text, escape(col("text"))).otherwise(placeholder),
            "tail": when(col("place") == col("last"), END).otherwise(""),
        }
    ).drop("text")
    body_tail_length = length("body") + length("tail")
    return rendered.withColumn(
        "start",
        F.sum(length("head") + body_tail_length).over(running_window)
        - body_tail_length,
    )


def _make_part_struct(kind: str, tokens: Column, text: Column | None = None) -> Column:
    text = lit(None).cast("string") if text is None else text
    return struct(
        lit(kind).alias("kind"), text.alias("text"), tokens.cast("long").alias("tokens")
    )


def _ceil_or_default(value: Column, default: int) -> Column:
    return when(value.between(0, 1 << 31), ceil(value)).otherwise(default)
