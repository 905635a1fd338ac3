"""Render conversations for training with round-trip validation, using native Spark expressions.

The grammar is ``conversation = begin turn*`` and ``turn = opener role separator text closer``, where neither role nor
text contains a control token. A control token is escaped by inserting a backslash after its first character, even if
there are already backslashes there. All other backslashes are left unchanged, which preserves code and formulas.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.expressions import evaluate_once

# Special tokens used by common tokenizers and chat templates.
RESERVED_TOKENS = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

_BLOCK_CHARACTERS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters for a chat format, ChatML by default. ``opener`` and ``closer`` must start with a control token.

    After its first character, a control token must not contain whitespace, a backslash, or the first character of any
    control token.
    """

    begin: str = "<s>"
    opener: str = "<|im_start|>"
    separator: str = "\n"
    closer: str = "<|im_end|>\n"
    controls: Sequence[str] = ("<|im_start|>", "<|im_end|>", *RESERVED_TOKENS)

    def __post_init__(self) -> None:
        forbidden = re.compile(
            rf"[\s\\{re.escape(''.join(token[0] for token in self.controls))}]"
        )
        if any(
            len(token) < 2 or forbidden.search(token[1:]) for token in self.controls
        ):
            raise ValueError(
                "control strings could overlap or clash with their escapes"
            )
        if not all(
            delimiter.startswith(tuple(self.controls))
            for delimiter in (self.opener, self.closer)
        ):
            raise ValueError("opener and closer must begin with a control string")
        if not re.match(r"[^\w.*%+-]", self.separator):
            raise ValueError(
                "the separator must begin with a character that an encoded role cannot hold"
            )

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        pattern = "|".join(
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by ``escape``."""
        pattern = "|".join(
            rf"\\(?<={re.escape(c[0])}\\)(?=\\*+{re.escape(c[1:])})"
            for c in self.controls
        )
        return F.when(
            text.contains("\\"), F.regexp_replace(text, pattern, "")
        ).otherwise(text)

    def render(self, turn: Column) -> Column:
        """Render one turn from a ``(role, text)`` struct. No escaping is applied."""
        return F.concat(
            F.lit(self.opener),
            turn["role"],
            F.lit(self.separator),
            turn["text"],
            F.lit(self.closer),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a conversation into an array of ``(role, text)`` structs. Malformed turns are null."""
        segments = F.split(formatted, re.escape(self.opener))
        turns = F.transform(F.slice(segments, 2, 2**30), self._parse_turn)
        return F.when(
            formatted.startswith(self.begin + self.opener) | (formatted == self.begin),
            turns,
        )

    def _parse_turn(self, segment: Column) -> Column:
        role = F.substring_index(segment, self.separator, 1)
        text_offset = F.length(role) + len(self.separator)
        length = F.length(segment) - text_offset - len(self.closer)
        body = F.substring(segment, 1, text_offset + length)
        well_formed = (
            segment.endswith(self.closer)
            & (length >= 0)
            & ~evaluate_once(body, self._holds_control)
        )
        text = self.unescape(F.substring(segment, text_offset + 1, length))
        return F.when(
            well_formed,
            F.struct(F.try_url_decode(role).alias("role"), text.alias("text")),
        )

    def _holds_control(self, text: Column) -> Column:
        return F.exists(F.lit(list(self.controls)), lambda token: text.contains(token))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render the rows ``(conv_id, turn, role, text)`` as ``(conv_id, part, formatted, loss_spans, n_escaped)``.

    Each turn is rendered without escaping and parsed back. If it does not round-trip, its text is escaped and, if still
    needed, its role is URL-encoded. The full conversation is then parsed and compared with its source, and the job
    fails on a mismatch. ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of the text
    of each ``trained_role`` turn.

    Each conversation is aggregated into one value, so it must fit in a task's memory. For skewed data where one
    conversation can account for a large share of the rows, set ``turns_per_part`` to split conversations by turn number
    into separately rendered parts.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), then by role and text, and
    duplicates are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    returns no rows.
    """
    source = F.struct(
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        )
    )
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    prepared = turns.select(
        "conv_id", part.alias("part"), "turn", source.alias("source")
    )
    prepared = prepared.select(
        "*",
        F.explode(F.array(_escape_if_needed(F.col("source"), template))).alias(
            "escaped"
        ),
    )

    output_turn = F.coalesce("escaped", "source")
    window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "source"
    )
    stop = F.sum(F.length(template.render(output_turn))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = prepared.withColumn("stop", len(template.begin) + stop)
    conversations = with_offsets.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("stop", "source", "escaped"))).alias(
            "turns"
        ),
        F.count("escaped").alias("n_escaped"),
    )

    def get_output_turn(turn: Column) -> Column:
        return F.coalesce(turn["escaped"], turn["source"])

    def to_loss_span(turn: Column) -> Column:
        length = F.length(get_output_turn(turn)["text"]).cast("long")
        return F.struct(
            (turn["stop"] - len(template.closer) - length).alias("start"),
            length.alias("length"),
        )

    def validate_round_trip(formatted: Column) -> Column:
        message = F.format_string(
            "conversation %s does not read back as it was", F.col("conv_id")
        )
        return F.when(
            template.parse(formatted) == F.col("turns.source"), formatted
        ).otherwise(F.raise_error(message))

    rendered = F.concat_ws(
        "",
        F.lit(template.begin),
        F.transform("turns", lambda t: template.render(get_output_turn(t))),
    )
    loss_turns = F.filter("turns", lambda turn: turn["source"]["role"] == trained_role)
    return conversations.select(
        "conv_id",
        "part",
        evaluate_once(rendered, validate_round_trip).alias("formatted"),
        F.transform(loss_turns, to_loss_span).alias("loss_spans"),
        "n_escaped",
    )


def extract_span_texts(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each span.

    Seeking to a code point requires a scan from the start of the string, so the text is first split into fixed-size
    blocks.
    """

    def extract_from_blocks(blocks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_block, n_blocks = (
                F.floor(span[name] / _BLOCK_CHARACTERS).cast("int")
                for name in ("start", "length")
            )
            chunk = F.array_join(F.slice(blocks, first_block + 1, n_blocks + 2), "")
            return template.unescape(
                F.substring(
                    chunk, span["start"] % _BLOCK_CHARACTERS + 1, span["length"]
                )
            )

        return F.transform(spans, extract_span)

    return evaluate_once(
        F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}+"), 0),
        extract_from_blocks,
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit metrics for ``format_conversations`` output from the rendered text and loss spans alone.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the text in all loss spans, unescaped and joined without a separator.
    """
    parsed = formatted.select(
        "conv_id",
        template.parse(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_span_texts(F.col("formatted"), F.col("loss_spans"), template), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def _escape_if_needed(source: Column, template: ChatTemplate) -> Column:
    """Return the turn with the minimum escaping needed to round-trip, or null if it needs none."""

    def round_trips(candidate: Column) -> Column:
        return template.parse(
            F.concat(F.lit(template.begin), template.render(candidate))
        ).eqNullSafe(F.array(source))

    def encode_role_if_needed(text_escaped: Column) -> Column:
        role_encoded = text_escaped.withField("role", F.url_encode(source["role"]))
        return F.when(round_trips(text_escaped), text_escaped).otherwise(role_encoded)

    text_escaped = source.withField("text", template.escape(source["text"]))
    return F.when(
        ~round_trips(source), evaluate_once(text_escaped, encode_role_if_needed)
    )
