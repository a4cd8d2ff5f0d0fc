"""Format conversations for fine-tuning, with a loss mask aligned by character offsets.

Each conversation is rendered in full and tokenized once, so its tokens match what the model sees
at inference time. The mask is computed by intersecting turn spans with token spans.
"""

import codecs
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.batches import map_rows
from viewlake.llm.corpus import null_to_empty
from viewlake.llm.tokenization import SharedTokenizer

EXAMPLE_SCHEMA = """conv_id bigint, formatted string, token_ids array<int>,
    token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a turn's role and text. Each marker is encoded as a single token.

    Roles and texts are escaped so they cannot terminate or inject a turn: backslashes are doubled,
    and a backslash is inserted after the first character of each marker and `reserved` string.
    """

    begin_turn: str = "<turn>"
    begin_text: str = "<text>"
    end_turn: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<|startoftext|>")

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"<[^<>\\]+>", token)
            for token in (*self.markers, *self.reserved)
        ):
            raise ValueError("control strings must have the form <name>")

    @property
    def markers(self) -> list[str]:
        """The three markers, in the order they appear in a turn."""
        return [self.begin_turn, self.begin_text, self.end_turn]

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in `text`."""
        suffixes = "|".join(
            re.escape(token[1:]) for token in (*self.markers, *self.reserved)
        )
        return F.regexp_replace(text, rf"\\|<(?={suffixes})", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array with one (`role`, `text`) struct per turn."""
        turn_pattern = F.lit("(?s)" + "(.*?)".join(map(re.escape, self.markers)))
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    *,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    loss_on_end_marker: bool = False,
) -> DataFrame:
    """Build one `EXAMPLE_SCHEMA` row per conversation from `conv_id`, `turn`, `role` and `text`.

    Token offsets are zero-based code point positions in `formatted`. The loss mask covers the text
    of turns whose role is in `loss_roles`. With `loss_on_end_marker`, it also covers their end
    markers, so the model learns when to stop.

    Every input row is a turn, including duplicates. Turns are ordered by `turn` (nulls last), then
    by role and text. Null roles and texts become empty strings, and rows with a null `conv_id`
    form one conversation. Other columns are ignored. Each conversation becomes a single output
    row, so it must fit in one task's memory.
    """
    shared_tokenizer = SharedTokenizer(turns_df.sparkSession, tokenizer_path)
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )
    escaped_turns = F.transform(
        sorted_turns,
        lambda turn: F.array(template.escape(turn.role), template.escape(turn.text)),
    )
    conversations_df = turns_df.groupBy(F.col("conv_id").cast("bigint")).agg(
        escaped_turns
    )
    suffix_len = len(template.end_turn) if loss_on_end_marker else 0

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = shared_tokenizer.load()
        tokenizer.add_special_tokens(template.markers)
        for conv_id, turns in rows:
            formatted, spans = _render_conversation(template, turns)
            loss_spans = [
                (start, end + suffix_len)
                for turn_role, start, end in spans
                if turn_role in loss_roles
            ]
            encoding = tokenizer.encode(formatted, add_special_tokens=False)
            starts, ends = np.array(encoding.offsets, np.int32).T.copy()
            ids = np.array(encoding.ids, np.int32)
            yield conv_id, formatted, ids, starts, ends, overlapping_tokens(
                starts, ends, loss_spans
            )

    return map_rows(conversations_df, tokenize_partition, EXAMPLE_SCHEMA)


def overlapping_tokens(
    starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of tokens overlapping any of the half-open `spans`. Tokens must be sorted."""
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        if start < end:
            mask[
                ends.searchsorted(start, "right") : starts.searchsorted(end, "left")
            ] = True
    return mask


def extract_loss_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Return the unescaped text that contributes to the loss in an `EXAMPLE_SCHEMA` row."""

    def get_span_boundaries(offsets_col: str, direction: int) -> Column:
        def is_boundary(_: Column, i: Column) -> Column:
            return F.get("loss_mask", i) & ~F.get(
                "loss_mask", i + direction
            ).eqNullSafe(True)

        return F.filter(offsets_col, is_boundary)

    def extract_spans(utf32_bytes: Column) -> Column:
        def decode_span(start: Column, end: Column) -> Column:
            span_bytes = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            # Decoding strips a leading BOM, so prepend one to preserve any BOM in the span itself.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

        return F.zip_with(
            get_span_boundaries("token_starts", -1),
            get_span_boundaries("token_ends", 1),
            decode_span,
        )

    # UTF-32 is fixed-width, so a span can be sliced without scanning the preceding text.
    # Wrapping it in a single-element array avoids re-encoding the text for each span.
    encoded_array = F.array(F.encode("formatted", "UTF-32"))
    return template.unescape(
        F.array_join(F.transform(encoded_array, extract_spans)[0], "")
    )


def _render_conversation(
    template: ChatTemplate, turns: list[list[str]]
) -> tuple[str, list[tuple]]:
    """Return the rendered conversation and a (role, start, end) span for each turn's text."""
    parts, spans, offset = [], [], 0
    for role, text in turns:
        header = template.begin_turn + role + template.begin_text
        start = offset + len(header)
        spans.append((role, start, start + len(text)))
        parts.append(header + text + template.end_turn)
        offset += len(parts[-1])
    return "".join(parts), spans
