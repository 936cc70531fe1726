"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    zip_with,
)

from tallyhouse.llm.arrays import sizes_to_offsets
from tallyhouse.llm.frames import annotate


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    The control strings are these markers plus ``reserved``, the special tokens of common
    tokenizers. In a role or text, each is escaped with a backslash after its first character, and
    backslashes are doubled. This prevents marker injection and is fully reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        markers = self.control_strings[:3]
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "The first character of a marker may not occur later in a marker"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        lookahead = "|".join(map(re.escape, [*self.control_strings, "\\"]))
        return regexp_replace(text, f"(?s)(?={lookahead}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Render each row's ``turns`` and add the ``formatted`` and ``loss_spans`` columns.

    Each span covers the text of one ``trained_role`` turn, in code points with an exclusive end.
    Null roles and texts become empty strings; null or empty ``turns`` give an empty string and no
    spans. Rows are processed independently; existing output columns are replaced.
    """
    turns = coalesce("turns", array())
    roles, texts = (
        transform(turns[name], lambda text: template.escape(coalesce(text, lit(""))))
        for name in ("role", "text")
    )
    start, role_end, end = map(lit, template.control_strings[:3])
    headers = transform(roles, lambda role: concat(start, role, role_end))
    rendered = zip_with(headers, texts, lambda header, text: concat(header, text, end))

    def compute_loss_spans(
        formatted: pa.Array,
        header_sizes: pa.Array,
        sizes: pa.Array,
        is_trained: pa.Array,
    ):
        turn_counts = pc.list_value_length(sizes).to_numpy()
        row_offsets = sizes_to_offsets(turn_counts)
        sizes = sizes.flatten().to_numpy()
        char_offsets = sizes_to_offsets(
            header_sizes.flatten().to_numpy() + sizes + len(template.turn_end)
        )
        ends = (
            char_offsets[1:]
            - np.repeat(char_offsets[row_offsets[:-1]], turn_counts)
            - len(template.turn_end)
        )
        trained_indices = np.flatnonzero(is_trained.flatten())
        spans = pa.StructArray.from_arrays(
            [(ends - sizes)[trained_indices], ends[trained_indices]], ["start", "end"]
        )
        return formatted, pa.ListArray.from_arrays(
            np.searchsorted(trained_indices, row_offsets), spans
        )

    return annotate(
        conversations,
        compute_loss_spans,
        "formatted string, loss_spans array<struct<start: long, end: long>>",
        array_join(rendered, ""),
        transform(headers, length),
        transform(texts, length),
        transform(turns["role"], lambda role: role.eqNullSafe(trained_role)),
    )


def parse_formatted_turns(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``turns`` and ``loss_text`` columns parsed from ``formatted`` and ``loss_spans``.

    ``loss_text`` is the unescaped text of all loss spans, concatenated without a separator. Both
    columns are null if ``formatted`` is null.
    """

    def parse_turn(rendered: Column) -> Column:
        parts = split(
            rendered, f"{re.escape(template.role_end)}|{re.escape(template.turn_end)}"
        )
        role, text = (template.unescape(get(parts, index)) for index in (0, 1))
        return struct(role.alias("role"), text.alias("text"))

    def extract_loss_text(texts: pa.Array, spans: pa.Array) -> tuple:
        loss_texts = [
            text
            and "".join(text[span["start"] : span["end"]] for span in row_spans or [])
            for text, row_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return (loss_texts,)

    segments = split("formatted", re.escape(template.turn_start))
    turns = transform(F.filter(segments, lambda _, index: index > 0), parse_turn)
    annotated = annotate(
        formatted, extract_loss_text, "loss_text string", "formatted", "loss_spans"
    )
    return annotated.withColumns(
        {"turns": turns, "loss_text": template.unescape(col("loss_text"))}
    )
