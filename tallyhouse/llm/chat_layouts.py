"""Normalise chat records with different JSON layouts into canonical turns.

A record's fingerprint is a hash of its nested field paths. The first time a task sees a
fingerprint, it selects the declared layout matching those paths and caches it for all records with
that fingerprint. Count the unmatched fingerprints to find out which layouts to add next.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from tallyhouse.llm.frames import annotate, materialize_and_clean_shuffle
from tallyhouse.operators.aggregates import nulls_last_key

TURNS_TYPE = "array<struct<role: string, text: string>>"
_FINGERPRINT_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class Turn:
    """Rule that builds one turn with a fixed ``role`` from the ``fields`` present in a record.

    Non-empty fields are joined with a blank line. No turn is emitted if all fields are missing.
    """

    role: str
    fields: tuple[str, ...]

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        texts = [
            _extract_text(value)
            for path in self.fields
            for value in _values(record, path)
        ]
        if texts:
            yield self.role, "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class Message:
    """Rule that reads one turn from the ``role`` and ``text`` paths, resolving role ``aliases``."""

    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        role, text = (
            "".join(map(_extract_text, _values(record, path)))
            for path in (self.role, self.text)
        )
        yield self.aliases.get(role, role), text


@dataclass(frozen=True)
class ForEach:
    """Rule that applies nested ``rules`` to each element at ``path``."""

    path: str
    rules: tuple["Turn | Message | Each", ...]

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        for element in _values(record, self.path):
            for rule in self.rules:
                yield from rule.read(element)


@dataclass(frozen=True)
class Layout:
    """Parsing rules for records that contain all the ``required`` paths.

    Paths use dot notation for nested fields and ``[]`` for list elements.
    """

    name: str
    required: tuple[str, ...]
    rules: tuple[Turn | Message | ForEach, ...]


_SYSTEM = Turn("system", ("system",))
_SPEAKERS = {"human": "user", "gpt": "assistant"}

# Common layouts of instruction and chat datasets. The first match is used.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM, ForEach("messages[]", (Message("role", "content"),))),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (_SYSTEM, ForEach("conversations[]", (Message("from", "value", _SPEAKERS),))),
    ),
    Layout(
        "parts",
        ("contents[].role", "contents[].parts[].text"),
        (
            ForEach(
                "contents[]", (Message("role", "parts[].text", {"model": "assistant"}),)
            ),
        ),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
    ),
    Layout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM,
            ForEach(
                "history[]",
                (Turn("user", ("prompt",)), Turn("assistant", ("response",))),
            ),
            Turn("user", ("prompt",)),
            Turn("assistant", ("completion", "response")),
        ),
    ),
)


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON object in ``record`` and add ``fingerprint``, ``layout`` and ``turns``.

    Null roles and texts become empty strings. Lists of content parts are concatenated, and other
    non-text content is serialised as JSON. Records matching no layout keep their row and
    fingerprint, with null layout and turns; records that are null or not valid JSON objects also
    get a null fingerprint. Rows are processed independently; existing output columns are replaced.
    """
    layout_cache: dict[str, Layout | None] = {}

    def parse_record(raw_json: str | None) -> tuple:
        try:
            record = json.loads(raw_json or "null")
        except (ValueError, RecursionError):
            record = None
        if not isinstance(record, dict):
            return None, None, None
        paths = field_paths(record)
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) == _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            matching = (
                layout for layout in layouts if paths.issuperset(layout.required)
            )
            layout_cache[fingerprint] = next(matching, None)
        if (layout := layout_cache[fingerprint]) is None:
            return fingerprint, None, None
        turns = [turn for rule in layout.rules for turn in rule.read(record)]
        return fingerprint, layout.name, turns

    def parse_batch(raw_json: pa.Array) -> Iterator:
        return zip(*map(parse_record, raw_json.to_pylist()))

    output_schema = f"fingerprint string, layout string, turns {TURNS_TYPE}"
    return annotate(records, parse_batch, output_schema, "record")


def collect_turns(df: DataFrame, part_turns: int = 1024) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``turns`` arrays.

    A conversation becomes one row with a null ``part``. If it exceeds ``part_turns`` rows, it is
    sorted across partitions and split into parts of at most that size, even if all rows share a
    turn number, so it never has to fit in one task. Concatenating the formatted parts in ``part``
    order gives exactly the full formatted conversation; ``part`` is only a sort key.

    Turns are sorted by number (nulls last), then role and text. Duplicates are kept, null roles and
    texts become empty strings, rows with a null ``conv_id`` are dropped, and other columns ignored.
    """
    message = struct(
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    )
    sortable_turn = struct(
        nulls_last_key("turn").alias("place"), message.alias("said")
    ).alias("placed")
    df = df.select("conv_id", sortable_turn).dropna(subset="conv_id")
    long_conversations = materialize_and_clean_shuffle(
        df.groupBy("conv_id").count().filter(col("count") > part_turns)
    )
    chunked_turns = materialize_and_clean_shuffle(
        df.join(long_conversations, "conv_id", "left_semi")
        .orderBy("conv_id", "placed")
        .withColumn("part", expr(f"monotonically_increasing_id() DIV {part_turns:d}"))
    )
    return (
        df.join(long_conversations, "conv_id", "left_anti")
        .unionByName(chunked_turns, allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("placed"))["said"].alias("turns"))
    )


def field_paths(record: dict) -> set[str]:
    """Return all field paths at any depth, ignoring field order, values and list lengths."""
    paths, stack = set(), list(record.items())
    while stack:
        path, value = stack.pop()
        paths.add(path)
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return paths


def _values(record: Any, path: str) -> list:
    nodes = [record]
    for segment in path.split("."):
        name = segment.removesuffix("[]")
        nodes = [
            node[name] for node in nodes if isinstance(node, dict) and name in node
        ]
        if segment != name:
            nodes = [
                element for node in nodes if isinstance(node, list) for element in node
            ]
    return nodes


def _extract_text(value: Any) -> str:
    parts = value if isinstance(value, list) else [value]
    parts = [
        part.get("text", part) if isinstance(part, dict) else part for part in parts
    ]
    texts = (
        part if isinstance(part, str) else json.dumps(part, ensure_ascii=False)
        for part in parts
        if part is not None
    )
    # JSON can contain unpaired surrogates, which are invalid in a UTF-8 column.
    return "".join(texts).encode(errors="replace").decode()
