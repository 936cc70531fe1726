"""Compute content digests of formatted conversations for validation against their sources."""

import hashlib
from collections.abc import Iterable
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.chat_template import ChatTemplate, parse_formatted_turns
from tallyhouse.llm.frames import Batches, map_batches

_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_ROWS_PER_BATCH = 4096


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute sizes and SHA-256 digests of the turns and loss-span text for each ``conv_id``.

    Content is read only from ``formatted`` and ``loss_spans``. A turn is hashed as its role and
    text, each followed by a newline. Unsplit conversations (null ``part``) are hashed before the
    shuffle; split ones are hashed incrementally in part order. Empty input returns no rows.
    """
    newline = lit("\n")
    is_unsplit = col("part").isNull()
    lines = transform("turns", lambda t: concat(t["role"], newline, t["text"], newline))

    def digest_or_text(name: str, text: Column) -> Column:
        return when(is_unsplit, sha2(text, 256)).otherwise(text).alias(name)

    parts = parse_formatted_turns(formatted, template).select(
        col("conv_id").cast("long"),
        "part",
        size("turns").alias("n_turns"),
        digest_or_text("turns_sha256", array_join(lines, "")),
        length("loss_text").alias("loss_chars"),
        digest_or_text("loss_sha256", col("loss_text")),
        length("formatted").alias("formatted_chars"),
    )
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _merge_parts(group) for _, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_batches(sorted_parts, digest_partition, _DIGEST_SCHEMA)


def _merge_parts(parts: Iterable[dict]) -> dict:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    hashers = {name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")}
    for part in parts:
        if part["part"] is None:
            return part
        counts = {name: count + part[name] for name, count in counts.items()}
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return (
        part | counts | {name: hasher.hexdigest() for name, hasher in hashers.items()}
    )
