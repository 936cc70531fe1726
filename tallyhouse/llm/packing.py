"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Each document is assigned to the fill level that minimises the sum, over all levels, of the squared
number of partially filled windows at that level (Csirik et al., "On the Sum-of-Squares Algorithm
for Bin Packing", 2006). This keeps many gap sizes available, so later documents often fit exactly.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import Batches, map_batches
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE
from tallyhouse.operators.tuning import get_shuffle_partitions

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"
_PIECES_PER_BATCH = 1024
_SEQUENCES_PER_SHARD = 1 << 32


def pack(
    tokenized_df: DataFrame,
    capacity: int = 4096,
    min_gap: int = 32,
    shard_documents: int = 4096,
) -> DataFrame:
    """Pack the ``ids`` of each ``doc_id``, as returned by ``tokenize``, into sequences.

    Returns one row per document piece: ``doc_id``, its ``start`` and ``length`` in tokens,
    ``doc_tokens``, ``sequence_id``, its ``offset`` in that sequence, and its ``ids``. Every token
    belongs to exactly one piece, and each sequence is contiguous with at most ``capacity`` tokens.

    Documents are hashed into shards of about ``shard_documents`` rows, and each shard is packed as
    a stream, so the result is independent of the input partitioning. Long documents fill whole
    windows first. Ties go to the fullest window. At the end of a shard, the emptiest windows are
    split to fill gaps of at least ``min_gap`` tokens; set ``min_gap=capacity`` to disable this.

    All rows are packed, including duplicates and rows with a null ``doc_id``. Null or empty ``ids``
    produce no pieces, empty input produces empty output, and other columns are ignored.
    """
    if capacity < 1 or min_gap < 1:
        raise ValueError("The capacity and the smallest gap must be at least 1")
    n_shards = max(1, math.ceil(tokenized_df.count() / shard_documents))
    df = tokenized_df.select(col("doc_id").cast("long"), "ids")
    df = df.withColumn("shard", pmod(xxhash64("doc_id", "ids"), lit(n_shards)))
    column_names = [column.split()[0] for column in _PIECE_SCHEMA.split(",")]

    def pack_partition(batches: Batches) -> Batches:
        pieces = _pack_shards(batches, capacity, min_gap)
        while batch_rows := list(islice(pieces, _PIECES_PER_BATCH)):
            *int_columns, ids = zip(*batch_rows)
            arrays = [pa.array(column, pa.int64()) for column in int_columns]
            yield pa.record_batch(
                [*arrays, pa.array(ids, pa.binary())], [*column_names, "ids"]
            )

    sharded_df = df.repartitionById(
        min(n_shards, get_shuffle_partitions(df)), col("shard").cast("int")
    )
    sorted_df = sharded_df.sortWithinPartitions("shard", "doc_id", "ids")
    return map_batches(sorted_df, pack_partition, f"{_PIECE_SCHEMA}, ids binary")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate the pieces from ``pack`` into one row per ``sequence_id`` for a data loader.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two. ``boundaries`` has the
    offset of each piece, for masking attention across documents.
    """
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    n_tokens = col("n_tokens")
    pad_length = when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    padding = repeat(
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length.cast("int")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.offset").alias("boundaries"),
            concat(ids, unhex(padding)).alias("ids"),
        )
    )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


@dataclass
class Window:
    """A sequence that is being filled."""

    pieces: list[Piece] = field(default_factory=list)
    level: int = 0

    def put(self, piece: Piece) -> "Window":
        self.pieces.append(piece)
        self.level += len(piece.ids)
        return self

    def take(self, max_tokens: int) -> Piece:
        """Remove and return up to ``max_tokens`` tokens from the end of the last piece."""
        piece = self.pieces.pop()
        if len(piece.ids) > max_tokens:
            head, piece = piece.cut(len(piece.ids) - max_tokens)
            self.pieces.append(head)
        self.level -= len(piece.ids)
        return piece


def choose_fill_level(counts: np.ndarray, length: int) -> int:
    """Return the level where a piece minimises the sum of squared ``counts``; 0 opens a new window.

    ``counts`` holds the number of partially filled windows at each level from 0 to the capacity.
    """
    source_counts = counts[: len(counts) - length]
    removal_cost = np.where(
        source_counts > 0, 1 - 2 * source_counts, np.iinfo(counts.dtype).max // 2
    )
    insertion_cost = 2 * counts[length:] + 1
    removal_cost[0] = insertion_cost[-1] = 0
    return len(source_counts) - 1 - int((removal_cost + insertion_cost)[::-1].argmin())


def pack_windows(
    documents: Iterable[Piece], capacity: int, min_gap: int
) -> Iterator[Window]:
    """Pack a stream of documents, yielding each window as soon as it is final."""
    counts = np.zeros(capacity + 1, np.int32)
    open_windows: dict[int, list[Window]] = defaultdict(list)
    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.cut(capacity)
            yield Window().put(head)
        level = choose_fill_level(counts, len(piece.ids))
        window = open_windows[level].pop() if level else Window()
        counts[level] -= level > 0
        if window.put(piece._replace(ids=piece.ids.copy())).level == capacity:
            yield window
        else:
            open_windows[window.level].append(window)
            counts[window.level] += 1

    remaining = deque(
        window for level in sorted(open_windows) for window in open_windows[level]
    )
    while remaining:
        fullest = remaining.pop()
        while remaining and capacity - fullest.level >= min_gap:
            fullest.put(remaining[0].take(capacity - fullest.level))
            if remaining[0].level == 0:
                remaining.popleft()
        yield fullest


def _pack_shards(batches: Batches, capacity: int, min_gap: int) -> Iterator[tuple]:
    rows = (
        (shard, doc_id, np.frombuffer(ids.as_py() or b"", TOKEN_ID_DTYPE))
        for batch in batches
        for shard, doc_id, ids in zip(
            batch["shard"].to_pylist(), batch["doc_id"].to_pylist(), batch["ids"]
        )
    )
    for shard, shard_rows in groupby(rows, key=lambda row: row[0]):
        documents = (
            Piece(doc_id, len(ids), 0, ids) for _, doc_id, ids in shard_rows if len(ids)
        )
        windows = pack_windows(documents, capacity, min_gap)
        for sequence_id, window in enumerate(windows, shard * _SEQUENCES_PER_SHARD):
            offset = 0
            for doc_id, doc_tokens, start, ids in window.pieces:
                yield doc_id, start, len(
                    ids
                ), doc_tokens, sequence_id, offset, ids.tobytes()
                offset += len(ids)
