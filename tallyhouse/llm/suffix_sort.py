"""A distributed merge sort of the anchored suffixes of a corpus.

Tasks sort their suffixes into runs and send each bucket a front-coded segment of every run. A
bucket merges its segments with a loser tree, which also yields their LCP array. Suffixes with the
same seed go to the same bucket.

Three optimizations control bucket and segment sizes without affecting the results:

- Byte-identical suffixes are deduplicated, and only the earliest is shuffled. The others are
  forwarded as known duplicate spans (``settled``).
- A hot seed, shared by too many distinct suffixes, would cause skew. Each window of those suffixes
  becomes a separate suffix and is hash-partitioned on all its bytes.
- If the number of buckets exceeds the fan-out, runs are split by bucket range. Intermediate merge
  stages combine each range's segments into longer runs and split those into narrower ranges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, count_distinct, desc, lit, pmod, xxhash64

from tallyhouse.llm.anchors import AnchoredText, Anchors, context_width, hash_rows
from tallyhouse.llm.arrays import merge_spans, run_offsets, splitmix64, is_duplicate
from tallyhouse.llm.frames import Batches, map_batches, materialize_and_clean_shuffle
from tallyhouse.llm.sorted_runs import Run, front_encode, front_decode, merge_runs
from tallyhouse.operators.tuning import get_shuffle_partitions

# Each row holds either a run segment for a range of buckets, or known duplicate spans.
_RUN_SEGMENT_SCHEMA = (
    "range long, numbers binary, tails binary, contexts binary, settled binary"
)
_RUN_SEGMENT_ARROW_SCHEMA = pa.schema(
    {"range": pa.int64()}
    | dict.fromkeys(["numbers", "tails", "contexts", "settled"], pa.binary())
)
_RUN_BYTES = 32 << 20
_SAMPLE_STRIDE = 64
_MAX_HOT_SEEDS = 100_000


@dataclass(frozen=True)
class BucketSizing:
    """Target number of suffixes per bucket and maximum number of segments per run."""

    bucket_suffixes: int = 200_000
    fan_out: int = 8192


def shuffle_suffixes(
    texts: DataFrame, window: int, sizing: BucketSizing
) -> GroupedData:
    """Return run segments grouped by bucket, for ``MergedRun``. Every ``doc_id`` must be unique."""
    num_buckets, hot_seeds = plan_buckets(texts, window, sizing)
    num_levels = max(1, math.ceil(math.log(num_buckets, sizing.fan_out)))
    widths = [
        math.ceil(num_buckets ** (1 / num_levels)) ** level
        for level in reversed(range(num_levels))
    ]

    def group_segments(segments: DataFrame, width: int) -> GroupedData:
        """Salt each range into as many merge groups as it has buckets."""
        salt = pmod(xxhash64("numbers", "settled"), lit(width))
        keyed_segments = segments.withColumn(
            "merge", (col("range") * width + salt).cast("int")
        )
        return keyed_segments.repartitionById(
            get_shuffle_partitions(texts), "merge"
        ).groupBy("merge")

    def generate_segments(batches: Batches) -> Batches:
        for batch in batches:
            for suffixes in _iter_anchored_suffixes(
                batch, window, num_buckets, hot_seeds
            ):
                unique_suffixes, duplicate_spans = suffixes.without_copies()
                yield _split_run(
                    unique_suffixes.sorted(), duplicate_spans, widths[0], num_buckets
                )

    def add_merge_stage(segments: DataFrame, width: int, next_width: int) -> DataFrame:
        def merge_and_split(table: pa.Table) -> pa.Table:
            merged = MergedRun(table, window)
            unique_suffixes, duplicate_spans = merged.decoded().without_copies()
            return pa.table(
                _split_run(
                    unique_suffixes,
                    np.hstack([duplicate_spans, merged.settled]),
                    next_width,
                    num_buckets,
                )
            )

        return group_segments(segments, width).applyInArrow(
            merge_and_split, _RUN_SEGMENT_SCHEMA
        )

    # A retried task must produce the same runs, as other tasks may have read part of the first
    # attempt's output.
    segments = map_batches(
        texts.sortWithinPartitions("doc_id"), generate_segments, _RUN_SEGMENT_SCHEMA
    )
    for width, next_width in zip(widths, widths[1:]):
        segments = add_merge_stage(segments, width, next_width)
    return group_segments(segments, 1)


def plan_buckets(
    texts: DataFrame, window: int, sizing: BucketSizing
) -> tuple[int, np.ndarray]:
    """Sample the texts and return the bucket count and the sorted hashes of the hot seeds."""
    sample = materialize_and_clean_shuffle(
        map_batches(
            texts, partial(_sample_anchor_hashes, window), "seed long, record long"
        )
    )
    estimated_suffixes = sample.count() * _SAMPLE_STRIDE
    num_partitions = get_shuffle_partitions(texts)
    num_buckets = num_partitions * max(
        1, math.ceil(estimated_suffixes / sizing.bucket_suffixes / num_partitions)
    )
    hot_seeds = (
        sample.groupBy("seed")
        .agg(count_distinct("record").alias("records"))
        .filter(
            col("records")
            > max(4, estimated_suffixes / num_buckets / _SAMPLE_STRIDE / 2)
        )
        .orderBy(desc("records"))
        .limit(_MAX_HOT_SEEDS)
    )
    return num_buckets, np.array(
        sorted(row.seed for row in hot_seeds.collect()), np.int64
    )


@dataclass(frozen=True)
class Suffixes:
    """Parallel arrays holding each suffix's document id, offset, bucket, bytes and left context."""

    ids: np.ndarray
    places: np.ndarray
    buckets: np.ndarray
    strings: np.ndarray
    contexts: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Suffixes":
        return Suffixes(*(column[index] for column in vars(self).values()))

    def sorted(self) -> "Suffixes":
        return self[np.argsort(self.strings.view(f"S{self.strings.shape[1]}").ravel())]

    def without_copies(self) -> tuple["Suffixes", np.ndarray]:
        """Return each suffix's earliest occurrence, preserving order, and the duplicates' spans."""
        corpus_order = np.lexsort((self.places, self.ids))
        records = np.hstack([self.strings[corpus_order], self.contexts[corpus_order]])
        arrow_type = pa.binary(records.shape[1])
        buffers = [None, pa.py_buffer(records)]
        duplicate_mask = np.empty(len(records), bool)
        duplicate_mask[corpus_order] = is_duplicate(
            pa.Array.from_buffers(arrow_type, len(records), buffers)
        )
        duplicates = self[duplicate_mask]
        starts = duplicates.places - np.count_nonzero(duplicates.contexts, axis=1)
        ends = duplicates.places + np.count_nonzero(duplicates.strings, axis=1)
        return self[~duplicate_mask], np.array([duplicates.ids, starts, ends])


class MergedRun:
    """Segments merged into one sorted run, with its LCP array in ``shared``.

    ``settled`` holds the duplicate spans forwarded with the segments, as three rows: document ids,
    starts and ends.
    """

    def __init__(self, table: pa.Table, window: int) -> None:
        self._window = window
        duplicate_spans = (
            _decompress_int_rows(compressed, 3)
            for compressed in table["settled"].drop_null().to_pylist()
        )
        self.settled = np.hstack([np.zeros((3, 0), np.int64), *duplicate_spans])

        segments = table.drop_columns("settled").drop_null().to_pydict()
        metadata = [
            _decompress_int_rows(compressed, 5) for compressed in segments["numbers"]
        ]
        tails = map(zstandard.decompress, segments["tails"])
        self._runs = [
            Run(run_metadata[0], run_tails)
            for run_metadata, run_tails in zip(metadata, tails)
        ]
        self._order, self.shared = merge_runs(self._runs)

        _, context_lengths, *columns = np.hstack(
            [np.zeros((5, 0), np.int64), *metadata]
        )
        self.ids, self.places, self._buckets = (
            column[self._order] for column in columns
        )
        contexts = np.zeros((len(self.ids), context_width(window)), np.uint8)
        context_bytes = b"".join(map(zstandard.decompress, segments["contexts"]))
        contexts[np.arange(contexts.shape[1]) < context_lengths[:, None]] = memoryview(
            context_bytes
        )
        self.contexts = contexts[self._order]

    def decoded(self) -> Suffixes:
        """Decode the front-coded suffixes and return them in sorted order."""
        strings = [
            front_decode(run, self._window + 1) for run in [Run([], b""), *self._runs]
        ]
        sorted_strings = np.vstack(strings)[self._order]
        return Suffixes(
            self.ids, self.places, self._buckets, sorted_strings, self.contexts
        )


def merged_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge spans within each document and return three rows: document ids, starts and ends."""
    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    starts, ends = merge_spans((doc_indices << 32) + starts, (doc_indices << 32) + ends)
    return np.array([unique_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])


def _iter_anchored_suffixes(
    batch: pa.RecordBatch, window: int, num_buckets: int, hot_seeds: np.ndarray
) -> Iterator[Suffixes]:
    """Yield a batch's suffixes in chunks small enough to sort in memory."""
    text = AnchoredText(batch["text"], window)
    doc_ids = batch["doc_id"].to_numpy()
    anchor_chunks, hashes = [], []

    def build_suffixes() -> Suffixes:
        anchors = Anchors.concatenate(anchor_chunks)
        bucket_ids = np.concatenate(hashes) % num_buckets
        rows = text.row_of(anchors.place)
        offsets = anchors.place - text.bounds[rows]
        return Suffixes(
            doc_ids[rows],
            offsets,
            bucket_ids,
            text.suffixes(anchors),
            text.contexts(anchors),
        )

    for anchors in text.anchors():
        seeds = text.seeds(anchors)
        is_hot = hot_seeds.searchsorted(seeds) != hot_seeds.searchsorted(seeds, "right")
        window_anchors = anchors[is_hot].one_per_window(window)
        anchor_chunks += [anchors[~is_hot], window_anchors]
        hashes += [seeds[~is_hot], hash_rows(text.suffixes(window_anchors))]
        if sum(map(len, hashes)) * 2 * window >= _RUN_BYTES:
            yield build_suffixes()
            anchor_chunks, hashes = [], []
    if anchor_chunks:
        yield build_suffixes()


def _split_run(
    run: Suffixes, duplicate_spans: np.ndarray, width: int, num_buckets: int
) -> pa.RecordBatch:
    """Split a sorted run into one segment per range of ``width`` buckets.

    Duplicate spans are sent to a single, arbitrary range.
    """
    order = np.argsort(run.buckets // width, kind="stable")
    offsets = run_offsets(run.buckets[order] // width)
    rows = []
    for start, end in zip(offsets, offsets[1:]):
        segment = run[order[start:end]]
        encoded = front_encode(segment.strings)
        context_mask = segment.contexts != 0
        metadata = [
            encoded.shared,
            context_mask.argmin(axis=1),
            segment.ids,
            segment.places,
            segment.buckets,
        ]
        rows.append(
            {
                "range": int(segment.buckets[0]) // width,
                "numbers": _compress_int_rows(metadata),
                "tails": _compress(encoded.tails),
                "contexts": _compress(segment.contexts[context_mask]),
            }
        )
    if duplicate_spans.size:
        compressed = _compress_int_rows(merged_spans(*duplicate_spans))
        bucket = xxhash.xxh3_64_intdigest(compressed) % num_buckets
        rows.append({"range": bucket // width, "settled": compressed})
    return pa.RecordBatch.from_pylist(rows, _RUN_SEGMENT_ARROW_SCHEMA)


def _sample_anchor_hashes(window: int, batches: Batches) -> Batches:
    """Yield the seed hash and full-record hash of about one in ``_SAMPLE_STRIDE`` anchors."""
    for batch in batches:
        text = AnchoredText(batch["text"], window)
        anchor_chunks = [
            anchors[splitmix64(anchors.place.view(np.uint64)) % _SAMPLE_STRIDE == 0]
            for anchors in text.anchors()
        ]
        if anchor_chunks:
            sample = Anchors.concatenate(anchor_chunks)
            record_hashes = hash_rows(
                np.hstack([text.suffixes(sample), text.contexts(sample)])
            )
            yield pa.record_batch({"seed": text.seeds(sample), "record": record_hashes})


def _compress(data: bytes | np.ndarray) -> bytes:
    return zstandard.compress(data, level=1)


def _compress_int_rows(rows: list | np.ndarray) -> bytes:
    """Compress rows of integers, byte-shuffled to group bytes of equal significance."""
    return _compress(np.array(rows, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _decompress_int_rows(compressed: bytes, num_rows: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return byte_planes.T.copy().view("<i8").reshape(num_rows, -1)
