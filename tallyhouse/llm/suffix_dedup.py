"""Exact substring deduplication using a suffix array built by a distributed merge sort.

The array is sparse: it holds only the suffixes at ``anchors``, about one in forty, each with its
left context. No duplicates are missed, since both occurrences of a string have the same anchor.
Adjacent entries are duplicates if their common prefix and common context together span a window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list

from tallyhouse.llm.anchors import MAX_WINDOW, seed_length
from tallyhouse.llm.arrays import merge_spans, is_duplicate
from tallyhouse.llm.frames import annotate, prepare_texts, materialize_and_clean_shuffle
from tallyhouse.llm.sorted_runs import compute_lcp_array
from tallyhouse.llm.suffix_sort import (
    MergedRun,
    BucketSizing,
    shuffle_suffixes,
    merged_spans,
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, sizing: BucketSizing = BucketSizing()
) -> DataFrame:
    """Remove from each ``text`` every substring of ``window`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same text.
    Matches may overlap, never cross documents, and are all evaluated against the original input.
    The result has ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as end-exclusive UTF-8
    byte offsets, and the ``kept`` bytes. A removal may split a multi-byte character.

    Null text is treated as empty. Rows with a null id are dropped, and for duplicate ids the
    greatest text is used. Other columns are ignored. Empty input produces an empty result.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must have 1 to {MAX_WINDOW} bytes")
    texts = prepare_texts(docs)
    duplicates = shuffle_suffixes(texts, window, sizing).applyInArrow(
        lambda segments: _find_duplicate_spans(window, segments),
        "doc_id long, start int, end int",
    )
    span_list = collect_list(array("start", "end")).alias("at")
    doc_spans = materialize_and_clean_shuffle(
        duplicates.groupBy("doc_id").agg(span_list)
    )
    output_schema = (
        "n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    )
    texts_with_spans = texts.join(doc_spans, "doc_id", "left")
    return annotate(
        texts_with_spans, _remove_spans, output_schema, col("text").cast("binary"), "at"
    ).drop("text", "at")


def _find_duplicate_spans(window: int, segments: pa.Table) -> pa.Table:
    """Merge one bucket's run segments and return the duplicate spans to remove."""
    merged = MergedRun(segments, window)
    has_match = np.maximum(merged.shared, np.roll(merged.shared, -1)) >= seed_length(
        window
    )
    columns = merged.ids, merged.places, merged.contexts, merged.shared
    new_spans = _compute_duplicate_spans(
        *(column[has_match] for column in columns), window
    )
    doc_ids, starts, ends = merged_spans(*np.hstack([merged.settled, new_spans]))
    return pa.table(
        {"doc_id": doc_ids, "start": starts.astype("i4"), "end": ends.astype("i4")}
    )


def _compute_duplicate_spans(
    doc_ids: np.ndarray,
    offsets: np.ndarray,
    contexts: np.ndarray,
    lcps: np.ndarray,
    window: int,
) -> np.ndarray:
    """For each sorted suffix, return the span of the windows it shares with an earlier suffix.

    Two windows that start ``lookback`` bytes before their anchors are equal if their contexts match
    for that many bytes and their suffixes match for the rest. Each condition corresponds to an
    interval of an LCP array.
    """
    context_order = np.argsort(contexts.view(f"S{contexts.shape[1]}").ravel())
    context_lcps = compute_lcp_array(contexts[context_order])
    corpus_order = np.lexsort((offsets, doc_ids))
    context_rank = np.argsort(context_order)[corpus_order]
    min_lookback = np.full(len(doc_ids), window)
    max_lookback = np.full(len(doc_ids), -1)
    for lookback in range(contexts.shape[1]):
        suffix_groups = np.cumsum(lcps < window - lookback)[corpus_order]
        context_groups = np.cumsum(context_lcps < lookback)[context_rank]
        duplicates = np.flatnonzero(
            is_duplicate(pa.array(suffix_groups * (len(doc_ids) + 1) + context_groups))
        )
        min_lookback[duplicates], max_lookback[duplicates] = (
            np.minimum(min_lookback[duplicates], lookback),
            lookback,
        )
    doc_ids = doc_ids[corpus_order]
    offsets = offsets[corpus_order]
    return np.array([doc_ids, offsets - max_lookback, offsets - min_lookback + window])[
        :, max_lookback >= 0
    ]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    cleaned = texts.to_pylist()
    removed_spans = [[] for _ in range(len(texts))]
    sizes = list(map(len, cleaned))
    for row in np.flatnonzero(spans.is_valid()):
        starts, ends = merge_spans(
            *spans[row].values.flatten().to_numpy().reshape(-1, 2).T
        )
        removed_spans[row] = list(zip(starts.tolist(), ends.tolist()))
        cleaned[row] = b"".join(
            cleaned[row][a:b] for a, b in zip([0, *ends], [*starts, sizes[row]])
        )
    return sizes, removed_spans, cleaned
