import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.queries import repeated_passages
from tallyhouse.llm.sorted_runs import front_encode, merge_runs
from tallyhouse.llm.suffix_dedup import remove_duplicate_substrings
from tallyhouse.llm.suffix_sort import BucketSizing, plan_buckets
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    make_docs_df,
    random_text,
    table,
)
from tests.support import to_multiset, make_df


def brute_force(texts, window):
    """Return each document's size, removed spans and retained bytes, using a set of seen windows."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            retained,
        )
    return result


def collect_dedup_results(df):
    return {
        doc_id: (r.n_bytes, list(map(tuple, r.removed)), r.kept)
        for doc_id, r in collect_by_id(df).items()
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab", max_size=6).map(str.encode)).map(sorted), min_size=1
    )
)
def test_merge_runs_returns_sort_order_and_common_prefix_lengths(runs):
    order, prefix_lengths = merge_runs(
        [
            front_encode(np.array(run, "S7").view(np.uint8).reshape(-1, 7))
            for run in runs
        ]
    )
    strings = [string for run in runs for string in run]
    merged = [strings[index] for index in order]
    assert merged == sorted(strings)
    assert prefix_lengths.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@pytest.mark.parametrize(
    "window, sizing",
    [
        (1, BucketSizing()),
        (7, BucketSizing()),
        (30, BucketSizing(20, fan_out=4)),
        (100, BucketSizing(fan_out=3)),
    ],
)
def test_deduplicates_shared_substrings_across_window_sizes_and_fan_outs(
    spark, window, sizing
):
    rng = random.Random(window)
    source = "".join(rng.choices("ab é\0😀", k=1500)) + "a" * 150 + "xyz" * 60

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * window + 3)]

    texts = [
        "".join(sample_substring() for _ in range(rng.randrange(6))) for _ in range(150)
    ]
    result = remove_duplicate_substrings(make_docs_df(spark, texts), window, sizing)
    assert collect_dedup_results(result) == brute_force(dict(enumerate(texts)), window)


def test_splitting_skewed_seed_does_not_change_result(spark):
    shared_text = random_text(0, 17)[:90]
    texts = [
        random_text(n, 9, "ab") + shared_text + random_text(-n, 9, "ab")
        for n in range(2500)
    ]
    docs = make_docs_df(spark, texts)
    sizing = BucketSizing(bucket_suffixes=500)
    assert len(plan_buckets(docs, 100, sizing)[1]) > 0
    assert collect_dedup_results(
        remove_duplicate_substrings(docs, 100, sizing)
    ) == brute_force(dict(enumerate(texts)), 100)


def test_repeated_passages_matches_brute_force(spark, data_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in table(data_dir, "documents")}
    assert to_multiset(repeated_passages(spark, data_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (size, spans, retained) in brute_force(texts, 100).items()
    )


def test_deduplicates_long_texts(spark):
    text = random_text(1, 400_000)
    result = collect_by_id(
        remove_duplicate_substrings(
            make_docs_df(spark, ["z" * 500_000, text, f"<{text}>"])
        )
    )
    assert [result[n].kept for n in range(3)] == [b"z", text.encode(), b"<>"]


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    rows = [
        *2 * [(5, "abcd", 1)],
        (-2, "xabc", 1),
        (-2, "a", 1),
        (None, "bcd", 1),
        (7, None, 1),
    ]
    result = remove_duplicate_substrings(
        make_df(spark, f"{DOCS_SCHEMA}, kept int", rows), window=3
    )
    assert collect_dedup_results(result) == {
        -2: (4, [], b"xabc"),
        5: (4, [(0, 3)], b"d"),
        7: (0, [], b""),
    }
    assert remove_duplicate_substrings(make_docs_df(spark, [])).isEmpty()
