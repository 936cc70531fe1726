import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallyhouse.llm.packing import assemble_sequences, choose_fill_level, pack
from tallyhouse.llm.queries import packed_sequences
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, tokenize
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    make_docs_df,
    random_text,
    table,
)
from tests.support import to_multiset, make_df


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [np.array([*encoding.ids, 2], TOKEN_ID_DTYPE) for encoding in encodings]


def make_docs_with_lengths(spark, lengths):
    rows = [
        (n, np.full(length, n, TOKEN_ID_DTYPE).tobytes())
        for n, length in enumerate(lengths)
    ]
    return make_df(spark, "doc_id long, ids binary", rows)


def assert_contiguous(pieces, key_col, offset_col):
    """Assert that each key's pieces are contiguous from offset 0, and return the end offset per key."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == end_offsets[piece[key_col]] and piece.length > 0
        end_offsets[piece[key_col]] += piece.length
    return end_offsets


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(spark, name):
    parts = [
        *"aZ9.,' \n\t\x00\x1c\x85\xa0\u2003éΣİ\u0301中😀",
        "'s",
        "the",
        "<|endoftext|>",
        "  ",
    ]
    rng = np.random.default_rng(0)
    texts = [
        "".join(parts[n] for n in rng.integers(len(parts), size=25))
        for _ in range(2000)
    ]
    texts += ["", random_text(1, 100_000)]
    result = collect_by_id(
        tokenize(make_docs_df(spark, texts), tokenizer_file(name), 2)
    )
    expected = reference_token_ids(tokenizer_file(name), texts)
    assert [result[n].ids for n in range(len(texts))] == [
        ids.tobytes() for ids in expected
    ]


def test_tokenizer_with_cross_word_merges_encodes_full_text(spark, tmp_path):
    path = str(tmp_path / "spanning.json")
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 3}, [("a", " ")])).save(path)
    ids = tokenize(make_docs_df(spark, ["a a"]), path, 2).first().ids
    assert np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() == [3, 0, 2]


@settings(deadline=None)
@given(st.lists(st.integers(0, 4), min_size=9, max_size=9), st.integers(1, 10))
def test_fill_level_minimises_sum_of_squares(open_bin_counts, length):
    counts = np.array([0, *open_bin_counts, 0], np.int32)

    def placement_cost(level):
        updated_counts = counts.copy()
        updated_counts[level] -= 1
        updated_counts[level + length] += 1
        return (updated_counts[1:-1] ** 2).sum(), -level

    candidate_levels = [
        level for level in range(11 - length) if level == 0 or counts[level]
    ]
    assert choose_fill_level(counts, length) == min(
        candidate_levels, key=placement_cost
    )


def test_packs_every_token_exactly_once_with_little_padding(spark, data_dir):
    pieces = packed_sequences(spark, data_dir).collect()
    docs = table(data_dir, "documents")
    texts = [doc["text"] or "" for doc in docs]
    ids_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids(tokenizer_file(), texts),
        )
    )
    assert assert_contiguous(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
    sizes = list(assert_contiguous(pieces, "sequence_id", "offset").values())
    assert max(sizes) <= 4096 and sum(sizes) >= 0.99 * 4096 * len(sizes)


def test_packs_short_documents_without_splitting_regardless_of_partitioning(spark):
    docs = make_docs_with_lengths(spark, np.random.default_rng(0).integers(1, 30, 3000))
    packed_a, packed_b = (
        pack(docs.repartition(n), 32, min_gap=32, shard_documents=1000) for n in (1, 5)
    )
    pieces = packed_a.collect()
    assert len(pieces) == 3000 and to_multiset(pieces) == to_multiset(packed_b)
    sizes = assert_contiguous(pieces, "sequence_id", "offset")
    assert sum(sizes.values()) >= 0.95 * 32 * len(sizes)


@pytest.mark.parametrize(
    "lengths, ids", [([1, 2], [0, 1, 1] + 5 * [9]), ([1, 3], [0, 1, 1, 1])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, lengths, ids):
    (sequence,) = assemble_sequences(
        pack(make_docs_with_lengths(spark, lengths), 8), 9, 8
    ).collect()
    assert (
        sequence.boundaries,
        np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist(),
    ) == ([0, 1], ids)


def test_packs_rows_with_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, "a", 7, 7),
        (1, "a", 7, 7),
        (None, "b", None, 7),
        (2, None, 7, 7),
        (3, "", 7, 7),
    ]
    docs = make_df(spark, f"{DOCS_SCHEMA}, ids int, shard int", rows)
    pieces = pack(tokenize(docs, tokenizer_file(), 2)).select("doc_id", "length")
    assert to_multiset(pieces) == to_multiset(
        [(1, 2), (1, 2), (None, 2), (2, 1), (3, 1)]
    )


def test_input_without_tokens_produces_empty_result(spark):
    assert pack(tokenize(make_docs_df(spark, []), tokenizer_file(), 2)).isEmpty()
    assert pack(
        spark.createDataFrame(pa.table({"doc_id": [1, 2], "ids": [None, b""]}))
    ).isEmpty()
