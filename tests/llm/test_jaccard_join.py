import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.jaccard_join import (
    find_duplicate_classes,
    remove_near_duplicates,
    find_similarity_classes,
)
from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.queries import similar_documents
from tests.llm.corpus import DOCS_SCHEMA, make_docs_df, random_text, table, random_words
from tests.support import to_multiset, make_df


def brute_force(texts, threshold=0.8):
    """Return each document's ID, class ID and link count by comparing all pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    classes, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap
            and overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
            >= threshold
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            if classes[left] is not classes[right]:
                merged = classes[left] | classes[right]
                classes |= dict.fromkeys(merged, merged)
    return to_multiset(
        (doc_id, min(classes[doc_id]), link_counts[doc_id]) for doc_id in shingles
    )


def apply_random_edits(words, seed, n_edits):
    rng, edited = random.Random(seed), list(words)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"new{rng.random()}"
    return edited


def test_similar_documents_matches_brute_force(spark, data_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in table(data_dir, "documents")}
    assert to_multiset(similar_documents(spark, data_dir)) == brute_force(texts)


def test_tiling_large_group_preserves_all_links(spark):
    variants = [
        apply_random_edits(random_words(0, 200), seed, seed % 5) for seed in range(150)
    ]
    chain = [random_words(1, 120)]
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    at_threshold = [
        random_words(2, 104),
        random_words(2, 84),
        random_words(3, 104),
        random_words(3, 83),
    ]
    texts = [" ".join(words) for words in variants + chain + at_threshold]
    texts += ["Two words", "two\n WORDS", "two words more", "", "", None, " "]
    docs = make_docs_df(spark, texts)
    expected = brute_force(dict(enumerate(texts)))
    assert to_multiset(find_similarity_classes(docs, block_size=16)) == expected
    assert to_multiset(find_duplicate_classes(docs, block_size=3)) == to_multiset(
        row[:2] for row in expected
    )


def test_find_duplicate_classes_avoids_all_pairs_comparison_in_large_group(spark):
    """Generating every tile for this group would produce 400 million rows."""
    texts = [f"{random_text(0, 40)} {n}" for n in range(20_000)]
    classes = find_duplicate_classes(make_docs_df(spark, texts), block_size=32)
    assert to_multiset(classes.groupBy("class_id").count()) == to_multiset(
        [(0, 20_000)]
    )


def test_long_texts_are_not_truncated(spark):
    prefix = random_text(1, 200_000)
    texts = [
        prefix,
        f"{prefix} {random_text(2, 10_000)}",
        f"{prefix} {random_text(3, 100_000)}",
    ]
    assert to_multiset(
        find_similarity_classes(make_docs_df(spark, texts))
    ) == to_multiset([(0, 0, 1), (1, 0, 1), (2, 2, 0)])


def test_pruning_thresholds_are_where_posterior_crosses_tolerance():
    config = SimilarityConfig(tolerance=1e-4)
    grid = np.linspace(0, 1, 200_001)

    def posterior(n_compared, n_matches):
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for n_compared, min_matches in config.hurdles:
        assert (
            posterior(n_compared, min_matches - 1)
            < 1e-4
            <= posterior(n_compared, min_matches)
        )


def test_pruning_drops_only_clearly_dissimilar_pairs():
    config = SimilarityConfig()
    texts = pa.array(
        [random_text(seed, n_words) for seed in range(200) for n_words in (104, 84, 44)]
    )
    signatures = config.signatures(config.shingle_sets(texts))
    base_indices = np.arange(0, 600, 3)
    assert (
        signatures[base_indices] == signatures[base_indices + 1]
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert config.prune(
        signatures, np.array([base_indices, base_indices + 1])
    ).shape == (2, 200)
    assert config.prune(
        signatures, np.array([base_indices, base_indices + 2])
    ).shape == (2, 0)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    expected = [
        (1, "a b", 1, "x"),
        (2, None, None, "x"),
        (3, "z", 3, "x"),
        (6, None, 6, "x"),
    ]
    rows_to_drop = [
        expected[0],
        (3, "c", 9, "x"),
        (4, "A B", 4, "x"),
        (None, "q", 5, "x"),
    ]
    docs = make_df(
        spark, f"{DOCS_SCHEMA}, class_id int, node string", expected + rows_to_drop
    )
    assert to_multiset(remove_near_duplicates(docs)) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert find_similarity_classes(make_docs_df(spark, [])).isEmpty()
