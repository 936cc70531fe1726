import math

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.neighbours import build_index, search
from tallyhouse.llm.queries import nearest_neighbours
from tests.llm.corpus import table
from tests.support import to_multiset, make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours, ids, vectors, k):
    """Return recall@k against exact cosine search, and assert that scores and ranks are correct."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id in {row.query_id for row in neighbours}:
        cosines = dict(zip(ids, unit_vectors @ unit_vectors[ids.index(query_id)]))
        del cosines[query_id]
        query_rows = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        exact_scores = sorted((cosines[row.vec_id] for row in query_rows), reverse=True)
        assert [row.score for row in query_rows] == pytest.approx(
            exact_scores, abs=1e-12
        )
        true_top_k = sorted(cosines, key=cosines.get)[-k:]
        hits += [row.vec_id in true_top_k for row in query_rows]
    return np.mean(hits)


def test_recall_on_embeddings_table(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = table(data_dir, "embeddings")
    neighbours = nearest_neighbours(spark, data_dir).collect()
    ids = [row["vec_id"] for row in rows]
    assert {row.query_id for row in neighbours} == {
        vec_id for vec_id in ids if vec_id % 50 == 0
    }
    assert (
        compute_recall(neighbours, ids, np.array([row["embedding"] for row in rows]), 5)
        >= 0.99
    )


def test_high_recall_requires_error_bound(spark):
    vectors = np.random.default_rng(0).normal(size=(1200, 48))
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df, min_bits=48)
    queries = vectors_df.filter("vec_id < 500")
    recall_without_bound, recall_with_bound = (
        compute_recall(
            search(index, queries, 5, bound, 400).collect(),
            list(range(1200)),
            vectors,
            5,
        )
        for bound in (0, 3)
    )
    assert recall_without_bound < 0.99 < recall_with_bound


def test_breaks_ties_by_vector_id(spark):
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [(n, [0.1, 0.7, -0.3]) for n in range(300)]
    )
    neighbours = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id IN (1, 200)"),
        3,
        block_rows=50,
    )
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (200, 1, 0), (200, 2, 1), (200, 3, 2)]
    assert to_multiset(neighbours.drop("score")) == to_multiset(expected)


def test_handles_large_tile_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(15_000, 16))
    vectors[::3] = vectors[0]
    ids = list(range(len(vectors)))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors.tolist()})
    )
    neighbours = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 250 = 0"), 5
    ).collect()
    assert (
        compute_recall([row for row in neighbours if row.query_id % 3], ids, vectors, 5)
        >= 0.99
    )
    for query_id, expected in [(0, [3, 6, 9, 12, 15]), (750, [0, 3, 6, 9, 12])]:
        assert [
            row.vec_id for row in sorted(neighbours) if row.query_id == query_id
        ] == expected


def test_handles_invalid_vectors_duplicates_and_empty_index(spark):
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
        (3, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 4)]
    vectors_df = make_df(
        spark, f"{VECTORS_SCHEMA}, code string", [(*row, "x") for row in rows]
    )
    assert to_multiset(search(build_index(vectors_df), vectors_df, 5)) == to_multiset(
        [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]
    )
    assert search(
        build_index(make_df(spark, VECTORS_SCHEMA, [])), vectors_df, 5
    ).isEmpty()
