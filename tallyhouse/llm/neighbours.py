"""Approximate nearest neighbour search by cosine, using binary quantization with error bounds.

Each unit vector is randomly rotated and quantized to its sign bits. The inner product of a query
with those signs, divided by the vector's own inner product with them, is an unbiased estimate of
the cosine with a known error (Gao and Long, "RaBitQ", 2024). Exact scores are computed only for
vectors whose upper bound reaches the current top k.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import to_binary_array
from tallyhouse.llm.frames import Batches, map_batches, materialize_and_clean_shuffle
from tallyhouse.operators.tuning import get_shuffle_partitions

_INDEX_SCHEMA = (
    "vec_id long, embedding array<double>, code binary, alignment float, spread float"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_BLOCK_VALUES = 1 << 22
_QUERIES_PER_CHUNK = 128
_CANDIDATES_PER_CHUNK = 4096
_VALUES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class BitIndex:
    """An index of valid vectors, each with its bit-packed ``code`` and two correction factors.

    ``alignment`` is the cosine between a rotated vector and its signs. ``spread`` bounds the
    standard deviation of its estimates.
    """

    rows: DataFrame
    min_bits: int
    seed: int


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> BitIndex:
    """Quantize each ``vec_id``'s ``embedding`` to one bit per dimension, or ``min_bits`` if larger.

    No training is required. Vectors that are null, empty or all zero, contain a null or non-finite
    component, or have a null id are dropped. Valid rows sharing an id are deduplicated by keeping
    the maximum vector. Other columns are ignored.
    """

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in lengths.unique():
                length_group = batch.filter(pc.equal(lengths, length))
                rotated = _rotated(
                    _to_scaled_matrix(length_group["embedding"]), min_bits, seed
                )
                n_bits = rotated.shape[1]
                codes = np.packbits(rotated > 0, axis=1)
                alignment = np.minimum(
                    np.abs(rotated).sum(axis=1) / math.sqrt(n_bits), 1
                )
                std_bound = np.sqrt((1 - alignment**2) / (n_bits - 1)) / alignment
                packed = to_binary_array(
                    codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                )
                yield pa.record_batch(
                    [
                        *length_group.columns,
                        packed.cast(pa.binary()),
                        alignment,
                        std_bound,
                    ],
                    [*length_group.column_names, "code", "alignment", "spread"],
                )

    return BitIndex(
        materialize_and_clean_shuffle(
            map_batches(_clean_vectors(vectors), encode, _INDEX_SCHEMA)
        ),
        min_bits,
        seed,
    )


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int,
    deviations: float = 3.0,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``embedding`` and is cleaned as in ``build_index``. Candidates
    are all indexed vectors of the same length, excluding the query's own id; if there are fewer
    than ``k``, all are returned. ``score`` is the exact cosine, and ties go to the smaller id. A
    neighbour is missed only if its score is underestimated by more than ``deviations * spread``.

    Both sides are partitioned into blocks of at most about ``block_rows`` rows and 32 MB. Each pair
    of blocks is cogrouped into a tile that returns ``k`` rows per query, so duplicate vectors cause
    no skew. A tile scans its codes in chunks, using the running top ``k`` to prune the next chunk.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    queries = materialize_and_clean_shuffle(_clean_vectors(queries))
    n_query_blocks, n_index_blocks = (
        _count_blocks(df, block_rows) for df in (queries, index.rows)
    )
    tile_keys = ["query_block", "block", "length"]
    rotation_args = (index.min_bits, index.seed)

    def group_by_tile(df: DataFrame, query_block: Column, index_block: Column):
        keyed_df = df.withColumns(
            dict(zip(tile_keys, (query_block, index_block, size("embedding"))))
        )
        return keyed_df.repartition(get_shuffle_partitions(df), *tile_keys).groupBy(
            *tile_keys
        )

    def search_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if len(tile_queries) == 0 or len(candidates) == 0:
            return _RESULT_SCHEMA.empty_table()
        query_batches = (
            tile_queries.sort_by("vec_id")
            .combine_chunks()
            .to_batches(_QUERIES_PER_CHUNK)
        )
        searchers = [_TopKSearch(batch, k, *rotation_args) for batch in query_batches]
        # Ties go to the smaller id, so k copies of a vector suffice, plus one for the query itself.
        for candidate_batch in _limit_duplicate_vectors(candidates, k + 1).to_batches(
            _CANDIDATES_PER_CHUNK
        ):
            chunk = _IndexChunk(candidate_batch, deviations)
            for searcher in searchers:
                searcher.visit(chunk)
        return pa.concat_tables(searcher.found() for searcher in searchers)

    matches_df = (
        group_by_tile(
            queries, _assign_block(n_query_blocks), _explode_block_ids(n_index_blocks)
        )
        .cogroup(
            group_by_tile(
                index.rows,
                _explode_block_ids(n_query_blocks),
                _assign_block(n_index_blocks),
            )
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _IndexChunk:
    """A chunk of indexed vectors, with codes unpacked for a single matrix multiplication."""

    def __init__(self, batch: pa.RecordBatch, deviations: float) -> None:
        self.ids = batch["vec_id"].to_numpy()
        self.vectors = _to_scaled_matrix(batch["embedding"])
        self.norms = _norms(self.vectors)
        codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(
            len(batch), -1
        )
        signs = np.unpackbits(codes, axis=1) * np.float32(2) - 1
        self.decoded = signs / (
            math.sqrt(signs.shape[1]) * batch["alignment"].to_numpy()[:, None]
        )
        self.margins = deviations * batch["spread"].to_numpy()


class _TopKSearch:
    """The running top ``k`` neighbours for a batch of queries, across the chunks scanned so far."""

    def __init__(
        self, queries: pa.RecordBatch, k: int, min_bits: int, seed: int
    ) -> None:
        self._ids = queries["vec_id"].to_numpy()
        self._vectors = _to_scaled_matrix(queries["embedding"])
        self._norms, self._rotated = _norms(self._vectors), _rotated(
            self._vectors, min_bits, seed
        )
        self._k = k
        self._owners = np.arange(len(queries)).repeat(k)
        self._nearest = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), -np.inf)

    def visit(self, chunk: _IndexChunk) -> None:
        """Update the top ``k``, rescoring vectors whose upper bound reaches a query's k-th score.

        Until there are ``k`` neighbours, the ``k`` best estimates are rescored to set the cutoff.
        """
        estimates = self._rotated @ chunk.decoded.T
        k = self._k
        estimates[self._ids[:, None] == chunk.ids] = -np.inf
        cutoffs = np.maximum(self._scores[:, -1:], np.finfo(float).min)
        if np.isinf(self._scores).any() and len(chunk.ids) > k:
            top_candidates = np.argpartition(estimates, -k, axis=1)[:, -k:]
            exact_scores = self._cosines(chunk, self._owners, top_candidates.ravel())
            cutoffs = exact_scores.reshape(-1, k).min(axis=1, keepdims=True)
            np.put_along_axis(estimates, top_candidates, np.inf, axis=1)

        query_indices, candidate_indices = np.nonzero(
            estimates + chunk.margins >= cutoffs
        )
        scores = np.append(
            self._scores, self._cosines(chunk, query_indices, candidate_indices)
        )
        ids = np.append(self._nearest, chunk.ids[candidate_indices])
        all_query_indices = np.append(self._owners, query_indices)
        order = np.lexsort((ids, -scores, all_query_indices))
        top_k = order[
            np.searchsorted(all_query_indices[order], self._owners).reshape(-1, k)
            + np.arange(k)
        ]
        self._nearest, self._scores = ids[top_k], scores[top_k]

    def found(self) -> pa.Table:
        columns = [self._ids[self._owners], self._nearest.ravel(), self._scores.ravel()]
        return pa.table(columns, _RESULT_SCHEMA).filter(np.isfinite(columns[-1]))

    def _cosines(
        self,
        chunk: _IndexChunk,
        query_indices: np.ndarray,
        candidate_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute cosines with row-wise sums, not matmul, so identical vectors tie exactly."""
        queries, candidates = self._vectors, chunk.vectors
        dot_products = np.empty(len(query_indices))
        batch_size = max(1, _VALUES_PER_CHUNK // queries.shape[1])
        for start in range(0, len(query_indices), batch_size):
            batch = slice(start, start + batch_size)
            dot_products[batch] = (
                queries[query_indices[batch]] * candidates[candidate_indices[batch]]
            ).sum(axis=1)
        return dot_products / (
            self._norms[query_indices] * chunk.norms[candidate_indices]
        )


def _limit_duplicate_vectors(table: pa.Table, max_copies: int) -> pa.Table:
    """Sort rows by id and keep only the first ``max_copies`` of each distinct scaled vector."""
    table = table.sort_by("vec_id")
    vectors = _to_scaled_matrix(table["embedding"])
    vector_bytes = vectors.view(f"S{vectors[0].nbytes}").ravel()
    order = np.argsort(vector_bytes, kind="stable")
    keep_mask = np.ones(len(table), bool)
    keep_mask[order[max_copies:]] = (
        vector_bytes[order[max_copies:]] != vector_bytes[order[:-max_copies]]
    )
    return table.filter(keep_mask).combine_chunks()


def _count_blocks(df: DataFrame, block_rows: int) -> int:
    n_rows, n_values = df.agg(count("*"), zeroifnull(F.sum(size("embedding")))).first()
    return max(1, math.ceil(n_rows / block_rows), math.ceil(n_values / _BLOCK_VALUES))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = df.dropna().filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as rows, scaling each by a power of two, which is exact and avoids overflow."""
    vectors = np.asarray(pc.list_flatten(embeddings)).reshape(len(embeddings), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _rotated(vectors: np.ndarray, min_bits: int, seed: int) -> np.ndarray:
    unit_vectors = (vectors / _norms(vectors)[:, None]).astype(np.float32)
    return unit_vectors @ _random_rotation(vectors.shape[1], min_bits, seed)


@lru_cache(maxsize=4)
def _random_rotation(length: int, min_bits: int, seed: int) -> np.ndarray:
    """Return the first rows of a random orthogonal matrix, seeded to be identical in every task."""
    n_bits = 8 * math.ceil(max(length, min_bits) / 8)
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((n_bits, length)))
    return (q * np.sign(np.diag(r))).T.astype(np.float32)
