"""Jaccard similarity self-join on word shingles, with Bayesian pruning of candidate pairs.

1. Documents with identical shingle sets are collapsed into one node with a MinHash signature.
2. Nodes that match in an LSH band share a bucket. Large buckets are split into blocks, and each
   pair of blocks forms a tile, so no task needs more than two blocks of a bucket at once.
3. Each tile prunes pairs by signature. Text is joined only to nodes with a remaining candidate.
4. Each tile verifies its candidate pairs by counting their shared shingles.

Pairs are only materialized within a tile. Each tile emits one row per linked node, with its link
count and the smallest node id in its connected component within that tile.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    chunk_by_size,
    concat_ranges,
    run_offsets,
    rebatch_by_group,
)
from tallyhouse.llm.frames import (
    Batches,
    annotate,
    prepare_texts,
    map_batches,
    deduplicate_by_id,
    materialize_and_clean_shuffle,
    chunk_texts,
)
from tallyhouse.llm.minhash import VALUE_TYPE, SimilarityConfig
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.tuning import get_shuffle_partitions

_TILE_SCHEMA = "tile long, band int, side int, node long, copies long, signature binary"
# For block sizing, a node counts as one member per this many shingles, rounded up.
_SHINGLES_PER_MEMBER = 2048
_PAIRS_PER_CHUNK = 1 << 17
_TEXT_BYTES_PER_CHUNK = 2 << 20
_SHINGLES_PER_CHUNK = 2048
_BOTH_SIDES = 2


def find_similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Group similar documents, returning the ``class_id`` and ``n_links`` of each ``doc_id``.

    ``n_links`` is the number of other similar documents, including exact duplicates. ``class_id``
    is the smallest id in the document's connected component. Buckets are not capped, so the cost
    is quadratic in the size of a group of distinct but similar texts, tiled by ``block_size``.

    Texts that are null or have no words have no links. Rows with a null id are dropped, and for
    duplicate ids the text that sorts last is used. Other columns are ignored. Empty input gives
    an empty result.
    """
    join = _SelfJoin(docs, similarity, block_size)
    num_blocks = col("blocks")
    edges = join.compare(
        join.members, _assign_block(num_blocks), _all_block_ids(num_blocks)
    )
    classes = join.classes(connected_components(edges.select("node", "root")))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = zeroifnull("links") + zeroifnull(col("copies") - 1)
    return join.per_document(
        classes.join(link_counts, "node", "left"), n_links.alias("n_links")
    )


def find_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Like ``find_similarity_classes``, but omit ``n_links`` and scale linearly with group size.

    The first pass compares nodes only within each block, which connects most of a large group.
    The second compares only the nodes outside a large bucket's main class with all its other nodes.
    """
    join = _SelfJoin(docs, similarity, block_size)
    num_blocks = col("blocks")
    num_minority_blocks = col("stray_blocks")
    edges = join.compare(join.members, _assign_block(num_blocks), array("block"))
    components = connected_components(edges.select("node", "root"))

    large_bucket_members = join.members.filter(num_blocks > 1)
    if not large_bucket_members.isEmpty():
        labelled = large_bucket_members.join(
            join.classes(components).select("node", "class_id"), "node"
        )
        main_class = max_by("class_id", struct("weight", "class_id"))
        minority_blocks_expr = ceil((F.sum("weight") - F.max("weight")) / block_size)
        mixed_buckets = (
            labelled.groupBy("bucket", "class_id")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("bucket")
            .agg(
                main_class.alias("main_class"),
                minority_blocks_expr.alias("stray_blocks"),
            )
            .filter(num_minority_blocks > 0)
        )
        is_minority = col("class_id") != col("main_class")
        main_block = num_minority_blocks + _assign_block(num_blocks)
        edges = join.compare(
            lookup(labelled, mixed_buckets, ["bucket"], "inner"),
            when(is_minority, _assign_block(num_minority_blocks)).otherwise(main_block),
            _all_block_ids(
                when(is_minority, num_minority_blocks + num_blocks).otherwise(
                    num_minority_blocks
                )
            ),
        )
        components = connected_components(
            components.union(edges.select("node", "root"))
        )
    return join.per_document(join.classes(components))


def remove_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each ``find_duplicate_classes`` class, unchanged."""
    duplicate_ids = (
        find_duplicate_classes(docs, **options)
        .filter("doc_id <> class_id")
        .select("doc_id")
    )
    wrapped = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return wrapped.join(
        materialize_and_clean_shuffle(duplicate_ids), "doc_id", "left_anti"
    ).select("row.*")


class _SelfJoin:
    """Holds the materialized document nodes and the ``members`` of buckets with multiple nodes."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, block_size: int
    ) -> None:
        self._similarity = similarity
        self._texts = prepare_texts(docs)
        fields = "content binary, shingles long, signature binary"
        sketches = annotate(self._texts, partial(_sketch, similarity), fields, "text")
        self._sketches = materialize_and_clean_shuffle(sketches.drop("text"))
        self._nodes = materialize_and_clean_shuffle(
            self._sketches.filter("shingles > 0")
            .groupBy("content", "shingles", "signature")
            .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        )
        self.members = materialize_and_clean_shuffle(
            _build_bucket_members(self._nodes, similarity, block_size)
        )

    def compare(
        self, members: DataFrame, block: Column, target_blocks: Column
    ) -> DataFrame:
        """Assign each member to ``block`` and compare it with the ``target_blocks`` of its bucket.

        Returns a ``node``, ``root`` and ``links`` row for each tile in which a node has links.
        """
        own_block = col("block")
        other_block = col("other")
        side = when(own_block == other_block, _BOTH_SIDES).otherwise(
            (own_block > other_block).cast("int")
        )
        tile = xxhash64(
            "bucket", least(own_block, other_block), greatest(own_block, other_block)
        )
        tiles = (
            members.join(self._nodes, "node")
            .withColumn("block", block)
            .withColumn("other", explode(target_blocks))
            .select(
                tile.alias("tile"),
                "band",
                side.alias("side"),
                "node",
                "copies",
                "signature",
            )
        )
        candidates = materialize_and_clean_shuffle(
            _map_tiles(
                tiles, partial(_filter_candidates, self._similarity), _TILE_SCHEMA
            )
        )
        with_texts = candidates.join(
            self._texts.withColumnRenamed("doc_id", "node"), "node"
        )
        verify = partial(_verify_candidates, self._similarity)
        return materialize_and_clean_shuffle(
            _map_tiles(with_texts, verify, "node long, root long, links long")
        )

    def classes(self, components: DataFrame) -> DataFrame:
        """Return every node with its ``class_id``."""
        joined = self._nodes.join(components, "node", "left")
        return joined.withColumn("class_id", coalesce("component", "node"))

    def per_document(self, classes: DataFrame, *columns: Column) -> DataFrame:
        """Map each ``doc_id`` to its node's ``class_id``, or to itself if it has no node."""
        joined = lookup(
            self._sketches.select("doc_id", "content"), classes, ["content"]
        )
        class_id = coalesce("class_id", "doc_id").alias("class_id")
        return joined.select("doc_id", class_id, *columns)


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node", "band"), num_blocks)


def _all_block_ids(num_blocks: Column) -> Column:
    return sequence(lit(0), num_blocks - 1)


def _sketch(similarity: SimilarityConfig, texts: pa.Array) -> tuple:
    shingle_sets = similarity.shingle_sets(texts)
    signatures = iter(
        similarity.signatures([shingles for shingles in shingle_sets if len(shingles)])
    )
    return (
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        [len(shingles) for shingles in shingle_sets],
        [
            next(signatures).tobytes() if len(shingles) else None
            for shingles in shingle_sets
        ],
    )


def _build_bucket_members(
    nodes: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    band_bytes = similarity.band_values * VALUE_TYPE.itemsize
    band = col("band")
    members = nodes.withColumn(
        "band", explode(lit(list(range(similarity.bands))))
    ).select(
        "node",
        "band",
        xxhash64(band, substring("signature", band * band_bytes + 1, band_bytes)).alias(
            "bucket"
        ),
        ceil(col("shingles") / _SHINGLES_PER_MEMBER).alias("weight"),
    )
    buckets = (
        members.groupBy("bucket")
        .agg(
            count("*").alias("nodes"),
            ceil(F.sum("weight") / block_size).alias("blocks"),
        )
        .filter("nodes > 1")
        .select("bucket", least("blocks", "nodes").alias("blocks"))
    )
    return lookup(members, buckets, ["bucket"], "inner")


def _map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles. Most tiles are tiny, so a batch holds many."""

    def process_partition(batches: Batches) -> Batches:
        for tiles in rebatch_by_group(batches, "tile"):
            yield from func(tiles)

    partitioned = df.repartition(get_shuffle_partitions(df), "tile")
    return map_batches(
        partitioned.sortWithinPartitions("tile", "side"), process_partition, schema
    )


def _generate_candidate_pairs(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield row index pairs that pass pruning, skipping pairs that collide in an earlier band."""
    side = tiles["side"].to_numpy()
    band = tiles["band"].to_numpy()
    signatures = np.frombuffer(b"".join(tiles["signature"].to_pylist()), VALUE_TYPE)
    signatures = signatures.reshape(len(tiles), similarity.values)
    band_type = pa.binary(similarity.band_values * VALUE_TYPE.itemsize)
    bands = pa.Array.from_buffers(
        band_type, len(tiles) * similarity.bands, [None, pa.py_buffer(signatures)]
    )
    buckets = (
        bands.dictionary_encode().indices.to_numpy().reshape(len(tiles), -1).T.copy()
    )

    offsets = run_offsets(tiles["tile"].to_numpy())
    tile_end = np.repeat(offsets[1:], np.diff(offsets))
    side_end = np.searchsorted(tile_end * 3 + side, tile_end * 3 + side, "right")
    right_start = np.where(side == _BOTH_SIDES, np.arange(len(tiles)) + 1, side_end)
    pair_counts = tile_end - right_start
    for chunk in chunk_by_size(pair_counts, _PAIRS_PER_CHUNK):
        left = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
        right = concat_ranges(right_start[chunk], pair_counts[chunk])
        for earlier_band, bucket in enumerate(buckets[: band[chunk].max()]):
            unseen = np.flatnonzero(
                (bucket[left] != bucket[right]) | (band[left] <= earlier_band)
            )
            left, right = left[unseen], right[unseen]
        yield similarity.prune(signatures, np.array([left, right]))


def _filter_candidates(similarity: SimilarityConfig, tiles: pa.RecordBatch) -> Batches:
    is_candidate = np.zeros(len(tiles), bool)
    for pairs in _generate_candidate_pairs(similarity, tiles):
        is_candidate[pairs] = True
    yield tiles.filter(is_candidate)


def _verify_candidates(similarity: SimilarityConfig, tiles: pa.RecordBatch) -> Batches:
    offsets = run_offsets(tiles["tile"].to_numpy())
    text_bytes = np.add.reduceat(
        pc.binary_length(tiles["text"]).to_numpy(), offsets[:-1]
    )
    for chunk in chunk_by_size(text_bytes, _TEXT_BYTES_PER_CHUNK):
        batch = tiles[offsets[chunk.start] : offsets[chunk.stop]]
        left, right = _find_similar_pairs(similarity, batch)
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = _find_connected_components(nodes, left, right)
        yield pa.record_batch(
            {"node": nodes, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _find_similar_pairs(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> np.ndarray:
    texts = tiles["text"]
    shingle_sets = [
        shingles
        for chunk in chunk_texts(texts)
        for shingles in similarity.shingle_sets(texts[chunk])
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    pairs = np.hstack(list(_generate_candidate_pairs(similarity, tiles)))
    offsets = run_offsets(tiles["tile"].to_numpy())
    pairs_by_tile = np.split(pairs, np.searchsorted(pairs[0], offsets[1:-1]), axis=1)
    overlap = np.concatenate(
        [
            _count_shared_shingles(shingle_sets[start:end])[tuple(tile_pairs - start)]
            for start, end, tile_pairs in zip(offsets, offsets[1:], pairs_by_tile)
        ]
    )
    return pairs[
        :, overlap / (sizes[pairs].sum(axis=0) - overlap) >= similarity.threshold
    ]


def _count_shared_shingles(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) using binary matrix products."""
    all_shingles = np.concatenate(shingle_sets)
    order = np.argsort(all_shingles)
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )[order]
    offsets = run_offsets(all_shingles[order])
    shared_runs = np.flatnonzero(np.diff(offsets) > 1)
    overlap = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, len(shared_runs), _SHINGLES_PER_CHUNK):
        chunk = shared_runs[start : start + _SHINGLES_PER_CHUNK]
        counts = offsets[chunk + 1] - offsets[chunk]
        incidence = np.zeros((len(chunk), len(shingle_sets)), np.float32)
        incidence[
            np.repeat(np.arange(len(chunk)), counts),
            set_ids[concat_ranges(offsets[chunk], counts)],
        ] = 1
        overlap += incidence.T @ incidence
    return overlap


def _find_connected_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each row's connected component."""
    roots = nodes.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
    return roots
