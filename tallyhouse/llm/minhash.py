"""Word shingling, MinHash signatures and candidate pair pruning for near-duplicate detection."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.arrays import (
    Words,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    run_offsets,
    splitmix64,
)

VALUE_TYPE = np.dtype("<u2")
_SEED = 5
_SHINGLES_IN_CACHE = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters.

    Two texts are similar if the Jaccard index of their sets of ``shingle_words``-word shingles is
    at least ``threshold``. A pair is a candidate if all ``band_values`` match in any of the
    signature's ``bands``. Signatures are then compared ``step`` values at a time, and the pair is
    pruned once the probability that it is similar falls below ``tolerance``. With the defaults, the
    false negative rate at the threshold is below one in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_values: int = 5
    step: int = 25
    tolerance: float = 1e-8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_values

    @cached_property
    def hurdles(self) -> list[tuple[int, int]]:
        """Pruning cutoffs, as (values compared, minimum matches required) tuples.

        Under a uniform prior, m matches in n values give the Jaccard index a Beta(m + 1, n - m + 1)
        posterior. Its mass above t is the probability that Binomial(n + 1, t) is at most m
        (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).
        """
        cutoffs, t = [], self.threshold
        for n in [*range(self.step, self.values, self.step), self.values]:
            pmf = (comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n))
            posteriors = accumulate(pmf)
            cutoffs.append(
                (n, sum(posterior < self.tolerance for posterior in posteriors))
            )
        return cutoffs

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that may be similar. Each column indexes two rows of ``signatures``."""
        matches = np.zeros(pairs.shape[1], np.int32)
        start = 0
        for end, min_matches in self.hurdles:
            left, right = np.ascontiguousarray(signatures[:, start:end]).take(
                pairs, axis=0
            )
            matches += (left == right).sum(axis=1, dtype=np.int32)
            keep_mask = matches >= min_matches
            pairs = pairs.compress(keep_mask, axis=1)
            matches = matches[keep_mask]
            start = end
        return pairs

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than
        ``shingle_words`` produces one shingle of all its words; a text with no words produces none.
        """
        words = Words.of(texts)
        encoded = words.values.dictionary_encode()
        word_counts = np.diff(words.offsets)
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)
        )
        word_hashes = np.fromiter(vocabulary_hashes, np.uint64)[
            encoded.indices.to_numpy()
        ]

        # Zero-pad each text so that shingles do not cross text boundaries.
        padded_offsets = sizes_to_offsets(word_counts + self.shingle_words)
        padded_hashes = np.zeros(padded_offsets[-1] + self.shingle_words, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            hashes = splitmix64(hashes + padded_hashes[shift : shift + len(hashes)])

        sizes = np.maximum(word_counts - self.shingle_words + 1, word_counts > 0)
        sorted_shingles = (
            np.sort(hashes[start : start + size])
            for start, size in zip(padded_offsets, sizes)
        )
        return [shingles[run_offsets(shingles)[:-1]] for shingles in sorted_shingles]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of MinHash values per set, XOR-folded to 16 bits. No set may be empty."""
        multipliers = np.random.default_rng(_SEED).integers(
            2**32, size=self.values, dtype=np.uint32
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        min_hashes = np.empty((len(shingle_sets), self.values), np.uint32)
        for chunk in chunk_by_size(sizes, _SHINGLES_IN_CACHE):
            shingles = np.concatenate(shingle_sets[chunk]).astype(np.uint32) | 1
            starts = sizes_to_offsets(sizes[chunk])[:-1]
            permuted = np.empty_like(shingles)
            for i, multiplier in enumerate(multipliers | 1):
                np.multiply(shingles, multiplier, out=permuted)
                min_hashes[chunk, i] = np.minimum.reduceat(permuted, starts)
        return (min_hashes ^ (min_hashes >> 16)).astype(VALUE_TYPE)
