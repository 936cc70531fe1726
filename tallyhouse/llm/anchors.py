"""Use minimizers to select a sparse set of suffixes that covers every repeated string.

The anchor (minimizer) of a byte window is the start position of the seed (k-mer) with the smallest
hash, the leftmost on a tie. It depends only on the window's content, so identical windows have
anchors at the same offset (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004). Adjacent windows usually share an anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import flatten_bytes, concat_ranges, run_offsets, splitmix64

MAX_WINDOW = 4096
_WINDOWS_PER_CHUNK = (1 << 16) - MAX_WINDOW


def seed_length(window: int) -> int:
    """Return a seed length that makes chance matches rare but lets many windows share an anchor."""
    return max(1, window // 5)


def context_width(window: int) -> int:
    """Return the maximum number of bytes before a window's anchor, plus one for a 0 terminator."""
    return window - seed_length(window) + 1


@dataclass(frozen=True)
class Anchors:
    """Anchor positions in a batch's bytes. Each anchor's windows span ``start`` to ``end``."""

    place: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Anchors":
        return Anchors(self.place[index], self.start[index], self.end[index])

    @classmethod
    def concatenate(cls, parts: list["Anchors"]) -> "Anchors":
        return cls(*np.hstack([[part.place, part.start, part.end] for part in parts]))

    def one_per_window(self, window: int) -> "Anchors":
        """Expand to one anchor per window, positioned at the window's first byte."""
        starts = concat_ranges(self.start, self.end - self.start - window + 1)
        return Anchors(starts, starts, starts + window)


class AnchoredText:
    """The UTF-8 bytes of a batch of texts, each incremented to reserve 0 as a terminator."""

    def __init__(self, texts: pa.Array, window: int) -> None:
        data, self.bounds = flatten_bytes(texts)
        self.window, self._margin = window, window + 1
        self._padded = np.zeros(len(data) + 2 * self._margin, np.uint8)
        self._data = np.add(data, 1, out=self._padded[self._margin : -self._margin])

    def anchors(self) -> Iterator[Anchors]:
        """Yield the anchors of all windows that lie within a single text, one chunk at a time."""
        for offset in range(0, len(self._data) - self.window + 1, _WINDOWS_PER_CHUNK):
            chunk = self._data[offset : offset + _WINDOWS_PER_CHUNK + self.window - 1]
            minimizers = _find_minimizers(chunk, self.window)
            run_bounds = run_offsets(minimizers)
            position = offset + minimizers[run_bounds[:-1]].astype(np.int64)
            row = self.row_of(position)
            start = np.maximum(offset + run_bounds[:-1], self.bounds[row])
            end = np.minimum(
                offset + run_bounds[1:] + self.window - 1, self.bounds[row + 1]
            )
            yield Anchors(position, start, end)[end - start >= self.window]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def suffixes(self, anchors: Anchors) -> np.ndarray:
        """Return the bytes from each anchor to its ``end``, as zero-padded rows."""
        rows = sliding_window_view(self._padded, self._margin)[
            anchors.place + self._margin
        ]
        return _mask_beyond_length(rows, anchors.end - anchors.place)

    def contexts(self, anchors: Anchors) -> np.ndarray:
        """Return the bytes between ``start`` and each anchor, reversed, as zero-padded rows."""
        width = context_width(self.window)
        rows = sliding_window_view(self._padded, width)[
            anchors.place + self._margin - width
        ]
        return _mask_beyond_length(rows[:, ::-1], anchors.place - anchors.start)

    def seeds(self, anchors: Anchors) -> np.ndarray:
        """Return the hash of the seed at each anchor."""
        windows = sliding_window_view(self._padded, seed_length(self.window))
        return hash_rows(windows[anchors.place + self._margin])


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of bytes."""
    factors = splitmix64(np.arange(1, rows.shape[1] + 1, dtype=np.uint64))
    return splitmix64(np.einsum("ij,j->i", rows, factors)).view(np.int64)


def _mask_beyond_length(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return rows * (
        np.arange(rows.shape[1], dtype=np.int16) < lengths.astype(np.int16)[:, None]
    )


def _find_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Find each window's anchor in at most 65,536 bytes. Both loops double their span per pass."""
    seed_len = seed_length(window)
    hashes = data.astype(np.uint32)
    span = 1
    while span < seed_len:
        step = min(span, seed_len - span)
        mixed = hashes[:-step] * np.uint32(0x85EBCA6B)
        hashes = (mixed ^ (mixed >> 15)) + hashes[step:]
        span = span + step
    hashes *= np.uint32(0x9E3779B1)
    keys = (hashes & np.uint32(0xFFFF0000)) | np.arange(len(hashes), dtype=np.uint32)
    span = 1
    while span <= window - seed_len:
        step = min(span, window - seed_len + 1 - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return keys.astype(np.uint16)
