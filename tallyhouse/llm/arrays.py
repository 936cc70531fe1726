"""Views of Arrow batches as numpy arrays, for the work inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# For each byte, whether it belongs to a word: anything but ASCII white space.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some adjoining stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    if len(values) == 0:
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive portions of about ``limit`` in size. No item is divided."""
    cuts = run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, cuts, cuts[1:])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal spans, in order, that overlapping or touching spans cover."""
    if len(starts) == 0:
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    gap = starts[1:] > reach[:-1]
    return starts[np.append(True, gap)], reach[np.append(gap, True)]


def is_duplicate(values: pa.Array) -> np.ndarray:
    """Whether each value also occurs earlier. Codes are given out in order of first appearance."""
    codes = values.dictionary_encode().indices.to_numpy()
    return codes <= np.maximum.accumulate(np.append(-1, codes))[:-1]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and their offsets. A null has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of some bytes between offsets. The bytes are not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words of some texts in order, with A to Z in lower case.

    ``offsets`` says which words belong to which text; ``starts`` and ``ends`` place each word in
    the texts' ``flat_bytes``.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split texts into maximal runs of the bytes that ``word_bytes`` marks."""
        data, bounds = flatten_bytes(texts)
        lowered = data.tobytes().lower()
        inside = np.frombuffer(lowered.translate(word_bytes), bool)
        continues = np.zeros(len(inside) + 1, bool)
        continues[1:-1] = inside[1:] & inside[:-1]
        continues[bounds] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        ends = np.flatnonzero(inside & ~continues[1:]) + 1
        values = to_binary_array(
            np.frombuffer(lowered, np.uint8)[inside], sizes_to_offsets(ends - starts)
        )
        return cls(values, np.searchsorted(starts, bounds), starts, ends)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Re-cut batches that are sorted by an integer column so that none ends inside a group."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = run_offsets(batch[key].to_numpy())[-2]
        if last_group or (held and held[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)
