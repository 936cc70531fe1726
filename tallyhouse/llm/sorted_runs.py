"""Front-coded runs of sorted strings, and a k-way merge that never compares a prefix twice.

Strings are rows of a byte matrix. They must not contain byte 0 (terminator and padding) or 255.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_MAX_SENTINEL = b"\xff"


class Run(NamedTuple):
    """Front-coded sorted strings: each one's shared prefix length and null-terminated remainder."""

    shared: Sequence[int]
    tails: bytes


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row.

    The last column must be 0.
    """
    lcps = np.zeros(len(strings), np.int32)
    lcps[1:] = ((strings[1:] != strings[:-1]) | (strings[1:] == 0)).argmax(axis=1)
    return lcps


def front_encode(strings: np.ndarray) -> Run:
    """Front-code sorted rows by dropping the prefix each shares with the previous row."""
    lcps = compute_lcp_array(strings)
    tail_mask = np.arange(strings.shape[1], dtype=np.int32) >= lcps[:, None]
    tail_mask[:, 1:] &= strings[:, :-1] != 0
    return Run(lcps, strings[tail_mask].tobytes())


def front_decode(run: Run, width: int) -> np.ndarray:
    """Decode a front-coded run back into a byte matrix."""
    entries = zip(np.asarray(run.shared).tolist(), run.tails.split(b"\0"))
    _, *strings = accumulate(
        entries, lambda prev, entry: prev[: entry[0]] + entry[1], initial=b""
    )
    return np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)


def merge_runs(runs: Sequence[Run]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the concatenated runs, and the merged LCP array.

    Uses the LCP-aware loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String
    Sorting" (2017). Each node stores its loser and that loser's LCP with the winner. When the
    winner is emitted, its LCP with its successor and with every loser on its path is already known.
    The longer LCP therefore wins without a string comparison, and only ties are compared, starting
    at that offset.
    """
    num_leaves = 1 << (len(runs) - 1).bit_length()
    sentinel = (0, _MAX_SENTINEL)
    iterators = [
        iter([*zip(np.asarray(run.shared).tolist(), run.tails.split(b"\0")), sentinel])
        for run in [*runs, *[Run([], b"")] * (num_leaves - len(runs))]
    ]
    heads = [b""] * num_leaves
    losers: list[int | None] = [None] * num_leaves
    loser_lcps = [0] * num_leaves

    def sift_up(run_id: int) -> tuple[int, int]:
        """Advance a run and sift its next string up the tree, stopping at the first empty node."""
        lcp, tail = next(iterators[run_id])
        heads[run_id] = heads[run_id][:lcp] + tail + b"\0"
        node = num_leaves + run_id
        while node := node >> 1:
            other_id = losers[node]
            other_lcp = loser_lcps[node]
            if other_lcp < lcp:
                continue
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run_id, lcp = (
                    run_id,
                    lcp,
                    other_id,
                    other_lcp,
                )
                continue
            if other_id is None:
                losers[node] = run_id
                break
            head = heads[run_id]
            other_head = heads[other_id]
            offset = lcp
            while head[offset] == other_head[offset] != 0:
                offset += 1
            loser_lcps[node] = offset
            if other_head[offset] < head[offset]:
                losers[node], run_id = run_id, other_id
        return run_id, lcp

    *_, (winner, lcp) = map(sift_up, range(num_leaves))
    winners, lcps = [], []
    for _ in range(sum(len(run.shared) for run in runs)):
        winners.append(winner)
        lcps.append(lcp)
        winner, lcp = sift_up(winner)
    order = np.empty(len(winners), np.int64)
    order[np.argsort(winners, kind="stable")] = np.arange(len(winners))
    return order, np.array(lcps, np.int32)
