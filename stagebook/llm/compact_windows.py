"""Compute min-hash signatures for all passages of a text without enumerating the passages.

In the Cartesian tree of a text's shingle hashes, each node is the minimum of its subtree. All subsequences
within the subtree that contain the node share that min-hash and form one *compact window* (Feng and Deng,
SIGMOD 2021; Peng, Wang and Deng, SIGMOD 2023). About 2n / width subtrees are large enough to contain a passage.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np

from stagebook.llm.arrays import mix64, nearest_smaller, run_starts, find_run_bounds


class Segments(NamedTuple):
    """Ranges of passage starts, ``first`` to ``last``, that share a ``signature`` and a min-hash at ``centre``."""

    signature: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray


def compact_windows(
    hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first, root and last positions of each subtree spanning at least ``width`` 32-bit hashes.

    On ties, the leftmost hash is the ancestor. The qualifying nodes are the sliding-window minima over ``width``
    hashes. Their ancestors also qualify, so the tree built from these nodes alone is the top of the full tree.
    """
    window_mins = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        window_size = window_size + step
    nodes = window_mins[run_starts(window_mins)]
    roots = (nodes & 0xFFFFFFFF).astype(np.int64)
    prev_smaller, next_smaller = nearest_smaller(nodes)
    boundaries = np.append(roots, [len(hashes), -1])
    return boundaries[prev_smaller] + 1, roots, boundaries[next_smaller] - 1


def band_segments(
    shingles: np.ndarray, is_valid: np.ndarray, width: int, seeds: range
) -> Segments:
    """Group passages of ``width`` shingles by their min-hashes under all of a band's hash functions.

    The compact windows of the hash functions are joined on their passage start intervals. Passages never include
    a shingle where ``is_valid`` is false, which allows multiple texts to be processed as one sequence.
    """
    first_starts, last_starts, roots = [], [], []
    for multiplier in mix64(np.array(seeds, np.uint64) + 1) | 1:
        left, root, right = compact_windows(
            (shingles * multiplier >> 32 | 1) * is_valid, width
        )
        first_starts.append(np.maximum(left, root - width + 1))
        last_starts.append(np.minimum(root, right - width + 1))
        roots.append(root)

    first = np.sort(np.concatenate(first_starts))
    first = first[run_starts(first)]
    window_indices = [
        np.searchsorted(starts, first, "right") - 1 for starts in first_starts
    ]
    last = reduce(
        np.minimum,
        (ends[indices] for ends, indices in zip(last_starts, window_indices)),
    )
    centres = [root[indices] for root, indices in zip(roots, window_indices)]
    signature = reduce(
        lambda acc, centre: mix64(acc + shingles[centre]),
        centres,
        np.uint64(seeds.start),
    )

    # Merge adjacent segments with equal signatures: in repetitive text the minimum moves every step but keeps its value.
    run_first, run_last = find_run_bounds(is_valid[centres[0]], signature)
    return Segments(
        signature[run_first], first[run_first], last[run_last], centres[0][run_first]
    )
