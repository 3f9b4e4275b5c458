"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ROW_OVERHEAD = 128


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut strings or binaries into runs of about ``max_bytes``, so that working memory stays small."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    cuts = np.append(
        run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes), len(values)
    )
    return (slice(start, end) for start, end in pairwise(cuts.tolist()))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in ``slices`` of one column."""
    return (
        batch[part]
        for batch in batches
        for part in iter_slices(batch[column], max_bytes)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and the offsets that bound each."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between each two bounds, which count its elements."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive runs with these lengths, from 0 to their sum."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """0 to length - 1 for each length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs with these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def find_run_bounds(
    chosen: np.ndarray, *same: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first and last position of each run of chosen positions over which some arrays stay the same."""
    opens = run_starts(chosen, *same)
    closes = np.append(opens, len(chosen))[1:] - 1
    return opens[chosen[opens]], closes[chosen[opens]]


def unaligned_view(data: bytes, dtype: str) -> np.ndarray:
    """The number that begins at each byte of ``data``, which is followed by zeros."""
    return np.ndarray(len(data), dtype, data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def nearest_smaller(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, the position of the nearest smaller one before it, or -1, and after it, or the length.

    Between the two lies the key's subtree in the Cartesian tree of the keys.
    """
    positions = np.arange(len(keys))
    backwards = keys[::-1]
    return (
        _last_below(keys, positions, keys),
        len(keys) - 1 - _last_below(backwards, positions, backwards)[::-1],
    )


def _last_below(values: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each end, the last position before it whose value is below the end's limit, or -1.

    A search that the nearest value doesn't settle goes on among the minima of pairs of values. So the number
    of passes is logarithmic in any order, also on the long slopes that repetitive text gives.
    """
    found, searching = ends - 1, np.flatnonzero(ends)
    searching = searching[values[found[searching]] >= limits[searching]]
    if len(searching):
        limits = limits[searching]
        second = (
            2
            * _last_below(
                np.minimum(values[:-1:2], values[1::2]), ends[searching] >> 1, limits
            )
            + 1
        )
        found[searching] = second - ((second > 0) & (values[second] >= limits))
    return found
