"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def ngram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a signed 64-bit hash for each n-gram of ``size`` consecutive 64-bit values."""
    values, num_ngrams = values.view(np.uint64), max(len(values) - size + 1, 0)
    hashes = np.full(num_ngrams, size, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN
        hashes += values[offset : offset + num_ngrams]
    return mix64(hashes).view(np.int64)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and the position within that run for each element of the concatenated runs."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose ``sizes``, excluding the last element, sum to less than ``limit``."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``limit`` bytes of ``text`` each, to bound the size of the arrays derived from them."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]
    pa.default_memory_pool().release_unused()  # Free memory, since Python workers are reused across tasks


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
