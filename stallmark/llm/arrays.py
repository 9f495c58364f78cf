"""Utilities for processing ragged arrays within a task and packing them to reduce shuffle overhead.

A corpus averages about six bytes per word, and the overhead of a shuffled row is several times that. Word-level
data is therefore shuffled in packed rows: one row per target partition, with one binary cell per field.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Temporary arrays use about 20 times as much memory.
CHUNK_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of integers or booleans. Empty runs sum to zero."""
    sums = np.zeros(len(lengths), np.int64)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0], dtype=np.int64
    )
    return sums


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy()


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code. Expects codes from `factorize`."""
    return change_mask(np.maximum.accumulate(codes))


def is_duplicated(codes: np.ndarray) -> np.ndarray:
    """Return a mask of elements whose code appears more than once."""
    return np.bincount(codes)[codes] > 1


def search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning an index for each key and a mask of the keys found."""
    indices = np.searchsorted(sorted_values, keys).clip(max=len(sorted_values) - 1)
    return indices, (
        sorted_values[indices] == keys
        if len(sorted_values)
        else np.zeros(len(keys), bool)
    )


def lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per consecutive run of values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_cells(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each consecutive run of numbers into one binary cell."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def unpack_cells(
    cells: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string cells into a flat numeric array and per-cell lengths. Cells must be non-null."""
    cells = cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
    cells = cells.cast(pa.binary())
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(cells) + 1, 4 * cells.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def pack_by_partition(
    partition_ids: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Pack entries into one row per partition, preserving order: numbers as binary cells, strings as lists."""
    sort_indices = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    starts = np.flatnonzero(change_mask(partition_ids[sort_indices]))
    lengths = np.diff(starts, append=len(partition_ids))
    cells = {
        name: (to_cells if isinstance(values, np.ndarray) else lists)(
            values.take(sort_indices), lengths
        )
        for name, values in fields.items()
    }
    return pa.record_batch(
        {"part": pa.array(partition_ids[sort_indices[starts]], pa.int32()), **cells}
    )


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each totaling at most `target_weight` excluding its last row."""
    starts = np.flatnonzero(
        change_mask(lengths_to_offsets(weights)[:-1] // target_weight)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def text_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into slices of about `target_bytes` of text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to roughly `target_bytes` of `text`.

    Unused memory is released to the OS after each batch. Arrow would otherwise retain it, even in an idle worker.
    """
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()
