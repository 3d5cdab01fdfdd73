"""Small conversions between Arrow columns and flat NumPy arrays, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column in one array, and where each value begins and the last ends.

    Null counts as empty.
    """
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_byte_values(values: pa.Array) -> Iterator[bytes]:
    """The values of a text or binary column one at a time, so that a batch is never held twice."""
    data, bounds = flatten_bytes(values)
    return (
        data[start:end].tobytes()
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
    )


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges whose `sizes` add up to at most `limit`; a larger item stands alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items with `counts` parts each: every part's item, and its number within that item."""
    items = np.repeat(np.arange(len(counts)), counts)
    return items, np.arange(len(items)) - (np.cumsum(counts) - counts)[items]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the equally long `columns` differs from the position before, and 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values in which every input bit affects every output bit."""
    # The shifts and multipliers of the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
