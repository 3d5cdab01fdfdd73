"""Split texts into segments so that identical windows always fall into segments with the same anchor.

A window's anchor is the smallest hash among its fixed-length substrings (its minimizer), so it
depends only on the window's bytes. Adjacent windows usually share an anchor and form one segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from presslake.llm.arrays import find_run_starts, mix_bits

WINDOWS_PER_BATCH = 1 << 15
MERGED_WINDOWS = 256
HASH_BASE = 0x9E3779B97F4A7C15


class AnchoredSegments(NamedTuple):
    """Runs of windows as parallel arrays: text index, byte offset, window count, anchor and anchor occurrences."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    places: np.ndarray


def iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[AnchoredSegments]:
    """Yield batches of segments that cover each window of the texts `data[offsets[i]:offsets[i + 1]]` once."""
    powers, inverse_powers = (
        np.cumprod(np.full(WINDOWS_PER_BATCH + window, base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    )
    text_bounds = np.union1d(offsets, offsets - window + 1)
    for batch_start in range(0, len(data) - window + 1, WINDOWS_PER_BATCH):
        batch = data[batch_start : batch_start + WINDOWS_PER_BATCH + window - 1]
        prefix_sums = np.cumulative_sum(
            batch * powers[: len(batch)], include_initial=True
        )
        hashes = mix_bits(
            (prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes])
            * inverse_powers[: len(prefix_sums) - anchor_bytes]
        )
        anchor_pos = _sliding_argmin(hashes, window - anchor_bytes + 1)

        bounds = text_bounds[
            slice(
                *np.searchsorted(
                    text_bounds, [batch_start, batch_start + len(anchor_pos)]
                )
            )
        ]
        starts = np.union1d(find_run_starts(anchor_pos), bounds - batch_start)
        row = np.searchsorted(offsets, batch_start + starts, "right") - 1
        in_bounds = batch_start + starts + window <= offsets[row + 1]
        if in_bounds.any():
            runs = (
                row,
                batch_start + starts - offsets[row],
                np.diff(starts, append=len(anchor_pos)),
                hashes[anchor_pos[starts]],
            )
            yield _merged(*(column[in_bounds] for column in runs))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of every `width` consecutive hashes by their upper 32 bits, taking the first on ties."""
    index_mask = np.uint64(0xFFFFFFFF)
    keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return (keys & index_mask).view(np.int64)


def _merged(
    row: np.ndarray, start: np.ndarray, windows: np.ndarray, anchor: np.ndarray
) -> AnchoredSegments:
    """Merge adjacent runs with the same anchor, up to a length limit. Periodic text yields one every few bytes."""
    run_starts = find_run_starts(row, anchor, start // MERGED_WINDOWS)
    anchor_counts = np.diff(run_starts, append=len(row))
    return AnchoredSegments(
        row[run_starts],
        start[run_starts],
        np.add.reduceat(windows, run_starts),
        anchor[run_starts].view(np.int64),
        anchor_counts,
    )
