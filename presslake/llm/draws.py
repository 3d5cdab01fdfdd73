"""Random sampling that any task can reproduce from a seed alone, so task retries are deterministic."""

import numpy as np

from presslake.llm.arrays import mix_bits

FEISTEL_ROUNDS = 4


def sample_shard_counts(
    quotas: np.ndarray, shard_size: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-source slot counts for all shards before `shard` combined, and for `shard` itself.

    The shard range is bisected repeatedly. The left half samples multinomial counts from the range's
    totals and the right half takes the remainder, so a shard can be computed without iterating over
    the preceding ones and the counts across all shards sum exactly to `quotas`.
    """
    offsets, counts = np.zeros_like(quotas), quotas
    start = 0
    end = -(-int(quotas.sum()) // shard_size)
    while end - start > 1:
        middle = (start + end) // 2
        left_counts = _sample_bounded_multinomial(
            np.random.default_rng([seed, start, end]),
            (middle - start) * shard_size,
            counts,
        )
        if shard < middle:
            counts, end = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            start = middle
    return offsets, counts


def _sample_bounded_multinomial(
    rng: np.random.Generator, num_samples: int, capacities: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to `capacities`, resampling any excess over a source's capacity."""
    counts = np.zeros_like(capacities)
    while shortfall := num_samples - counts.sum():
        available = capacities - counts
        counts += np.minimum(
            rng.multinomial(shortfall, available / available.sum()), available
        )
    return counts


def permuted(
    indices: np.ndarray, sizes: np.ndarray, *keys: np.ndarray | int
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` determined by its keys.

    A Feistel network permutes the range up to the next power of four, and cycle walking reapplies it
    to out-of-range values. The permutation is never materialised in memory.
    """
    key = np.zeros(len(indices), np.uint64)
    for key_part in keys:
        key = mix_bits(key + np.asarray(key_part, np.uint64) + 1)
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        high = values[pending] >> bits
        low = values[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            high, low = (
                low,
                high
                ^ mix_bits(key[pending] + low * FEISTEL_ROUNDS + round_index) & mask,
            )
        values[pending] = high << bits | low
        pending = pending[values[pending] >= sizes[pending]]
    return values.view(np.int64)
