"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest common prefix (PLCP) array.

Based on Nong, Zhang and Chan (2009) and Kärkkäinen, Manzini and Puglisi (2009). The input text is an
array of unsigned symbols terminated by a unique 0 sentinel.
"""

import numpy as np

from presslake.llm.arrays import find_run_starts

MIN_SCAN_LENGTH = 96
MAX_SCAN_LENGTH = 1 << 16
EMPTY = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of `text` in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = order[is_lms[order]]
    reduced_text = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if reduced_text.max() + 1 < len(lms_positions):
        sorted_lms = lms_positions[build_suffix_array(reduced_text)]
    return _induced_sort(text, is_s_type, sorted_lms)


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in `suffix_array` and their LCP length, in text order.

    If both suffixes are preceded by the same symbol, the match ends at the same offset as for the
    previous text position, so only the remaining (irreducible) positions are compared.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    preceding_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(preceding_symbols != preceding_symbols[predecessors])
    match_ends = np.arange(len(text))
    match_ends[irreducible] += _compute_lcp_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Positions in a run of equal symbols share the last position's type."""
    starts = find_run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Build the reduced text by ranking the substrings between consecutive leftmost S-type (LMS) positions."""
    by_position = np.zeros(len(text), np.uint32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position[sorted_lms]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    is_new = np.ones(len(sorted_lms), bool)
    is_new[same_length] = (
        _compute_lcp_lengths(
            text,
            sorted_lms[same_length],
            sorted_lms[same_length - 1],
            lengths[same_length],
        )
        < lengths[same_length]
    )
    by_position[sorted_lms] = np.cumsum(is_new) - 1
    return by_position[lms_positions]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """From sorted LMS suffixes, induce L-type suffixes in a forward pass and S-type suffixes in a backward pass."""
    forward_order = _scan_buckets(text, ~is_s_type, sorted_lms)
    pending = np.append(is_s_type[:-1], False)
    return _scan_buckets(
        text.max() - text, pending, forward_order[~pending[forward_order]][::-1]
    )[::-1]


def _scan_buckets(
    text: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan buckets in order, appending each suffix's predecessor to its own bucket if set in `induce_mask`.

    Consecutive filled slots are processed in one vectorised operation. For short spans, such as
    those caused by a long run of one symbol, a sequential loop is faster.
    """
    alphabet_size = int(text.max()) + 1
    induced_counts = np.bincount(text[induce_mask], minlength=alphabet_size)
    bucket_sizes = induced_counts + np.bincount(text[seeds], minlength=alphabet_size)
    heads = np.cumsum(bucket_sizes) - bucket_sizes
    slots = np.full(bucket_sizes.sum(), EMPTY)
    slots[np.cumsum(induced_counts)[text[seeds]] + np.arange(len(seeds))] = seeds
    predecessor_buckets = np.roll((text.astype(np.int32) + 1) * induce_mask - 1, 1)

    position, window_size = 0, MIN_SCAN_LENGTH
    while position < len(slots):
        window = slots[position : position + window_size]
        min_index = int(window.argmin())
        span_length = min_index if window[min_index] == EMPTY else len(window)
        if span_length >= MIN_SCAN_LENGTH:
            _append_vectorised(window[:span_length], predecessor_buckets, slots, heads)
        else:
            span_length = MIN_SCAN_LENGTH
            _append_sequential(
                window[:span_length].data,
                predecessor_buckets.data,
                slots.data,
                heads.data,
            )
        position = position + span_length
        window_size = min(4 * span_length, MAX_SCAN_LENGTH)
    return slots


def _append_vectorised(
    suffixes: np.ndarray,
    predecessor_buckets: np.ndarray,
    slots: np.ndarray,
    heads: np.ndarray,
) -> None:
    keys = predecessor_buckets[suffixes].astype(np.int64) << 32 | np.arange(
        len(suffixes)
    )
    keys = np.sort(keys.compress(keys >= 0))
    buckets = keys >> 32
    starts = find_run_starts(buckets)
    unique_buckets = buckets[starts]
    counts = np.append(starts[1:], len(keys)) - starts
    slots[np.repeat(heads[unique_buckets] - starts, counts) + np.arange(len(keys))] = (
        suffixes[keys & 0xFFFFFFFF] - 1
    )
    heads[unique_buckets] += counts


def _append_sequential(
    suffixes: memoryview,
    predecessor_buckets: memoryview,
    slots: memoryview,
    heads: memoryview,
) -> None:
    for suffix in suffixes:
        bucket = predecessor_buckets[suffix]
        if bucket != EMPTY:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _compute_lcp_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Compute LCP lengths for pairs of distinct suffixes, eight bytes at a time; may stop at or beyond `limits`."""
    symbols_per_word = 8 // text.itemsize
    padded = np.concatenate([text, np.zeros(symbols_per_word, text.dtype)])
    words = np.ndarray(len(text), "<u8", padded, strides=text.itemsize)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        difference = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += np.bitwise_count(~difference & (difference - 1)) // (
            8 * text.itemsize
        )
        offset += symbols_per_word
        active = active[difference == 0]
        if limits is not None:
            active = active[limits[active] > offset]
    return lengths
