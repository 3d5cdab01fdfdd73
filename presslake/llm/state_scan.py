"""Data-parallel execution of a deterministic transducer over the chunks of a long input.

Each chunk is summarised by a transition map from its possible start states to its end states. Map
composition is associative, so a parallel prefix scan finds every chunk's actual start state in a
logarithmic number of vectorised steps (Ladner and Fischer, 1980).
"""

from typing import Protocol

import numpy as np

from presslake.llm.arrays import expand_counts

CHUNK_SYMBOLS = 64
SYMBOLS_PER_BATCH = 4096 * CHUNK_SYMBOLS
LOW_32_BITS_MASK = 0xFFFFFFFF


class Transducer(Protocol):
    """A state machine with integer state ids that emits one integer per transition."""

    start: int
    end_symbol: int

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and output for each (state, symbol) pair."""

    def resumed(self, state: int) -> int:
        """Return the id to use when resuming from `state`; all other states may be evicted."""


def transduce(transducer: Transducer, symbols: np.ndarray) -> np.ndarray:
    """Return the output for each 16-bit symbol, followed by the end-of-input output."""
    padding = CHUNK_SYMBOLS - len(symbols) % CHUNK_SYMBOLS
    padded = np.pad(symbols, (0, padding), constant_values=transducer.end_symbol)
    outputs = np.empty(len(padded), np.int16)
    state = transducer.start
    for start in range(0, len(padded), SYMBOLS_PER_BATCH):
        batch = slice(start, start + SYMBOLS_PER_BATCH)
        outputs[batch], state = _scan_chunks(
            transducer, padded[batch], transducer.resumed(state)
        )
    return outputs[: len(symbols) + 1]


def compose_prefixes(maps: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan, where row i composes rows 0 through i of `maps` in order."""
    maps, stride = maps.copy(), 1
    while stride < len(maps):
        maps[stride:] = np.take_along_axis(maps[stride:], maps[:-stride], axis=1)
        stride *= 2
    return maps


def _scan_chunks(
    transducer: Transducer, symbols: np.ndarray, initial_state: int
) -> tuple[np.ndarray, int]:
    """Process complete chunks from `initial_state` and return the outputs and final state.

    Identical chunks share an id and reuse the same speculative runs. Each transition map goes from
    the previous chunk's possible end states to the current chunk's, both indexed from 0.
    """
    unique_chunks, chunk_ids = np.unique(
        symbols.view(f"V{CHUNK_SYMBOLS * symbols.itemsize}"), return_inverse=True
    )
    run_keys, end_states, outputs = _compute_speculative_runs(
        transducer,
        unique_chunks.view(symbols.dtype).reshape(-1, CHUNK_SYMBOLS),
        chunk_ids,
        initial_state,
    )

    end_keys, end_index_by_run = np.unique(
        run_keys & ~LOW_32_BITS_MASK | end_states, return_inverse=True
    )
    end_counts = np.bincount(end_keys >> 32)
    end_offsets = np.cumsum(end_counts) - end_counts
    end_indices = end_offsets[chunk_ids, None] + np.minimum(
        np.arange(end_counts.max()), end_counts[chunk_ids, None] - 1
    )
    start_states = np.roll(end_keys[end_indices] & LOW_32_BITS_MASK, 1, axis=0)
    start_states[0] = initial_state
    run_indices = np.searchsorted(run_keys, chunk_ids[:, None] << 32 | start_states)

    resolved_ends = compose_prefixes(
        end_index_by_run[run_indices] - end_offsets[chunk_ids, None]
    )[:, 0]
    selected_runs = run_indices[
        np.arange(len(chunk_ids)), np.append(0, resolved_ends[:-1])
    ]
    return outputs[selected_runs].ravel(), int(end_states[selected_runs[-1]])


def _compute_speculative_runs(
    transducer: Transducer,
    chunks: np.ndarray,
    chunk_ids: np.ndarray,
    initial_state: int,
) -> list[np.ndarray]:
    """Run each distinct chunk from every possible end state of its predecessors.

    Returns the sorted keys `chunk_id << 32 | start_state` with their end states and outputs. A transducer
    may have millions of states, but most start states converge within a chunk, so few runs are needed.
    """
    adjacent_pairs = np.unique(chunk_ids[:-1] << 32 | chunk_ids[1:])
    successor_counts = np.bincount(adjacent_pairs >> 32, minlength=len(chunks))
    successor_starts = np.cumsum(successor_counts) - successor_counts

    pending = np.union1d(
        np.arange(len(chunks)) << 32 | transducer.start,
        chunk_ids[:1] << 32 | initial_state,
    )
    visited, end_states, outputs = pending[:0], [], []
    while len(pending):
        pending_chunk_ids = pending >> 32
        states = pending & LOW_32_BITS_MASK
        emitted = np.empty((CHUNK_SYMBOLS, len(pending)), np.int16)
        for position, symbols in enumerate(
            np.ascontiguousarray(chunks[pending_chunk_ids].T)
        ):
            states, emitted[position] = transducer.step(states, symbols)
        visited = np.append(visited, pending)
        end_states.append(states)
        outputs.append(emitted.T)
        run_indices, offsets = expand_counts(successor_counts[pending_chunk_ids])
        pending = np.setdiff1d(
            (
                adjacent_pairs[
                    successor_starts[pending_chunk_ids[run_indices]] + offsets
                ]
                & LOW_32_BITS_MASK
            )
            << 32
            | states[run_indices],
            visited,
        )
    order = np.argsort(visited)
    return [
        visited[order],
        np.concatenate(end_states)[order],
        np.concatenate(outputs)[order],
    ]
