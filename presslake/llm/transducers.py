"""Byte-level BPE implemented as two deterministic transducers: a pre-tokenizer and a token counter."""

from collections.abc import Sequence
from enum import IntEnum
from math import inf

import numpy as np

from presslake.errors import InvalidInputError

# Character classes for the pre-tokenizer regex. Letters in 's 't 'm 'd 're 've 'll have dedicated classes.
CharClass = IntEnum(
    "Kind", "SIGN APOSTROPHE NUMBER SPACE WHITE LETTER STMD RV L E", start=0
)
PreTokenizerState = IntEnum(
    "Mode",
    "FRESH LETTERS NUMBERS SIGNS QUOTE QUOTE_RV QUOTE_L SPACE WHITE SPACES WHITES",
    start=0,
)
CUT_HERE, CUT_ONE_BACK = 1, 2

WORD_START = 256
NO_TOKEN = -1
MAX_TABLE_ROWS = 1 << 20


class PreTokenizer:
    r"""Marks word boundaries for byte-level BPE, equivalent to the following regex.

        's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

    Each input symbol is a `CharClass`, offset by `end_symbol` for the first character of a text.
    Boundaries that require lookahead are emitted one character late.
    """

    start = int(PreTokenizerState.FRESH)
    end_symbol = len(CharClass)

    def __init__(self) -> None:
        transitions = []
        for state in PreTokenizerState:
            pending_boundary = (
                CUT_ONE_BACK
                if state in (PreTokenizerState.QUOTE_RV, PreTokenizerState.QUOTE_L)
                else 0
            )
            transitions += [
                _pre_tokenizer_transition(state, char_class) for char_class in CharClass
            ]
            transitions += [
                (
                    _pre_tokenizer_transition(PreTokenizerState.FRESH, char_class)[0],
                    CUT_HERE | pending_boundary,
                )
                for char_class in CharClass
            ]
        self._targets, self._cuts = np.array(transitions, np.int16).T.copy()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transition_indices = states * (2 * self.end_symbol) + symbols
        return self._targets.take(transition_indices), self._cuts.take(
            transition_indices
        )

    def resumed(self, state: int) -> int:
        return state


def _pre_tokenizer_transition(
    state: PreTokenizerState, char_class: CharClass
) -> tuple[PreTokenizerState, int]:
    """Return the next state and the word boundary flags emitted for a character."""
    run_state = {
        CharClass.SIGN: PreTokenizerState.SIGNS,
        CharClass.APOSTROPHE: PreTokenizerState.SIGNS,
        CharClass.NUMBER: PreTokenizerState.NUMBERS,
    }.get(char_class, PreTokenizerState.LETTERS)
    match state, char_class:
        case (
            (PreTokenizerState.QUOTE, CharClass.STMD)
            | (PreTokenizerState.QUOTE_RV, CharClass.E)
            | (PreTokenizerState.QUOTE_L, CharClass.L)
        ):
            return PreTokenizerState.FRESH, 0
        case PreTokenizerState.QUOTE, CharClass.RV | CharClass.L:
            return (
                PreTokenizerState.QUOTE_RV
                if char_class == CharClass.RV
                else PreTokenizerState.QUOTE_L
            ), 0
        case PreTokenizerState.QUOTE, _:
            return _pre_tokenizer_transition(PreTokenizerState.SIGNS, char_class)
        case (
            PreTokenizerState.SPACE
            | PreTokenizerState.WHITE
            | PreTokenizerState.SPACES
            | PreTokenizerState.WHITES,
            CharClass.SPACE | CharClass.WHITE,
        ):
            return (
                PreTokenizerState.SPACES
                if char_class == CharClass.SPACE
                else PreTokenizerState.WHITES
            ), 0
        case (
            PreTokenizerState.QUOTE_RV
            | PreTokenizerState.QUOTE_L
            | PreTokenizerState.SPACES
            | PreTokenizerState.WHITES,
            _,
        ):
            next_state, boundary_flags = _pre_tokenizer_transition(
                {
                    PreTokenizerState.SPACES: PreTokenizerState.SPACE,
                    PreTokenizerState.WHITES: PreTokenizerState.WHITE,
                }.get(state, PreTokenizerState.LETTERS),
                char_class,
            )
            return next_state, boundary_flags | CUT_ONE_BACK
        case _, CharClass.SPACE | CharClass.WHITE:
            return (
                PreTokenizerState.SPACE
                if char_class == CharClass.SPACE
                else PreTokenizerState.WHITE
            ), CUT_HERE
        case _ if state in (run_state, PreTokenizerState.SPACE):
            return run_state, 0
    return (
        PreTokenizerState.QUOTE if char_class == CharClass.APOSTROPHE else run_state
    ), CUT_HERE


class MergeCounter:
    """Emits the change in the current word's token count for each input byte.

    Each input symbol is a byte, offset by `WORD_START` for the first byte of a word. A token sequence
    is a valid BPE encoding if and only if every adjacent pair is valid on its own (Berglund and
    van der Merwe, 2023). A state therefore only tracks the word's suffixes that are token prefixes,
    each with its preceding token and the number of tokens counted since.

    The state space is too large to precompute, so transitions are compiled lazily on first use.
    The transition table is reset once it exceeds `most_rows`.
    """

    start = 1
    end_symbol = WORD_START

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], most_rows: int = MAX_TABLE_ROWS
    ) -> None:
        # Assign token ids in creation order: single bytes first, then one per merge.
        vocab = {bytes([byte]): byte for byte in range(256)}
        self._parts, self._merged = [None] * 256, {}
        for left, right in merges:
            pair, token = (vocab.get(left), vocab.get(right)), len(self._parts)
            if None not in pair and self._stay_apart(*pair):
                vocab[left + right] = self._merged[pair] = token
                self._parts.append(pair)
        if max(map(len, vocab)) >= 256:
            raise InvalidInputError("Tokens of 256 bytes or more are not supported.")
        self._beginnings = {
            token[:size]: NO_TOKEN for token in vocab for size in range(1, len(token))
        } | vocab
        self._most_rows = most_rows
        self._clear()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        states = np.where(symbols >= WORD_START, self.start, states)
        byte_values = symbols & 255
        transitions = self._look_up(states, byte_values)
        if not transitions.all():
            cache_misses = np.flatnonzero(transitions == 0)
            for state, byte_value in set(
                zip(
                    states[cache_misses].tolist(),
                    byte_values[cache_misses].tolist(),
                    strict=True,
                )
            ):
                self._compile(state, byte_value)
            transitions[cache_misses] = self._look_up(
                states[cache_misses], byte_values[cache_misses]
            )
        return transitions >> 9, (transitions & 511) - 256

    def resumed(self, state: int) -> int:
        if self._rows <= self._most_rows:
            return state
        suffixes = self._endings[state]
        self._clear()
        return self._numbered(suffixes)

    def _clear(self) -> None:
        # Two-level table with 16 cells per row. A byte's high nibble indexes the state's row to find a row of
        # transitions, which its low nibble indexes. Each is packed as `next_state << 9 | count_delta + 256`.
        # Row 0 stays empty to mark transitions that are not compiled yet.
        self._table, self._rows = np.zeros(1 << 16, np.int32), 1
        self._endings, self._numbers, self._shared = {}, {}, {}
        self._numbered(((b"", NO_TOKEN, 0),))

    def _look_up(self, states: np.ndarray, byte_values: np.ndarray) -> np.ndarray:
        return self._table.take(
            self._table.take(states * 16 + (byte_values >> 4)) * 16 + (byte_values & 15)
        )

    def _compile(self, state: int, byte_value: int) -> None:
        byte, extended_suffixes, last_token, count_delta = (
            bytes([byte_value]),
            [],
            NO_TOKEN,
            0,
        )
        for suffix, previous_token, suffix_token_count in self._endings[state]:
            token = self._beginnings.get(suffix + byte)
            if token is not None:
                extended_suffixes.append(
                    (suffix + byte, previous_token, suffix_token_count)
                )
                if last_token == NO_TOKEN != token and (
                    previous_token == NO_TOKEN
                    or self._stay_apart(previous_token, token)
                ):
                    last_token, count_delta = token, 1 - suffix_token_count
        next_state = self._numbered(
            (
                *(
                    (suffix, previous_token, suffix_token_count + count_delta)
                    for suffix, previous_token, suffix_token_count in extended_suffixes
                ),
                (b"", last_token, 0),
            )
        )
        cell = state * 16 + (byte_value >> 4)
        row = int(self._table[cell]) or self._new_row()
        self._table[cell], self._table[row * 16 + (byte_value & 15)] = (
            row,
            next_state << 9 | count_delta + 256,
        )

    def _numbered(self, suffixes: tuple) -> int:
        state = self._numbers.get(suffixes)
        if state is None:
            suffixes = tuple(
                self._shared.setdefault(suffix, suffix) for suffix in suffixes
            )
            state = self._numbers[suffixes] = self._new_row()
            self._endings[state] = suffixes
        return state

    def _new_row(self) -> int:
        if self._rows * 16 == len(self._table):
            self._table = np.pad(self._table, (0, len(self._table) // 32 * 16))
        self._rows += 1
        return self._rows - 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether no cross-boundary merge precedes the merges forming the two tokens; ties go to the leftmost."""
        rank_limit = inf
        while self._merged.get((left, right), inf) >= rank_limit:
            if left < 256 > right:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False
