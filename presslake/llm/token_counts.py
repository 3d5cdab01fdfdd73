"""Exact token counting with a byte-level BPE tokenizer compiled into transducers, without materialising tokens."""

import base64
import json
import os
import re
import sys
from collections.abc import Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Regex, normalizers

from presslake.errors import InvalidInputError, MissingInputError
from presslake.llm.arrays import iter_bounded_slices, flatten_bytes
from presslake.llm.state_scan import transduce
from presslake.llm.transducers import (
    CUT_HERE,
    CUT_ONE_BACK,
    WORD_START,
    CharClass,
    MergeCounter,
    PreTokenizer,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTES_PER_BATCH = 1_000_000


def with_token_counts(
    documents: DataFrame, tokenizer_file: str, *, text_column: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with each full text's token count, matching the `tokenizers` library.

    No BOS or EOS token is added, and each special token in a text counts as one. Null and empty texts
    have a count of 0. Rows are processed independently without a shuffle, and duplicates are
    preserved. An existing `n_tokens` column is overwritten.

    A `.tiktoken` rank file can be used instead of the JSON file. It defines no special tokens or
    pre-tokenization regex, so it must be compatible with the `PreTokenizer` pattern.
    """
    merges, special_tokens = read_tokenizer(tokenizer_file)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"source": (merges, special_tokens, character_kinds())}
    )

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so caching the counter here preserves compiled transitions.
        if "counter" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["counter"] = TokenCounter(
                *tokenizer_broadcast.value["source"]
            )
        return pa.array(tokenizer_broadcast.value["counter"].count(texts))

    return documents.withColumn("n_tokens", count_tokens(make_valid_utf8(text_column)))


class TokenCounter:
    """Counts tokens in batches of texts by chaining `PreTokenizer` and `MergeCounter`."""

    def __init__(
        self,
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Sequence[str],
        char_classes: np.ndarray,
    ) -> None:
        self._cutter = PreTokenizer()
        self._counter = MergeCounter(merges)
        self._kinds = char_classes
        self._special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count for each text."""
        counts = np.zeros(len(texts), np.int64)
        for batch in iter_bounded_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), BYTES_PER_BATCH
        ):
            segments = texts[batch].fill_null("")
            offsets = np.arange(batch.stop - batch.start + 1)
            if self._special:
                split_texts = pc.split_pattern_regex(segments, self._special)
                segments = split_texts.flatten()
                offsets = split_texts.offsets.to_numpy()
            counts[batch] = (
                np.diff(self._tokens_before(segments)[offsets]) + np.diff(offsets) - 1
            )
        return counts

    def _tokens_before(self, texts: pa.Array) -> np.ndarray:
        """Return cumulative token counts at each text's start and the last text's end. Assumes no special tokens."""
        data, offsets = flatten_bytes(texts)
        is_char_start = data & 0xC0 != 0x80
        text_start_markers = np.zeros(len(data) + 1, np.uint16)
        text_start_markers[offsets] = PreTokenizer.end_symbol
        char_classes = self._kinds[
            np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)
        ]
        boundary_flags = transduce(
            self._cutter, char_classes + text_start_markers[:-1][is_char_start]
        )

        symbols = np.zeros(len(data), np.uint16)
        symbols[is_char_start] = (
            boundary_flags[:-1] & CUT_HERE | boundary_flags[1:] & CUT_ONE_BACK
        ) > 0
        count_deltas = transduce(self._counter, symbols * WORD_START + data)
        return np.cumulative_sum(count_deltas, dtype=np.int32, include_initial=True)[
            offsets
        ]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise MissingInputError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}."
        )
    return str(Path(directory, filename))


def read_tokenizer(path: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Load the ordered merges and special tokens from a tokenizer file; raise unless it is plain byte-level BPE."""
    if path.endswith(".tiktoken"):
        return _recover_merges_from_ranks(path), []
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise InvalidInputError(f"{path} is not a plain byte-level BPE tokenizer.")

    # The file stores printable Latin-1 bytes unchanged and maps the rest, in order, to code points from U+0100.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), start=0x100)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        merge_ranks.get(part, -1) > rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        raise InvalidInputError(f"{path} merges tokens before it has made them.")
    return merges, [token["content"] for token in added_tokens]


def _recover_merges_from_ranks(path: str) -> list[tuple[bytes, bytes]]:
    """Recover each token's merge pair by applying only lower-ranked merges to its bytes until two parts remain."""
    lines = map(bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = []
    for token in sorted((token for token in ranks if len(token) > 1), key=ranks.get):
        parts, token_rank = [bytes([byte]) for byte in token], ranks[token]
        while len(parts) > 2:
            rank, index = min(
                (ranks.get(left + right, token_rank), index)
                for index, (left, right) in enumerate(pairwise(parts))
            )
            if rank >= token_rank:
                raise InvalidInputError(
                    f"{path} holds a token that no merge makes: {token!r}."
                )
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        merges.append(tuple(parts))
    return merges


@cache
def character_kinds() -> np.ndarray:
    """Return the `CharClass` of every code point, using the Unicode version that `tokenizers` was built with."""
    char_classes = np.full(sys.maxunicode + 1, CharClass.SIGN, np.uint8)
    code_points = np.delete(
        np.arange(len(char_classes), dtype="<u4"), slice(0xD800, 0xE000)
    )
    for char_class, pattern in (
        (CharClass.LETTER, r"\p{L}"),
        (CharClass.NUMBER, r"\p{N}"),
        (CharClass.WHITE, r"\s"),
    ):
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        for batch in np.array_split(code_points, 64):
            matched_chars = class_filter.normalize_str(
                batch.tobytes().decode("utf-32-le")
            )
            char_classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
                char_class
            )
    overrides = {
        " ": CharClass.SPACE,
        "'": CharClass.APOSTROPHE,
        "stmd": CharClass.STMD,
        "rv": CharClass.RV,
        "l": CharClass.L,
        "e": CharClass.E,
    }
    for characters, char_class in overrides.items():
        char_classes[list(characters.encode())] = char_class
    return char_classes
