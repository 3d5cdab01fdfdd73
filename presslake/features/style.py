"""The 26 handcrafted style features: length statistics, uppercase count, punctuation ratios and readability."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, length, lit, when

from presslake.features.tokens import iter_chunks, text_bytes
from presslake.functions.numbers import ratio_or_zero

# Punctuation marks that each get a ratio feature, in feature order.
PUNCTUATION_MARKS = {
    "exclamation": "!",
    "question": "?",
    "dot": ".",
    "comma": ",",
    "semicolon": ";",
    "colon": ":",
    "quote": '"',
    "parenthesis": "(",
    "bracket": "[",
    "backslash": "\\",
    "bar": "|",
    "dollar": "$",
    "percent": "%",
    "ampersand": "&",
    "star": "*",
    "at": "@",
    "hash": "#",
    "caret": "^",
    "tilde": "~",
    "backtick": "`",
}
STYLE_FEATURES = (
    "len_text",
    "num_words",
    "avg_word_length",
    "num_sentences",
    "num_uppercase",
    *(f"{name}_ratio" for name in PUNCTUATION_MARKS),
    "readability",
)

# Flesch reading ease: the base score and the coefficients for words per sentence and syllables per word.
EASE_BASE = 206.835
EASE_PER_WORD = 1.015
EASE_PER_SYLLABLE = 84.6
# Syllables are approximated by runs of consecutive vowels.
VOWELS = "aeiouyAEIOUY"

_COUNT_NAMES = ("words", "word_characters", "syllables", "capitals", *PUNCTUATION_MARKS)
# A character class combines these bit flags with a 1-based index into PUNCTUATION_MARKS (0 if none) in the low bits.
_CAPITAL, _VOWEL, _SPACE = 32, 64, 128
# Python treats these as whitespace, but Unicode does not.
_INFORMATION_SEPARATORS = "\x1c\x1d\x1e\x1f"


def with_style_features(df: DataFrame) -> DataFrame:
    """Add the `STYLE_FEATURES` columns. Features that divide by word count are 0 for texts with no words."""

    @arrow_udf(", ".join(f"`{name}` int" for name in _COUNT_NAMES))
    def style_counts_udf(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(
                np.hstack(
                    [_compute_style_counts(chunk) for chunk in iter_chunks(texts)]
                )
            ),
            _COUNT_NAMES,
        )

    counts_df = df.withColumns(
        {
            "len_text": length("content"),
            "style_counts": style_counts_udf(text_bytes("content")),
        }
    )
    counts = {
        name: when(col("content").isNotNull(), col("style_counts")[name])
        for name in _COUNT_NAMES
    }
    word_count = counts["words"]
    sentence_count = counts["dot"]
    reading_ease = (
        EASE_BASE
        - EASE_PER_WORD * word_count / greatest(sentence_count, lit(1))
        - EASE_PER_SYLLABLE * counts["syllables"] / word_count
    )
    return counts_df.select(
        *df.columns,
        "len_text",
        word_count.alias("num_words"),
        ratio_or_zero(counts["word_characters"], word_count).alias("avg_word_length"),
        sentence_count.alias("num_sentences"),
        counts["capitals"].alias("num_uppercase"),
        *(
            (counts[name] / (col("len_text") + 1)).alias(f"{name}_ratio")
            for name in PUNCTUATION_MARKS
        ),
        when(word_count > 0, reading_ease).otherwise(0.0).alias("readability"),
    )


def _compute_style_counts(texts: pa.Array) -> np.ndarray:
    """Return a count matrix with one row per `_COUNT_NAMES` entry and one column per text.

    Avoids regular expressions, which would allocate a string for every word and syllable just to count it.
    """
    padded_texts = [" " + text.decode(errors="replace") for text in texts.to_pylist()]
    text_offsets = np.cumsum([0, *map(len, padded_texts[:-1])])
    char_classes = _kinds().take(
        np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    )
    in_word = char_classes < _SPACE
    is_vowel = char_classes & _VOWEL > 0
    punct_ids = char_classes & (_CAPITAL - 1)
    masks = (
        in_word > np.roll(in_word, 1),
        in_word,
        is_vowel > np.roll(is_vowel, 1),
        char_classes & _CAPITAL > 0,
    )
    punct_positions = np.flatnonzero(punct_ids > 0)
    punct_counts = np.zeros((len(PUNCTUATION_MARKS), len(padded_texts)), np.int32)
    np.add.at(
        punct_counts,
        (
            punct_ids[punct_positions] - 1,
            np.searchsorted(text_offsets, punct_positions) - 1,
        ),
        1,
    )
    return np.vstack(
        [
            *(np.add.reduceat(mask, text_offsets, dtype=np.int32) for mask in masks),
            punct_counts,
        ]
    )


@cache
def _kinds() -> np.ndarray:
    """Build a lookup table mapping each Unicode code point to its character class."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = (
        np.strings.isupper(characters) * _CAPITAL
        + np.strings.isspace(characters) * _SPACE
    ).astype(np.uint8)
    char_classes[list(map(ord, _INFORMATION_SEPARATORS))] = 0
    char_classes[list(map(ord, VOWELS))] += _VOWEL
    char_classes[list(map(ord, PUNCTUATION_MARKS.values()))] = range(
        1, len(PUNCTUATION_MARKS) + 1
    )
    return char_classes
