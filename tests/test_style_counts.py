"""Tests that style feature counts match Spark's regular expression counts."""

import pyarrow as pa
from pyspark.sql.functions import col, lit, regexp_count

from presslake.features import style
from presslake.functions.text import WORD_PATTERN


def test_character_class_counts_match_regexp_count(spark):
    # Synthetic inputs; the last entry in `texts` is deliberately invalid UTF-8.
    valid_texts = [
        "",
        "a",
        "EAU?!\xa0\u202fx\u2028y\x85z\x1cw\u200b",
        "",
        "ÀⒶǅ𝐀ß 🙂 aye",
        "".join(style.PUNCTUATION_MARKS),
        " \n\x00",
    ]
    texts = pa.array(
        [
            *map(str.encode, valid_texts),
            "".join(map(chr, range(0x2200))).encode(),
            b"ou\xff Ia.",
        ]
    )
    text, patterns = col("text").cast("string"), [
        WORD_PATTERN,
        WORD_PATTERN[:-1],
        f"[{style.VOWELS}]+",
        r"\p{IsUppercase}",
    ]
    patterns += [f"\\{mark}" for mark in style.PUNCTUATION_MARKS.values()]
    counts = (regexp_count(text, lit(pattern)) for pattern in patterns)
    expected = (
        spark.createDataFrame(pa.table({"text": texts})).select(*counts).collect()
    )
    assert style._compute_style_counts(texts).T.tolist() == list(map(list, expected))
