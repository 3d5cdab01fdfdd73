"""Column expressions for concatenating, measuring and hashing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    length,
    lit,
    regexp_count,
    sha2,
    unhex,
)

# Words are delimited by Unicode whitespace, including non-breaking spaces.
WORD_PATTERN = r"\P{IsWhite_Space}+"


def concat_with_spaces(*columns: Column | str) -> Column:
    """Concatenate columns with single spaces. A null is treated as empty and keeps its separator."""
    return concat_ws(" ", *(coalesce(column, lit("")) for column in columns))


def length_or_zero(text: Column | str) -> Column:
    """Return the length in code points, or 0 for null."""
    return coalesce(length(text), lit(0))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0))


def digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a string, or null for null input."""
    return unhex(sha2(value, 256))


def fingerprint(*columns: str) -> Column:
    """Hash the columns into a 32-byte key, so that rows can be compared without shuffling the full text.

    Prefixing the byte lengths distinguishes null from empty and ('ab', 'c') from ('a', 'bc').
    """
    values = [f"string(`{name}`)" for name in columns]
    lengths = [f"coalesce(string(octet_length({value})), 'null')" for value in values]
    return digest(expr(f"concat_ws('|', {', '.join([*lengths, *values])})"))
