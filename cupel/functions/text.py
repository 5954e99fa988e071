"""String comparison, length and normalization helpers that match source system semantics.

In this module, a space means U+0020 only. Tabs, carriage returns and non-breaking spaces are
treated as ordinary characters, which lets data profiling detect them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    nullif,
    replace,
    rtrim,
    substring,
    trim,
    upper,
)

BYTE_ORDER_MARK = "\ufeff"


def fold(text: Column | str) -> Column:
    """Uppercase and right-trim ``text`` so that comparisons ignore case and trailing spaces."""
    return upper(rtrim(text))


def normalize_join_key(text: Column | str) -> Column:
    """Normalize a join key with :func:`fold`. Blank keys become null so that they never match."""
    return nullif(fold(text), lit(""))


def normalize(text: Column | str) -> Column:
    """Trim and uppercase ``text`` for code lookups."""
    return upper(trim(text))


def unpadded_length(text: Column | str) -> Column:
    """Return the number of characters, excluding trailing spaces."""
    return length(rtrim(text))


def remove_chars(text: Column | str, characters: str) -> Column:
    """Remove all occurrences of the given ``characters`` from ``text``."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def remove_line_breaks(text: Column | str) -> Column:
    """Remove all carriage returns and line feeds from ``text``."""
    return remove_chars(text, "\r\n")


def starts_with(text: Column | str, prefix: str) -> Column:
    """Check whether ``text`` starts with ``prefix``, ignoring case."""
    return upper(substring(text, 1, len(prefix))) == prefix.upper()


def has_leading_space(text: Column | str) -> Column:
    """Check whether ``text`` starts with a space and is not all spaces."""
    return rtrim(text).startswith(" ")
