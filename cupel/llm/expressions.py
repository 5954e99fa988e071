"""Column expressions for processing full texts, using only built-in Spark functions."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced.

    Spark does not eliminate common subexpressions inside higher-order functions, so ``value`` would
    otherwise be recomputed for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace a null ``text`` with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the leftmost non-overlapping matches of ``pattern``, or one capture group of each."""
    return regexp_extract_all(text, lit(pattern), group)


def array_sum(numbers: Column, zero: float = 0) -> Column:
    """Sum an array. Its elements must have the same type as ``zero``."""
    return aggregate(numbers, lit(zero), lambda acc, x: acc + x)


def constant_array(numbers: Iterable[float]) -> Column:
    """Build a large array of doubles from a single literal, avoiding one expression per element."""
    return split(lit(",".join(map(str, numbers))), ",").cast("array<double>")


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty array.

    Uses a Hillis-Steele scan, which doubles the stride on each pass and takes O(n log n) steps.
    Appending to an array one element at a time would take O(n^2).
    """

    def scan_step(sums: Column, level: Column) -> Column:
        return let(
            F.pow(2, level).cast("int"),
            lambda stride: transform(
                sums, lambda x, i: when(i >= stride, x + sums[i - stride]).otherwise(x)
            ),
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(levels, values, scan_step)

    return let(numbers, scan)


def match_end_offsets(text: Column, pattern: str, matches: Column) -> Column:
    """Return the exclusive end offset of each match, in code points.

    ``matches`` must be the non-empty result of :func:`find_matches`.
    """
    gaps = F.slice(split(text, pattern), 1, size(matches))
    return prefix_sums(
        zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
    )
