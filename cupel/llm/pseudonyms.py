"""Keyed, format-preserving pseudonymization of PII using only built-in Spark functions."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cupel.functions.columns import first_match
from cupel.llm.expressions import let, match_end_offsets, find_matches
from cupel.llm.feistel import permute
from cupel.llm.personal_formats import PII_FORMATS, PiiFormat

# Every PII format contains one of these characters, so texts without them can be skipped.
_PII_PREFILTER_PATTERN = r"[\d@]"


def pseudonymize(
    docs: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    reverse: bool = False,
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add its spans (``kind``, ``start``, ``end``) as ``pii``.

    Each valid value is permuted within its format, keyed by ``secret``. Equal values get the same
    pseudonym across documents without a shuffle or mapping table, distinct values get distinct
    pseudonyms, and pseudonyms are themselves valid. Matches that fail validation, such as a card
    number with a wrong check digit, are left unchanged. Lengths are preserved, so the offsets (in
    code points, end-exclusive) apply to both input and output. ``reverse`` restores the original
    values, except for a month-first date whose pseudonym also parses as day-first.

    Each row is processed independently and in full, so ids may be null or duplicated. Null or empty
    text is unchanged and has no spans. An existing ``pii`` column is replaced, and empty input gives
    empty output. A digest of the secret appears in the query plan, so treat plans and event logs
    as being as sensitive as the secret itself.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    key = sha256(secret.encode()).hexdigest()
    regex = rf"(?<!\w)(?:{'|'.join(fmt.regex for fmt in formats)})(?:(?!\w)|(?=T\d\d:))"
    text = col("text")

    def pseudonymize_matches(matches: Column) -> Column:
        replacements = transform(
            matches, lambda value: _build_replacement(value, formats, key, reverse)
        )
        rewritten = let(
            replacements, lambda items: _replace_matches(text, regex, matches, items)
        )
        return when(size(matches) > 0, rewritten)

    result = when(
        text.rlike(_PII_PREFILTER_PATTERN),
        let(find_matches(text, regex), pseudonymize_matches),
    )
    row = (
        col("row")
        .withField("text", coalesce("result.text", "row.text"))
        .withField("pii", coalesce("result.spans", array()))
    )
    nested_df = docs.select(struct("*").alias("row"), result.alias("result"))
    return nested_df.select(row.alias("row")).select("row.*")


def _build_replacement(
    value: Column, formats: Sequence[PiiFormat], key: str, reverse: bool
) -> Column:
    """Return a struct of a match's ``kind`` and ``pseudonym``, using a separate key per kind."""

    def apply_format(fmt: PiiFormat) -> Column:
        kind_key = lit(f"{key}|{fmt.kind}")
        pseudonym = fmt.pseudonym(
            value, lambda *args: permute(*args, kind_key, reverse)
        )
        return struct(lit(fmt.kind).alias("kind"), pseudonym.alias("pseudonym"))

    return first_match(
        (value.rlike(f"^(?:{fmt.regex})$"), apply_format(fmt)) for fmt in formats
    )


def _replace_matches(
    text: Column, regex: str, matches: Column, replacements: Column
) -> Column:
    def build_span(replacement: Column, end: Column) -> Column:
        start = end - length(replacement["pseudonym"])
        return struct(
            replacement["kind"].alias("kind"), start.alias("start"), end.alias("end")
        )

    values = zip_with(
        replacements, matches, lambda new, old: coalesce(new["pseudonym"], old)
    )
    segments = zip_with(
        split(text, regex), values, lambda prefix, value: concat_ws("", prefix, value)
    )
    spans = zip_with(replacements, match_end_offsets(text, regex, matches), build_span)
    return struct(
        concat_ws("", segments).alias("text"),
        F.filter(spans, lambda span: span["start"].isNotNull()).alias("spans"),
    )
