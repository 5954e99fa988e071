"""Strict parsers for numeric and date strings. Invalid input yields null and never raises.

Spark's casts alone are too lenient: they skip control characters and parse ``5489`` as a year, so
input is validated with a regex. Regex matching would be the most expensive part of a load, so an
arithmetic fast path first handles the simple formats that nearly all values use.

The parsers take and return SQL expression strings.
"""

from cupel.functions.sql import case_when

MEASURE_DIGITS = 9
ID_DIGITS = 18

_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_COMPACT_OR_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}(-?)[0-9]{2}\1[0-9]{2} *\z"

# Days per month in a non-leap year, indexed by month number.
_MONTH_LENGTHS = "array(0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)"


def whole_number(text: str, max_digits: int = MEASURE_DIGITS) -> str:
    """Parse an optional sign and up to ``max_digits`` ASCII digits as bigint, trimming spaces."""
    leading_digits = (
        f"conv(if(octet_length({text}) <= {max_digits}, {text}, NULL), 10, 10)"
    )
    pattern = rf"\A *[+-]?[0-9]{{1,{max_digits}}} *\z"
    is_valid = f"{leading_digits} = {text} OR {text} RLIKE r'{pattern}'"
    return case_when([(is_valid, f"try_cast({text} AS BIGINT)")])


def decimal_number(text: str) -> str:
    """Parse a :func:`whole_number` with optional decimals to scale 2, rounding ties away from 0."""
    pattern = rf"\A *([+-]?[0-9]{{1,{MEASURE_DIGITS}}})(?:(\.[0-9]{{1,3}})[0-9]*)? *\z"
    truncated = f"regexp_replace({text}, r'{pattern}', '$1$2')"
    rounded = f"try_cast({truncated} AS DECIMAL({MEASURE_DIGITS + 3}, 2))"
    return case_when([(f"{text} RLIKE r'{pattern}'", rounded)])


def iso_date(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date in the years 1 to 9999, trimming spaces."""
    return case_when(
        [(f"{text} RLIKE r'{_ISO_DATE_PATTERN}'", f"try_cast({text} AS DATE)")]
    )


def compact_date(text: str) -> str:
    """Parse a valid ``yyyyMMdd`` or ``yyyy-MM-dd`` date in the years 1 to 9999, trimming spaces."""
    digits = f"ifnull(try_cast(if(octet_length({text}) = 8, {text}, NULL) AS INT), 0)"
    year = f"int({digits} div 10000)"
    month = f"int({digits} div 100 % 100)"
    day = f"{digits} % 100"
    use_fast_path = f"{digits} >= 10000000 AND {day} >= 1 AND {day} <= get({_MONTH_LENGTHS}, {month})"
    hyphenated = f"regexp_replace({text}, r'([0-9]{{4}})([0-9]{{2}})', '$1-$2-')"
    return case_when(
        [
            (use_fast_path, f"make_date({year}, {month}, {day})"),
            (
                f"{text} RLIKE r'{_COMPACT_OR_ISO_DATE_PATTERN}'",
                f"try_cast({hyphenated} AS DATE)",
            ),
        ]
    )
