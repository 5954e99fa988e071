"""PII formats: detection patterns, validation and format-preserving pseudonymization."""

from collections.abc import Callable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    instr,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    reverse,
    split,
    substr,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from cupel.functions.columns import first_match
from cupel.llm.expressions import array_sum, let, find_matches

# Maps an array of symbols and an array of their radices to new symbols with the same radices.
Permutation = Callable[[Column, Column], Column]

# Each character is replaced with one from the same alphabet.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_ALPHABETS = (
    digits,
    ascii_lowercase,
    ascii_uppercase,
    _ACCENTED + "ßÿ",
    _ACCENTED.upper(),
)

# The 73,049 days from 1900 through 2099 are encoded as two mixed-radix symbols.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

_EMAIL_LOCAL_PART_PATTERN = r"[\p{L}\w.%+-]{1,64}+"
_YEAR_PATTERN = r"(?:19|20)\d\d"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


class PiiFormat(NamedTuple):
    """A PII type. ``pseudonym`` maps a ``regex`` match to another match, or to null if invalid."""

    kind: str
    regex: str
    pseudonym: Callable[[Column, Permutation], Column]


def _permute_alphanumerics(text: Column, permutation: Permutation) -> Column:
    """Map digits to digits and Latin letters to letters of the same case, preserving the rest."""

    def get_alphabet(char: Column) -> Column:
        return first_match(
            ((lit(alphabet).contains(char), alphabet) for alphabet in _ALPHABETS), char
        )

    def permute_chars(chars: Column) -> Column:
        alphabets = transform(chars, get_alphabet)
        indices = zip_with(
            alphabets, chars, lambda alphabet, char: instr(alphabet, char) - 1
        )
        permuted = permutation(
            indices, transform(alphabets, lambda alphabet: length(alphabet))
        )
        new_chars = zip_with(
            alphabets, permuted, lambda alphabet, i: substr(alphabet, i + 1, lit(1))
        )
        return array_join(new_chars, "")

    return let(find_matches(text, "."), permute_chars)


def _pseudonymize_email(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize the local part and domain, preserving the top-level domain."""
    tld = substring_index(value, ".", -1)
    return concat(
        _permute_alphanumerics(_drop_last_chars(value, length(tld)), permutation), tld
    )


def _pseudonymize_phone(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a phone number, preserving any country code (its first digit if undelimited)."""
    country_code = regexp_extract(value, r"^(?:\+\d{1,3}(?=\D)|\+\d)?", 0)
    return concat(
        country_code,
        _permute_alphanumerics(substr(value, length(country_code) + 1), permutation),
    )


def _pseudonymize_card(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a card number, keeping the leading network digit and recomputing the Luhn digit."""

    def append_check_digit(payload: Column) -> Column:
        check_digit = pmod(-_luhn_sum(concat(payload, lit("0"))), 10)
        return concat(payload, check_digit.cast("string"))

    account = _permute_alphanumerics(
        substr(_drop_last_chars(value, 1), lit(2)), permutation
    )
    payload = concat(left(value, lit(1)), account)
    return when(_luhn_sum(value) % 10 == 0, let(payload, append_check_digit))


def _luhn_sum(number: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = reverse(find_matches(number, r"\d")).cast("array<int>")
    return array_sum(
        transform(
            reversed_digits,
            lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
        )
    )


def _pseudonymize_iban(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        check_digits = 98 - _modulo_97(concat(bban, country, lit("00")))
        return format_string("%s%02d%s", country, check_digits, bban)

    return when(
        build_iban(account) == value,
        let(_permute_alphanumerics(account, permutation), build_iban),
    )


def _modulo_97(code: Column) -> Column:
    values = transform(
        find_matches(code, "[0-9A-Z]"), lambda char: conv(char, 36, 10).cast("int")
    )
    return aggregate(
        values, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )


def _pseudonymize_ssn(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an SSN, keeping the area in 001-899 (except 666) and group and serial nonzero."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return let(
        permutation(symbols, lit([898, 99, 9999])),
        lambda permuted: format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        ),
    )


def _pseudonymize_ip_address(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")
    lower_bounds = transform(octets, lambda octet: lit([0, 10, 100])[length(octet) - 1])
    radices = transform(octets, lambda octet: lit([10, 90, 156])[length(octet) - 1])
    permuted = permutation(
        zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low),
        radices,
    )
    return array_join(
        zip_with(
            permuted, lower_bounds, lambda offset, low: (offset + low).cast("string")
        ),
        ".",
    )


def _pseudonymize_date(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a date consistently across formats. Ambiguous slash dates are parsed day-first."""
    n_periods, period_days = _DAY_RADICES
    date_formats = ["yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy"]

    def permute_date(day: Column) -> Column:
        offset = datediff(day, lit(_FIRST_DAY))
        return let(
            permutation(
                array(floor(offset / period_days), offset % period_days),
                lit([n_periods, period_days]),
            ),
            lambda permuted: date_add(
                lit(_FIRST_DAY), (permuted[0] * period_days + permuted[1]).cast("int")
            ),
        )

    def build_pseudonym(parsed_dates: Column) -> Column:
        def format_date(day: Column) -> Column:
            return first_match(
                (parsed_dates[i].isNotNull(), date_format(day, fmt))
                for i, fmt in enumerate(date_formats)
            )

        return let(
            permute_date(
                coalesce(*(parsed_dates[i] for i in range(len(date_formats))))
            ),
            format_date,
        )

    return let(
        array(*(try_to_date(value, fmt) for fmt in date_formats)), build_pseudonym
    )


def _drop_last_chars(text: Column, count: Column | int) -> Column:
    return left(text, length(text) - count)


# If several formats match at the same position, the first one listed takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        _EMAIL_LOCAL_PART_PATTERN + r"@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+[1-9](?:[ -]?\d){7,14}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "ip",
        rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "date",
        rf"{_YEAR_PATTERN}-\d\d-\d\d|\d\d\.\d\d\.{_YEAR_PATTERN}|\d\d/\d\d/{_YEAR_PATTERN}",
        _pseudonymize_date,
    ),
)
