"""Test that pseudonymization is format-preserving, deterministic, collision-free and reversible.

All addresses and numbers here are synthetic or published test values.
"""

import re
from datetime import date, datetime
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from cupel.llm.feistel import permute
from cupel.llm.pseudonyms import pseudonymize
from tests.compare import to_multiset
from tests.llm.corpora import DOCS_SCHEMA, assert_no_python_udfs, generate_text

PII_TYPES_BY_VALUE = {
    "Jo.Doe5@mail.example.com": "email",
    "éloïse.7@example.org": "email",
    "4111111111111111": "card",
    "5555-5555-5555-4444": "card",
    "3782 822463 10005": "card",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "667-45-6789": "ssn",
    "+1 (013) 555-0127": "phone",
    "212-555-0127": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.45": "ip",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "29/02/2020": "date",
}
NON_PII_TEXT = (
    "4111111111111112 GB83WEST12345698765432 666-45-6789 256.1.1.1 1.2.3.4.5 2021-02-29"
    " version 4.0. x4111111111111111 12345 a@b"
)
TEXTS = [
    *(f"😀 {value}." for value in PII_TYPES_BY_VALUE),
    ", ".join(PII_TYPES_BY_VALUE),
    NON_PII_TEXT,
    None,
    "",
    f"{generate_text(1, 60_000)} {' and '.join(['192.0.2.45'] * 300)}",
]
ROWS = [(i, text, 1, 2, 3) for i, text in enumerate(TEXTS)] + [
    (None, TEXTS[0], None, 2, 3)
] * 2
INPUT_SCHEMA = f"{DOCS_SCHEMA}, row int, result int, pii int"


@pytest.fixture(scope="module")
def rewritten(frame) -> list:
    result = pseudonymize(frame(ROWS, INPUT_SCHEMA), "first secret")
    assert_no_python_udfs(result)
    return result.collect()


@pytest.fixture(scope="module")
def pseudonyms(rewritten) -> dict[str, str]:
    return {
        value: row.text[2:-1]
        for value, row in zip(PII_TYPES_BY_VALUE, rewritten, strict=False)
    }


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-zß-ÿ]", "a", re.sub(r"\d", "9", text)))


def test_replaces_every_value_and_preserves_format(rewritten, pseudonyms):
    for (value, pii_type), row in zip(
        PII_TYPES_BY_VALUE.items(), rewritten, strict=False
    ):
        assert row.pii == [(pii_type, 2, 2 + len(value))]
        assert pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)


def test_pseudonyms_are_valid_for_their_pii_type(pseudonyms):
    def get_pseudonyms(pii_type: str) -> list[str]:
        return [
            re.sub("[ -]", "", new)
            for old, new in pseudonyms.items()
            if PII_TYPES_BY_VALUE[old] == pii_type
        ]

    for card in get_pseudonyms("card"):
        assert (
            sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(card[::-1])) % 10
            == 0
        )
    for iban in get_pseudonyms("iban"):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert IPv4Address(pseudonyms["192.0.2.45"])
    expected_date = date.fromisoformat(pseudonyms["2020-02-29"])
    assert (
        datetime.strptime(pseudonyms["29.02.2020"], "%d.%m.%Y").date() == expected_date
    )


def test_pseudonyms_are_consistent_across_documents(rewritten, pseudonyms):
    assert rewritten[len(PII_TYPES_BY_VALUE)].text == ", ".join(pseudonyms.values())
    assert rewritten[len(TEXTS) - 1].text.count(pseudonyms["192.0.2.45"]) == 300
    assert (
        rewritten[-1]
        == rewritten[-2]
        == (None, rewritten[0].text, None, 2, rewritten[0].pii)
    )


def test_text_without_valid_pii_is_unchanged(rewritten):
    unchanged = [
        (row.text, row.pii)
        for row in rewritten[len(PII_TYPES_BY_VALUE) + 1 : len(PII_TYPES_BY_VALUE) + 4]
    ]
    assert unchanged == [(NON_PII_TEXT, []), (None, []), ("", [])]


@pytest.mark.parametrize(
    ("secret", "restores"), [("first secret", True), ("other secret", False)]
)
def test_reversal_requires_same_secret(frame, rewritten, secret, restores):
    restored = pseudonymize(
        frame([row[:2] for row in rewritten], DOCS_SCHEMA), secret, reverse=True
    )
    assert (
        to_multiset(restored.drop("pii")) == to_multiset(row[:2] for row in ROWS)
    ) == restores


def test_feistel_network_permutes_entire_domain(frame):
    radices = [7, 1, 10, 26]
    domain = [(list(symbols),) for symbols in product(*map(range, radices))]
    permuted = frame(domain, "s array<long>").select(
        permute(col("s"), lit(radices), lit("k"))
    )
    assert to_multiset(permuted) == to_multiset(domain)
    assert (
        sum(a[0] == b[0] for a, b in zip(permuted.collect(), domain, strict=True)) < 10
    )


def test_accepts_empty_input_and_rejects_empty_secret(frame):
    assert pseudonymize(frame([], DOCS_SCHEMA), "secret").collect() == []
    with pytest.raises(ValueError):
        pseudonymize(frame([], DOCS_SCHEMA), "")
