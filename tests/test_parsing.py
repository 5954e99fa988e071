"""Tests that the strict parsers accept exactly their documented formats."""

from datetime import date
from itertools import product

import pytest

from cupel.functions.parsing import compact_date, whole_number
from cupel.functions.sql import string_literal, quoted


def _date_or_none(year: int, month: int, day: int) -> date | None:
    try:
        return date(year, month, day)
    except ValueError:
        return None


def _read(frame, parser, texts, session):
    df = frame([(text,) for text in texts], "text string", session)
    return dict(df.selectExpr("text", parser("text")).collect())


@pytest.fixture(params=["true", "false"])
def session(request, spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.ansi.enabled", request.param)
    return new_session


def test_validates_calendar_dates_in_compact_and_hyphenated_formats(frame, session):
    date_parts = product(
        [0, 1, 999, 1582, 1900, 2000, 2023, 2024, 9999], range(14), range(33)
    )
    expected = {
        separator.join([f"{year:04}", f"{month:02}", f"{day:02}"]): _date_or_none(
            year, month, day
        )
        for (year, month, day), separator in product(date_parts, ["", "-"])
    }
    assert _read(frame, compact_date, expected, session) == expected


def test_malformed_dates_parse_to_null(frame, session):
    invalid_inputs = [
        None,
        "",
        "0",
        "5489",
        "2024011",
        "202401011",
        "+2024011",
        "20240101\n",
    ]
    invalid_inputs += [
        "\t20240101",
        "2024-1-1",
        "2024-0101",
        "2024-01-01T00",
        "01/02/2024",
        "٢٠٢٤٠١٠١",
    ]
    expected = dict.fromkeys(invalid_inputs) | {" 20240101 ": date(2024, 1, 1)}
    assert _read(frame, compact_date, expected, session) == expected


def test_parses_only_valid_integers(frame, session):
    valid_cases = {"0": 0, "-0": 0, " +12 ": 12, "007": 7, "-999999999": -999_999_999}
    invalid_inputs = [
        None,
        "",
        " ",
        "-",
        "+-1",
        "1 2",
        "1.0",
        "3e2",
        "1\r",
        "1\n",
        "\t1",
        "٣",
    ]
    invalid_inputs += ["0" * 10, "1" + "0" * 9, "9" * 22, "1a", "ff"]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert _read(frame, whole_number, expected, session) == expected


def test_escapes_sql_identifiers_and_literals(spark):
    special_text = "it's a \\ `b`"
    result_df = spark.range(1).selectExpr(
        f"{string_literal(special_text)} AS {quoted(special_text)}"
    )
    assert result_df.first().asDict() == {special_text: special_text}
