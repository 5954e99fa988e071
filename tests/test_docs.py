"""Tests that the documentation stays in sync with the code."""

from pathlib import Path

from cupel.queries import discover_queries

CATALOGUE = Path(__file__).parents[1] / "docs" / "queries.md"


def test_every_query_is_documented():
    catalogue = CATALOGUE.read_text("utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in catalogue] == []
