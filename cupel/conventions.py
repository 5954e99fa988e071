"""Constants and options shared by all layers."""

from datetime import date
from enum import StrEnum

# Label for a missing or unknown coded value.
NOT_AVAILABLE = "n/a"

# Fixed as-of date that keeps the built-in queries reproducible.
REPORTING_DATE = date(2026, 1, 1)


class CleansingMode(StrEnum):
    """The set of cleansing rules to apply.

    ``EXACT`` keeps the legacy rules, including their known bugs, so that results match earlier
    loads. ``CORRECTED`` opts in to the fixes for line endings, countries, flags and zero prices.
    """

    EXACT = "exact"
    CORRECTED = "corrected"


class MeasureType(StrEnum):
    """The type used to parse sales amounts, quantities and prices: bigint or decimal (scale 2)."""

    WHOLE = "whole"
    DECIMAL = "decimal"
