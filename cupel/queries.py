"""Registry of the predefined queries from all packages, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from cupel.models import queries as models
from cupel.plans import queries as loads
from cupel.quality import queries as quality
from cupel.reports import queries as reports
from cupel.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Collect the ``queries`` modules' public functions. Each takes a session and a data path."""
    return {
        name: function
        for module in (loads, quality, reports, models, streams)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
