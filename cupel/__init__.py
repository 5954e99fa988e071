"""Cupel: a bronze, silver and gold sales warehouse on Spark."""
