"""Data sources and sinks: CSV extracts, Parquet tables, the catalog and scratch storage."""
