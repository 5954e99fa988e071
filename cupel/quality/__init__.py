"""Data quality checks, data profiling and cleansing previews."""
