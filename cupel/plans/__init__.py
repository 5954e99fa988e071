"""Batch loads that process a delivery through the bronze, silver and gold layers."""
