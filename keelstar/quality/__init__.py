"""Data tests for the mart and data quality reports on staged and loaded data."""
