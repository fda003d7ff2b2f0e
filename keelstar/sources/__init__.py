"""Data sources and sinks: CSV exports, Parquet inputs, the warehouse folder and a database."""
