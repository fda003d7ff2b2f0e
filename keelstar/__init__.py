"""A retail star-schema warehouse on Spark, with jobs for ingestion, history tracking, upserts, tests and reports."""
