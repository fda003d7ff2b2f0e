"""Domain-agnostic DataFrame operators: deduplication, joins, row numbering and SCD history."""
