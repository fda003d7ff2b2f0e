"""Deterministic keys."""


def surrogate_key(*columns: str) -> str:
    """Build a lowercase hex MD5 of the columns, cast to strings and joined by '-'. Nulls become empty strings."""
    parts = ", ".join(f"coalesce(CAST({column} AS string), '')" for column in columns)
    return f"md5(concat_ws('-', {parts}))"


def batch_id(timestamp: str) -> str:
    """Format a TIMESTAMP_NTZ as yyyyMMdd_HHmmss.

    ``date_format`` would convert through the session time zone and shift times in a daylight-saving gap.
    """
    return f"translate(substr(CAST({timestamp} AS string), 1, 19), ' -:', '_')"
