"""Date arithmetic and literals."""

from datetime import datetime, timezone


def year_month(date: str) -> str:
    """Convert a date to a yyyyMM integer."""
    return f"(year({date}) * 100 + month({date}))"


def add_months(month: str, num_months: int) -> str:
    """Add ``num_months`` months to a yyyyMM integer."""
    return year_month(
        f"add_months(make_date({month} div 100, {month} % 100, 1), {num_months})"
    )


def timestamp_literal(timestamp: datetime) -> str:
    """Build a TIMESTAMP_NTZ literal. ``F.lit`` would interpret the datetime in the local time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, so timestamps are comparable across machines."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
