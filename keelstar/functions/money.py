"""Exact fixed-point money arithmetic on 64-bit integers.

Summing high-precision decimals uses BigDecimal for every row and triples the width of a shuffled
aggregate. Amounts are therefore represented as integer ticks (1/10,000 of a currency unit) and
converted to decimals only at the end.
"""

from decimal import Decimal

TICKS_PER_UNIT = 10_000


def to_ticks(amount: str) -> str:
    """Convert a decimal with a scale of at most four to integer ticks."""
    return f"CAST(({amount}) * {TICKS_PER_UNIT} AS bigint)"


def from_ticks(ticks: str, scale: int) -> str:
    """Convert ticks to a decimal with the given scale."""
    return f"CAST(({ticks}) * 0.0001 AS decimal(38,{scale}))"


def sum_ticks(ticks: str) -> str:
    """Sum ticks into an exact decimal amount.

    Whole and fractional units are summed separately to support totals up to 9e18 currency units without overflow.
    """
    return f"(sum(({ticks}) div {TICKS_PER_UNIT}) + sum(({ticks}) % {TICKS_PER_UNIT}) * 0.0001)"


def multiply_exact(amount: str, scale: int, factor: Decimal) -> str:
    """Multiply an amount by a factor, adding the factor's scale to the amount's ``scale`` to avoid rounding."""
    factor_scale = max(0, -factor.as_tuple().exponent)
    # Cast to a lower precision first, or Spark would reduce the scale to keep the product within 38 digits.
    return f"CAST(CAST({amount} AS decimal(26,{scale})) * {factor:f} AS decimal(38,{scale + factor_scale}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles without rounding, returning null when the denominator is zero."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
