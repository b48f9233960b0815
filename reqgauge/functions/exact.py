"""Exact integer arithmetic, unaffected by partitioning or floating-point error.

String operands are column names or SQL expressions. Longs are sufficient for up to 10^14 rows; cast to
`WIDE_DECIMAL` before multiplying two sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_DECIMAL = "decimal(38,0)"

_SLICE_BITS = 16


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(numerator: str, denominator: str, decimals: int = 2) -> Column:
    """Return an integer ratio as a double, rounded half away from zero; null unless the denominator is positive."""
    num = f"({numerator})"
    denom = f"({denominator})"
    scale = 10**decimals
    rounded_sql = (
        f"({num} * {2 * scale}L + IF({num} < 0, -{denom}, {denom})) DIV ({denom} * 2L)"
    )
    return F.expr(f"IF({denom} > 0, ({rounded_sql}) / {scale}, NULL)")


def percentage(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total`, rounded to 2 decimals, or null when `total` is 0."""
    return rounded_ratio(f"({part}) * 100L", total)


def wide_sum(expr: str, bits: int = 32) -> Column:
    """Return the exact sum of `bits`-bit integers, even if the total exceeds 64 bits.

    Each 16-bit slice is summed as a long, which avoids a decimal addition per row and cannot overflow below
    10^14 rows. Only the few partial sums in each group are combined as decimals.
    """
    top_shift, *lower_shifts = range(bits - _SLICE_BITS, -1, -_SLICE_BITS)
    sum_sql = f"sum(shiftright({expr}, {top_shift}))::{WIDE_DECIMAL}"
    for shift in lower_shifts:
        sum_sql = f"({sum_sql} * {2**_SLICE_BITS} + sum(shiftright({expr}, {shift}) & {2**_SLICE_BITS - 1}))"
    return F.expr(sum_sql)
