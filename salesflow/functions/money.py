"""Monetary arithmetic that is exact to the cent regardless of row order.

Summing amounts such as 0.1 and 0.2 as doubles introduces order-dependent floating-point error.
Summing integers does not, because a double represents every integer up to 2**53 exactly. Amounts
are therefore summed as whole cents and divided once at the end. This is exact up to 90 trillion,
where a double total also loses cent precision. Unlike a decimal or long sum, it cannot overflow,
and NaN and infinite values propagate to the total.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint


def is_finite(amount_col: str) -> Column:
    """Return true for finite values, false for NaN and +/-infinity, and null for null."""
    # Spark orders NaN above infinity, so a single comparison excludes both.
    return F.abs(amount_col) < float("inf")


def to_cents(amount_col: str) -> Column:
    """Convert an amount to whole cents."""
    return rint(col(amount_col) * 100)


def round_to_cents(amount: Column) -> Column:
    """Round an amount, such as the difference between two totals, to the nearest cent."""
    return rint(amount * 100) / 100


def from_cents(cents: Column) -> Column:
    """Convert cents to an amount."""
    return cents / 100


def money_sum(amount_col: str) -> Column:
    """Sum an amount column, exact to the cent."""
    return from_cents(F.sum(to_cents(amount_col)))
