"""Money arithmetic.

Amounts are binary doubles. Conversions round to cents half-to-even in binary, and all
sums are exact decimal sums in cents so that results do not depend on partitioning or
on the order in which Spark adds partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision of one amount in cents, wide enough for any amount below 1e26; a sum of these
# widens to decimal(38, 2).
CENTS_TYPE = "decimal(28,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(amount: Column | str) -> Column:
    """Multiply by 100 in binary floating point, round half to even, divide by 100."""
    return F.rint(_col(amount) * F.lit(100.0)) / F.lit(100.0)


def cents(amount: Column | str) -> Column:
    """An amount as an exact decimal with two places, for summing."""
    return _col(amount).cast(CENTS_TYPE)


def to_money(total: Column | str) -> Column:
    """An exact decimal total back to a double for output; NULL becomes 0."""
    return F.coalesce(_col(total), F.lit(0).cast(CENTS_TYPE)).cast("double")


def sum_cents(amount: Column | str) -> Column:
    """Exact sum of amounts in cents (decimal)."""
    return F.sum(cents(amount))
