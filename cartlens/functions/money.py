"""Exact money arithmetic.

Prices arrive as doubles that were once 32-bit floats (241.990005).  Revenue
rounds each price to cents, half up, and adds decimals so the result does not
depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(price: Column) -> Column:
    """The price rounded half up to cents, as ``decimal(18,2)``."""
    return F.round(price.cast("decimal(24,8)"), 2).cast("decimal(18,2)")


def exact_revenue(price: Column, condition: Column | None = None) -> Column:
    """Aggregate: exact sum of cents over rows (matching ``condition``), as double.

    Rows outside ``condition`` add nothing; no matching row gives 0.
    """
    value = cents(price) if condition is None else F.when(condition, cents(price))
    return F.coalesce(F.sum(value), F.lit(0).cast("decimal(28,2)")).cast("double")
