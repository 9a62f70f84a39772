"""Narrowing 64-bit columns to 32 bits, and auditing what that would lose."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def out_of_int32(c: Column) -> Column:
    """True where an integer lies outside the signed 32-bit range."""
    return (c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX))


def wrap_int32(c: Column) -> Column:
    """Two's-complement wrap into 32 bits: ((v + 2^31) mod 2^32) - 2^31.

    Computed as ``pmod(v, 2^32)`` shifted down, which never overflows a bigint.
    """
    m = F.pmod(c, F.lit(2**32))
    return F.when(m >= F.lit(2**31), m - F.lit(2**32)).otherwise(m)


def float32_value(c: Column) -> Column:
    """The nearest 32-bit float to a double."""
    return c.cast("float")
