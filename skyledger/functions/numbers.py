"""Overflow-safe arithmetic for 32-bit integer inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quotient(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero. The result must fit in 32 bits."""
    return F.call_function("div", dividend, F.lit(divisor)).cast("int")


def midpoint(low: Column, high: Column) -> Column:
    """Return the midpoint of two integers, truncated toward zero (-8 and 5 give -1)."""
    return quotient(low.cast("long") + high, 2)


def difference(left: Column, right: Column | int) -> Column:
    """Return `left - right` using 64-bit arithmetic."""
    return left.cast("long") - right


def floor_to(value: Column, step: int) -> Column:
    """Round `value` down to the nearest multiple of `step`."""
    return (F.floor(value / step) * step).cast("int")
