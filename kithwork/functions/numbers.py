"""Integer arithmetic that stays exact beyond the 53-bit precision of a double."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding toward negative infinity."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - (value % divisor < 0).cast("bigint")


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding toward positive infinity."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated + (value % divisor > 0).cast("bigint")


def or_zero(name: str) -> Column:
    """Replace nulls with zero, e.g. in a count after an outer join, keeping the column name."""
    return F.coalesce(name, F.lit(0)).alias(name)
