"""Integer division is exact over the whole 64-bit range."""

from pyspark.sql import functions as F

from kithwork.functions.numbers import ceil_div, floor_div
from tests.support import rows

VALUES = [-(2**63), -25, -24, -1, 0, 1, 23, 24, 2**53 + 1, 2**63 - 1]


def test_floor_div_and_ceil_div_are_exact(spark):
    value = F.col("col")
    values_df = spark.range(1).select(F.explode(F.lit(VALUES)))
    result = values_df.select(value, floor_div(value, 24), ceil_div(value, 24))
    assert rows(result) == [(v, v // 24, -(-v // 24)) for v in VALUES]
