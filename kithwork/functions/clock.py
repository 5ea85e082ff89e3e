"""Time constants and bucketing for the network's timestamps, which are in whole hours."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kithwork.functions.numbers import floor_div

# Durations in hours.
DAY = 24
WEEK = 7 * DAY
PERIOD = 30 * DAY

# The current hour, the user inactivity threshold, and the latest hour that is at least that old.
NOW = 1_000_000
IDLE_DAYS = 90
IDLE_HOURS = IDLE_DAYS * DAY
IDLE_CUTOFF = NOW - IDLE_HOURS


def span_no(hour_col: str, bucket_hours: int) -> Column:
    """Return the index of the time bucket of width ``bucket_hours`` that contains ``hour_col``."""
    return floor_div(F.col(hour_col), bucket_hours)
