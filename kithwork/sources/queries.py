"""Synthetic load-test data matching the size and skew of the typed tables in a data directory.

Real IDs and timestamps are preserved, so the data is not anonymized.
"""

from pyspark.sql import DataFrame, SparkSession

from kithwork.sources import synthetic
from kithwork.sources.tables import Tables


def synthetic_profiles(spark: SparkSession, data: str) -> DataFrame:
    """Generate a synthetic nickname, job title and hobby for each profile."""
    return synthetic.synthesize_profiles(Tables(spark, data).profiles)


def synthetic_follows(spark: SparkSession, data: str) -> DataFrame:
    """Randomize follow edges, preserving each user's follower and following counts."""
    return synthetic.randomize_follows(Tables(spark, data).follows)


def synthetic_activity(spark: SparkSession, data: str) -> DataFrame:
    """Randomize page visits, preserving each user's action times and each page's access count."""
    return synthetic.activity_like(Tables(spark, data).activity)
