"""Profile queries and the profile lookup tables that other operators join to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.functions.rows import all_not_null
from kithwork.functions.text import concat_fields, trim_whitespace

DEFAULT_HOBBY = "Hockey"
NO_REGION = 0


def hobby_frequency(profiles: DataFrame) -> DataFrame:
    """Count profiles per hobby. Values are trimmed and compared case-sensitively."""
    return (
        profiles.filter(all_not_null("hobby"))
        .groupBy(trim_whitespace("hobby").alias("hobby"))
        .agg(F.count("*").alias("n_profiles"))
    )


def profiles_by_hobby(profiles: DataFrame, hobby: str = DEFAULT_HOBBY) -> DataFrame:
    """Return the nickname and job title of profiles that match ``hobby`` exactly."""
    return profiles.filter(F.col("hobby") == hobby).select(
        "hobby", "nickname", "job_title"
    )


def profiles_by_hobby_short(
    profiles: DataFrame, hobby: str = DEFAULT_HOBBY
) -> DataFrame:
    """Label each ``profiles_by_hobby`` row with the first two words of "nickname job title"."""
    tokens = F.split(concat_fields(" ", "nickname", "job_title"), " ", 3)
    label = F.array_join(F.slice(tokens, 1, 2), "-")
    return profiles_by_hobby(profiles, hobby).select(
        "hobby", label.alias("short_label")
    )


def stated_regions(
    profiles: DataFrame, join_key: str, region_column: str = "region_code"
) -> DataFrame:
    """Return a region lookup table keyed by ``join_key``, excluding profiles with no region."""
    return profiles.filter(F.col("region_code") != NO_REGION).select(
        F.col("page_id").alias(join_key), F.col("region_code").alias(region_column)
    )


def nicknames(profiles: DataFrame, join_key: str) -> DataFrame:
    """Return a nickname lookup table with ``page_id`` aliased to ``join_key``."""
    return profiles.select(F.col("page_id").alias(join_key), "nickname")
