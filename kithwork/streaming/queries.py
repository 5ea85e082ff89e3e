"""Entry points that run each streaming job over all available data in a data directory.

When rerun with the same ``output``, a job processes only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from kithwork.files.scratch import scratch_path
from kithwork.sources.tables import Tables
from kithwork.streaming.activity import (
    ActivityIngest,
    InactivitySpells,
    RegionTraffic,
    TopPages,
    UserActivity,
)
from kithwork.streaming.follows import OneWayFollows, VisitsAfterFollow
from kithwork.streaming.sources import stream_table


def stream_activity_ingest(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming log lines into a typed, deduplicated table."""
    lines = stream_table(Tables(spark, data), "activity_lines")
    return ActivityIngest(lines, output or scratch_path(spark, "activity")).catch_up()


def stream_top_pages(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain a ranking of the ten most accessed pages."""
    tables = Tables(spark, data)
    output = output or scratch_path(spark, "top_pages")
    return TopPages(
        stream_table(tables, "activity_log"), tables.profiles, output
    ).catch_up()


def stream_user_activity(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain each user's action count, page count and last active hour."""
    activity = stream_table(Tables(spark, data), "activity_log")
    return UserActivity(
        activity, output or scratch_path(spark, "user_activity")
    ).catch_up()


def stream_inactivity_spells(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Track inactivity periods of at least 90 days and when each user returned."""
    activity = stream_table(Tables(spark, data), "activity_log")
    return InactivitySpells(
        activity, output or scratch_path(spark, "spells")
    ).catch_up()


def stream_region_traffic(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain daily action and user counts per region."""
    tables = Tables(spark, data)
    output = output or scratch_path(spark, "region_traffic")
    return RegionTraffic(
        stream_table(tables, "activity_log"), tables.profiles, output
    ).catch_up()


def stream_one_way_follows(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of unreciprocated follows between users in the same region."""
    tables = Tables(spark, data)
    output = output or scratch_path(spark, "one_way_follows")
    return OneWayFollows(
        stream_table(tables, "follow_edges"), tables.profiles, output
    ).catch_up()


def stream_visits_after_follow(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Join each follow to the visits that occur within one day after it."""
    tables = Tables(spark, data)
    output = output or scratch_path(spark, "visits_after_follow")
    follows = stream_table(tables, "follow_edges")
    activity = stream_table(tables, "activity_log")
    return VisitsAfterFollow(follows, activity, output).catch_up()
