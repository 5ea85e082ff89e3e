"""Entry points for running reports on a data directory.

Each function writes its report to ``output`` (a scratch path by default) and returns the rows.
"""

from pyspark.sql import DataFrame, SparkSession

from kithwork.files.scratch import scratch_path
from kithwork.reports import catalog
from kithwork.reports.resumable import OneWayFollowersJob
from kithwork.reports.running import Report, run_report
from kithwork.reports.suite import run_suite
from kithwork.sources.tables import Tables


def hobby_frequency(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count profile lines per hobby."""
    return _run(catalog.HOBBY_FREQUENCY, spark, data, output)


def top_pages(spark: SparkSession, data: str, output: str | None = None) -> DataFrame:
    """Rank the ten most accessed pages and include their owners."""
    return _run(catalog.TOP_PAGES, spark, data, output)


def profiles_by_hobby(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """List the nickname and job title of each profile whose hobby is hockey."""
    return _run(catalog.PROFILES_BY_HOBBY, spark, data, output)


def profiles_by_hobby_short(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return a two-word label for each profile whose hobby is hockey."""
    return _run(catalog.PROFILES_BY_HOBBY_SHORT, spark, data, output)


def following_counts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count outgoing follows per profile."""
    return _run(catalog.FOLLOWING_COUNTS, spark, data, output)


def user_activity_summary(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count actions and distinct pages per user."""
    return _run(catalog.USER_ACTIVITY_SUMMARY, spark, data, output)


def above_average_owners(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Find the pages with more followers than the average followed page."""
    return _run(catalog.ABOVE_AVERAGE_OWNERS, spark, data, output)


def inactive_users(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Find users whose last action was at least 90 days ago."""
    return _run(catalog.INACTIVE_USERS, spark, data, output)


def inactive_users_floor(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Find inactive users, excluding those active only in the first 90 days of the epoch."""
    return _run(catalog.INACTIVE_USERS_FLOOR, spark, data, output)


def one_way_followers(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Find the users who follow someone in their region and are not followed back."""
    return _run(catalog.ONE_WAY_FOLLOWERS, spark, data, output)


def one_way_followers_counted(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Find one-way followers using the legacy rule based on the record count per user pair."""
    return _run(catalog.ONE_WAY_FOLLOWERS_COUNTED, spark, data, output)


def word_count(spark: SparkSession, data: str, output: str | None = None) -> DataFrame:
    """Count the occurrences of each word in the text feed."""
    return _run(catalog.WORD_COUNT, spark, data, output)


def one_way_followers_resume(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count one-way follows per user in two runs, resuming from the stage 1 checkpoint."""
    tables = Tables(spark, data)
    job_dir = output or scratch_path(spark, "one_way_followers")
    OneWayFollowersJob(tables.follows, tables.profiles, job_dir).same_region_follows()
    return OneWayFollowersJob(tables.follows, tables.profiles, job_dir).result()


def report_suite_run(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Run all reports that have not completed yet and return the status of each report."""
    return run_suite(
        Tables(spark, data), output or scratch_path(spark, "reports")
    ).drop("seconds")


def _run(
    report: Report, spark: SparkSession, data: str, output: str | None
) -> DataFrame:
    return run_report(
        report, Tables(spark, data), output or scratch_path(spark, report.name)
    )
