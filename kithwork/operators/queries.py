"""Entry points that run the operators on the typed tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kithwork.files.parquet import write_table
from kithwork.files.scratch import scratch_path, tidy
from kithwork.operators import (
    adjacency,
    affinity,
    attribution,
    engagement,
    feeds,
    followers,
    funnel,
    inactivity,
    pages,
    reciprocity,
    scorecard,
)
from kithwork.sources.tables import Tables


def page_access_counts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count accesses per page and write the result to a table."""
    access_counts = pages.page_access_counts(Tables(spark, data).activity)
    return write_table(
        access_counts, output or scratch_path(spark, "page_access_counts")
    )


def top_pages_by_region(spark: SparkSession, data: str) -> DataFrame:
    """Rank the ten most accessed pages per visitor region."""
    tables = Tables(spark, data)
    return pages.top_pages_by_region(tables.activity, tables.profiles)


def trending_pages(spark: SparkSession, data: str) -> DataFrame:
    """Rank each week's ten fastest growing pages."""
    return pages.trending_pages(Tables(spark, data).activity)


def in_degrees(spark: SparkSession, data: str) -> DataFrame:
    """Count incoming follows per followed id, whether or not it has a profile."""
    return followers.in_degrees(Tables(spark, data).follows)


def follower_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count incoming follows per profile."""
    tables = Tables(spark, data)
    return followers.follower_counts(tables.follows, tables.profiles)


def average_followers(spark: SparkSession, data: str) -> DataFrame:
    """Compute the mean follower count across followed pages."""
    return followers.average_followers(Tables(spark, data).follows)


def above_average_owners_all(spark: SparkSession, data: str) -> DataFrame:
    """Find the profiles with more followers than the average profile."""
    tables = Tables(spark, data)
    return followers.above_average_owners_all(tables.follows, tables.profiles)


def degree_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Compute the distribution of follower and following counts across profiles."""
    tables = Tables(spark, data)
    return followers.degree_distribution(tables.follows, tables.profiles)


def follower_growth(spark: SparkSession, data: str) -> DataFrame:
    """Count each page's new and cumulative followers by 30-day period."""
    return followers.follower_growth(Tables(spark, data).follows)


def follow_bursts(spark: SparkSession, data: str) -> DataFrame:
    """Flag the accounts that followed at least twenty pages within 24 hours."""
    return followers.follow_bursts(Tables(spark, data).follows)


def adjacency_lists(spark: SparkSession, data: str) -> DataFrame:
    """List each user's followees and followers in one row."""
    return adjacency.adjacency_lists(Tables(spark, data).follows)


def adjacency_shards(spark: SparkSession, data: str) -> DataFrame:
    """List each user's followees and followers in rows of bounded size."""
    return adjacency.adjacency_shards(Tables(spark, data).follows)


def pair_edge_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count follow records and directions per user pair."""
    return reciprocity.pair_edge_counts(Tables(spark, data).follows)


def mutual_follows(spark: SparkSession, data: str) -> DataFrame:
    """List mutual follows and the time taken to reciprocate."""
    return reciprocity.mutual_follows(Tables(spark, data).follows)


def same_region_follows(spark: SparkSession, data: str) -> DataFrame:
    """List the distinct follows between users in the same region."""
    tables = Tables(spark, data)
    return reciprocity.same_region_follows(tables.follows, tables.profiles)


def one_way_follows(spark: SparkSession, data: str) -> DataFrame:
    """List the unreciprocated follows between users in the same region."""
    tables = Tables(spark, data)
    return reciprocity.one_way_follows(tables.follows, tables.profiles)


def one_way_rule_differences(spark: SparkSession, data: str) -> DataFrame:
    """List the users reported by exactly one of the two one-way follower rules."""
    tables = Tables(spark, data)
    return reciprocity.one_way_rule_differences(tables.follows, tables.profiles)


def region_follow_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Compute link counts and reciprocity rates between regions."""
    tables = Tables(spark, data)
    return reciprocity.region_follow_matrix(tables.follows, tables.profiles)


def last_activity(spark: SparkSession, data: str) -> DataFrame:
    """Return the hour of each user's latest action."""
    return inactivity.last_activity(Tables(spark, data).activity)


def inactive_users_all(spark: SparkSession, data: str) -> DataFrame:
    """Find the profiles with no activity in 90 days, including those that were never active."""
    tables = Tables(spark, data)
    return inactivity.inactive_users_all(tables.activity, tables.profiles)


def inactive_follower_share(spark: SparkSession, data: str) -> DataFrame:
    """Compute the share of each page's followers who are inactive."""
    tables = Tables(spark, data)
    return inactivity.inactive_follower_share(tables.follows, tables.activity)


def inactivity_by_region_hobby(spark: SparkSession, data: str) -> DataFrame:
    """Count inactive profiles by region and hobby, with subtotals."""
    tables = Tables(spark, data)
    return inactivity.inactivity_by_region_hobby(tables.activity, tables.profiles)


def activity_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Sessionize each user's activity."""
    return engagement.activity_sessions(Tables(spark, data).activity)


def rolling_active_users(spark: SparkSession, data: str) -> DataFrame:
    """Count daily, 30-day and 90-day active users."""
    return engagement.rolling_active_users(Tables(spark, data).activity)


def cohort_retention(spark: SparkSession, data: str) -> DataFrame:
    """Compute retention by period for each 30-day cohort of new users."""
    return engagement.cohort_retention(Tables(spark, data).activity)


def follower_visit_share(spark: SparkSession, data: str) -> DataFrame:
    """Compute the share of each page's traffic that comes from its followers."""
    tables = Tables(spark, data)
    return attribution.follower_visit_share(tables.activity, tables.follows)


def visit_before_follow(spark: SparkSession, data: str) -> DataFrame:
    """Attribute each follow to the visit that preceded it."""
    tables = Tables(spark, data)
    return attribution.visit_before_follow(tables.follows, tables.activity)


def follow_suggestions(spark: SparkSession, data: str) -> DataFrame:
    """Suggest five pages to each user based on the pages their followees follow."""
    return affinity.follow_suggestions(Tables(spark, data).follows)


def co_visited_pages(spark: SparkSession, data: str) -> DataFrame:
    """For each page, find the five pages with the highest visitor overlap."""
    return affinity.co_visited_pages(Tables(spark, data).activity)


def hobby_affinity(spark: SparkSession, data: str) -> DataFrame:
    """Measure how strongly users with the same hobby tend to follow each other."""
    tables = Tables(spark, data)
    return affinity.hobby_affinity(tables.follows, tables.profiles)


def dangling_references(spark: SparkSession, data: str) -> DataFrame:
    """Find referenced ids that have no matching profile."""
    tables = Tables(spark, data)
    return scorecard.dangling_references(
        tables.profiles, tables.follows, tables.activity
    )


def user_scorecard(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write a table of follow and activity metrics per profile."""
    tables = Tables(spark, data)
    user_metrics = scorecard.user_scorecard(
        tables.profiles, tables.follows, tables.activity
    )
    return write_table(user_metrics, output or scratch_path(spark, "user_scorecard"))


@tidy
def activity_feed(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write a news feed table with the ten latest actions by each user's followees."""
    tables = Tables(spark, data)
    user_feeds = feeds.activity_feed(tables.follows, tables.activity)
    return write_table(user_feeds, output or scratch_path(spark, "activity_feed"))


def engagement_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Count each page's visitors who view it, then react or message, and then subscribe."""
    return funnel.engagement_funnel(Tables(spark, data).activity)
