"""Time-based attribution between follows and visits for the same user and page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithwork.functions.rows import all_not_null
from kithwork.operators.links import ENDPOINT_COLUMNS
from kithwork.plans.skew import join_dimension


def timestamped_visits(activity: DataFrame) -> DataFrame:
    """Return rows with a non-null user, page and hour, with ids renamed to the follows schema."""
    return activity.filter(
        all_not_null("by_who", "what_page", "action_time")
    ).withColumnsRenamed({"by_who": "follower_id", "what_page": "followee_id"})


def timestamped_follows(follows: DataFrame) -> DataFrame:
    """Return follow records whose endpoint ids and hour are all non-null."""
    return follows.filter(all_not_null(*ENDPOINT_COLUMNS, "follow_time")).select(
        "rel_id", *ENDPOINT_COLUMNS, "follow_time"
    )


def follower_visit_share(activity: DataFrame, follows: DataFrame) -> DataFrame:
    """Compute the share of each page's visits that came from users who already followed it."""
    valid_visits = timestamped_visits(activity)
    visits = valid_visits.select(
        "action_id", *ENDPOINT_COLUMNS, "action_time"
    ).distinct()
    first_follows = (
        timestamped_follows(follows)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.min("follow_time").alias("since"))
    )
    return (
        join_dimension(
            visits, first_follows, ENDPOINT_COLUMNS, "left", skewed_like=valid_visits
        )
        .groupBy(F.col("followee_id").alias("page_id"))
        .agg(
            F.count("*").alias("n_visits"),
            F.count_if(F.col("since") <= F.col("action_time")).alias("n_by_followers"),
        )
        .withColumn("follower_share", F.col("n_by_followers") / F.col("n_visits"))
    )


def visit_before_follow(follows: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the follower's latest visit to the page at or before each follow, if any.

    This is an as-of join. Both sides are unioned and aggregated to one row per user, page and hour,
    and the latest visit is forward-filled. This avoids joining each follow to every visit of its
    user-page pair, and bounds each window partition by the number of hours in the date range.
    """
    join_keys = [*ENDPOINT_COLUMNS, "hour"]
    valid_follows = timestamped_follows(follows).withColumnRenamed(
        "follow_time", "hour"
    )
    visits = timestamped_visits(activity).select(
        *ENDPOINT_COLUMNS,
        F.col("action_time").alias("hour"),
        F.struct("action_id", "action_type", "action_time").alias("visit"),
    )
    running_window = (
        Window.partitionBy(*ENDPOINT_COLUMNS)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_visits = (
        valid_follows.select(*join_keys, F.lit(True).alias("is_asked"))
        .unionByName(visits, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("visit").alias("visit"), F.max("is_asked").alias("is_asked"))
        .withColumn("visit", F.last("visit", ignorenulls=True).over(running_window))
        .filter(F.col("is_asked") & F.col("visit").isNotNull())
        .select(*join_keys, "visit.*")
    )
    hours_before = F.col("hour") - F.col("action_time")
    return join_dimension(valid_follows, latest_visits, join_keys, "left").select(
        "rel_id", "action_id", "action_type", hours_before.alias("hours_before")
    )
