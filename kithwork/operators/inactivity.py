"""User inactivity metrics. A user is inactive if they have no action after ``cutoff``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.functions.clock import IDLE_CUTOFF, IDLE_HOURS
from kithwork.functions.rows import all_not_null
from kithwork.functions.text import trim_whitespace
from kithwork.operators.links import links
from kithwork.operators.profiles import NO_REGION, nicknames
from kithwork.plans.skew import join_dimension


def action_times(activity: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``action_time`` for activity rows where both are non-null."""
    valid_actions = activity.filter(all_not_null("by_who", "action_time"))
    return valid_actions.select(F.col("by_who").alias("user_id"), "action_time")


def last_activity(activity: DataFrame) -> DataFrame:
    """Return the hour of each user's latest action."""
    return (
        action_times(activity)
        .groupBy("user_id")
        .agg(F.max("action_time").alias("last_time"))
    )


def active_users(
    activity: DataFrame, join_key: str, cutoff: int = IDLE_CUTOFF
) -> DataFrame:
    """Return ids of users active after ``cutoff`` as ``join_key``, with ``is_active`` set to true.

    The time predicate is pushed down to the scan, so older activity is skipped.
    """
    recent_actions = activity.filter(
        (F.col("action_time") > cutoff) & all_not_null("by_who")
    )
    return (
        recent_actions.select(F.col("by_who").alias(join_key))
        .distinct()
        .withColumn("is_active", F.lit(True))
    )


def inactive_users(
    activity: DataFrame, profiles: DataFrame, cutoff: int = IDLE_CUTOFF
) -> DataFrame:
    """Return inactive profiles that were previously active."""
    return (
        last_activity(activity)
        .filter(F.col("last_time") <= cutoff)
        .join(nicknames(profiles, "user_id"), "user_id")
        .select("user_id", trim_whitespace("nickname").alias("nickname"))
    )


def inactive_users_floor(
    activity: DataFrame,
    profiles: DataFrame,
    cutoff: int = IDLE_CUTOFF,
    start_hour: int = IDLE_HOURS,
) -> DataFrame:
    """Return ``inactive_users``, ignoring activity before ``start_hour``."""
    return inactive_users(
        activity.filter(F.col("action_time") >= start_hour), profiles, cutoff
    )


def inactive_users_all(
    activity: DataFrame, profiles: DataFrame, cutoff: int = IDLE_CUTOFF
) -> DataFrame:
    """Return all inactive profiles, including those with no recorded activity."""
    return (
        nicknames(profiles, "user_id")
        .join(active_users(activity, "user_id", cutoff), "user_id", "left_anti")
        .select("user_id", trim_whitespace("nickname").alias("nickname"))
    )


def inactive_follower_share(
    follows: DataFrame, activity: DataFrame, cutoff: int = IDLE_CUTOFF
) -> DataFrame:
    """Return the count and share of each page's distinct followers who are inactive."""
    active_ids = active_users(activity, "follower_id", cutoff)
    return (
        join_dimension(
            links(follows), active_ids, "follower_id", "left", skewed_like=follows
        )
        .groupBy(F.col("followee_id").alias("page_id"))
        .agg(
            F.count("*").alias("n_followers"),
            F.count_if(F.isnull("is_active")).alias("n_inactive"),
        )
        .withColumn("inactive_share", F.col("n_inactive") / F.col("n_followers"))
    )


def inactivity_by_region_hobby(
    activity: DataFrame, profiles: DataFrame, cutoff: int = IDLE_CUTOFF
) -> DataFrame:
    """Count total and inactive profiles by region and hobby, with subtotals and a grand total."""
    grain = F.get(
        F.lit(["region_hobby", "region", "hobby", "all"]), F.grouping_id().cast("int")
    )
    return (
        profiles.select(
            "page_id", "region_code", trim_whitespace("hobby").alias("hobby")
        )
        .fillna({"region_code": NO_REGION, "hobby": ""})
        .join(active_users(activity, "page_id", cutoff), "page_id", "left")
        .cube("region_code", "hobby")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("n_profiles"),
            F.count_if(F.isnull("is_active")).alias("n_inactive"),
        )
        .select("grain", "region_code", "hobby", "n_profiles", "n_inactive")
    )
