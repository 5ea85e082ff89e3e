"""Per-user totals across follows and visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.functions.clock import IDLE_CUTOFF
from kithwork.functions.numbers import or_zero
from kithwork.functions.rows import explode_rows, all_not_null
from kithwork.operators.followers import in_degrees, out_degrees
from kithwork.operators.pages import page_access_counts
from kithwork.plans.ranking import is_above_mean


def role_counts(follows: DataFrame, activity: DataFrame) -> DataFrame:
    """Count references to each id as follower, followee, visitor and page in a single shuffle."""

    def unpivot_roles(df: DataFrame, **role_columns: str) -> DataFrame:
        role_rows = ([column, F.lit(role)] for role, column in role_columns.items())
        return df.select(explode_rows(["user_id", "role"], *role_rows))

    roles = ["follower", "followee", "visitor", "page"]
    return (
        unpivot_roles(follows, follower="follower_id", followee="followee_id")
        .union(unpivot_roles(activity, visitor="by_who", page="what_page"))
        .filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            *(F.count_if(F.col("role") == role).alias(f"n_as_{role}") for role in roles)
        )
    )


def dangling_references(
    profiles: DataFrame, follows: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return ids in ``follows`` or ``activity`` that have no profile, with their role counts."""
    profile_ids = profiles.select(F.col("page_id").alias("user_id"))
    return role_counts(follows, activity).join(profile_ids, "user_id", "left_anti")


def user_scorecard(
    profiles: DataFrame,
    follows: DataFrame,
    activity: DataFrame,
    cutoff: int = IDLE_CUTOFF,
) -> DataFrame:
    """Return one row per profile with follow, activity, popularity and inactivity metrics.

    Each metric is pre-aggregated to one row per id, so the joins are one-to-one and share the
    same partitioning.
    """
    activity_metrics = (
        activity.filter(all_not_null("by_who"))
        .groupBy(F.col("by_who").alias("page_id"))
        .agg(
            F.count("*").alias("n_actions"),
            F.count_distinct("what_page").alias("n_pages"),
            F.max("action_time").alias("last_time"),
        )
    )
    profiles_with_counts = profiles.join(in_degrees(follows), "page_id", "left").fillna(
        {"n_followers": 0}
    )
    return (
        profiles_with_counts.join(out_degrees(follows), "page_id", "left")
        .join(activity_metrics, "page_id", "left")
        .join(page_access_counts(activity), "page_id", "left")
        .select(
            "page_id",
            "nickname",
            *map(
                or_zero,
                ["n_followers", "n_following", "n_actions", "n_accesses", "n_pages"],
            ),
            "last_time",
            F.coalesce(F.col("last_time") <= cutoff, F.lit(True)).alias("inactive"),
            is_above_mean(profiles_with_counts, "n_followers").alias("above_average"),
        )
    )
