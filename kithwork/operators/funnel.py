"""Per-page conversion funnel from view to engagement to subscription."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.functions.rows import all_not_null

VIEWS = ("glance",)
ENGAGEMENTS = ("glance and react", "glance and message")
SUBSCRIPTIONS = ("glance and subscribe",)


def engagement_funnel(
    activity: DataFrame,
    view_types: Sequence[str] = VIEWS,
    engagement_types: Sequence[str] = ENGAGEMENTS,
    subscription_types: Sequence[str] = SUBSCRIPTIONS,
) -> DataFrame:
    """For each viewed page, count users reaching each step in order and compute the conversion rate.

    The ``*_types`` arguments list the action types for each step. Steps in the same hour count as
    in order. A single aggregation reduces each page and visitor to the first view, the last
    subscription and the set of engagement hours. The size of that set is bounded by the time range,
    regardless of activity volume.
    """
    action_type = F.col("action_type")
    action_time = F.col("action_time")
    first_engagement = F.array_min(
        F.filter("engaged_at", lambda hour: hour >= F.col("first_view"))
    )
    return (
        activity.filter(all_not_null("by_who", "what_page", "action_time"))
        .filter(action_type.isin(*view_types, *engagement_types, *subscription_types))
        .groupBy(F.col("what_page").alias("page_id"), "by_who")
        .agg(
            F.min(F.when(action_type.isin(*view_types), action_time)).alias(
                "first_view"
            ),
            F.collect_set(
                F.when(action_type.isin(*engagement_types), action_time)
            ).alias("engaged_at"),
            F.max(F.when(action_type.isin(*subscription_types), action_time)).alias(
                "last_subscription"
            ),
        )
        .filter(all_not_null("first_view"))
        .groupBy("page_id")
        .agg(
            F.count("*").alias("n_viewed"),
            F.count(first_engagement).alias("n_engaged"),
            F.count_if(F.col("last_subscription") >= first_engagement).alias(
                "n_subscribed"
            ),
        )
        .withColumn("conversion", F.col("n_subscribed") / F.col("n_viewed"))
    )
