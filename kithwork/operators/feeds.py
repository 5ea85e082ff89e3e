"""Build news feeds from the recent activity of each user's followees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, materialize, tidy
from kithwork.functions.rows import all_not_null
from kithwork.operators.links import links
from kithwork.plans.ranking import top_k_per_group
from kithwork.plans.skew import HotKeys, join_dimension
from kithwork.session import bounded_partition_conf
from kithwork.sources.feeds import ACTIVITY


@tidy
def activity_feed(follows: DataFrame, activity: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` latest timestamped actions by each user's followees.

    ``place`` is the 1-based rank, with ties broken by descending ``action_id``. Candidates are
    pruned to the ``k`` most recently active followees, and the followee ranked ``r`` contributes at
    most their latest ``k + 1 - r`` actions. This limits each feed to ``k * (k + 1) / 2`` candidate
    rows, regardless of followee count or activity volume.
    """
    spark = follows.sparkSession
    newest_first = [F.desc("action_time"), F.desc("action_id")]
    actions = (
        activity.filter(all_not_null("by_who", "action_time"))
        .select(*ACTIVITY.columns)
        .distinct()
    )
    hot_keys = HotKeys(follows.select("followee_id"))
    edges = links(follows).toDF("user_id", "by_who")
    with bounded_partition_conf(spark, max(activity.count(), follows.count())):
        recent_actions = materialize(
            top_k_per_group(actions, "by_who", newest_first, k)
        )
        latest_actions = recent_actions.filter("place = 1").select(
            "by_who", "action_time", "action_id"
        )
        followees = join_dimension(
            edges, latest_actions, "by_who", skewed_like=hot_keys
        )
        action_limit = (k + 1 - F.col("place")).alias("room")
        top_followees = MaterializedTable(
            top_k_per_group(followees, "user_id", newest_first, k).select(
                "user_id", "by_who", action_limit
            ),
            n_offered=F.coalesce(F.sum("room"), F.lit(0)),
        )

    with bounded_partition_conf(spark, top_followees.measures["n_offered"]):
        joined = join_dimension(
            top_followees.rows, recent_actions, "by_who", skewed_like=hot_keys
        )
        candidates = joined.filter("place <= room").select("user_id", *ACTIVITY.columns)
        # user_id is not skewed here, so skip sorting the large join output before the shuffle.
        feeds = top_k_per_group(
            candidates.repartition("user_id"), "user_id", newest_first, k
        )
        return materialize(feeds.select("user_id", "place", *ACTIVITY.columns))
