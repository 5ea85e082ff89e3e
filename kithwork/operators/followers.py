"""Follower and following metrics.

Counts include duplicate follow records. Time-based metrics use deduplicated links.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithwork.functions.clock import DAY, PERIOD, span_no
from kithwork.functions.numbers import or_zero
from kithwork.functions.rows import explode_rows, all_not_null
from kithwork.functions.text import trim_or_unknown, trim_whitespace
from kithwork.operators.links import timed_links
from kithwork.plans.ranking import is_above_mean


def count_per_page(df: DataFrame, id_column: str, count_column: str) -> DataFrame:
    """Count rows per non-null ``id_column``, returning ``page_id`` and ``count_column``."""
    page_ids = df.filter(all_not_null(id_column)).select(
        F.col(id_column).alias("page_id")
    )
    return page_ids.groupBy("page_id").agg(F.count("*").alias(count_column))


def in_degrees(follows: DataFrame) -> DataFrame:
    """Return ``n_followers`` for each followed page, with or without a profile."""
    return count_per_page(follows, "followee_id", "n_followers")


def out_degrees(follows: DataFrame) -> DataFrame:
    """Return ``n_following`` for each follower, with or without a profile."""
    return count_per_page(follows, "follower_id", "n_following")


def follower_counts(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count incoming follows per profile, including profiles with none."""
    return profiles.join(in_degrees(follows), "page_id", "left").select(
        "page_id", trim_whitespace("nickname").alias("nickname"), or_zero("n_followers")
    )


def following_counts(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count outgoing follows per profile, including profiles with none."""
    return profiles.join(out_degrees(follows), "page_id", "left").select(
        "page_id", trim_whitespace("nickname").alias("nickname"), or_zero("n_following")
    )


def average_followers(follows: DataFrame) -> DataFrame:
    """Return one row with the follow count, followed page count and mean follows per such page."""
    n_edges = F.coalesce(F.sum("n_followers"), F.lit(0))
    n_owners = F.count("*")
    return in_degrees(follows).agg(
        n_edges.alias("n_edges"),
        n_owners.alias("n_owners"),
        F.try_divide(n_edges, n_owners).alias("avg_followers"),
    )


def above_average_owners(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return pages with more followers than the mean over *followed* pages.

    Pages without a profile are included.
    """
    degrees = in_degrees(follows)
    return (
        degrees.filter(is_above_mean(degrees, "n_followers"))
        .join(profiles, "page_id", "left")
        .select(
            "page_id",
            trim_or_unknown("nickname").alias("nickname"),
            trim_or_unknown("job_title").alias("job_title"),
            "n_followers",
        )
    )


def above_average_owners_all(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return profiles with more followers than the mean over *all* profiles, followed or not."""
    owners = profiles.join(in_degrees(follows), "page_id", "left").select(
        "page_id",
        trim_whitespace("nickname").alias("nickname"),
        trim_whitespace("job_title").alias("job_title"),
        or_zero("n_followers"),
    )
    return owners.filter(is_above_mean(owners, "n_followers"))


def degree_distribution(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profile count per in- and out-degree and the share with at least that degree.

    The windows run over the histogram, which stays small: E follows produce at most about
    sqrt(2 E) distinct degrees.
    """
    degrees = (
        profiles.select("page_id")
        .join(in_degrees(follows), "page_id", "left")
        .join(out_degrees(follows), "page_id", "left")
    )
    unpivoted_degrees = explode_rows(
        ["direction", "degree"],
        [F.lit("in"), or_zero("n_followers")],
        [F.lit("out"), or_zero("n_following")],
    )
    histogram = (
        degrees.select(unpivoted_degrees)
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("n_profiles"))
    )
    direction_window = Window.partitionBy("direction")
    cumulative_count = F.sum("n_profiles").over(
        direction_window.orderBy(F.desc("degree"))
    )
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("n_profiles").over(direction_window)
    )


def follower_growth(follows: DataFrame, period: int = PERIOD) -> DataFrame:
    """Count new links per page and period, then compute a running total over those aggregates."""
    new_link_counts = (
        timed_links(follows)
        .groupBy(
            F.col("followee_id").alias("page_id"),
            span_no("follow_time", period).alias("period_no"),
        )
        .agg(F.count("*").alias("n_new"))
    )
    cumulative_window = Window.partitionBy("page_id").orderBy("period_no")
    return new_link_counts.withColumn("n_total", F.sum("n_new").over(cumulative_window))


def follow_bursts(
    follows: DataFrame, min_follows: int = 20, window_hours: int = DAY
) -> DataFrame:
    """Find accounts that created at least ``min_follows`` links within ``window_hours``.

    Each account's peak window is returned, with ties broken by earliest start. Links are
    pre-aggregated by hour, so the window processes at most one row per account and hour.
    """
    hourly_counts = timed_links(follows).groupBy("follower_id", "follow_time").count()
    forward_window = (
        Window.partitionBy("follower_id")
        .orderBy("follow_time")
        .rangeBetween(0, window_hours - 1)
    )
    peak_sort_key = F.struct(-F.col("n_ahead"), "follow_time")
    return (
        hourly_counts.withColumn("n_ahead", F.sum("count").over(forward_window))
        .filter(F.col("n_ahead") >= min_follows)
        .groupBy(F.col("follower_id").alias("user_id"))
        .agg(
            F.min_by("follow_time", peak_sort_key).alias("burst_start"),
            F.max("n_ahead").alias("peak_follows"),
        )
    )
