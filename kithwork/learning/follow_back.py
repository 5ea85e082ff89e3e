"""Predict which follows will be reciprocated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize, tidy
from kithwork.functions.clock import IDLE_CUTOFF, IDLE_HOURS
from kithwork.functions.rows import explode_rows, all_not_null
from kithwork.learning.classifier import fit_probability_column
from kithwork.operators.links import (
    ENDPOINT_COLUMNS,
    filter_valid_follows,
    aggregate_timed_pairs,
)
from kithwork.operators.profiles import NO_REGION
from kithwork.plans.skew import join_dimension


@tidy
def predict_follow_back(
    follows: DataFrame,
    profiles: DataFrame,
    cutoff: int = IDLE_CUTOFF,
    horizon: int = IDLE_HOURS,
) -> DataFrame:
    """Return a follow-back ``score`` and the label for each initiating follow after ``cutoff``.

    An initiating follow is a link whose reverse is absent or strictly later. The score is based on
    both users' profiles and their follow and reciprocation history as of ``cutoff``.
    """
    pairs = materialize(
        aggregate_timed_pairs(
            filter_valid_follows(follows).filter(all_not_null("follow_time"))
        )
    )
    both_directions = explode_rows(
        [*ENDPOINT_COLUMNS, "hour", "back_hour"],
        ["lo_id", "hi_id", "up_time", "down_time"],
        ["hi_id", "lo_id", "down_time", "up_time"],
    )
    links = pairs.select(both_directions).filter(all_not_null("hour"))
    examples = _get_initiating_follows(
        _links_as_of(links, cutoff), profiles, cutoff - horizon
    )
    score = fit_probability_column(examples, "followed_back", _build_features())
    initiating_follows = _get_initiating_follows(links, profiles, cutoff)
    return initiating_follows.select(
        *ENDPOINT_COLUMNS, "followed_back", score.alias("score")
    )


def _links_as_of(links: DataFrame, as_of: int) -> DataFrame:
    reverse_hour = F.when(F.col("back_hour") <= as_of, F.col("back_hour"))
    return links.filter(F.col("hour") <= as_of).withColumn("back_hour", reverse_hour)


def _get_initiating_follows(
    links: DataFrame, profiles: DataFrame, as_of: int
) -> DataFrame:
    """Return initiating follows after ``as_of``, joined to both users' stats as of that time."""
    hour = F.col("hour")
    reverse_hour = F.col("back_hour")
    user_stats = materialize(_compute_user_stats(_links_as_of(links, as_of), profiles))
    initiating_follows = links.filter(
        (hour > as_of) & (reverse_hour.isNull() | (reverse_hour > hour))
    )
    enriched = initiating_follows.withColumn("followed_back", reverse_hour.isNotNull())
    for join_key in ENDPOINT_COLUMNS:
        endpoint_stats = user_stats.toDF(join_key, join_key.removesuffix("_id"))
        enriched = join_dimension(
            enriched, endpoint_stats, join_key, "left", skewed_like=initiating_follows
        )
    return enriched


def _compute_user_stats(links: DataFrame, profiles: DataFrame) -> DataFrame:
    endpoints = explode_rows(
        ["page_id", "is_made"],
        ["follower_id", F.lit(True)],
        ["followee_id", F.lit(False)],
    )
    is_outgoing = F.col("is_made")
    is_followed_back = F.col("back_hour") > F.col("hour")
    is_unreciprocated = F.isnull("back_hour")
    follow_counts = (
        links.select(endpoints, "hour", "back_hour")
        .groupBy("page_id")
        .agg(
            F.count_if(is_outgoing).alias("n_made"),
            F.count_if(~is_outgoing).alias("n_received"),
            F.count_if(is_outgoing & is_followed_back).alias("n_was_answered"),
            F.count_if(is_outgoing & is_unreciprocated).alias("n_was_ignored"),
            F.count_if(~is_outgoing & is_followed_back).alias("n_answered"),
            F.count_if(~is_outgoing & is_unreciprocated).alias("n_ignored"),
        )
    )
    profile_attributes = profiles.select(
        "page_id",
        F.nullif("region_code", F.lit(NO_REGION)).alias("region"),
        F.when(F.col("hobby").isNotNull(), F.xxhash64("hobby")).alias("hobby"),
    )
    user_stats = follow_counts.join(profile_attributes, "page_id", "full")
    return user_stats.select(
        "page_id", F.struct(*user_stats.columns[1:]).alias("known")
    )


def _build_features() -> dict[str, Column]:
    follower = F.col("follower")
    followee = F.col("followee")

    def null_to_false(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    def log_scale(count: Column) -> Column:
        return F.log1p(F.coalesce(count, F.lit(0)))

    return {
        "same_region": null_to_false(follower.region == followee.region),
        "other_region": null_to_false(follower.region != followee.region),
        "same_hobby": null_to_false(follower.hobby == followee.hobby),
        "followee_answered": log_scale(followee.n_answered),
        "followee_ignored": log_scale(followee.n_ignored),
        "followee_received": log_scale(followee.n_received),
        "followee_made": log_scale(followee.n_made),
        "follower_was_answered": log_scale(follower.n_was_answered),
        "follower_was_ignored": log_scale(follower.n_was_ignored),
        "follower_made": log_scale(follower.n_made),
    }
