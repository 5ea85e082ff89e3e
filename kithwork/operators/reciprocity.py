"""Follow reciprocity within and between regions.

Every query starts from one row per user pair. This spreads a popular user's follows over one key
per follower and avoids the skew of grouping raw records by user. Joins to the profiles share a
single hot key probe from ``find_hot_users``, which callers can pass in as ``hot_keys``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.functions.rows import explode_rows, all_not_null
from kithwork.operators import links
from kithwork.operators.links import ENDPOINT_COLUMNS
from kithwork.operators.profiles import NO_REGION, nicknames, stated_regions
from kithwork.plans.skew import HotKeys, fits_broadcast, join_dimension


def pair_edge_counts(follows: DataFrame) -> DataFrame:
    """Count records and directions per pair to identify duplicate and mutual follows."""
    return links.aggregate_pairs(follows).select(
        "lo_id",
        "hi_id",
        (F.col("n_up") + F.col("n_down")).alias("n_edges"),
        (links.is_mutual().cast("bigint") + 1).alias("n_directions"),
    )


def mutual_follows(follows: DataFrame) -> DataFrame:
    """Return mutual pairs with the hour they became mutual and the time taken to reciprocate."""
    delay_hours = F.abs(F.col("up_time") - F.col("down_time"))
    mutual_since = F.when(delay_hours.isNotNull(), F.greatest("up_time", "down_time"))
    return (
        links.aggregate_timed_pairs(follows)
        .filter(links.is_mutual())
        .select(
            "lo_id",
            "hi_id",
            mutual_since.alias("mutual_since"),
            delay_hours.alias("hours_to_return"),
        )
    )


def find_hot_users(follows: DataFrame) -> HotKeys:
    """Return the hot keys of both endpoints, detected lazily when a join needs them."""
    return HotKeys.at_either_end(follows.select(*ENDPOINT_COLUMNS))


def can_broadcast_regions(profiles: DataFrame) -> bool:
    """Return whether the region lookup can be broadcast, avoiding a hot key probe and a shuffle."""
    return fits_broadcast(stated_regions(profiles, "page_id"))


def filter_same_region(
    edges: DataFrame, profiles: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the ``edges`` whose follower and followee have the same known region."""
    edges_with_regions = edges
    hot_keys = hot_keys or find_hot_users(edges)
    for join_key, region_column in zip(
        ENDPOINT_COLUMNS, ["follower_region", "followee_region"]
    ):
        edges_with_regions = join_dimension(
            edges_with_regions,
            stated_regions(profiles, join_key, region_column),
            join_key,
            skewed_like=hot_keys,
        )
    is_same_region = F.col("follower_region") == F.col("followee_region")
    return edges_with_regions.filter(is_same_region).select(*edges.columns)


def same_region_edges(
    follows: DataFrame, profiles: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return distinct same-region follows, including self-follows."""
    return _aggregate_same_region_pairs(
        DataFrame.distinct, follows, profiles, hot_keys or find_hot_users(follows)
    )


def unreturned(follows: DataFrame) -> DataFrame:
    """Return distinct follows with no reverse edge. Self-follows count as unreciprocated."""
    return (
        links.aggregate_pairs(follows)
        .filter(~links.is_mutual())
        .select(*links.one_way_endpoints())
    )


def one_way_edges(
    follows: DataFrame, profiles: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return distinct same-region follows that are not reciprocated."""
    return _aggregate_same_region_pairs(
        unreturned, follows, profiles, hot_keys or find_hot_users(follows)
    )


def same_region_follows(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``same_region_edges`` with the follower's nickname."""
    hot_keys = find_hot_users(follows)
    return _with_nickname(
        same_region_edges(follows, profiles, hot_keys), profiles, hot_keys
    )


def one_way_follows(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``one_way_edges`` with the follower's nickname."""
    hot_keys = find_hot_users(follows)
    return _with_nickname(
        one_way_edges(follows, profiles, hot_keys), profiles, hot_keys
    )


def count_one_way_per_follower(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count ``edges`` per follower, returning ``user_id``, ``nickname`` and ``n_one_way``."""
    return (
        edges.groupBy(F.col("follower_id").alias("user_id"))
        .agg(F.count("*").alias("n_one_way"))
        .join(nicknames(profiles, "user_id"), "user_id")
        .select("user_id", "nickname", "n_one_way")
    )


def one_way_followers(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return users who follow someone in their own region and are not followed back."""
    return count_one_way_per_follower(one_way_edges(follows, profiles), profiles).drop(
        "n_one_way"
    )


def one_way_followers_by_record_count(
    follows: DataFrame, profiles: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the ``follower_id`` of each pair classified as one-way by its record counts.

    The follower must have a known region and exactly one follow record in the pair. The followee
    must either share that region and never follow back, or have no region and follow back exactly
    once. The result is neither a subset nor a superset of ``one_way_edges``; this rule is kept for
    compatibility with legacy reports.
    """
    directions = explode_rows(
        ["follower_id", "region", "other_region", "n_made", "n_back"],
        ["lo_id", "lo_region", "hi_region", "n_up", "n_down"],
        ["hi_id", "hi_region", "lo_region", "n_down", "n_up"],
    )
    region = F.col("region")
    other_region = F.col("other_region")
    n_back = F.col("n_back")
    is_one_way_same_region = (other_region == region) & (n_back == 0)
    is_mutual_unknown_region = (other_region == NO_REGION) & (n_back == 1)
    return (
        _pairs_with_regions(follows, profiles, hot_keys or find_hot_users(follows))
        .select(directions)
        .filter((region != NO_REGION) & (F.col("n_made") == 1))
        .filter(is_one_way_same_region | is_mutual_unknown_region)
        .select("follower_id")
    )


def one_way_followers_counted(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the distinct users from ``one_way_followers_by_record_count``."""
    return count_one_way_per_follower(
        one_way_followers_by_record_count(follows, profiles), profiles
    ).drop("n_one_way")


def one_way_rule_differences(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return users reported by exactly one rule, labelled ``links`` or ``counted``."""
    hot_keys = find_hot_users(follows)
    link_matches = one_way_edges(follows, profiles, hot_keys).selectExpr(
        "follower_id", "'links' AS rule"
    )
    count_matches = one_way_followers_by_record_count(
        follows, profiles, hot_keys
    ).withColumn("rule", F.lit("counted"))
    is_links_rule = F.col("rule") == "links"
    only_rule = F.when(F.bool_and(is_links_rule), "links").when(
        ~F.bool_or(is_links_rule), "counted"
    )
    return (
        link_matches.union(count_matches)
        .groupBy(F.col("follower_id").alias("user_id"))
        .agg(only_rule.alias("only_rule"), F.count("*").alias("n_pairs"))
        .filter(all_not_null("only_rule"))
    )


def region_follow_matrix(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count total and reciprocated links by follower region and followee region."""
    directions = explode_rows(
        ["follower_region", "followee_region", "n_records"],
        ["lo_region", "hi_region", "n_up"],
        ["hi_region", "lo_region", "n_down"],
    )
    return (
        _pairs_with_regions(
            links.filter_valid_follows(follows), profiles, find_hot_users(follows)
        )
        .select(directions, links.is_mutual().alias("is_returned"))
        .filter(F.col("n_records") > 0)
        .groupBy("follower_region", "followee_region")
        .agg(
            F.count("*").alias("n_links"), F.count_if("is_returned").alias("n_returned")
        )
        .withColumn("returned_share", F.col("n_returned") / F.col("n_links"))
    )


def _aggregate_same_region_pairs(
    aggregate_fn: Callable[[DataFrame], DataFrame],
    follows: DataFrame,
    profiles: DataFrame,
    hot_keys: HotKeys,
) -> DataFrame:
    """Apply the pair aggregation and the same-region filter in whichever order shuffles less.

    If the regions can be broadcast, filter first, in the scan stage. Otherwise the joins require a
    shuffle, so aggregate first to remove duplicates.
    """
    edges = follows.select(*ENDPOINT_COLUMNS)
    if can_broadcast_regions(profiles):
        return aggregate_fn(filter_same_region(edges, profiles))
    return filter_same_region(aggregate_fn(edges), profiles, hot_keys)


def _pairs_with_regions(
    follows: DataFrame, profiles: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``lo_region`` and ``hi_region`` to ``links.aggregate_pairs``, defaulting to ``NO_REGION``."""
    pairs = links.aggregate_pairs(follows)
    for join_key, region_column in [("lo_id", "lo_region"), ("hi_id", "hi_region")]:
        regions = stated_regions(profiles, join_key, region_column)
        pairs = join_dimension(
            pairs, regions, join_key, "left", skewed_like=hot_keys
        ).fillna({region_column: NO_REGION})
    return pairs


def _with_nickname(
    edges: DataFrame, profiles: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    return join_dimension(
        edges, nicknames(profiles, "follower_id"), "follower_id", skewed_like=hot_keys
    )
