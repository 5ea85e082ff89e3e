"""Infer each user's region from the regions of their contacts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize, tidy
from kithwork.functions.rows import explode_rows, all_not_null
from kithwork.graph.edges import count_degrees
from kithwork.operators.links import filter_valid_follows, aggregate_pairs
from kithwork.operators.profiles import NO_REGION, stated_regions
from kithwork.plans.skew import join_dimension

_CONTACT_TYPE_COLUMNS = ["follows_contact", "is_followed", "contact_popularity"]


@tidy
def infer_region(profiles: DataFrame, follows: DataFrame) -> DataFrame:
    """Return each profile's ``stated_region`` and the ``likely_region`` inferred from contacts.

    Each contact casts a weighted vote for their stated region. The weight is the observed rate at
    which that contact type links two users in the same region, so a mutual friend outweighs a
    celebrity. A user's own stated region is excluded from their vote, so the two can disagree.
    """
    user_regions = stated_regions(profiles, "user_id", "region")
    contacts = materialize(_get_contact_regions(follows, user_regions))
    n_same_region = F.count_if(F.col("own_region") == F.col("contact_region"))
    # Integer percentages sum exactly in any order. There are at most 3 * 63 contact types.
    weight_percent = F.ceil(100 * (n_same_region + 1) / (F.count("own_region") + 2))
    weights = contacts.groupBy(*_CONTACT_TYPE_COLUMNS).agg(
        weight_percent.alias("weight")
    )
    vote_sort_key = F.struct(-F.col("votes"), "contact_region")
    top_regions = (
        contacts.join(F.broadcast(weights), _CONTACT_TYPE_COLUMNS)
        .groupBy("page_id", "contact_region")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("page_id")
        .agg(F.min_by("contact_region", vote_sort_key).alias("voted"))
    )
    own_region = F.nullif("region_code", F.lit(NO_REGION))
    return profiles.join(top_regions, "page_id", "left").select(
        "page_id",
        own_region.alias("stated_region"),
        F.coalesce("voted", _leave_one_out_mode(user_regions, own_region)).alias(
            "likely_region"
        ),
    )


def _get_contact_regions(follows: DataFrame, user_regions: DataFrame) -> DataFrame:
    """Return one row per (user, contact) pair where the contact has a stated region."""
    pairs = materialize(aggregate_pairs(filter_valid_follows(follows)))
    popularity = F.floor(F.log2("n_contacts")).alias("popularity")
    users = count_degrees(pairs.select("lo_id", "hi_id"), "n_contacts").join(
        user_regions, "user_id"
    )
    users = materialize(users.select("user_id", "region", popularity))
    enriched = pairs
    for side in ("lo", "hi"):
        dimension = users.toDF(f"{side}_id", f"{side}_region", f"{side}_popularity")
        enriched = join_dimension(
            enriched, dimension, f"{side}_id", "left", skewed_like=pairs
        )
    lo_follows_hi = F.col("n_up") > 0
    hi_follows_lo = F.col("n_down") > 0
    both_directions = explode_rows(
        ["page_id", "own_region", "contact_region", *_CONTACT_TYPE_COLUMNS],
        [
            "lo_id",
            "lo_region",
            "hi_region",
            lo_follows_hi,
            hi_follows_lo,
            "hi_popularity",
        ],
        [
            "hi_id",
            "hi_region",
            "lo_region",
            hi_follows_lo,
            lo_follows_hi,
            "lo_popularity",
        ],
    )
    return enriched.select(both_directions).filter(all_not_null("contact_region"))


def _leave_one_out_mode(user_regions: DataFrame, own_region: Column) -> Column:
    """Return the most common stated region, excluding the user's own row from the counts.

    Only the two most common regions overall can be the result.
    """
    top_regions = (
        user_regions.groupBy("region")
        .count()
        .orderBy(F.desc("count"), "region")
        .take(2)
    )
    if not top_regions:
        return F.lit(None).cast("int")
    candidates = [
        F.struct(
            (own_region.eqNullSafe(region).cast("bigint") - count).alias(
                "minus_others"
            ),
            F.lit(region).alias("region"),
        )
        for region, count in top_regions
    ]
    best = F.array_min(F.array(*candidates))
    return F.when(best.minus_others < 0, best.region)
