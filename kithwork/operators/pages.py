"""Page traffic rankings. Every activity row counts as an access, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize
from kithwork.functions.clock import WEEK, span_no
from kithwork.functions.rows import explode_rows, all_not_null
from kithwork.functions.text import trim_or_unknown
from kithwork.operators.followers import count_per_page
from kithwork.operators.profiles import nicknames, stated_regions
from kithwork.plans.ranking import top, top_k_per_group
from kithwork.plans.skew import join_dimension, join_large_dimension


def page_access_counts(activity: DataFrame) -> DataFrame:
    """Return ``n_accesses`` for each visited page."""
    return count_per_page(activity, "what_page", "n_accesses")


def rank_pages(
    access_counts: DataFrame, profiles: DataFrame, k: int = 10, *, fill_up: bool = True
) -> DataFrame:
    """Return the top ``k`` pages by ``n_accesses`` with their owners, breaking ties by lowest id.

    With ``fill_up``, unvisited profiles pad the result up to ``k`` rows. Only the top ``k`` counts
    are broadcast, so the profiles are scanned once and never shuffled.
    """
    sort_order = [F.desc("n_accesses"), F.asc("page_id")]
    top_counts = access_counts.orderBy(*sort_order).limit(k)
    owners = (
        profiles.select("page_id", "nickname", "job_title")
        .join(F.broadcast(top_counts), "page_id", "left" if fill_up else "inner")
        .fillna({"n_accesses": 0})
        .orderBy(*sort_order)
        .limit(k)
    )
    candidates = (
        owners.unionByName(top_counts, allowMissingColumns=True)
        .groupBy("page_id", "n_accesses")
        .agg(
            *(
                trim_or_unknown(F.max(column)).alias(column)
                for column in ("nickname", "job_title")
            )
        )
    )
    ranked = top(candidates, sort_order, k)
    return ranked.select("place", "page_id", "nickname", "job_title", "n_accesses")


def top_pages(activity: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most accessed pages with their owners."""
    return rank_pages(page_access_counts(activity), profiles, k)


def top_pages_by_region(
    activity: DataFrame, profiles: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most accessed pages per visitor region."""
    visit_counts = (
        activity.filter(all_not_null("by_who", "what_page"))
        .groupBy("by_who", "what_page")
        .count()
    )
    access_counts = (
        join_dimension(
            visit_counts,
            stated_regions(profiles, "by_who"),
            "by_who",
            skewed_like=activity,
        )
        .groupBy("region_code", F.col("what_page").alias("page_id"))
        .agg(F.sum("count").alias("n_accesses"))
    )
    top_counts = top_k_per_group(
        access_counts, "region_code", [F.desc("n_accesses"), "page_id"], k
    )
    return (
        join_large_dimension(
            materialize(top_counts), nicknames(profiles, "page_id"), "page_id"
        )
        .withColumn("nickname", trim_or_unknown("nickname"))
        .select("region_code", "place", "page_id", "nickname", "n_accesses")
    )


def trending_pages(activity: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` pages by week-over-week increase in accesses.

    Each access contributes +1 to its own week and -1 to the next, so a single aggregation computes
    both the count and the increase.
    """
    week = span_no("action_time", WEEK)
    weekly_deltas = explode_rows(
        ["week_no", "change"], [week, F.lit(1)], [week + 1, F.lit(-1)]
    )
    weekly_gains = (
        activity.filter(all_not_null("what_page", "action_time"))
        .select(F.col("what_page").alias("page_id"), weekly_deltas)
        .groupBy("week_no", "page_id")
        .agg(
            F.count_if(F.col("change") > 0).alias("n_accesses"),
            F.sum("change").alias("gain"),
        )
        .filter(F.col("gain") > 0)
    )
    ranked = top_k_per_group(weekly_gains, "week_no", [F.desc("gain"), "page_id"], k)
    return ranked.select("week_no", "place", "page_id", "n_accesses", "gain")
