"""Heavy-hitter pages and approximate quantiles of the time between actions."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithwork.functions.rows import all_not_null
from kithwork.operators.profiles import NO_REGION, stated_regions

_N_MERGE_GROUPS = 256
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def find_heavy_hitter_pages(
    activity: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find pages with at least ``min_share`` of all accesses in one pass, without grouping by page.

    Each task builds one frequent-items sketch, and the sketches are merged in two levels. Counts
    are never underestimated, so no heavy hitter is missed, and are overestimated by at most
    ``max_error`` of the total.
    """
    # A sketch of M counters overestimates by at most 3.5 / M of the total.
    n_counters = F.lit(math.ceil(3.5 / max_error))
    max_candidates = F.lit(math.ceil(1 / (min_share - max_error)))
    partial_sketches = (
        activity.filter(all_not_null("what_page"))
        .groupBy(F.spark_partition_id() % _N_MERGE_GROUPS)
        .agg(
            F.call_function("approx_top_k_accumulate", "what_page", n_counters).alias(
                "sketch"
            ),
            F.count("*").alias("n_rows"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", n_counters).alias("sketch"),
        F.sum("n_rows").alias("n_total"),
    )
    top_k = F.call_function("approx_top_k_estimate", "sketch", max_candidates)
    return (
        merged_sketch.select(F.inline(top_k), "n_total")
        .toDF("page_id", "n_accesses", "n_total")
        .filter(F.col("n_accesses") / F.col("n_total") >= min_share)
    )


def estimate_return_gap_quantiles(
    activity: DataFrame, profiles: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Count the gaps between each user's active hours and estimate p50, p90 and p99 per region.

    The window runs over a user's distinct hours, so its size is bounded by the time range, and the
    join reuses its partitioning. Each task partially aggregates its own gaps, which avoids sorting
    a whole region in a single partition.
    """
    previous_time = F.lag("action_time").over(
        Window.partitionBy("by_who").orderBy("action_time")
    )
    gaps = (
        activity.select("by_who", "action_time")
        .filter(all_not_null("by_who", "action_time"))
        .distinct()
        .withColumn("gap", F.col("action_time") - previous_time)
        .filter(all_not_null("gap"))
    )
    estimates = F.percentile_approx(
        "gap", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        gaps.join(stated_regions(profiles, "by_who"), "by_who", "left")
        .fillna({"region_code": NO_REGION})
        .groupBy("region_code")
        .agg(
            F.count("*").alias("n_gaps"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
