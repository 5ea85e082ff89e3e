"""Approximate distinct user counts using HyperLogLog sketches.

A sketch with ``precision`` p uses at most 2^p bytes and has a relative error of about
1.04 / sqrt(2^p). Small sets use a sparse representation, which is nearly exact and keeps the long
tail of pages cheap.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize, tidy
from kithwork.functions.clock import PERIOD, span_no
from kithwork.functions.rows import all_not_null
from kithwork.graph.edges import EdgeSet, count_degrees, build_self_loops
from kithwork.operators.followers import in_degrees
from kithwork.operators.links import links
from kithwork.operators.profiles import NO_REGION, stated_regions


def estimate_page_visitors(activity: DataFrame, precision: int = 12) -> DataFrame:
    """Compute exact access counts and approximate distinct visitors per page in one shuffle."""
    n_accesses = F.count("*")
    n_visitors = F.hll_sketch_estimate(F.hll_sketch_agg("by_who", precision))
    return (
        activity.filter(all_not_null("by_who", "what_page"))
        .groupBy(F.col("what_page").alias("page_id"))
        .agg(
            n_accesses.alias("n_accesses"),
            F.least(n_visitors, n_accesses).alias("n_visitors"),
        )
    )


def build_region_sketches(
    activity: DataFrame, profiles: DataFrame, period: int = PERIOD, precision: int = 13
) -> DataFrame:
    """Build one ``visitors`` sketch per period and region of the visited page.

    Pre-aggregating by page means even a hot page contributes only one row per period to the join.
    """
    return (
        activity.filter(all_not_null("by_who", "what_page", "action_time"))
        .groupBy("what_page", span_no("action_time", period).alias("period_no"))
        .agg(F.hll_sketch_agg("by_who", precision).alias("visitors"))
        .join(stated_regions(profiles, "what_page"), "what_page", "left")
        .fillna({"region_code": NO_REGION})
        .groupBy("region_code", "period_no")
        .agg(F.hll_union_agg("visitors").alias("visitors"))
    )


def region_audience(summaries: DataFrame) -> DataFrame:
    """Estimate per-period and cumulative distinct visitors for each region.

    Only the output of ``build_region_sketches`` is needed. Sketches from multiple batches can be
    appended to each other, even if the batches overlap.
    """
    cumulative_window = Window.partitionBy("region_code").orderBy("period_no")
    cumulative_sketch = F.hll_union_agg("visitors").over(cumulative_window)
    return (
        summaries.groupBy("region_code", "period_no")
        .agg(F.hll_union_agg("visitors").alias("visitors"))
        .select(
            "region_code",
            "period_no",
            F.hll_sketch_estimate("visitors").alias("n_visitors"),
            F.hll_sketch_estimate(cumulative_sketch).alias("n_visitors_to_date"),
        )
    )


@tidy
def follower_reach(follows: DataFrame, hops: int = 3, precision: int = 11) -> DataFrame:
    """Estimate how many users can reach each followed page through at most ``hops`` edges.

    Each user starts with a sketch of their own ID and merges in their followers' sketches once per
    hop (Boldi and Vigna, "In-core computation of geometric centralities with HyperBall", 2013). The
    cost is one sketch per edge per hop, regardless of how many paths pass through a popular page.
    """
    follow_edges = materialize(links(follows))
    users = materialize(count_degrees(follow_edges, "n_links"))
    edges_with_self_loops = follow_edges.toDF("src", "dst").union(
        build_self_loops(users)
    )
    sketches = edges_with_self_loops.groupBy(F.col("dst").alias("user_id")).agg(
        F.hll_sketch_agg("src", precision).alias("ball")
    )
    with EdgeSet(edges_with_self_loops) as edges:
        for _ in range(hops - 1):
            sketches = (
                edges.send(sketches)
                .groupBy("user_id")
                .agg(F.hll_union_agg("ball").alias("ball"))
            )
        estimates = materialize(
            sketches.select("user_id", F.hll_sketch_estimate("ball").alias("size"))
        )
    reach = F.greatest("size", F.col("n_followers") + 1).alias("reach")
    return (
        in_degrees(follow_edges)
        .join(estimates.withColumnRenamed("user_id", "page_id"), "page_id")
        .select("page_id", "n_followers", reach)
    )
