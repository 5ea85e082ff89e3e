"""Cascade analysis: how page follows propagate between users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, materialize, tidy
from kithwork.operators.links import timed_links
from kithwork.plans.skew import join_dimension
from kithwork.plans.two_hop import paths_between

_LINK_KEY = ["page_id", "user_id"]


@tidy
def follow_cascades(follows: DataFrame) -> DataFrame:
    """Return the cascade parent, root and depth of each timestamped follow edge.

    The parent, ``source_id``, is someone the user already followed who already followed the page.
    The one who followed the page most recently is chosen, with ties broken by lowest id. A user
    with no parent is their own ``root_id``, at ``depth`` 0.
    """
    edges = materialize(timed_links(follows))
    paths = paths_between(
        edges.toDF("source", "target", "adopted_at"),
        edges.toDF("source", "via", "met_at"),
        edges.toDF("via", "target", "shown_at"),
    )
    parents = materialize(
        paths.filter(F.greatest("met_at", "shown_at") < F.col("adopted_at"))
        .groupBy(F.col("target").alias("page_id"), F.col("source").alias("user_id"))
        .agg(
            F.max_by("via", F.struct("shown_at", F.bitwise_not("via"))).alias(
                "source_id"
            )
        )
    )
    edge_keys = edges.select("followee_id", "follower_id").toDF(*_LINK_KEY)
    return edge_keys.join(
        _resolve_roots(parents).hint("merge"), _LINK_KEY, "left"
    ).select(
        *_LINK_KEY,
        "source_id",
        F.coalesce("root_id", "user_id").alias("root_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``depth`` by pointer jumping, doubling the distance each iteration."""
    initial_cols = {
        "root_id": F.col("source_id"),
        "depth": F.lit(1),
        "is_open": F.lit(True),
    }
    state = MaterializedTable(parents.withColumns(initial_cols), n_open=F.count("*"))
    while state.measures["n_open"]:
        ancestors = state.rows.select(*_LINK_KEY, "root_id", "depth")
        ancestors = ancestors.toDF("page_id", "root_id", "next_root", "next_depth")
        updated_cols = {
            "root_id": F.coalesce("next_root", "root_id"),
            "depth": F.col("depth") + F.coalesce("next_depth", F.lit(0)),
            "is_open": F.col("next_root").isNotNull(),
        }
        updated_df = join_dimension(
            state.rows.filter("is_open"), ancestors, ["page_id", "root_id"], "left"
        )
        updated_df = updated_df.withColumns(updated_cols).select(state.rows.columns)
        state.replace(
            updated_df.union(state.rows.filter("NOT is_open")),
            n_open=F.count_if("is_open"),
        )
    return state.rows
