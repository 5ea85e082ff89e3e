"""Affinity analysis: follow recommendations, co-visited pages and shared hobbies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize, tidy
from kithwork.functions.rows import explode_rows, all_not_null
from kithwork.functions.text import trim_whitespace
from kithwork.operators.links import ENDPOINT_COLUMNS, links
from kithwork.operators.reciprocity import find_hot_users
from kithwork.plans.skew import join_dimension
from kithwork.plans.two_hop import best_two_hop


@tidy
def follow_suggestions(follows: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` pages each user does not follow, by how many of their followees do."""
    edges = materialize(links(follows))
    top_k = best_two_hop(edges, edges, k, barred=edges)
    return top_k.toDF("user_id", "place", "suggested_id", "n_via")


@tidy
def co_visited_pages(activity: DataFrame, k: int = 5, min_shared: int = 2) -> DataFrame:
    """For each page, return the ``k`` pages that share the most distinct visitors with it."""
    visit_keys = ["by_who", "what_page"]
    user_to_page = materialize(
        activity.filter(all_not_null(*visit_keys)).select(*visit_keys).distinct()
    )
    page_to_user = user_to_page.select("what_page", "by_who")
    top_k = best_two_hop(
        page_to_user, user_to_page, k, min_paths=min_shared, symmetric=True
    )
    return top_k.toDF("page_id", "place", "other_page_id", "n_shared")


def hobby_affinity(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute outgoing, incoming and within-group link counts and the lift for each hobby.

    Only links between two users with a non-blank hobby are counted. A ``lift`` of 1 is the level
    expected by chance. It is null for a hobby with no outgoing or no incoming links.
    """
    edges = links(follows)
    hot_users = find_hot_users(follows)
    hobbies = profiles.filter(trim_whitespace("hobby") != "").select(
        "page_id", trim_whitespace("hobby")
    )
    for id_col, hobby_col in zip(ENDPOINT_COLUMNS, ["from_hobby", "to_hobby"]):
        edges = join_dimension(
            edges, hobbies.toDF(id_col, hobby_col), id_col, skewed_like=hot_users
        )
    endpoints = explode_rows(
        ["hobby", "is_made"], ["from_hobby", F.lit(True)], ["to_hobby", F.lit(False)]
    )
    is_outgoing = F.col("is_made")
    is_same_hobby = F.col("from_hobby") == F.col("to_hobby")
    counts = materialize(
        edges.select("*", endpoints)
        .groupBy("hobby")
        .agg(
            F.count_if(is_outgoing).alias("n_made"),
            F.count_if(~is_outgoing).alias("n_received"),
            F.count_if(is_outgoing & is_same_hobby).alias("n_within"),
        )
    )
    n_expected = F.col("n_made") * (
        F.col("n_received") / counts.select(F.sum("n_made")).scalar()
    )
    return counts.withColumn("lift", F.try_divide("n_within", n_expected))
