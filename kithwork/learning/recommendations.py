"""Recommend pages that a user has not visited yet.

Candidates come from three signals: page popularity; the number of two-hop *paths* (the user visits
a page whose owner visits the candidate); and whether the candidate's owner has visited the user.
One model is trained per signal, and a page's score is the maximum predicted probability.

The first two models are monotonically non-decreasing in their features. So a page that is outside
the user's top k by popularity and by path count, and is not owned by a visitor, has k others that
score at least as high. Scoring only these candidates gives the same top k scores as scoring every
page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, materialize, tidy
from kithwork.functions.clock import IDLE_CUTOFF, IDLE_HOURS
from kithwork.learning.classifier import fit_probability_column
from kithwork.plans.ranking import add_row_numbers, top_k_per_group
from kithwork.plans.skew import join_dimension
from kithwork.plans.two_hop import best_two_hop

_VISIT_KEY = ["user_id", "page_id"]


@tidy
def recommend_pages(
    activity: DataFrame,
    k: int = 10,
    cutoff: int = IDLE_CUTOFF,
    horizon: int = IDLE_HOURS,
) -> DataFrame:
    """Return the top ``k`` unvisited pages by probability for each user with visits by ``cutoff``.

    Each user gets exactly ``k`` recommendations whenever that many eligible pages remain.
    """
    probability = fit_visit_probability(activity, k, cutoff, horizon)
    scored = nominees(get_visits_until(activity, cutoff), k).withColumn(
        "chance", probability
    )
    ranked = top_k_per_group(
        scored, "user_id", [F.desc("chance"), F.desc("n_paths"), "rank"], k
    )
    return ranked.select("user_id", "place", "page_id")


def get_visits_until(activity: DataFrame, cutoff: int) -> DataFrame:
    """Return distinct (``user_id``, ``page_id``) visits up to ``cutoff``, excluding self-visits."""
    is_past_visit = (F.col("by_who") != F.col("what_page")) & (
        F.col("action_time") <= cutoff
    )
    return (
        activity.filter(is_past_visit)
        .select("by_who", "what_page")
        .distinct()
        .toDF(*_VISIT_KEY)
    )


def fit_visit_probability(
    activity: DataFrame,
    k: int,
    cutoff: int,
    horizon: int,
    max_training_users: int = 5000,
) -> Column:
    """Train on the last ``horizon`` hours and return a visit probability column for candidates.

    The models are fitted on the candidates of at most ``max_training_users`` users, sampled by a
    hash of their id. Features for those candidates are computed from all users' visits.
    """
    examples = _build_training_examples(
        activity, k, cutoff - horizon, cutoff, max_training_users
    )
    non_visitors = examples.filter("NOT is_visitor")
    popularity_features = {
        "popularity": F.log("share"),
        "great_popularity": F.sqrt("share"),
    }
    path_features = {"paths": F.log1p("n_paths")}
    # Train the popularity model on the top-ranked pages and the path model on the rest.
    popularity_inputs = non_visitors.filter(F.col("rank") <= 2 * k), popularity_features
    path_inputs = (
        non_visitors.filter((F.col("rank") > 2 * k) & (F.col("n_paths") > 0)),
        path_features,
    )
    probabilities = (
        fit_probability_column(training_df, "was_tried", features, rising=True)
        for training_df, features in (popularity_inputs, path_inputs)
    )
    reciprocal_probability = fit_probability_column(
        examples.filter("is_visitor"), "was_tried", popularity_features | path_features
    )
    return F.greatest(
        *probabilities, F.when(F.col("is_visitor"), reciprocal_probability)
    )


@tidy
def nominees(visits: DataFrame, k: int, max_users: int | None = None) -> DataFrame:
    """Generate the candidate pages for each user's top ``k``, with exact feature values.

    The features are ``n_paths``, ``is_visitor``, and the page's ``rank`` and ``share`` by distinct
    visitors.
    """
    visits_table = MaterializedTable(visits, n=F.count("*"))
    all_visits = visits_table.rows
    popularity_order = [F.desc("count"), "page_id"]
    pages = materialize(
        add_row_numbers(all_visits.groupBy("page_id").count(), popularity_order, "rank")
    )
    users = all_visits.select("user_id").distinct()
    user_visits = all_visits
    if max_users is None:
        users = materialize(users)
    else:
        users = materialize(users.orderBy(F.xxhash64("user_id")).limit(max_users))
        user_visits = materialize(
            join_dimension(all_visits, users, "user_id", "left_semi")
        )
    seen = user_visits.union(users.select("user_id", "user_id"))

    visitors = join_dimension(
        all_visits.toDF("page_id", "user_id"), users, "user_id", "left_semi"
    )
    popular_pages = get_top_unseen_pages(seen, pages, k).withColumn(
        "is_visitor", F.lit(False)
    )
    required_pairs = materialize(
        popular_pages.union(visitors.select(*_VISIT_KEY, F.lit(True)))
    )
    path_counts = best_two_hop(
        user_visits, all_visits, k, barred=user_visits, wanted=required_pairs
    )
    candidates = path_counts.select(
        "source", "target", F.coalesce("tag", F.lit(False)), "n_paths"
    )
    candidates = candidates.toDF(*_VISIT_KEY, "is_visitor", "n_paths")
    share = F.col("count") / max(visits_table.measures["n"], 1)
    ranked = join_dimension(candidates, pages, "page_id", skewed_like=required_pairs)
    return ranked.withColumn("share", share).drop("count")


def get_top_unseen_pages(seen: DataFrame, pages: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` pages by ``rank``, excluding those in ``seen``.

    Each result is either in the global top ``k`` or within ``k`` ranks after a page the user has
    seen. The cost therefore scales with the user's history and avoids a user-page cross join.
    """
    rank = F.col("rank")
    seen_counts = seen.groupBy("user_id").count()
    seen_ranks = join_dimension(seen, pages.select("page_id", "rank"), "page_id")
    top_seen_ranks = join_dimension(
        seen_ranks, seen_counts, "user_id", skewed_like=seen
    ).filter(rank <= F.col("count") + k)
    unseen_ranks = (
        top_seen_ranks.select("user_id", "rank")
        .union(seen_counts.select("user_id", F.lit(0)))
        .select(
            "user_id",
            F.posexplode(F.sequence(rank, rank + k)).alias("places_after", "rank"),
        )
        .groupBy("user_id", "rank")
        .agg(F.min("places_after").alias("places_after"))
        .filter(F.col("places_after") > 0)
    )
    top_unseen_ranks = materialize(
        top_k_per_group(unseen_ranks, "user_id", ["rank"], k).select("user_id", "rank")
    )
    return join_dimension(
        top_unseen_ranks, pages.select("page_id", "rank"), "rank"
    ).select(*_VISIT_KEY)


@tidy
def _build_training_examples(
    activity: DataFrame, k: int, start: int, end: int, max_users: int
) -> DataFrame:
    """Return the candidates as of hour ``start``, labeled ``was_tried`` if visited by ``end``."""
    candidates = nominees(get_visits_until(activity, start), k, max_users)
    later_visits = get_visits_until(activity.filter(F.col("action_time") > start), end)
    labels = later_visits.withColumn("was_tried", F.lit(True)).hint("merge")
    return materialize(candidates.join(labels, _VISIT_KEY, "left").fillna(False))
