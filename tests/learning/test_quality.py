"""Models are accurate on held-out data and free of target leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kithwork.functions.clock import IDLE_CUTOFF, IDLE_HOURS
from kithwork.functions.sql import LINKS, TIMED_LINKS
from kithwork.learning import (
    churn,
    embeddings,
    follow_back,
    queries,
    recommendations,
    regions,
)
from kithwork.learning.segments import user_segments
from kithwork.operators.sql import USER_SCORECARD
from kithwork.plans.ranking import top_k_per_group
from kithwork.sources.tables import Tables
from tests.support import (
    make_activity,
    make_follows,
    make_profiles,
    rows,
    fetch_sql_rows,
)

MIN_SAMPLE_SIZE = 1000


def area_under_curve(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    n_positive = labels.sum()
    return (
        (ranks[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~labels).sum()
    )


def test_inactivity_forecast(spark, data):
    result = rows(queries.predict_inactivity(spark, data))
    labels_sql = f"""
        SELECT by_who, max(action_time) <= {IDLE_CUTOFF} FROM activity_log
        WHERE by_who IS NOT NULL GROUP BY ALL HAVING min(action_time) <= {IDLE_CUTOFF}"""
    assert [row[:2] for row in result] == fetch_sql_rows(data, labels_sql)
    assert all(0 <= risk <= 1 for *_, risk in result)
    if len(result) >= MIN_SAMPLE_SIZE:
        _, went_inactive, risks = zip(*result)
        assert area_under_curve(went_inactive, risks) >= 0.88
        assert np.mean(risks) == pytest.approx(np.mean(went_inactive), abs=0.05)


def test_inactivity_risk_ignores_activity_after_cutoff(spark, small_data):
    activity = Tables(spark, small_data).activity
    history = activity.where(F.col("action_time") <= IDLE_CUTOFF)
    full_scores, filtered_scores = (
        dict(rows(churn.predict_inactivity(df).drop("went_inactive")))
        for df in (activity, history)
    )
    assert full_scores == pytest.approx(filtered_scores, abs=1e-9)


def test_follow_back_forecast(spark, data):
    result = rows(queries.predict_follow_back(spark, data))
    labels_sql = f"""
        WITH links AS ({TIMED_LINKS})
        SELECT l.follower_id, l.followee_id, r.follow_time IS NOT NULL FROM links l
        LEFT JOIN links r ON r.follower_id = l.followee_id AND r.followee_id = l.follower_id
        WHERE l.follow_time > {IDLE_CUTOFF} AND coalesce(r.follow_time > l.follow_time, true)"""
    assert [row[:3] for row in result] == fetch_sql_rows(data, labels_sql)
    assert all(0 <= score <= 1 for *_, score in result)
    if len(result) >= MIN_SAMPLE_SIZE:
        assert area_under_curve(*list(zip(*result))[2:]) >= 0.77


def test_follow_back_scores_ignore_other_recent_follows(spark, small_data):
    tables = Tables(spark, small_data)
    predicate = (F.col("follow_time") <= IDLE_CUTOFF) | (
        F.col("follower_id") < F.col("followee_id")
    )
    full_scores, filtered_scores = (
        {
            row[:2]: row[3]
            for row in rows(follow_back.predict_follow_back(df, tables.profiles))
        }
        for df in (tables.follows, tables.follows.where(predicate))
    )
    common = full_scores.keys() & filtered_scores.keys()
    assert len(common) > 50
    assert [full_scores[link] for link in common] == pytest.approx(
        [filtered_scores[link] for link in common]
    )


def test_recommendations(spark, data):
    visits_sql = "SELECT DISTINCT by_who, what_page FROM activity_log WHERE by_who <> what_page AND "
    history = fetch_sql_rows(data, f"{visits_sql} action_time <= {IDLE_CUTOFF}")
    holdout = set(fetch_sql_rows(data, f"{visits_sql} action_time > {IDLE_CUTOFF}"))
    popularity = Counter(page for _, page in history)
    seen = defaultdict(set)
    recommended = defaultdict(list)
    by_popularity = sorted(popularity, key=lambda page: (-popularity[page], page))
    for user, page in history:
        seen[user] |= {user, page}
    for user, rank, page in rows(queries.recommend_pages(spark, data)):
        recommended[user].append(page)
        assert rank == len(recommended[user])

    assert recommended.keys() <= seen.keys()
    hits = baseline_hits = 0
    for user in seen:
        unseen = [page for page in by_popularity if page not in seen[user]]
        assert (
            len(recommended[user])
            == len(set(recommended[user]) & set(unseen))
            == min(10, len(unseen))
        )
        hits += any((user, page) in holdout for page in recommended[user])
        baseline_hits += any((user, page) in holdout for page in unseen[:10])
    if len(seen) >= MIN_SAMPLE_SIZE:
        assert hits >= 1.15 * baseline_hits


def test_candidates_include_top_scoring_pages_with_exact_path_counts(spark, small_data):
    activity = Tables(spark, small_data).activity
    visits = recommendations.get_visits_until(activity, IDLE_CUTOFF)
    history, visited = rows(visits), defaultdict(set)
    for user, page in history:
        visited[user].add(page)
    popularity, all_pairs = Counter(page for _, page in history), []
    for user, pages in list(visited.items()):
        path_counts = Counter(
            second_hop for page in pages for second_hop in visited[page]
        )
        all_pairs += [
            (
                user,
                page,
                path_counts[page],
                user in visited[page],
                n_visitors / len(history),
            )
            for page, n_visitors in popularity.items()
            if page != user and page not in pages
        ]
    assert (
        max(Counter(user for user, _, n_paths, *_ in all_pairs if n_paths).values())
        > 20
    )

    columns = ["user_id", "page_id", "n_paths", "is_visitor", "share"]
    candidates_df = recommendations.nominees(visits, 10).select(columns)
    assert set(rows(candidates_df)) < set(all_pairs)
    probability = recommendations.fit_visit_probability(
        activity, 10, IDLE_CUTOFF, IDLE_HOURS
    ).alias("chance")

    def get_top_probabilities(df):
        scored_df = df.select("user_id", probability)
        return rows(top_k_per_group(scored_df, "user_id", [F.desc("chance")], 10))

    all_pairs_df = spark.createDataFrame(pd.DataFrame(all_pairs, columns=columns))
    assert get_top_probabilities(candidates_df) == get_top_probabilities(all_pairs_df)


def test_recommendations_ignore_activity_after_cutoff(spark, small_data):
    activity = Tables(spark, small_data).activity
    history = activity.where(F.col("action_time") <= IDLE_CUTOFF)
    assert rows(recommendations.recommend_pages(activity)) == rows(
        recommendations.recommend_pages(history)
    )


def test_recommends_all_unseen_pages_when_few_remain(spark):
    visits = [(1, page) for page in range(100, 200)] + [(2, 1), (2, 300), (2, 301)]
    result = rows(recommendations.recommend_pages(make_activity(spark, visits)))
    assert sorted(page for user, _, page in result if user == 1) == [300, 301]
    assert len(result) == 12


def test_segments(spark, data):
    result = rows(queries.user_segments(spark, data))
    columns = "page_id, n_followers, n_following, n_actions, n_accesses"
    assert [row[:5] for row in result] == fetch_sql_rows(
        data, f"SELECT {columns} FROM ({USER_SCORECARD})"
    )
    assert len({row[1:] for row in result}) == len({row[1:5] for row in result})
    if len(result) >= MIN_SAMPLE_SIZE:
        features = np.log1p(np.array(result)[:, 1:5])
        labels = np.array(result)[:, 5]
        assert set(labels) == set(range(8))
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(8)]
        )
        nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == labels).mean() >= 0.97
        total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
        assert (
            (features - centroids[labels]) ** 2
        ).sum() <= 0.33 * total_sum_of_squares


def test_identical_profiles_share_one_segment(spark):
    profiles = make_profiles(spark, [(user, None, None, None, None) for user in (1, 2)])
    result = user_segments(profiles, make_follows(spark, []), make_activity(spark, []))
    assert rows(result) == [(1, 0, 0, 0, 0, 0), (2, 0, 0, 0, 0, 0)]


def test_regions(spark, data):
    result = rows(queries.infer_region(spark, data))
    stated = fetch_sql_rows(
        data, "SELECT page_id, nullif(region_code, 0) FROM user_profiles"
    )
    assert [row[:2] for row in result] == stated
    assert {predicted for *_, predicted in result} <= {
        region for _, region in stated
    } - {None}
    if len(result) >= MIN_SAMPLE_SIZE:
        assert (
            np.mean([actual == predicted for _, actual, predicted in result if actual])
            >= 0.78
        )


@pytest.mark.parametrize(
    ("stated", "expected"),
    [
        ([5, 0, None], [None, 5, 5]),
        ([5, 6], [6, 5]),
        ([6, 6, 5, 0], [5, 5, 6, 6]),
        ([0, None], [None, None]),
    ],
)
def test_infer_region_ignores_users_own_region(spark, stated, expected):
    profiles = make_profiles(
        spark, [(user, "a", "b", code, "c") for user, code in enumerate(stated)]
    )
    result = regions.infer_region(
        profiles, make_follows(spark, [(0, 0), (0, 99), (99, 0)])
    )
    assert [predicted for *_, predicted in rows(result)] == expected


def test_every_user_gets_a_unit_vector(spark, data):
    result = rows(queries.user_embeddings(spark, data))
    users_sql = """
        SELECT DISTINCT id FROM (
            SELECT unnest([follower_id, followee_id]) AS id FROM follow_edges
            UNION ALL SELECT unnest([by_who, what_page]) FROM activity_log)
        WHERE id IS NOT NULL"""
    assert [row[:1] for row in result] == fetch_sql_rows(data, users_sql)
    for _, vector in result:
        assert len(vector) == 32
        assert np.linalg.norm(vector) == pytest.approx(1, abs=1e-5)


def test_embeddings_predict_held_out_follows(spark, sample_data):
    tables = Tables(spark, sample_data)
    train_follows = tables.follows.where("(follower_id + followee_id) % 10 <> 0")
    train_activity = tables.activity.where("(by_who + what_page) % 10 <> 0")
    vectors = dict(rows(embeddings.user_embeddings(train_follows, train_activity)))
    links = [
        link
        for link in fetch_sql_rows(sample_data, LINKS)
        if vectors.keys() >= set(link)
    ]
    followers, followees = zip(*(link for link in links if sum(link) % 10 == 0))
    negatives = np.random.default_rng(0).permutation(followees)
    scores = [
        np.dot(vectors[a], vectors[b])
        for a, b in zip(2 * followers, [*followees, *negatives])
    ]
    assert area_under_curve(np.arange(len(scores)) < len(followers), scores) >= 0.7
