"""Tests that feeds are complete and the partition count scales with input size."""

import random

from kithwork import session
from kithwork.operators.feeds import activity_feed
from tests.support import (
    action_records,
    make_activity,
    make_follows,
    recorded_plans,
    rows,
    get_shuffle_partition_counts,
)


def test_partitions_scale_with_row_count_without_changing_feeds(
    spark, no_broadcast, monkeypatch
):
    rng = random.Random(0)
    visits = [(actor, 1, rng.randrange(40)) for actor in range(20) for _ in range(12)]
    # Cover both extremes: one actor fills a feed, or ten actors contribute one action each.
    visits += [(20, 1, 50)] * 12 + [(actor, 1, 45) for actor in range(10)]
    edges = {
        (user, actor)
        for user in range(30, 72)
        for actor in rng.sample(range(21), user % 21)
    }
    actions = sorted(
        action_records(visits), key=lambda row: (row[4], row[0]), reverse=True
    )
    expected = [
        (user, rank, *action)
        for user in range(30, 72)
        for rank, action in enumerate(
            [row for row in actions if (user, row[1]) in edges][:10], 1
        )
    ]

    monkeypatch.setattr(session, "_ROWS_PER_TASK", 200, raising=False)
    one_partition = session.using_settings(spark, {session.SHUFFLE_PARTITIONS: "1"})
    with one_partition, recorded_plans(spark) as plans:
        feeds = rows(
            activity_feed(make_follows(spark, edges), make_activity(spark, visits))
        )
    assert feeds == expected
    assert min(get_shuffle_partition_counts(plans, "user_id")) >= len(edges) / 200
    assert min(get_shuffle_partition_counts(plans, "by_who")) >= len(visits) / 200
